"""Column functions for raw landing text: missing tokens, trimming and number parsing.

All functions take and return ``Column`` objects built from Spark's built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.schema import MISSING_TOKENS

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer text, also written as an integral decimal such as "12.0".
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.strip() removes: Unicode white space, full-width space included.
WHITESPACE = "".join(chr(code) for code in range(0x110000) if chr(code).isspace())


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, exactly the characters str.strip() removes."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_column(name: str) -> Column:
    """``strip_ws`` of a plain column, faster where few texts start or end with white space."""
    s = F.col(name)
    surrounded = s.substr(1, 1).isin(*WHITESPACE) | s.substr(-1, 1).isin(*WHITESPACE)
    return F.when(surrounded, strip_ws(s)).otherwise(s)


def stripped_missing(s: Column) -> Column:
    """``is_missing`` of already-trimmed text."""
    return F.coalesce(s.isin("", *MISSING_TOKENS), F.lit(True))


def is_missing(c: Column | str) -> Column:
    """True for null, blank text and the missing tokens; never null."""
    return stripped_missing(strip_ws(c))


def null_if_missing(c: Column | str) -> Column:
    """The text unchanged, or null when it is a missing token or blank."""
    return F.when(~is_missing(c), _col(c))


def parse_double(c: Column | str, trimmed: bool = False) -> Column:
    """Decimal text to double after trimming; null when missing or not a number."""
    s = _col(c) if trimmed else strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_long(c: Column | str, trimmed: bool = False) -> Column:
    """Integer text (also '12.0') to bigint after trimming; null otherwise or on overflow."""
    s = _col(c) if trimmed else strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), F.substring_index(s, ".", 1).try_cast("bigint"))
