"""Report-date parsing from the text forms the landing files use.

Accepted forms, after trimming surrounding white space:

* ``iso``        yyyy-MM-dd
* ``slash``      yyyy/M/d
* ``slash_time`` yyyy/M/d H:mm[:ss] (the time is dropped)
* ``compact``    yyyyMMdd
* ``us``         M/d/yyyy

A text parses only when it has one of these shapes and names a real calendar
date. Each value is parsed on its own, so one file may mix forms. A cheap shape
test picks the form; Spark's strict date parser (``try_to_date``) then rejects
impossible dates such as 2025-02-30 or month 13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.functions.text import is_missing, strip_ws

_TIME = r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"

# form -> (shape of the whole trimmed text, Spark date pattern, keep only the part before a space)
DATE_FORMS = (
    ("iso", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", False),
    ("slash", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d", False),
    ("slash_time", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} " + _TIME + "$", "yyyy/M/d", True),
    ("compact", r"^[0-9]{8}$", "yyyyMMdd", False),
    ("us", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy", False),
)

# The first three forms. There is no year 0.
YEAR_FIRST = r"^(?!0000)[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{1,2}/[0-9]{1,2}( " + _TIME + ")?)$"


def _as_date(s: Column, pattern: str, date_part_only: bool) -> Column:
    text = F.substring_index(s, " ", 1) if date_part_only else s
    return F.try_to_date(text, pattern)


def parse_date_trimmed(s: Column) -> Column:
    """The date of already-trimmed text, or null when it fits no form or no real date.

    The forms that start with the year, save the compact one, are tested at once and read by a cast.
    """
    year_first = F.translate(F.substring_index(s, " ", 1), "/", "-").try_cast("date")
    others = [F.when(s.rlike(shape), _as_date(s, pattern, part)) for name, shape, pattern, part in DATE_FORMS if name in ("compact", "us")]
    return F.when(s.rlike(YEAR_FIRST), year_first).otherwise(F.coalesce(*others))


def parse_date(c: Column | str) -> Column:
    """Lenient parse: the date, or null for missing and unparseable text."""
    return F.when(~is_missing(c), parse_date_trimmed(strip_ws(c)))


def date_form(c: Column | str) -> Column:
    """Name of the form a date text uses: a DATE_FORMS name, 'missing' or 'bad'."""
    s = strip_ws(c)
    expr = F.when(is_missing(c), F.lit("missing"))
    for name, shape, pattern, part in DATE_FORMS:
        expr = expr.when(s.rlike(shape) & _as_date(s, pattern, part).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("bad"))


def date_fails(c: Column | str) -> Column:
    """True when a strict parse must fail: text present but not a date."""
    return ~is_missing(c) & parse_date(c).isNull()
