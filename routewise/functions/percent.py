"""Percent text as the reports print it, and its reading back.

*Points text* renders a number already in percentage points: two decimals,
rounded half-to-even on the exact binary value, a leading space for a clear
sign bit or '-' for a set one, then '%'. Null and NaN print ' nan%', infinities
' inf%' and '-inf%'. *Ratio text* is the points text of ``x * 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.functions.text import DECIMAL_PATTERN, strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points_text(c: Column | str) -> Column:
    """Render a double in percentage points, e.g. 3.125 -> ' 3.12%'."""
    x = _col(c).cast("double")
    infinity = F.lit(float("inf"))
    # DecimalFormat rounds the exact binary value half-to-even and keeps '-0.00'. NaN is greater than infinity.
    return (
        F.when(F.abs(x) < infinity, F.call_function("format_number", x, F.lit(" 0.00'%';-0.00'%'")))
        .when(x == infinity, F.lit(" inf%"))
        .when(x == -infinity, F.lit("-inf%"))
        .otherwise(F.lit(" nan%"))
    )


def ratio_text(c: Column | str) -> Column:
    """Render a ratio as percent text, e.g. -0.0312 -> '-3.12%'."""
    return points_text(_col(c).cast("double") * F.lit(100.0))


def parse_percent(c: Column | str) -> Column:
    """Read percent text back as a ratio: drop the last character and divide by 100.

    Text without an ASCII digit (including null, ' nan%' and ' inf%') gives 0.
    """
    s = _col(c)
    head = strip_ws(s.substr(F.lit(1), F.length(s) - F.lit(1)))
    value = F.when(head.rlike(DECIMAL_PATTERN), head.try_cast("double") / F.lit(100.0))
    return F.when(F.coalesce(s.rlike("[0-9]"), F.lit(False)), value).otherwise(F.lit(0.0))
