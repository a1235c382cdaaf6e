"""Column functions: text cleaning, dates, percent text, stages and CSV rendering."""

from routewise.functions.dates import date_fails, date_form, parse_date
from routewise.functions.percent import parse_percent, points_text, ratio_text
from routewise.functions.stages import (
    classify_stage,
    mentions,
    pick_stage,
    row_total,
    share,
    share_text,
    top3_matches,
    top3_named,
)
from routewise.functions.text import is_missing, null_if_missing, parse_double, parse_long, strip_ws

__all__ = [
    "classify_stage", "date_fails", "date_form", "is_missing", "mentions", "null_if_missing",
    "parse_date", "parse_double", "parse_long", "parse_percent", "pick_stage", "points_text",
    "ratio_text", "row_total", "share", "share_text", "strip_ws", "top3_matches", "top3_named",
]
