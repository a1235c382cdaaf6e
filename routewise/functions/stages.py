"""Stage functions: row totals, shares, keyword classification and the top-3 check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.functions.percent import ratio_text
from routewise.functions.text import strip_ws
from routewise.schema import STAGE_KEYWORDS, STAGE_NAMES, STAGE_PRIORITY, STAGE_TOP3_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(cols: list[str] | tuple[str, ...]) -> Column:
    """Sum of the non-null counts across a row; 0 when all are null."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
    return total


def share(count: Column | str, total: Column | str) -> Column:
    """count / total as a double: null for a null count, NaN for 0/0, signed infinity over 0."""
    n = _col(count).cast("double")
    t = _col(total).cast("double")
    return (
        F.when(n.isNull(), F.lit(None).cast("double"))
        .when(t != 0, n / t)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def share_text(count: Column | str, total: Column | str) -> Column:
    """The share rendered as ratio text (' nan%' for a null count or 0/0)."""
    return ratio_text(share(count, total))


def mentions(text: Column | str, keyword: str) -> Column:
    """Literal substring test; false for null text."""
    return F.coalesce(_col(text).contains(F.lit(keyword)), F.lit(False))


def classify_stage(text: Column | str) -> Column:
    """The first stage in priority order whose keyword occurs in the text, else null.

    A keyword counts only as it is written: one split by white space, as in '出 港', does not.
    """
    expr = None
    for stage in STAGE_PRIORITY:
        hit = _col(text).contains(F.lit(STAGE_KEYWORDS[stage]))
        expr = F.when(hit, F.lit(stage)) if expr is None else expr.when(hit, F.lit(stage))
    return expr


def pick_stage(stage: Column | str, values: dict[str, Column]) -> Column:
    """The value of the chosen stage only; null when the stage is null."""
    s = _col(stage)
    expr = None
    for name in STAGE_NAMES:
        expr = F.when(s == name, values[name]) if expr is None else expr.when(s == name, values[name])
    return expr


def top3_named(text: Column | str) -> Column:
    """Number of distinct known stage labels in comma-separated text."""
    labels = F.array(*[F.lit(STAGE_TOP3_LABELS[s]) for s in STAGE_NAMES])
    parts = F.transform(F.split(_col(text), ","), strip_ws)
    found = F.size(F.array_distinct(F.filter(parts, lambda p: F.array_contains(labels, p))))
    return F.coalesce(found, F.lit(0)).cast("int")


def top3_matches(text: Column | str) -> Column:
    """Whether the named three stages carry counts at least as large as every other stage.

    Null when the text is null; false unless the text names exactly three
    distinct known labels and nothing else. Null counts count as 0.
    """
    t = _col(text)
    labels = F.array(*[F.lit(STAGE_TOP3_LABELS[s]) for s in STAGE_NAMES])
    parts = F.transform(F.split(t, ","), strip_ws)
    all_known = F.forall(parts, lambda p: F.array_contains(labels, p))
    valid = all_known & (top3_named(t) == 3)
    counts = {s: F.coalesce(F.col(f"{s}_qty"), F.lit(0).cast("bigint")) for s in STAGE_NAMES}
    named = {s: F.array_contains(parts, F.lit(STAGE_TOP3_LABELS[s])) for s in STAGE_NAMES}
    big = F.lit(2**62).cast("bigint")
    min_named = F.least(*[F.when(named[s], counts[s]).otherwise(big) for s in STAGE_NAMES])
    max_unnamed = F.greatest(*[F.when(~named[s], counts[s]).otherwise(-big) for s in STAGE_NAMES])
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(valid & (min_named >= max_unnamed))
