"""Join helpers with the report semantics: null keys match each other.

Spark plans ``a <=> b`` as an ordinary hash or sort-merge equi-join (it
rewrites the key into a (is-null, value) pair), so null-safe matching costs no
extra shuffle. Which side is broadcast is left to the planner's size estimate
(``spark.sql.autoBroadcastJoinThreshold``) and to adaptive execution, which
re-plans with the real sizes; nothing here forces a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(
    left: DataFrame,
    right: DataFrame,
    exact: list[str] | tuple[str, ...] = (),
    null_safe: list[str] | tuple[str, ...] = (),
    right_names: dict[str, str] | None = None,
) -> Column:
    """Equality on ``exact`` keys and null-safe equality on ``null_safe`` keys.

    ``right_names`` maps a left key to a differently named right column.
    """
    right_names = right_names or {}
    cond = None
    for k in exact:
        c = left[k] == right[right_names.get(k, k)]
        cond = c if cond is None else cond & c
    for k in null_safe:
        c = left[k].eqNullSafe(right[right_names.get(k, k)])
        cond = c if cond is None else cond & c
    if cond is None:
        raise ValueError("a join needs at least one key")
    return cond


def left_join_keep_left(
    left: DataFrame,
    right: DataFrame,
    exact: list[str] | tuple[str, ...] = (),
    null_safe: list[str] | tuple[str, ...] = (),
    right_names: dict[str, str] | None = None,
    extra: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join on keys and return the left columns plus the right's non-key columns.

    Right key columns are dropped unless renamed beforehand; duplicate right
    keys multiply left rows, as a plain left outer join does.
    """
    cond = key_condition(left, right, exact, null_safe, right_names)
    if extra is not None:
        cond = cond & extra
    right_keys = {(right_names or {}).get(k, k) for k in (*exact, *null_safe)}
    cols = [left[c] for c in left.columns]
    if how not in ("left_semi", "left_anti"):
        cols += [right[c] for c in right.columns if c not in right_keys]
    return left.join(right, cond, how).select(*cols)
