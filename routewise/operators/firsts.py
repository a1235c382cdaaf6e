"""Column-wise first non-null value per key, and greatest row per key.

Both are plain grouped aggregates (``min_by``/``max_by``), which Spark
evaluates with map-side partial aggregation, so a hot key is reduced on each
mapper before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_non_null(
    df: DataFrame,
    keys: list[str],
    cols: list[str],
    order: Column,
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key with, for each column separately, its first non-null value in ``order``.

    A count and its share may therefore come from different rows. Rows with a
    null key are dropped, as a group-by on those keys would.
    """
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]
    )


def greatest_per_key(df: DataFrame, keys: list[str], order: Column, cols: list[str]) -> DataFrame:
    """The values of ``cols`` from the row with the greatest ``order`` in each key."""
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__win"))
    return picked.select(*keys, *[F.col(f"__win.{c}").alias(c) for c in cols])
