"""Ordered fill-down: replace each null with the nearest non-null value above it.

A window ordered over a whole file would move the file into one task, so the
fill runs in two passes over fixed-size buckets of the order column:

1. within each (group, bucket) a running ``last(ignorenulls)`` window fills
   what the bucket itself can;
2. each bucket's last non-null value per column forms a small summary
   (rows / bucket_size rows); a running window over the summary gives the
   value carried into each bucket from all earlier buckets, and a join on
   (group, bucket) brings it back to fill the remaining leading nulls.

Both passes are keyed by (group, bucket), so a single huge file is spread over
many tasks. Leading nulls of a group stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 4096


def fill_down(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    cols: list[str],
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Fill nulls in ``cols`` downward within each group, in ``order_col`` order.

    ``order_col`` must be a non-null integer that orders rows within a group.
    """
    bucket = "__fill_bucket"
    keyed = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_size)))
    part = [*group_cols, bucket]

    running = (
        Window.partitionBy(*part)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = keyed.select(
        *[c for c in keyed.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in cols],
    )

    summary = keyed.groupBy(*part).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols]
    )
    before = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        *part, *[F.last(c, ignorenulls=True).over(before).alias(f"__carry_{c}") for c in cols]
    )

    joined = inner.join(carry, part, "left")
    out_cols = [
        F.coalesce(F.col(c), F.col(f"__carry_{c}")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out_cols)
