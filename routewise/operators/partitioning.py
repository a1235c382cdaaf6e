"""Partition-count guard for CPU-heavy stages.

A scan gets one task per file split. Large inputs arrive as many files, so
their scans are already wide; but a table held in a few large row groups scans
in a few tasks and would run all of its parsing on a few cores. ``spread``
checks the planned partition count (no job runs) and redistributes rows
round-robin only when it is below the cluster's default parallelism, so wide
inputs pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` (default: the cluster's parallelism) partitions."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
