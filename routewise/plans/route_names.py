"""Route names that no snapshot knows, and what they were probably meant to be.

Reports and reviews join on route text, so a misspelt route silently loses its
figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.text import null_if_missing
from routewise.operators.near_text import nearest
from routewise.sources.landing import Landing


def build_route_name_repairs(landing: Landing, max_distance: int = 2) -> DataFrame:
    """Route texts of plans and metric files that are in no snapshot of the drop, with the nearest known routes."""
    key = ["drop_name", "route"]
    known = landing.snapshot.filter(F.col("route").isNotNull()).select(*key).distinct()
    plans = landing.plan_records.select("drop_name", null_if_missing("route").alias("route"))
    used = [d.select(*key).groupBy(*key).count() for d in (landing.perf, landing.delay, plans)]
    counted = reduce(DataFrame.unionByName, used).filter(F.col("route").isNotNull()).groupBy(*key).agg(F.sum("count").alias("records"))
    unknown = landing.stage(counted.join(known, key, "left_anti"), "unknown_routes")
    repairs = nearest(unknown.select(*key), known.join(unknown.select("drop_name").distinct(), "drop_name", "left_semi"), ["drop_name"], "route", max_distance)
    return unknown.join(repairs, key, "left").select(*key, F.col("nearest").alias("repair"), "distance", "records")


def route_name_repairs(spark: SparkSession, path: str) -> DataFrame:
    return build_route_name_repairs(Landing.load(spark, path))
