"""Tables kept current by merging newly landed period performance files.

* The latest values per drop, date and route: the winning record (greatest file
  time, then file name, file id and record number) and how many records came.
* One sketch of the failing routes per drop and date, from which the number of
  different routes in any range of dates follows without reading records again.

Winners are chosen by rank, versions are sums and sketches are unions, so
neither table depends on the order or grouping of the merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.plans.history import ROUTE_DAY, UPSERT_COLUMNS, UPSERT_VALUES, latest_values, period_routes
from routewise.session import output_dir, work_dir
from routewise.sources.landing import Landing
from routewise.sources.monthly import MonthlyTable

LATEST_SCHEMA = (
    "drop_name string, report_date date, route string, standard string, attainment_pct double, gap_pct double, "
    "impact_qty bigint, file_id bigint, src_row bigint, versions bigint, "
    "rank struct<modified_at: timestamp, file_name: string, file_id: bigint, src_row: bigint>"
)
SKETCH_SCHEMA = "drop_name string, report_date date, routes binary"
#: Sketches have 2**14 registers: a standard error below 1%.
SKETCH_SIZE = 14


def latest_table(spark: SparkSession, target: str) -> MonthlyTable:
    return MonthlyTable(spark, target, LATEST_SCHEMA)


def _latest_of(rows: DataFrame) -> DataFrame:
    values = F.max_by(F.struct(*UPSERT_VALUES), "rank").alias("w")
    merged = rows.groupBy(*ROUTE_DAY).agg(values, F.sum("versions").alias("versions"), F.max("rank").alias("rank"))
    return merged.select(*ROUTE_DAY, "w.*", "versions", "rank")


def merge_records(spark: SparkSession, target: str, records: DataFrame) -> int:
    """Merge typed period perf records (with file metadata) into the target; returns its version."""
    return latest_table(spark, target).merge(records, latest_values, _latest_of)


def land_batches(records: DataFrame, batch_col: str) -> DataFrame:
    """``records`` written once as a table partitioned by batch, so that a merge reads only its own.

    A task sorts the rows that it writes. Rebalancing keeps its share small
    however large the files are that it came from, and a batch in few files.
    """
    spark = records.sparkSession
    staged = work_dir(spark, "upsert_landed")
    records.hint("rebalance", F.col(batch_col)).write.partitionBy(batch_col).parquet(staged)
    return spark.read.schema(records.schema).parquet(staged)


def upsert_in_batches(spark: SparkSession, target: str, records: DataFrame, batch_col: str) -> DataFrame:
    """Apply records batch by batch in ``batch_col`` order, then return the target table."""
    landed = land_batches(records, batch_col)
    batches = [r[0] for r in landed.select(batch_col).distinct().orderBy(batch_col).collect()]
    for b in batches:
        merge_records(spark, target, landed.filter(F.col(batch_col) == F.lit(b)).drop(batch_col))
    return latest_table(spark, target).read().select(*UPSERT_COLUMNS)


def route_metric_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Merge the period perf files not yet applied into the landing's target, one landing month at a time."""
    landing = Landing.load(spark, path)
    records = period_routes(landing).withColumn("__batch", F.date_format("modified_at", "yyyy-MM"))
    return upsert_in_batches(spark, output_dir(spark, "route_metric_upsert", path), records, "__batch")


def summarise_routes(spark: SparkSession, target: str, records: DataFrame) -> MonthlyTable:
    """Merge period perf records into the table of daily route sketches."""
    days = MonthlyTable(spark, target, SKETCH_SCHEMA)
    days.merge(
        records,
        lambda fresh: fresh.groupBy("drop_name", "report_date").agg(F.hll_sketch_agg("route", SKETCH_SIZE).alias("routes")),
        lambda rows: rows.groupBy("drop_name", "report_date").agg(F.hll_union_agg("routes").alias("routes")),
    )
    return days


def month_ranges(days: DataFrame) -> DataFrame:
    """Per drop, all ranges from the start of a month with records to the end of the same or a later one."""
    months = days.select("drop_name", F.trunc("report_date", "month").alias("first_date")).distinct()
    ends = months.select(F.col("drop_name").alias("d"), F.last_day("first_date").alias("last_date"))
    return months.join(ends, (F.col("drop_name") == F.col("d")) & (F.col("last_date") > F.col("first_date"))).drop("d")


def count_routes(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated number of different routes, and of dates, in each range (drop_name, first_date, last_date).

    A month that lies within a range counts as one piece, so that a range of
    years unites a sketch per month.
    """
    days = days.withColumns({"month": F.trunc("report_date", "month"), "month_end": F.last_day("report_date")})
    months = days.groupBy("drop_name", "month", "month_end").agg(F.hll_union_agg("routes").alias("routes"), F.count("*").alias("days"))
    pieces = months.withColumns({"start": F.col("month"), "end": F.col("month_end"), "whole": F.lit(True)}).unionByName(
        days.withColumns({"start": F.col("report_date"), "end": F.col("report_date"), "whole": F.lit(False), "days": F.lit(1).cast("bigint")}).drop("report_date")
    ).withColumnRenamed("drop_name", "d")
    inside = (F.col("month") >= F.col("first_date")) & (F.col("month_end") <= F.col("last_date"))
    within = (F.col("start") >= F.col("first_date")) & (F.col("end") <= F.col("last_date"))
    found = ranges.join(pieces, (F.col("drop_name") == F.col("d")) & within & (F.col("whole") == inside), "left")
    counted = found.groupBy("drop_name", "first_date", "last_date").agg(F.hll_union_agg("routes").alias("routes"), F.sum("days").alias("days"))
    return counted.select(
        "drop_name", "first_date", "last_date",
        F.when(F.col("days") > 0, F.hll_sketch_estimate("routes")).otherwise(0).cast("double").alias("routes_estimate"),
        F.coalesce("days", F.lit(0)).alias("days"),
    )


def route_counts_any_range(spark: SparkSession, path: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct failing routes per drop and range of dates; by default of all ranges of whole months."""
    landing = Landing.load(spark, path)
    days = summarise_routes(spark, output_dir(spark, "route_sketches", path), period_routes(landing)).read()
    if ranges is None:
        return count_routes(days, month_ranges(days))
    asked = spark.createDataFrame(ranges, "first_date date, last_date date")
    return count_routes(days, landing.manifest.select("drop_name").distinct().join(F.broadcast(asked)))
