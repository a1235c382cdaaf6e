"""Reports kept current as files land: the daily route report and the province review.

Both consume the stream of file listings (see ``routewise.streaming.ingest``).
Each micro-batch records the listings that arrived (a ledger under
``batch_id=<n>``), types the metric records of the files that are new, finds
the drops the batch touches, and recomputes those drops' report from the typed
records of every file of the drop that has arrived so far, replacing
the drops' output partitions (dynamic overwrite by ``drop_name``). A late
delay file therefore fills rows that were first reported without stage
values, a newer plan or snapshot version replaces the old one, and a replayed
batch rewrites the same partitions, so restarts change nothing.

Each record is read from the landing tables and typed once, in the batch that
brings its file. The recompute is per touched drop; batching arrivals
(``files_per_batch``) trades latency for fewer recomputes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from routewise.plans.reports import build_daily_route_report
from routewise.plans.review import Review, missing_review_inputs
from routewise.schema import DELAY_TYPES, PERF_TYPES
from routewise.session import stage
from routewise.sources.landing import Landing
from routewise.sources.manifest import build_manifest
from routewise.sources.records import type_records
from routewise.streaming.ingest import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    listing_stream,
    read_batches,
    records_of,
    write_batch_partition,
)


def arrived_files(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Every listing that arrived in batches up to ``upto``, or in all, with its ``batch_id``; a file counts from its first arrival."""
    ledger = read_batches(spark, f"{out_dir}/arrived", LISTING_SCHEMA, None if upto is None else upto + 1)
    listed = F.struct("batch_id", *[c for c in LISTING_COLUMNS if c != "file_id"])
    return ledger.groupBy("file_id").agg(F.min(listed).alias("f")).select("file_id", "f.*").select(*LISTING_COLUMNS, "batch_id")


def typed_so_far(static: Landing, files: DataFrame, out_dir: str, batch_id: int, horizons: tuple[str, ...]) -> dict[str, DataFrame]:
    """Type the metric records of this batch's new files, add them to those stored before, and return all that ``files`` hold."""
    fresh = records_of(static, files.filter(F.col("batch_id") == batch_id).select(*LISTING_COLUMNS))
    wanted = F.col("horizon").isin(*horizons)
    found = {}
    for name, records, types in (("perf", fresh.perf_records, PERF_TYPES), ("delay", fresh.delay_records, DELAY_TYPES)):
        typed = type_records(records.filter(wanted), types)
        write_batch_partition(typed, f"{out_dir}/{name}", batch_id)
        schema = StructType([*typed.schema, StructField("batch_id", LongType())])
        stored = files.sparkSession.read.schema(schema).parquet(f"{out_dir}/{name}").filter(F.col("batch_id") <= batch_id)
        stored = stored.drop("batch_id").join(files.select("file_id"), "file_id", "left_semi")
        found |= {f"{name}_{h}": stored.filter(F.col("horizon") == h) for h in horizons}
    return found


def daily_report_of(scoped: Landing) -> DataFrame:
    return build_daily_route_report(scoped)


def review_of(scoped: Landing) -> DataFrame:
    ready = missing_review_inputs(scoped.manifest, ("plan", "snapshot")).filter(F.col("missing") == "")
    return Review(scoped).province_review().join(ready.select("drop_name"), "drop_name", "left_semi")


def refresh_handler(
    static: Landing, out_dir: str, build: Callable[[Landing], DataFrame], horizons: tuple[str, ...]
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_partition(batch.select(*LISTING_COLUMNS), f"{out_dir}/arrived", batch_id)
        touched = batch.select("drop_name").distinct()
        files = stage(arrived_files(spark, out_dir, batch_id).join(touched, "drop_name", "left_semi"), "arrived_files")
        typed = typed_so_far(static, files, out_dir, batch_id, horizons)
        # Metric records come typed, so only plans and snapshots are read from the landing tables.
        latest = build_manifest(files).filter("is_latest_plan OR is_latest_snapshot")
        scoped = replace(records_of(static, latest), source_files=files.select(*LISTING_COLUMNS), horizons=typed)
        report = build(scoped).withColumn("has_row", F.lit(True))
        # A line of its own for every touched drop, so that one left without rows is overwritten too.
        report = report.unionByName(touched.withColumn("has_row", F.lit(False)), allowMissingColumns=True)
        (
            report.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("drop_name")
            .parquet(f"{out_dir}/report")
        )

    return handle


def run_refresh(
    spark: SparkSession,
    static: Landing,
    arrivals_dir: str,
    out_dir: str,
    build: Callable[[Landing], DataFrame],
    files_per_batch: int = 1,
    horizons: tuple[str, ...] = ("daily", "period"),
) -> None:
    """Process every listing that has landed so far, refreshing touched drops, then stop.

    ``horizons`` names those whose metric records the report reads.
    """
    stream = listing_stream(spark, arrivals_dir, static.source_files.schema, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(refresh_handler(static, out_dir, build, horizons))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintained_report(spark: SparkSession, out_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """The report as it stands. Drop names are text, whatever they look like."""
    stored = spark.read.parquet(f"{out_dir}/report").schema
    fields = [StructField(f.name, StringType()) if f.name == "drop_name" else f for f in stored]
    return spark.read.schema(StructType(fields)).parquet(f"{out_dir}/report").where("has_row").select(*columns)
