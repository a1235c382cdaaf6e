"""Input jobs: file listing, workbook ingest, combined and typed records, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.dates import parse_date
from routewise.functions.text import is_missing
from routewise.schema import PERF_FIELDS, PLAN_FIELDS
from routewise.sources import manifest as mf
from routewise.sources import records as rec
from routewise.sources import workbooks as wb
from routewise.sources.landing import Landing

PERF_TYPED_COLUMNS = (
    "drop_name", "file_id", "src_row", "horizon", "report_date", "origin_city", "dest_city",
    "route", "standard", "attainment_pct", "gap_pct", "impact_qty",
)
DELAY_TYPED_COLUMNS = (
    "drop_name", "file_id", "src_row", "horizon", "report_date", "route", "top3_stages",
    "unmet_qty", "routing_qty", "handover_qty", "outbound_qty", "linehaul_qty", "inbound_qty",
    "delivery_qty",
)


def build_perf_rows_typed(landing: Landing) -> DataFrame:
    return landing.perf.select(*PERF_TYPED_COLUMNS)


def build_delay_rows_typed(landing: Landing) -> DataFrame:
    return landing.delay.select(*DELAY_TYPED_COLUMNS)


def build_snapshot_rows_typed(landing: Landing) -> DataFrame:
    return landing.snapshot.select("drop_name", "file_id", "src_row", "route", "gap_raw")


def perf_quarantine(landing: Landing) -> DataFrame:
    return rec.quarantine(landing.perf_typed_all)


def delay_quarantine(landing: Landing) -> DataFrame:
    return rec.quarantine(landing.delay_typed_all)


def snapshot_quarantine(landing: Landing) -> DataFrame:
    return rec.quarantine(landing.snapshot_typed_all)


def build_unioned_perf_files(landing: Landing) -> DataFrame:
    return landing.perf_records.select("file_id", "src_row", *PERF_FIELDS)


def build_plan_rows_ordered(landing: Landing) -> DataFrame:
    return landing.plan_records.select("file_id", "src_row", *PLAN_FIELDS)


def all_date_texts(landing: Landing) -> DataFrame:
    """Raw report_date text of every record of the metric and plan inputs, with its file."""
    parts = [
        landing.perf_records.select("file_id", "report_date"),
        landing.delay_records.select("file_id", "report_date"),
        landing.plan_records.select("file_id", "report_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_parse_report_dates(landing: Landing) -> DataFrame:
    raw = all_date_texts(landing).filter(F.col("report_date").isNotNull()).select(
        F.col("report_date").alias("raw")
    ).distinct()
    return raw.select(
        "raw",
        parse_date("raw").alias("parsed"),
        is_missing("raw").alias("missing"),
        (is_missing("raw") | parse_date("raw").isNotNull()).alias("strict_ok"),
    )


def build_quarantined_values(landing: Landing) -> DataFrame:
    parts = [
        perf_quarantine(landing).withColumn("input", F.lit("perf")),
        delay_quarantine(landing).withColumn("input", F.lit("delay")),
        snapshot_quarantine(landing).withColumn("input", F.lit("snapshot")),
    ]
    allq = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allq.groupBy("input", "column", "raw").agg(F.count("*").alias("records"))


# -- jobs ---------------------------------------------------------------------------

def landing_file_manifest(spark: SparkSession, path: str) -> DataFrame:
    return mf.landing_file_manifest(Landing.load(spark, path).source_files)


def scan_folder_files(spark: SparkSession, path: str) -> DataFrame:
    return mf.scan_folder_files(Landing.load(spark, path).source_files)


def assign_file_roles(spark: SparkSession, path: str) -> DataFrame:
    return mf.assign_file_roles(Landing.load(spark, path).manifest)


def latest_plan_and_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return mf.latest_plan_and_snapshot(Landing.load(spark, path).manifest)


def workbook_row_ingest(spark: SparkSession, path: str) -> DataFrame:
    return Landing.load(spark, path).workbook_fields


def workbook_rejects(spark: SparkSession, path: str) -> DataFrame:
    landing = Landing.load(spark, path)
    return wb.workbook_rejects(landing.sheet_cells, landing.manifest)


def workbook_sheet_audit(spark: SparkSession, path: str) -> DataFrame:
    landing = Landing.load(spark, path)
    return wb.workbook_sheet_audit(landing.sheet_cells, landing.manifest)


def perf_rows_typed(spark: SparkSession, path: str) -> DataFrame:
    return build_perf_rows_typed(Landing.load(spark, path))


def delay_rows_typed(spark: SparkSession, path: str) -> DataFrame:
    return build_delay_rows_typed(Landing.load(spark, path))


def snapshot_rows_typed(spark: SparkSession, path: str) -> DataFrame:
    return build_snapshot_rows_typed(Landing.load(spark, path))


def unioned_perf_files(spark: SparkSession, path: str) -> DataFrame:
    return build_unioned_perf_files(Landing.load(spark, path))


def plan_rows_ordered(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_rows_ordered(Landing.load(spark, path))


def perf_quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    return perf_quarantine(Landing.load(spark, path))


def delay_quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    return delay_quarantine(Landing.load(spark, path))


def snapshot_quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    return snapshot_quarantine(Landing.load(spark, path))


def parse_report_dates(spark: SparkSession, path: str) -> DataFrame:
    return build_parse_report_dates(Landing.load(spark, path))


def quarantined_values(spark: SparkSession, path: str) -> DataFrame:
    return build_quarantined_values(Landing.load(spark, path))
