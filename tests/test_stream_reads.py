"""Streams read and type the records of each file once, however many batches follow."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from routewise.plans.reports import build_daily_route_report
from routewise.schema import ROUTE_REPORT_COLUMNS
from routewise.streaming import ingest, maintained
from tests.landing_fixtures import worked_example


def test_files_between_those_of_a_batch_are_not_read(spark):
    landing = worked_example(spark)
    perf = spark.createDataFrame([(i, 1, *[None] * 8) for i in (-(2**63), 10, 500, 1000, 2**63 - 1)], landing.route_perf.schema)
    for ids, read in (((10, 1000), [10, 1000]), ((-(2**63), 2**63 - 1), [-(2**63), 2**63 - 1]), ((), [])):
        files = spark.createDataFrame([(i,) for i in ids], "file_id bigint")
        found = ingest.records_of(replace(landing, route_perf=perf), files).route_perf
        assert sorted(r.file_id for r in found.select("file_id").collect()) == read


def test_a_report_keeps_the_records_of_earlier_batches(spark, scratch):
    """The second batch comes with record tables that hold its own file alone."""
    landing = worked_example(spark)
    for ids in ((1, 2, 3), (4,)):
        landing.source_files.filter(F.col("file_id").isin(*ids)).coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
        own = {t: getattr(landing, t).filter(F.col("file_id").isin(*ids)) for t in ("route_perf", "stage_delay")}
        maintained.run_refresh(spark, replace(landing, **own), f"{scratch}/arrivals", f"{scratch}/out", maintained.daily_report_of, horizons=("daily",))
    got = maintained.maintained_report(spark, f"{scratch}/out", ROUTE_REPORT_COLUMNS)
    listed = landing.source_files.filter("file_id <= 4")
    want = build_daily_route_report(replace(landing, source_files=listed))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
