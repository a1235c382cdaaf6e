"""What a second run leaves behind, and landings that lack records. All files and values are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from routewise.plans import history, reports, review, upsert
from routewise.sources.landing import RECORD_TABLES, Landing
from routewise.streaming import ingest
from tests.landing_fixtures import worked_example


def _without(landing, *tables):
    frames = {t: getattr(landing, t).limit(0) if t in tables else getattr(landing, t) for t in RECORD_TABLES}
    return Landing(landing.source_files, **frames)


def _lines(folder):
    return [line for f in sorted(os.listdir(folder)) if f.startswith("part-") for line in open(os.path.join(folder, f), encoding="utf-8")]


def test_a_merge_writes_only_the_months_it_touches(spark, scratch):
    records = history.period_routes(worked_example(spark)).withColumn("report_date", F.expr("if(src_row = 2, date'2025-02-01', report_date)"))
    table = upsert.latest_table(spark, scratch)
    upsert.merge_records(spark, scratch, records)
    before = table.version()[1]["months"]
    later = records.filter("src_row > 2").withColumn("file_id", F.lit(70).cast("bigint"))
    assert upsert.merge_records(spark, scratch, later) == upsert.merge_records(spark, scratch, later) == 2
    after = table.version()[1]["months"]
    assert before["2025-02"] == after["2025-02"] and before["2025-03"] != after["2025-03"]
    assert {r.versions for r in table.read(["2025-03"]).collect()} == {2} and table.read().count() == records.count()


def test_landings_without_performance_records(spark, scratch):
    landing = _without(worked_example(spark), "route_perf")
    records = history.period_routes(landing).withColumn("batch", F.lit(1))
    assert upsert.upsert_in_batches(spark, f"{scratch}/table", records, "batch").collect() == []
    landing.source_files.write.parquet(f"{scratch}/arrivals")
    ingest.run_ingest(spark, landing, "perf", f"{scratch}/arrivals", f"{scratch}/out")
    assert ingest.ingested_rows(spark, f"{scratch}/out", "perf").collect() == []


def test_report_of_one_date(spark):
    (row,) = reports.build_route_report_for_date(worked_example(spark), dt.date(2025, 3, 2)).collect()
    assert (row.route, row.attainment_pct, row.unmet_qty) == ("A-B", " 100.00%", 0)


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match="missing report columns: b, d"):
        review.enforce_columns(spark.range(1).selectExpr("1 AS a", "2 AS c"), ("a", "b", "c", "d"))


def test_row_counts(spark):
    got = {r.measure: r.rows for r in review.build_report_row_counts(worked_example(spark)).collect()}
    assert got == {
        "perf_daily": 1, "perf_period": 4, "delay_daily": 1, "delay_period": 2, "plan": 5,
        "kw_路由": 3, "kw_交件": 0, "kw_出港": 1, "kw_运输": 1, "kw_进港": 0, "kw_派签": 0,
    }
