"""Reports from whole landing files, and the jobs that compare exports and plan versions.

All files and values here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from routewise.plans import history, upsert
from routewise.schema import DELAY_LABELS, PERF_LABELS, PLAN_LABELS, SNAPSHOT_LABELS
from routewise.sources import monthly
from tests.landing_fixtures import SOURCE_SCHEMA, ts, worked_example


def _csv(labels, rows, banner=False, extra=0):
    """CSV bytes with a byte-order mark and ``extra`` unknown columns before the known ones."""
    out = io.StringIO(newline="")
    writer = csv.writer(out)
    if banner:
        writer.writerow(["banner"])
    writer.writerow([f"备用{i}" for i in range(extra)] + list(labels))
    writer.writerows([[""] * extra + ["" if v is None else v for v in row] for row in rows])
    return out.getvalue().encode("utf-8-sig")


def _files(spark, drop="0012", plan_rows=None):
    tables = worked_example(spark)
    sources = {
        1: (tables.route_perf, PERF_LABELS), 2: (tables.stage_delay, DELAY_LABELS), 3: (tables.route_perf, PERF_LABELS),
        4: (tables.stage_delay, DELAY_LABELS), 5: (tables.action_plan, PLAN_LABELS), 6: (tables.all_routes, SNAPSHOT_LABELS),
    }
    rows = []
    for file in tables.source_files.collect():
        table, labels = sources[file.file_id]
        values = [[r[c] for c in labels.values()] for r in table.filter(F.col("file_id") == file.file_id).orderBy("src_row").collect()]
        if file.file_id == 5 and plan_rows is not None:
            values = plan_rows
        rows.append((*file[:1], drop, *file[2:], _csv(labels, values, banner=file.file_id == 5, extra=70 if file.file_id == 1 else 0)))
    return spark.createDataFrame(rows, SOURCE_SCHEMA + ", content binary")


def _table(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_monthly_city_summary(spark):
    rows = {r.origin_city: r for r in history.build_monthly_city_summary(worked_example(spark)).collect()}
    a = rows["A"]
    assert (a.month, a.routes, a.route_days, a.matched_days) == (dt.date(2025, 3, 1), 2, 4, 2)
    assert (a.impact_qty, a.unmet_qty, a.inbound_qty, a.delivery_qty) == (18, 32, 0, 16)


def test_daily_and_period_values_are_compared_on_shared_dates(spark):
    landing = worked_example(spark)
    again = [(3, 3, "2025-03-01", "A", "B", "A-B", "48H", "91.5", "-3.125", "11"),
             (3, 4, "2025-03-02", "A", "B", "A-B", "48H", "100", "0", "0"),
             (3, 5, "2025-03-02", "A", "D", "A-D", "48H", "50", "-1", "1")]
    landing.route_perf = landing.route_perf.unionByName(spark.createDataFrame(again, landing.route_perf.schema))
    got = {(r.report_date.day, r.route): (r.status, r.daily_impact, r.period_impact)
           for r in history.build_daily_period_reconciliation(landing).collect()}
    assert got == {(1, "A-B"): ("differs", 11, 10), (1, "A-C"): ("only_period", None, 5), (2, "A-D"): ("only_daily", 1, None)}


def test_plan_outcomes_count_days_around_the_plan(spark):
    got = {r.route: r for r in history.build_plan_outcome_history(worked_example(spark), days=8).collect()}
    # The plan file is of 10 March; the eight days before it start on 2 March.
    assert got["A-B"].plan_day == ts(10).date()
    assert (got["A-B"].days_before, got["A-B"].days_after, got["A-B"].gap_before, got["A-B"].gap_after) == (2, 0, -4.5, None)
    assert (got["A-C"].days_before, got["A-C"].gap_before) == (0, None)


def test_an_upsert_stopped_before_its_commit_is_made_up_for(spark, scratch, monkeypatch):
    landing = worked_example(spark)
    records = history.period_routes(landing).withColumn("batch", F.lit("2025-03"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(monthly.MonthlyTable, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.upsert_in_batches(spark, scratch, records, "batch")
    want = _table(history.build_route_metric_latest(landing))
    for _ in range(2):
        assert _table(upsert.upsert_in_batches(spark, scratch, records, "batch")) == want
    assert upsert.latest_table(spark, scratch).version()[0] == 1
