"""Stateful and writing jobs: keyed upsert, report exports, run entry, streams; plan shape."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import functions as F

from routewise.plans import history, reports, review, upsert
from routewise.schema import REVIEW_COLUMNS, ROUTE_REPORT_COLUMNS
from routewise.sources.landing import Landing
from routewise.streaming import ingest, maintained
from tests.landing_fixtures import worked_example


def _table(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_upsert_is_order_and_batch_independent_and_idempotent(spark, scratch):
    landing = worked_example(spark)
    extra = spark.createDataFrame(
        # A later made-up file re-sends 2025-03-01 A-B with a new rate.
        [(1, 2, "2025-03-01", "A", "B", "A-B", "48H", "93", "-2", "9")],
        landing.route_perf.schema,
    ).withColumn("file_id", F.lit(7).cast("long"))
    files = landing.source_files.unionByName(
        spark.createDataFrame(
            [(7, "d1", "week", "城市线路周报20250301-20250307v2.csv", ".csv", 1, None)], landing.source_files.schema
        ).withColumn("modified_at", F.current_timestamp())
    )
    landing = Landing(files, landing.route_perf.unionByName(extra), landing.stage_delay, landing.action_plan,
                      landing.all_routes, landing.sheet_cells, materialize=False)
    records = history.period_routes(landing)
    expected = _table(history.build_route_metric_latest(landing))

    forward = f"{scratch}/forward"
    for fid in (1, 7):
        upsert.merge_records(spark, forward, records.filter(F.col("file_id") == fid))
    backward = f"{scratch}/backward"
    for fid in (7, 1, 7):
        upsert.merge_records(spark, backward, records.filter(F.col("file_id") == fid))
    cols = list(history.UPSERT_COLUMNS)
    assert _table(upsert.latest_table(spark, forward).read().select(*cols)) == expected
    assert _table(upsert.latest_table(spark, backward).read().select(*cols)) == expected
    winner = [r for r in expected if str(r[1]) == "2025-03-01" and r[2] == "A-B"][0]
    assert (winner[4], winner[7], winner[-1]) == (93.0, 7, 2)


def _read_csv_folder(folder: str) -> list[list[str]]:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    text = "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)
    return list(csv.reader(io.StringIO(text)))


def _land(landing, folder, order, start=0):
    """Write each listed file as its own arrival file, in the given order, with rising times."""
    os.makedirs(f"{folder}/arrivals", exist_ok=True)
    for i, fid in enumerate(order, start=start):
        target = f"{folder}/_stage/{i:03d}"
        landing.source_files.filter(F.col("file_id") == fid).coalesce(1).write.parquet(target)
        part = next(f for f in os.listdir(target) if f.endswith(".parquet"))
        dst = f"{folder}/arrivals/a{i:03d}.parquet"
        os.replace(os.path.join(target, part), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def test_streams_equal_batch_results_after_restart(spark, scratch):
    landing = worked_example(spark)
    arrivals = f"{scratch}/arrivals"
    rows_out, daily_out, review_out = f"{scratch}/rows", f"{scratch}/daily", f"{scratch}/review"

    def run_all():
        ingest.run_ingest(spark, landing, "perf", arrivals, rows_out, files_per_batch=2)
        maintained.run_refresh(spark, landing, arrivals, daily_out, maintained.daily_report_of, 2)
        maintained.run_refresh(spark, landing, arrivals, review_out, maintained.review_of, 3)

    # Delay files land before their perf files, and file 3 lands twice.
    order = [4, 2, 6, 3, 1, 5, 3]
    _land(landing, scratch, order[:3])
    run_all()
    _land(landing, scratch, order[3:], start=3)
    run_all()

    batch_perf = _table(landing.perf.select(*ingest.PERF_TYPED_COLUMNS))
    assert _table(ingest.ingested_rows(spark, rows_out, "perf").select(*ingest.PERF_TYPED_COLUMNS)) == batch_perf
    assert _table(maintained.maintained_report(spark, daily_out, ROUTE_REPORT_COLUMNS)) == _table(
        reports.build_daily_route_report(landing))
    assert _table(maintained.maintained_report(spark, review_out, REVIEW_COLUMNS)) == _table(
        review.build_province_review(landing))


def test_report_plans_stay_in_the_jvm(spark):
    landing = worked_example(spark)
    for df in (reports.build_daily_route_report(landing), reports.build_period_route_report(landing),
               review.build_province_review(landing)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "SinglePartition" not in plan
