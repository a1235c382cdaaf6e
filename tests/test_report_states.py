"""The daily report after each arrival equals the report of the files that had arrived by then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routewise.plans.reports import build_daily_route_report
from routewise.sources.landing import Landing
from routewise.streaming import states
from tests.landing_fixtures import ts, worked_example

#: Made-up daily files in order of arrival: name and day of March.
NAMES = {4: ("延误量0308.csv", 1), 1: ("城市线路0301.csv", 2), 3: ("城市线路0308.csv", 3), 2: ("延误量0301.csv", 4)}


@pytest.fixture(scope="module")
def landing(spark):
    """Performance and delay files of one drop, with a repeated record and one without a date and a route."""
    tables = worked_example(spark)
    files = tables.source_files.collect()
    rows = [(f.file_id, f.drop_name, "day", NAMES[f.file_id][0], ".csv", 1, ts(NAMES[f.file_id][1])) for f in files if f.file_id in NAMES]
    odd = spark.createDataFrame([(1, 9, None, "A", "B", None, "48H", "5", "1", "1"), (1, 2, "2025-03-01", "A", "B", "A-B", "48H", "91.5", "-3.125", "10")], tables.route_perf.schema)
    late = spark.createDataFrame([(2, 9, None, None, None, *["4"] * 7)], tables.stage_delay.schema)
    return Landing(
        spark.createDataFrame(rows, tables.source_files.schema), tables.route_perf.unionByName(odd), tables.stage_delay.unionByName(late),
        tables.action_plan, tables.all_routes, tables.sheet_cells, materialize=False,
    )


def _rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def expected_states(landing):
    want = []
    for n, file_id in enumerate(NAMES, 1):
        so_far = landing.source_files.filter(F.col("file_id").isin(*list(NAMES)[:n]))
        tables = {t: getattr(landing, t) for t in ("route_perf", "stage_delay", "action_plan", "all_routes", "sheet_cells")}
        report = build_daily_route_report(Landing(so_far, **tables, materialize=False))
        want.append(report.withColumns({"arrival": F.lit(n), "file_id": F.lit(file_id)}).select(*states.STATE_COLUMNS))
    return sorted(row for state in want for row in _rows(state))


def test_states(landing):
    got = states.report_states(states.build_report_lifetimes(landing), states.numbered_arrivals(landing.manifest))
    want = expected_states(landing)
    assert _rows(got) == want and len(want) == 20


def test_recording_survives_a_restart_and_a_late_listing(spark, landing, scratch):
    """The second file is listed last, and the first one twice."""
    for batch in ((4, 3), (2,), (1, 4)):
        for file_id in batch:
            landing.source_files.filter(F.col("file_id") == file_id).coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
        states.run_state_recording(spark, landing, f"{scratch}/arrivals", f"{scratch}/out")
    assert _rows(states.recorded_states(spark, f"{scratch}/out")) == expected_states(landing)
