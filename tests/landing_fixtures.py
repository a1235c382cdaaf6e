"""Small landing tables built in memory for tests.

All rows here are made up for the tests: two cities' routes over a few March
2025 dates, one action plan and one route snapshot in a single drop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from routewise.sources.landing import Landing

SOURCE_SCHEMA = (
    "file_id long, drop_name string, folder string, file_name string, file_ext string, "
    "size_bytes long, modified_at timestamp"
)
PERF_SCHEMA = (
    "file_id long, src_row long, report_date string, origin_city string, dest_city string, route string, "
    "standard string, attainment_pct string, gap_pct string, impact_qty string"
)
DELAY_SCHEMA = (
    "file_id long, src_row long, report_date string, route string, top3_stages string, unmet_qty string, "
    "routing_qty string, handover_qty string, outbound_qty string, linehaul_qty string, inbound_qty string, "
    "delivery_qty string"
)
PLAN_SCHEMA = (
    "file_id long, src_row long, province string, report_date string, route string, reported_gap string, "
    "reported_unmet_qty string, reported_delay_qty string, reported_delay_share string, core_stage string, "
    "site string, measure string, department string, owner string, due_date string"
)
SNAPSHOT_SCHEMA = "file_id long, src_row long, route string, gap_raw string"
SHEET_SCHEMA = (
    "file_id long, sheet_name string, sheet_active boolean, row_no long, "
    "cells array<struct<col:string, value:string, formula:string>>"
)


def ts(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, 0, 0)


def worked_example(spark: SparkSession, materialize: bool = False) -> Landing:
    files = [
        (1, "d1", "week", "城市线路周报20250301-20250307.csv", ".csv", 100, ts(8)),
        (2, "d1", "week", "各环节延误量周报20250301-20250307.csv", ".csv", 100, ts(8)),
        (3, "d1", "day", "城市线路0308.csv", ".csv", 100, ts(9)),
        (4, "d1", "day", "延误量0308.csv", ".csv", 100, ts(9)),
        (5, "d1", "report", "省区问题线路跟进表202503.csv", ".csv", 100, ts(10)),
        (6, "d1", "report", "全量线路202503.csv", ".csv", 100, ts(10)),
    ]
    perf = [
        (1, 2, "2025-03-01", "A", "B", "A-B", "48H", "91.5", "-3.125", "10"),
        (1, 3, "2025-03-01", "A", "C", "A-C", "48H", "80", "2.675", "5"),
        (1, 4, "2025-03-02", "A", "B", "A-B", "48H", "100", "0", "0"),
        (1, 5, "2025-03-03", "A", "B", "A-B", "48H", "70", "-9", "3"),
        (3, 2, "2025-03-08", "A", "B", "A-B", "48H", "95", "-1.5", "4"),
    ]
    delay = [
        (2, 2, "2025-03-01", "A-B", "网点派签,干线运输,中心出港操作", "32", "1", "3", "4", "8", None, "16"),
        (2, 3, "2025-03-02", "A-B", "路由,网点交件,中心出港操作", "0", "0", "0", "0", "0", "0", "0"),
        (4, 2, "2025-03-08", "A-B", "中心出港操作,干线运输,路由", "10", "2", "0", "5", "3", "0", "0"),
    ]
    plan = [
        (5, 3, "P1", "2025-03-01", "A-B", "-0.03", "32", "1", "0.25", "路由", "s", "m", "ops", "o1", "2025-04-01"),
        (5, 4, None, None, None, None, None, None, None, "出港、路由", None, None, None, None, None),
        (5, 5, None, None, "A-C", "0.02", None, None, None, "运输", None, None, None, None, None),
        (5, 6, "P2", "待定", "A-B", None, None, None, None, "路由", None, None, None, None, None),
        (5, 7, None, "2025-03-03", "A-B", "-0.09", None, None, None, "其他", None, None, None, None, None),
    ]
    snapshot = [(6, 2, "A-B", "-250")]
    return Landing(
        source_files=spark.createDataFrame(files, SOURCE_SCHEMA),
        route_perf=spark.createDataFrame(perf, PERF_SCHEMA),
        stage_delay=spark.createDataFrame(delay, DELAY_SCHEMA),
        action_plan=spark.createDataFrame(plan, PLAN_SCHEMA),
        all_routes=spark.createDataFrame(snapshot, SNAPSHOT_SCHEMA),
        sheet_cells=spark.createDataFrame([], SHEET_SCHEMA),
        materialize=materialize,
    )
