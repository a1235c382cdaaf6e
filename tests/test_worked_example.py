"""The three reports on a hand-worked example with every special case in a few rows."""

from __future__ import annotations

import datetime as dt

import pytest

from routewise.plans import reports, review
from tests.landing_fixtures import worked_example

NAN = " nan%"


@pytest.fixture(scope="module", params=[False, True], ids=["lazy", "staged"])
def landing(spark, request):
    return worked_example(spark, materialize=request.param)


def test_period_report(landing):
    rows = [r.asDict() for r in reports.build_period_route_report(landing).collect()]
    assert [(r["report_date"], r["route"]) for r in rows] == [
        (dt.date(2025, 3, 1), "A-B"), (dt.date(2025, 3, 1), "A-C"), (dt.date(2025, 3, 2), "A-B"),
    ]
    ab = rows[0]
    assert (ab["attainment_pct"], ab["gap_pct"]) == (" 91.50%", "-3.12%")
    shares = [ab[f"{s}_share"] for s in ("routing", "handover", "outbound", "linehaul", "inbound", "delivery")]
    assert shares == [" 3.12%", " 9.38%", " 12.50%", " 25.00%", NAN, " 50.00%"]
    ac = rows[1]
    assert (ac["attainment_pct"], ac["gap_pct"], ac["unmet_qty"], ac["routing_share"]) == (" 80.00%", " 2.67%", None, NAN)
    zero = rows[2]
    assert (zero["attainment_pct"], zero["gap_pct"], zero["delivery_share"]) == (" 100.00%", " 0.00%", NAN)


def test_daily_report(landing):
    (row,) = [r.asDict() for r in reports.build_daily_route_report(landing).collect()]
    assert (row["report_date"], row["route"], row["top3_stages"]) == (dt.date(2025, 3, 8), "A-B", "中心出港操作,干线运输,路由")
    assert [row[f"{s}_share"] for s in ("routing", "outbound", "linehaul")] == [" 20.00%", " 50.00%", " 30.00%"]


def test_province_review(landing):
    rows = [r.asDict() for r in review.build_province_review(landing).collect()]
    got = [
        (
            r["src_row"], r["reported_gap"], r["verified_gap"], r["verified_unmet_qty"], r["verified_delay_qty"],
            r["verified_delay_share"], r["review_status"], r["full_gap"], r["gap_change"], r["review_gap"],
            r["review_unmet_qty"], r["review_delay_qty"], r["review_delay_share"],
        )
        for r in rows
    ]
    assert got == [
        (3, "-3.00%", "-3.12%", 32, 1, " 3.12%", "A-B", "-2.50%", " 0.62%", "-1.50%", 10, 2, " 20.00%"),
        (4, "-3.00%", "-3.12%", 32, 4, " 12.50%", "A-B", "-2.50%", " 0.62%", "-1.50%", 10, 5, " 50.00%"),
        (5, " 2.00%", " 2.67%", None, None, NAN, "消除", NAN, NAN, None, None, None, None),
        (6, " 2.00%", None, None, None, None, "A-B", "-2.50%", "-2.50%", "-1.50%", 10, None, None),
        (7, "-9.00%", None, None, None, None, "A-B", "-2.50%", "-2.50%", "-1.50%", 10, None, None),
    ]
    # Fill-down crosses provinces and copies bad date text before it is parsed.
    assert [(r["province"], r["report_date"]) for r in rows] == [
        ("P1", dt.date(2025, 3, 1)), ("P1", dt.date(2025, 3, 1)), ("P1", dt.date(2025, 3, 1)),
        ("P2", None), ("P2", dt.date(2025, 3, 3)),
    ]


def test_review_summaries(landing):
    summary = {(r.province, r.plan_rows, r.eliminated, r.still_failing)
               for r in review.build_review_status_summary(landing).collect()}
    assert summary == {("P1", 3, 1, 2), ("P2", 2, 0, 2)}
    eliminated = [(r.route, r.plan_rows) for r in review.build_eliminated_plan_routes(landing).collect()]
    assert eliminated == [("A-C", 1)]


def test_no_common_date_gives_empty_period_report(spark):
    landing = worked_example(spark)
    landing.stage_delay = landing.stage_delay.filter("file_id <> 2")
    out = reports.build_period_route_report(landing)
    assert out.count() == 0
    assert len(out.columns) == 23
