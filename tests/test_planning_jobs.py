"""The next plan's draft, the audit of reported figures, the effect of plans and the failure forecast, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from routewise.plans import history, planning, reports
from routewise.plans.review import fill_plan
from routewise.schema import MISSING_TOKENS, STAGE_KEYWORDS, STAGE_NAMES, STAGE_PRIORITY, STAGE_TOP3_LABELS
from routewise.sources.landing import Landing
from tests.landing_fixtures import worked_example


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return Landing.load(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def failures(landing):
    """drop -> route -> dates on which it failed."""
    found = defaultdict(lambda: defaultdict(set))
    for r in history.build_route_metric_latest(landing).collect():
        found[r.drop_name][r.route].add(r.report_date)
    return found


@pytest.fixture(scope="module")
def plans(landing):
    return fill_plan(landing.plan_records).collect()


def test_draft_of_the_worked_example(spark):
    (row,) = planning.build_next_plan_draft(worked_example(spark)).collect()
    assert tuple(row) == (
        "d1", "P2", dt.date(2025, 3, 8), "A-B", -0.015, 10, 5, 0.5, STAGE_TOP3_LABELS["outbound"], "s", "m", "ops", "o1", "2025-04-01",
    )


def test_draft(landing, plans):
    def order(r):
        return r.modified_at, r.file_name, r.file_id, r.src_row

    perf, delay = (sorted(h("daily").collect(), key=order) for h in (landing.perf_horizon, landing.delay_horizon))
    last = defaultdict(lambda: dt.date.min)
    for r in perf:
        last[r.drop_name] = max(last[r.drop_name], r.report_date or dt.date.min)
    late = {(r.drop_name, r.report_date, r.route): r for r in delay}
    latest = {r.file_id for r in landing.manifest.where("is_latest_plan").collect()}
    agreed = {(r.drop_name, r.route): r for r in sorted(plans, key=lambda r: r.src_row) if r.file_id in latest}
    want = {}
    for r in perf:
        if r.route is None or r.report_date != last[r.drop_name]:
            continue
        d, a = late.get((r.drop_name, r.report_date, r.route)), agreed.get((r.drop_name, r.route))
        counts = [(d and d[f"{s}_qty"]) or 0 for s in STAGE_NAMES]
        most = max(counts)
        blamed = (most, most / sum(counts), STAGE_TOP3_LABELS[STAGE_NAMES[counts.index(most)]]) if most > 0 else (None,) * 3
        texts = [a and a[c] for c in ("province", "site", "measure", "department", "owner", "due_date")]
        gap = None if r.gap_pct is None else r.gap_pct / 100
        want[r.drop_name, r.route] = (r.drop_name, texts[0], r.report_date, r.route, gap, d and d.unmet_qty, *blamed, *texts[1:])
    got = [tuple(r) for r in planning.build_next_plan_draft(landing).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want.values())) and any(r[10] for r in got)


@pytest.mark.parametrize(("text", "printed"), [("-3.125%", "-3.12%"), (" 0.25 ", " 25.00%"), ("5 %", " 5.00%"), ("5%%", None), ("待定", None), ("%", None)])
def test_reported_percent(spark, text, printed):
    frame = spark.createDataFrame([(text,)], "x string")
    assert frame.select(planning.reported_percent(frame["x"])).first()[0] == printed


def test_audit(landing, plans):
    """Every plan record against the rows of the report itself."""
    report = defaultdict(list)
    for r in reports.build_period_route_report(landing).collect():
        report[r.drop_name, r.report_date, r.route].append(r)

    def percent(text):
        try:
            x = float(text[:-1]) if text.endswith("%") else float(text) * 100
        except ValueError:
            return None
        return f"{x: .2f}%"

    def count(text):
        try:
            return str(int(float(text))) if float(text).is_integer() else None
        except ValueError:
            return None

    want = []
    for p in plans:
        rows = report[p.drop_name, p.plan_date, p.route] if p.plan_date and p.route is not None else []
        stage = next((s for s in STAGE_PRIORITY if STAGE_KEYWORDS[s] in (p.core_stage or "")), None)
        columns = {"gap": "gap_pct", "unmet_qty": "unmet_qty", "delay_qty": f"{stage}_qty", "delay_share": f"{stage}_share"}
        for figure, column in columns.items():
            if stage is None and figure.startswith("delay"):
                continue
            reported = p[f"reported_{figure}"]
            verified = sorted({str(r[column]) for r in rows if r[column] is not None} - {" nan%", " inf%", "-inf%"})
            if reported is None or reported.strip() in ("", *MISSING_TOKENS) or not verified:
                continue
            if (count if figure.endswith("qty") else percent)(reported.strip()) not in verified:
                want.append((p.drop_name, p.file_id, p.src_row, figure, reported, verified))
    got = [tuple(r) for r in planning.build_plan_figure_audit(landing).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) and {r[3] for r in got} == {"gap", "unmet_qty", "delay_qty", "delay_share"}


@pytest.mark.parametrize("days", [3, 30])
def test_effect(landing, failures, plans, days):
    named = defaultdict(set)
    for p in plans:
        named[p.file_id].add(p.route)
    want = {}
    for f in landing.manifest.where("readable AND is_plan").collect():
        day, routes = f.modified_at.date(), failures[f.drop_name]
        every = set().union(*routes.values())
        before, after = ({day + dt.timedelta(i) for i in span} for span in (range(-days, 0), range(days)))
        if not every or min(before) < min(every) or max(after) > max(every):
            continue
        counts = {r: (len(d & before), len(d & after)) for r, d in routes.items()}
        pairs, unmatched = [], 0
        for r in named[f.file_id] & counts.keys():
            if counts[r][0]:
                alike = [n for o, (b, n) in counts.items() if b == counts[r][0] and o not in named[f.file_id]]
                unmatched += not alike
                pairs += [(counts[r][1], sum(alike) / len(alike))] if alike else []
        means = [sum(x) / len(pairs) for x in zip(*pairs, strict=True)] or [None, None]
        want[f.file_id] = (len(pairs), unmatched, *means)
    got = {r.file_id: r for r in planning.build_plan_effect_estimate(landing, days).collect()}
    assert got.keys() == want.keys() and any(w[0] for w in want.values())
    for file, (compared, unmatched, mean, expected) in want.items():
        r = got[file]
        assert (r.compared, r.unmatched) == (compared, unmatched)
        if compared:
            assert (r.mean_after, r.expected_after, r.effect) == pytest.approx((mean, expected, mean - expected))
        else:
            assert (r.mean_after, r.expected_after, r.effect) == (None, None, None)


def test_forecast_beats_the_share_of_failures(spark, data_root):
    landing = Landing.load(spark, f"{data_root}/sf0.01")
    dates = defaultdict(lambda: defaultdict(set))
    for r in history.period_routes(landing).select(*history.ROUTE_DAY).distinct().collect():
        dates[r.drop_name][r.route].add(r.report_date)
    rows = defaultdict(list)
    for r in planning.build_route_failure_forecast(landing).collect():
        rows[r.drop_name, r.window_start].append(r)
    checked = 0
    for drop, routes in dates.items():
        after = max(map(max, routes.values())) + dt.timedelta(1)
        for start in (after - dt.timedelta(7), after):
            own = rows.pop((drop, start), [])
            assert sorted(r.route for r in own) == sorted(r for r, d in routes.items() if min(d) < start)
            assert all(0 < r.probability < 1 for r in own)
            assert all(r.failed == (None if start == after else max(routes[r.route]) >= start) for r in own)
            share = sum(bool(r.failed) for r in own) / max(len(own), 1)
            if len(own) >= 1000 and 0 < share < 1:
                loss = -sum(math.log(r.probability if r.failed else 1 - r.probability) for r in own) / len(own)
                assert loss < 0.95 * -(share * math.log(share) + (1 - share) * math.log(1 - share))
                checked += 1
    assert not rows and checked


def test_forecast_knows_nothing_of_its_window(spark):
    """The worked example without its last date: the test window's chances stay as the next window's."""
    landing = worked_example(spark)
    full = {(r.window_start, r.route): r.probability for r in planning.build_route_failure_forecast(landing, days=1).collect()}
    landing = worked_example(spark)
    landing.route_perf = landing.route_perf.where("report_date <> '2025-03-03'")
    cut = {(r.window_start, r.route): r.probability for r in planning.build_route_failure_forecast(landing, days=1).collect()}
    day = dt.date(2025, 3, 3)
    assert full[day, "A-B"] == pytest.approx(cut[day, "A-B"]) and full[day, "A-C"] == pytest.approx(cut[day, "A-C"])
