"""Jobs over plan and snapshot versions, route names and gaps, against plain versions of what they compute."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from routewise.operators.near_text import nearest
from routewise.plans import history, route_names, trends, upsert, versions
from routewise.plans.inputs import build_plan_rows_ordered
from routewise.plans.review import fill_plan
from routewise.functions.dates import parse_date
from routewise.schema import MISSING_TOKENS, STAGE_QTY
from routewise.sources.landing import Landing
from tests.landing_fixtures import worked_example


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return Landing.load(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def winners(landing):
    """Latest period values as (drop, date, route) -> row."""
    return {(r.drop_name, r.report_date, r.route): r for r in history.build_route_metric_latest(landing).collect()}


def _files(landing, role):
    """Readable files of a role per drop, in the order in which they came into force."""
    found = defaultdict(list)
    for f in landing.manifest.where(f"readable AND is_{role}").collect():
        found[f.drop_name].append((f.modified_at.date(), f.modified_at, f.file_name, f.file_id))
    return {drop: sorted(files) for drop, files in found.items()}


def _holding(files, day):
    """The file that holds on a day: the last one from that day or before."""
    return max((f for f in files if day is not None and f[0] <= day), default=None)


def test_gap_at_plan_date(landing):
    gaps = {}
    for r in landing.snapshot.orderBy("file_id", "src_row").collect():
        gaps.setdefault((r.file_id, r.route), r.gap_raw)
    files = _files(landing, "snapshot")
    latest = {f.drop_name: f.file_id for f in landing.manifest.where("is_latest_snapshot").collect()}

    def gap(file_id, route):
        raw = gaps.get((file_id, route)) if route is not None else None
        return None if raw is None else raw / 10000

    want = []
    for p in fill_plan(landing.plan_records).collect():
        at = _holding(files.get(p.drop_name, []), p.plan_date)
        old, new = gap(at and at[3], p.route), gap(latest.get(p.drop_name), p.route)
        want.append((p.drop_name, p.file_id, p.src_row, p.plan_date, p.route, at and at[3], old, new, None if None in (old, new) else new - old))
    got = versions.build_plan_gap_at_plan_date(landing).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert any(r.change for r in got) and any(r.snapshot_file_id is None for r in got)


def test_measure_lifetimes(landing, winners):
    files, dates = _files(landing, "plan"), defaultdict(set)
    for drop, day, route in winners:
        dates[drop, route].add(day)
    lists = defaultdict(lambda: defaultdict(list))
    for r in fill_plan(landing.plan_records).withColumn("due", parse_date("due_date")).collect():
        if r.route is not None and r.measure is not None:
            lists[r.drop_name, r.route, r.measure][r.file_id].append(r.due)
    want = []
    for (drop, route, measure), listed in lists.items():
        own = [f for f in files[drop] if f[3] in listed]
        failed = dates[drop, route]
        due = max((d for d in listed[own[-1][3]] if d), default=None)
        in_force = sum(_holding(files[drop], d) in own for d in failed)
        want.append((drop, route, measure, len(own), own[0][0], own[-1][0], in_force, due, sum(d > due for d in failed) if due else None))
    got = versions.build_plan_measure_lifetimes(landing).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert any(r.failing_days for r in got) and any(r.overdue_days for r in got)


def test_only_the_last_file_of_a_day_holds(spark):
    """Three made-up plans, two of them from one day."""
    times = [dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 5, 1)]
    files = [("d", i, t, f"省区{i}.csv", True, True) for i, t in enumerate(times)]
    manifest = spark.createDataFrame(files, "drop_name string, file_id bigint, modified_at timestamp, file_name string, readable boolean, is_plan boolean")
    got = {r.file_id: (r.day.day, r.until and r.until.day) for r in versions.file_versions(manifest, "plan").collect()}
    assert got == {0: (1, 1), 1: (1, 5), 2: (5, None)}


def edits(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_nearest_finds_what_comparing_every_pair_finds(spark, most):
    """Random texts of few letters, short and long, with some made by editing others."""
    chance = np.random.default_rng(most)

    def text(length):
        return "".join(chance.choice(list("ab京𝄞-"), length))

    known = sorted({text(n) for n in (*range(9), *[5] * 30, *[25] * 10)})
    texts = {text(n) for n in [4] * 20}
    for k in known:
        for _ in range(3):
            at = int(chance.integers(0, len(k) + 1))
            k = k[:at] + str(chance.choice(["", "b", "x"])) + k[at + int(chance.integers(0, 2)) :]
        texts.add(k)
    want = set()
    for t in texts:
        near = {k: edits(t, k) for k in known}
        want |= {(t, k, d) for k, d in near.items() if d <= most and d == min(near.values())}
    tables = [spark.createDataFrame([("d", t) for t in group], "drop string, text string") for group in (sorted(texts), known)]
    elsewhere = spark.createDataFrame([("other", t) for t in texts], "drop string, text string")
    got = nearest(tables[0], tables[1].union(elsewhere), ["drop"], "text", most)
    assert {(r.text, r.nearest, r.distance) for r in got.collect()} == want and len(want) >= 20


def test_nearest_never_broadcasts_entries(spark):
    """Spark judges a table by its size before its texts become many entries each."""
    texts = spark.sql("SELECT * FROM VALUES ('d', 'abcdefghijkl'), ('d', 'abc') AS t(drop, text)")
    plan = nearest(texts, texts, ["drop"], "text", 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_failure_streaks_sort_once(landing):
    """Runs are found in one pass over a route's sorted dates; nothing after it holds rows in memory."""
    plan = history.build_route_failure_streaks(landing)._jdf.queryExecution().executedPlan().toString()
    after = plan.split("Window [")[0]
    assert "SortAggregate" in after and "Sort [" not in after and "HashAggregate" not in after


def test_batches_land_in_few_files(spark):
    """Rows of a batch come together before they are written, from however many tasks."""
    records = spark.range(0, 800, 1, 8).withColumn("batch", F.concat(F.lit("b"), F.col("id") % 2))
    landed = upsert.land_batches(records, "batch")
    assert len(landed.inputFiles()) == 2
    assert sorted(map(tuple, landed.collect())) == [(i, f"b{i % 2}") for i in range(800)]


def test_route_name_repairs(landing):
    known, used = defaultdict(set), defaultdict(int)
    for r in landing.snapshot.collect():
        known[r.drop_name].add(r.route)
    drops = {f.file_id: f.drop_name for f in landing.manifest.collect()}
    for table in (landing.perf, landing.delay, build_plan_rows_ordered(landing)):
        for r in table.select("file_id", "route").collect():
            if r.route is not None and r.route.strip() not in ("", *MISSING_TOKENS) and r.route not in known[drops[r.file_id]]:
                used[drops[r.file_id], r.route] += 1
    want = set()
    for (drop, route), records in used.items():
        near = {k: edits(route, k) for k in known[drop] if k is not None and abs(len(k) - len(route)) <= 2}
        least = min(near.values(), default=3)
        want |= {(drop, route, k, d, records) for k, d in near.items() if d == least} if least <= 2 else {(drop, route, None, None, records)}
    got = [tuple(r) for r in route_names.build_route_name_repairs(landing).collect()]
    assert len(got) == len(want) and set(got) == want


def test_gap_shifts(landing, winners):
    series = defaultdict(list)
    for (drop, day, route), r in sorted(winners.items()):
        if r.gap_pct is not None:
            series[drop, route].append((day, r.gap_pct))
    want = {}
    for key, days in series.items():
        gaps = np.array([g for _, g in days])
        total = ((gaps - gaps.mean()) ** 2).sum()
        errors = {k: sum(((x - x.mean()) ** 2).sum() for x in (gaps[:k], gaps[k:])) for k in range(5, len(gaps) - 4)}
        if errors and len(set(gaps)) > 1:
            k = next(k for k, e in errors.items() if e <= min(errors.values()) + total / 1e6)
            want[key] = (days[k][0], k, len(gaps) - k, gaps[:k].mean(), gaps[k:].mean(), 1 - errors[k] / total)
    got = {(r.drop_name, r.route): tuple(r)[2:] for r in trends.build_route_gap_shifts(landing).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    for key, row in got.items():
        assert row[:3] == want[key][:3] and row[3:] == pytest.approx(want[key][3:], abs=1e-9)


def test_stage_escalations(spark):
    """Every pattern that any of 15 made-up routes follows, by growing them route by route."""
    chance, landing = np.random.default_rng(4), worked_example(spark)
    rows = []
    for i in range(15):
        for day in chance.choice(30, 5, replace=False):
            late = ["0"] * 6
            late[chance.integers(0, 3)] = "7"
            rows.append((2, len(rows), f"2025-03-{day + 1:02d}", f"r{i}", None, "7", *late))
    landing.stage_delay = spark.createDataFrame(rows, landing.stage_delay.schema)
    days = defaultdict(dict)
    for r in trends.worst_stages(landing).collect():
        days[r.drop_name, r.route][r.day] = r.stage
    followed, routes = defaultdict(int), defaultdict(int)
    for (drop, _), worst in days.items():
        routes[drop] += 1
        ends, seen = {((s,), d) for d, s in worst.items()}, set()
        while ends:
            ends = {((*p, s), d) for p, e in ends for d, s in worst.items() if 0 < (d - e).days <= 14 and s != p[-1]}
            seen |= {p for p, _ in ends}
        for p in seen:
            followed[drop, ">".join(p)] += 1
    want = {(*k, n, n / routes[k[0]]) for k, n in followed.items() if n >= 3 and n / routes[k[0]] >= 0.01}
    assert {tuple(r) for r in trends.build_stage_escalations(landing, least_routes=3).collect()} == want and want


def test_worst_stage_ties_go_to_the_earlier_stage(spark):
    """2025-03-01 has most in delivery, and no stage of 2025-03-02 has any; rows are those of the worked example."""
    got = [(str(r.day), r.stage) for r in trends.worst_stages(worked_example(spark)).collect()]
    assert got == [("2025-03-01", "delivery")]


def test_route_counts_of_any_range(spark, landing, data_root):
    exact = defaultdict(dict)
    for r in history.period_routes(landing).select("drop_name", "report_date", "route").distinct().collect():
        exact[r.drop_name].setdefault(r.report_date, set()).add(r.route)

    def check(rows):
        for r in rows:
            own = [routes for d, routes in exact[r.drop_name].items() if r.first_date <= d <= r.last_date]
            assert r.days == len(own) and r.routes_estimate == pytest.approx(len(set().union(*own)), rel=0.05)
        return len(rows)

    path = f"{data_root}/sf0.001"
    months = {drop: len({(d.year, d.month) for d in days}) for drop, days in exact.items()}
    for _ in range(2):
        assert check(upsert.route_counts_any_range(spark, path).collect()) == sum(n * (n + 1) // 2 for n in months.values())
    ranges = [(dt.date(2025, 11, 11), dt.date(2025, 11, 11)), (dt.date(2025, 10, 20), dt.date(2026, 2, 3)), (dt.date(2001, 1, 1), dt.date(2001, 2, 1))]
    assert check(upsert.route_counts_any_range(spark, path, ranges).collect()) == 3 * len(exact)


def test_city_effects(landing):
    """The exact solution of the same least squares, by dense algebra."""
    got = defaultdict(dict)
    for r in trends.build_city_delay_effects(landing).collect():
        got[r.drop_name][r.side, r.city] = r
    rows = defaultdict(dict)
    order = history.period_routes(landing).orderBy("modified_at", "file_name", "file_id", "src_row")
    for r in order.collect():
        rows[r.drop_name][r.report_date, r.route] = (r.origin_city, r.dest_city, r.gap_pct)
    assert got.keys() == rows.keys()
    for drop, latest in rows.items():
        known = [v for v in latest.values() if None not in v]
        ends = sorted({("origin", o) for o, _, _ in known} | {("destination", d) for _, d, _ in known})
        assert got[drop].keys() == set(ends)
        place, gaps = {e: i for i, e in enumerate(ends)}, np.array([g for _, _, g in known])
        design = np.zeros((len(known), len(ends)))
        for i, (o, d, _) in enumerate(known):
            design[i, [place["origin", o], place["destination", d]]] = 1
        exact = np.linalg.solve(design.T @ design + 10 * np.eye(len(ends)), design.T @ (gaps - gaps.mean()))
        for end, i in place.items():
            assert abs(got[drop][end].effect - exact[i]) < 1e-3 and got[drop][end].records == design[:, i].sum()
            assert got[drop][end].mean_gap == pytest.approx(gaps[design[:, i] > 0].mean())


def test_delay_totals_of_all_levels(landing):
    """Totals equal plain sums over the route days; a month without a city is not taken for a total."""
    cityless = F.when(F.col("route") < "M", F.col("origin_city"))
    landing = dataclasses.replace(landing, route_perf=landing.route_perf.withColumn("origin_city", cityless), horizons={})
    names = ("impact_qty", "unmet_qty", *STAGE_QTY)
    want = defaultdict(lambda: [0] * (2 + len(names)))
    for r in history.latest_route_days(landing).collect():
        d, m, c = r.drop_name, r.month, r.origin_city
        for key in (("city_month", d, m, c), ("month", d, m, None), ("city", d, None, c), ("drop", d, None, None), ("all", None, None, None)):
            want[key] = [a + b for a, b in zip(want[key], [1, bool(r.has_delay), *(r[n] or 0 for n in names)], strict=True)]
    got = history.build_delay_totals_all_levels(landing).collect()
    assert len(got) == len(want) and {tuple(r[:4]): list(r[4:]) for r in got} == want
    assert {r.level for r in got if r.month is not None and r.origin_city is None} == {"city_month", "month"}
