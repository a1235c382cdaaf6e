"""Reading a landing folder of CSV files gives the same reports as the tables they came from."""

from __future__ import annotations

import csv
import os

from routewise.plans import reports, review
from routewise.schema import DELAY_LABELS, PERF_LABELS, PLAN_LABELS, SNAPSHOT_LABELS
from routewise.sources.folders import list_files, load_landing
from tests.landing_fixtures import worked_example


def _write(path, header_labels, rows, banner=None, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        w = csv.writer(fh)
        if banner:
            w.writerow([banner] + [""] * (len(header_labels) - 1))
        w.writerow(header_labels)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def _export(landing, root):
    """Write the example's tables as landing CSV files, named as listed."""
    names = {r.file_id: (r.drop_name, r.folder, r.file_name) for r in landing.source_files.collect()}

    def target(fid):
        drop, folder, name = names[fid]
        return os.path.join(root, drop, folder, name)

    perf_cols = list(PERF_LABELS.values())
    for fid in (1, 3):
        rows = [[getattr(r, c) for c in perf_cols] for r in landing.route_perf.filter(f"file_id = {fid}").orderBy("src_row").collect()]
        if fid == 1:
            # Reordered columns, bound by header name; a BOM on the file.
            order = perf_cols[::-1]
            labels = {v: k for k, v in PERF_LABELS.items()}
            _write(target(fid), [labels[c] for c in order], [r[::-1] for r in rows], bom=True)
        else:
            _write(target(fid), list(PERF_LABELS), rows)
    delay_cols = list(DELAY_LABELS.values())
    for fid in (2, 4):
        rows = [[getattr(r, c) for c in delay_cols] for r in landing.stage_delay.filter(f"file_id = {fid}").orderBy("src_row").collect()]
        _write(target(fid), list(DELAY_LABELS), rows)
    plan_cols = list(PLAN_LABELS.values())
    plan_rows = [[getattr(r, c) for c in plan_cols] for r in landing.action_plan.orderBy("src_row").collect()]
    plan_rows[0][plan_cols.index("measure")] = 'add "one" truck,\nthen review'
    _write(target(5), list(PLAN_LABELS), plan_rows, banner="省区问题线路跟进表")
    snap = [[r.route, r.gap_raw] for r in landing.all_routes.collect()]
    _write(target(6), list(SNAPSHOT_LABELS), snap)
    # Files a folder scan must skip.
    _write(os.path.join(root, "d1", "day", "城市线路0308备份.CSV"), list(PERF_LABELS), [])
    _write(os.path.join(root, "d1", "week", "说明.txt"), ["notes"], [])


def _rows(df, drop=()):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect())


def test_folder_gives_the_same_reports(spark, scratch):
    tables = worked_example(spark)
    root = os.path.join(scratch, "landing")
    _export(tables, root)
    listed = {r.file_name: r for r in list_files(spark, root).collect()}
    assert set(listed) == {
        "城市线路周报20250301-20250307.csv", "各环节延误量周报20250301-20250307.csv", "城市线路0308.csv",
        "延误量0308.csv", "省区问题线路跟进表202503.csv", "全量线路202503.csv", "城市线路0308备份.CSV", "说明.txt",
    }
    assert listed["城市线路0308.csv"].drop_name == "d1" and listed["城市线路0308.csv"].folder == "day"
    assert listed["城市线路0308备份.CSV"].file_ext == ".CSV"

    folder = load_landing(spark, root)
    assert _rows(reports.build_daily_route_report(folder)) == _rows(reports.build_daily_route_report(tables))
    assert _rows(reports.build_period_route_report(folder)) == _rows(reports.build_period_route_report(tables))
    got = review.build_province_review(folder)
    want = review.build_province_review(tables)
    assert _rows(got, drop=("measure",)) == _rows(want, drop=("measure",))
    plan_rows = {r.src_row: r.measure for r in got.collect()}
    assert plan_rows[3] == 'add "one" truck,\nthen review'
