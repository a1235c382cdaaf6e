"""Operators: bucketed fill-down, first-non-null picks, null-safe joins, manifest rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routewise.operators import fill_down, first_non_null
from routewise.sources import manifest as mf


def _python_fill(rows):
    out, last = [], {}
    for group, order, value in sorted(rows, key=lambda r: (r[0], r[1])):
        if value is not None:
            last[group] = value
        out.append((group, order, value if value is not None else last.get(group)))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_fill_down_matches_forward_fill_for_any_bucket_size(spark, cells, bucket):
    rows = [(g, i, v) for i, (g, v) in enumerate(cells)]
    df = spark.createDataFrame(rows, "g long, o long, v long")
    got = sorted(tuple(r) for r in fill_down(df, ["g"], "o", ["v"], bucket_size=bucket).collect())
    assert got == sorted(_python_fill(rows))


def test_fill_down_leading_nulls_and_long_runs(spark):
    rows = [(1, i, None) for i in range(3)] + [(1, 3, "x")] + [(1, i, None) for i in range(4, 40)] + [(1, 40, "y")]
    df = spark.createDataFrame(rows, "g long, o long, v string")
    got = {r.o: r.v for r in fill_down(df, ["g"], "o", ["v"], bucket_size=4).collect()}
    assert [got[i] for i in (0, 2, 3, 4, 39, 40)] == [None, None, "x", "x", "x", "y"]


def test_first_non_null_is_column_wise(spark):
    rows = [("k", 1, None, " nan%"), ("k", 2, 7, " 10.00%"), ("k", 3, 9, " 20.00%"), (None, 1, 1, "z")]
    df = spark.createDataFrame(rows, "k string, o long, qty long, share string")
    (row,) = first_non_null(df, ["k"], ["qty", "share"], F.col("o")).collect()
    assert (row.qty, row.share) == (7, " nan%")


def test_null_keys_match_in_left_joins(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "route string, n long")
    right = spark.createDataFrame([(None, "x"), (None, "y"), ("a", "z")], "r_route string, v string")
    joined = left.join(right, left["route"].eqNullSafe(right["r_route"]), "left")
    assert sorted((r.n, r.v) for r in joined.collect()) == [(1, "x"), (1, "y"), (2, "z")]


def test_manifest_rules(spark):
    t = dt.datetime(2025, 3, 1)
    files = [
        (1, "d", "day", "城市线路0308ab.csv", ".csv", t),        # 14 code points: daily
        (2, "d", "day", "城市线路0308abc.csv", ".csv", t),       # 15: period
        (3, "d", "day", "~$城市线路0308.xlsx", ".xlsx", t),      # lock file
        (4, "d", "day", "城市线路0308备份.CSV", ".CSV", t),      # suffix case matters
        (5, "d", "rep", "省区A.csv", ".csv", t),
        (6, "d", "rep", "省区B.csv", ".csv", t),
        (7, "d", "rep", "城市线路延误量.csv", ".csv", t),        # two roles
        (8, "e", "rep", "全量线路 1.csv", ".csv", t),
    ]
    df = spark.createDataFrame(files, "file_id long, drop_name string, folder string, file_name string, "
                                      "file_ext string, modified_at timestamp")
    m = {r.file_id: r for r in mf.landing_file_manifest(df).collect()}
    assert len("城市线路0308ab.csv") == 14
    assert (m[1].horizon, m[2].horizon) == ("daily", "period")
    assert (m[3].readable, m[4].readable, m[1].readable) == (False, False, True)
    assert (m[5].is_latest_plan, m[6].is_latest_plan) == (False, True)
    assert (m[7].is_perf, m[7].is_delay) == (True, True)
    assert m[8].is_latest_snapshot
    roles = sorted((r.file_id, r.role) for r in mf.assign_file_roles(mf.build_manifest(df)).collect())
    assert (7, "delay") in roles and (7, "perf") in roles and all(fid not in (3, 4) for fid, _ in roles)
    scanned = {r.file_id for r in mf.scan_folder_files(df, ".csv").collect()}
    assert scanned == {1, 2, 5, 6, 7, 8}
