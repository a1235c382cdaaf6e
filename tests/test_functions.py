"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from routewise.functions import (
    classify_stage,
    date_form,
    is_missing,
    parse_date,
    parse_double,
    parse_long,
    parse_percent,
    points_text,
    ratio_text,
    share,
    share_text,
    strip_ws,
    top3_matches,
    top3_named,
)
from routewise.functions.text import WHITESPACE, strip_column


def _one(spark, col, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def _python_points(x):
    if x is None or math.isnan(x):
        return " nan%"
    if math.isinf(x):
        return " inf%" if x > 0 else "-inf%"
    return f"{x: .2f}%"


def test_points_text_ties_and_signs(spark):
    values = [3.125, 2.675, -0.001, -0.0, 0.0, 91.5, -3.125, 0.005, 0.015, None,
              float("nan"), float("inf"), float("-inf"), 1e20]
    got = _one(spark, points_text("x"), values, "x double")
    assert got == [_python_points(v) for v in values]
    assert got[:4] == [" 3.12%", " 2.67%", "-0.00%", "-0.00%"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=50))
def test_points_text_matches_python_format(spark, xs):
    assert _one(spark, points_text("x"), xs, "x double") == [_python_points(x) for x in xs]


def test_ratio_text_multiplies_first(spark):
    values = [-0.0312, 0.25, None, -0.03, 0.02]
    assert _one(spark, ratio_text("x"), values, "x double") == [
        _python_points(None if v is None else v * 100) for v in values
    ]


def test_parse_percent(spark):
    values = [" -3.12%", " 2.67%", " nan%", " inf%", None, "-inf%", " 0.00%"]
    got = _one(spark, parse_percent("x"), values, "x string")

    def python_rule(text):
        if text is None or not any(ch.isdigit() for ch in text):
            return 0.0
        return float(text[:-1]) / 100

    assert got == [python_rule(v) for v in values]
    assert abs(got[0] - -0.0312) < 1e-12


def test_parse_date_forms_and_failures(spark):
    values = ["2025-03-01", "2025/3/1 8:05", "20250301", "3/1/2025", " 2025/3/1 ", "2025/03/01 08:05:09",
              "2025-02-30", "2026/13/01", "待定", "见备注", "NA", "", None, "2025-3-1", "2025/3/1 25:00"]
    got = _one(spark, parse_date("x"), values, "x string")
    d = dt.date(2025, 3, 1)
    assert got == [d, d, d, d, d, d, None, None, None, None, None, None, None, None, None]


def test_date_form_names(spark):
    values = ["2025-03-01", "2025/3/1", "2025/3/1 8:05", "20250301", "3/1/2025", "2025-02-30", "NA", None, "x"]
    got = _one(spark, date_form("x"), values, "x string")
    assert got == ["iso", "slash", "slash_time", "compact", "us", "bad", "missing", "missing", "bad"]


def test_numbers_and_missing_tokens(spark):
    longs = ["12", "12.0", " 7 ", "-3", "12件", "1,204", "—", "#REF!", "12.5", "99999999999999999999"]
    assert _one(spark, parse_long("x"), longs, "x string") == [12, 12, 7, -3, None, None, None, None, None, None]
    doubles = ["91.5", "-250.0", ".5", "1e3", "5%", "abc", " -3 "]
    assert _one(spark, parse_double("x"), doubles, "x string") == [91.5, -250.0, 0.5, 1000.0, None, None, -3.0]
    tokens = ["NA", "N/A", "#N/A", "null", "NaN", "nan", "None", "NULL", "n/a", "<NA>", " NA ", "", None, "0"]
    assert _one(spark, is_missing("x"), tokens, "x string") == [True] * 13 + [False]


def test_strip_matches_python(spark):
    values = ["　a b　", " a\t", "\xa0x\n", "a"]
    assert _one(spark, strip_ws("x"), values, "x string") == [v.strip() for v in values]


def test_shares_special_cases(spark):
    df = spark.createDataFrame([(5, 0), (-5, 0), (0, 0), (None, 0), (1, 4)], "n long, t long")
    rows = df.select(share("n", "t").alias("s"), share_text("n", "t").alias("txt")).collect()
    assert [r.txt for r in rows] == [" inf%", "-inf%", " nan%", " nan%", " 25.00%"]
    assert math.isnan(rows[2].s) and rows[3].s is None


def test_classify_stage_priority(spark):
    values = ["出港、路由", "运输、派签", "路由", "其他", None, "  网点派签  ", "干线运输晚到，路由绕行", "派签、交件、进港", "出 港"]
    got = _one(spark, classify_stage("x"), values, "x string")
    assert got == ["outbound", "delivery", "routing", None, None, "delivery", "linehaul", "inbound", None]


def test_top3_check(spark):
    cols = "t string, routing_qty long, handover_qty long, outbound_qty long, linehaul_qty long, inbound_qty long, delivery_qty long"
    rows = [
        ("路由,干线运输,网点派签", 5, 1, 1, 5, 0, 5),
        ("路由,干线运输,网点派签", 5, 9, 1, 5, 0, 5),
        ("路由, 干线运输", 5, 1, 1, 5, 0, 5),
        ("路由,路由,干线运输", 5, 1, 1, 5, 0, 5),
        (None, 1, 1, 1, 1, 1, 1),
        ("中心进港操作,网点交件,路由", None, None, None, None, None, None),
    ]
    out = spark.createDataFrame(rows, cols).select(top3_named("t").alias("n"), top3_matches("t").alias("m")).collect()
    assert [(r.n, r.m) for r in out] == [(3, True), (3, False), (2, False), (2, False), (0, None), (3, True)]


def test_columns_are_stripped_like_other_text(spark):
    texts = [None, "", "a", "7 7", "　", *[f"{w}x{w}y" for w in WHITESPACE], *[f"x{w}" for w in WHITESPACE], "\x00 x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_column("t").alias("fast"), strip_ws("t").alias("plain"))
    assert all(r.fast == r.plain == (None if r.t is None else r.t.strip()) for r in rows.collect())
