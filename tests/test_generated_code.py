"""Spark's generated methods stay short enough for the JVM, which compiles none of over 8,000 bytes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routewise.plans.reports import as_text_report, report_order, route_pairs
from routewise.schema import DELAY_TYPES, PERF_TYPES
from routewise.sources.records import kept, type_records

LONGEST = 8000
META = "file_id bigint, src_row bigint, drop_name string, horizon string, file_name string"


def longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for a plan."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        found = debug.codegenStringSeq(plan)
        return max(found.apply(i)._3().maxMethodCodeSize() for i in range(found.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def records(spark, types):
    """Four records without values."""
    schema = f"{META}, {', '.join(f'{c} string' for c in types)}"
    return spark.createDataFrame([(i, i, "d", "period", "f", *[None] * len(types)) for i in range(4)], schema)


@pytest.mark.parametrize("types", [PERF_TYPES, DELAY_TYPES])
def test_typing_is_compiled(spark, types):
    assert longest_method(type_records(records(spark, types), types)) < LONGEST


def test_text_report_is_compiled(spark):
    perf, delay = (kept(type_records(records(spark, t), t).localCheckpoint()) for t in (PERF_TYPES, DELAY_TYPES))
    pairs = route_pairs(perf.hint("merge"), delay)
    report = as_text_report(pairs, keep=("file_name", "src_row", "delay_file_name", "delay_src_row"))
    assert longest_method(report.withColumn("order", F.struct(*report_order()))) < LONGEST


def test_year_zero_is_no_date(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["0000-01-01", "0000/1/1", "0001-01-01", "2025/02/30"])], "file_id bigint, report_date string")
    typed = type_records(rows, {"report_date": "date"}).orderBy("file_id").collect()
    assert [r["report_date"] is None for r in typed] == [True, True, False, True]
    assert [[f["raw"] for f in r["__failures"]] for r in typed] == [["0000-01-01"], ["0000/1/1"], [], ["2025/02/30"]]
