"""Route reports: each failing route's rates with its late parcels split over six stages.

The daily and period reports are one left join of typed perf records to typed
delay records on (drop, horizon, date, route), with null keys matching each
other, followed by one projection that renders percent text. The period
report keeps only dates present in both period inputs of the drop: a
semi-join against the (small, distinct) common-date set lets every date be
joined in one pass.
Duplicate keys multiply rows on purpose; nothing is rolled up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.percent import parse_percent, points_text, ratio_text
from routewise.functions.stages import row_total, share
from routewise.operators.firsts import first_non_null
from routewise.schema import ROUTE_REPORT_COLUMNS, STAGE_NAMES, STAGE_QTY
from routewise.sources.landing import Landing

PEAK_DAY = dt.date(2025, 11, 11)

_PERF_COLS = (
    "drop_name", "horizon", "report_date", "route", "origin_city", "dest_city", "standard",
    "attainment_pct", "gap_pct", "impact_qty", "file_id", "src_row", "file_name",
)
REPORT_PLACE = ("file_name", "src_row", "delay_file_name", "delay_src_row")


def _delay_side(delay: DataFrame) -> DataFrame:
    return delay.select(
        F.col("drop_name").alias("d_drop_name"), F.col("horizon").alias("d_horizon"),
        F.col("report_date").alias("d_report_date"), F.col("route").alias("d_route"),
        "top3_stages", "unmet_qty", *STAGE_QTY,
        F.col("file_id").alias("delay_file_id"), F.col("src_row").alias("delay_src_row"),
        F.col("file_name").alias("delay_file_name"),
    )


def route_pairs(perf: DataFrame, delay: DataFrame) -> DataFrame:
    """Each perf record with every delay record of the same drop, horizon, date and route.

    Unmatched perf records appear once with null delay columns; unmatched
    delay records are dropped. Adds ``total_qty`` and numeric ``<stage>_ratio``.
    """
    d = _delay_side(delay)
    p = perf.select(*_PERF_COLS)
    cond = (
        (p["drop_name"] == d["d_drop_name"])
        & (p["horizon"] == d["d_horizon"])
        & p["report_date"].eqNullSafe(d["d_report_date"])
        & p["route"].eqNullSafe(d["d_route"])
    )
    return with_ratios(p.join(d, cond, "left").drop("d_drop_name", "d_horizon", "d_report_date", "d_route"))


def with_ratios(rows: DataFrame) -> DataFrame:
    """Adds ``total_qty`` and numeric ``<stage>_ratio``."""
    return rows.withColumn("total_qty", row_total(STAGE_QTY)).withColumns(
        {f"{s}_ratio": share(F.col(f"{s}_qty"), F.col("total_qty")) for s in STAGE_NAMES}
    )


def report_order() -> list[Column]:
    """Input order of report rows: perf file and record, then the delay partner's."""
    return [F.col(c) for c in REPORT_PLACE]


def with_share_text(pairs: DataFrame) -> DataFrame:
    """Adds ``<stage>_share``, the text of ``<stage>_ratio``.

    One function renders all six, as six copies of it make generated code too long for the JVM to compile.
    """
    texts = F.transform(F.array(*[f"{s}_ratio" for s in STAGE_NAMES]), lambda r: ratio_text(r))
    shares = {f"{s}_share": F.col("__shares")[i] for i, s in enumerate(STAGE_NAMES)}
    return pairs.withColumn("__shares", texts).withColumns(shares).drop("__shares")


def as_text_report(pairs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project joined pairs to the 23 report columns with percent text (plus ``keep``)."""
    return with_share_text(pairs).withColumns(
        {"attainment_pct": points_text("attainment_pct"), "gap_pct": points_text("gap_pct")}
    ).select(*ROUTE_REPORT_COLUMNS, *keep)


def report_figures(pairs: DataFrame) -> DataFrame:
    """The columns that a report and its order are made from, without what ``figures_as_text`` can work out again.

    Rows are sorted in this form, as their text takes far more room.
    """
    shares = {f"{s}_share" for s in STAGE_NAMES}
    return pairs.select(*[c for c in ROUTE_REPORT_COLUMNS if c not in shares], *REPORT_PLACE)


def figures_as_text(figures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The text report of ``report_figures``, in the order of its rows."""
    return as_text_report(with_ratios(figures), keep)


def common_dates(perf: DataFrame, delay: DataFrame) -> DataFrame:
    """Distinct (drop_name, report_date) present in both inputs, non-null."""
    pd_ = perf.filter(F.col("report_date").isNotNull()).select("drop_name", "report_date").distinct()
    dd_ = delay.filter(F.col("report_date").isNotNull()).select("drop_name", "report_date").distinct()
    return pd_.join(dd_, ["drop_name", "report_date"], "inner")


def among_keys(records: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Records that equal a row of ``keys`` in all of its columns, null matching null; all without keys."""
    if keys is None:
        return records
    wanted = keys.select(*[F.col(c).alias(f"wanted_{c}") for c in keys.columns])
    return records.join(wanted, [records[c].eqNullSafe(wanted[f"wanted_{c}"]) for c in keys.columns], "left_semi")


def daily_pairs(landing: Landing, keys: DataFrame | None = None) -> DataFrame:
    """Joined rows of the daily report; with ``keys`` (drop_name, route) only of those routes."""
    return route_pairs(among_keys(landing.perf_horizon("daily"), keys), among_keys(landing.delay_horizon("daily"), keys))


def period_pairs(landing: Landing, keys: DataFrame | None = None) -> DataFrame:
    """Joined rows of the period report; with ``keys`` (drop_name, report_date, route) only of those.

    The common dates always come from all records.
    """
    perf = landing.perf_horizon("period")
    delay = landing.delay_horizon("period")
    on_common = among_keys(perf, keys).join(common_dates(perf, delay), ["drop_name", "report_date"], "left_semi")
    return route_pairs(on_common, among_keys(delay, keys))


def build_daily_route_report(landing: Landing) -> DataFrame:
    return as_text_report(daily_pairs(landing))


def period_sort(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("drop_name"), F.col("report_date").asc_nulls_last(), F.col("route").asc_nulls_last(),
        *report_order(),
    )


def build_period_route_report(landing: Landing) -> DataFrame:
    """Period report sorted by drop, date, route (nulls last), then input order."""
    pairs = period_sort(period_pairs(landing))
    return as_text_report(pairs)


def build_period_report_numeric(landing: Landing) -> DataFrame:
    return period_pairs(landing).select(
        "drop_name", "report_date", "origin_city", "dest_city", "route", "standard",
        "attainment_pct", "gap_pct", "impact_qty", "unmet_qty", "total_qty",
        *[F.col(f"{s}_ratio").alias(f"{s}_share") for s in STAGE_NAMES],
    )


def build_route_report_for_date(landing: Landing, day: dt.date = PEAK_DAY) -> DataFrame:
    """The period report's rows of one date; filters reach both scans before the join."""
    perf = landing.perf_horizon("period").filter(F.col("report_date") == F.lit(day))
    delay = landing.delay_horizon("period").filter(F.col("report_date") == F.lit(day))
    has_delay = delay.select("drop_name").distinct()
    pairs = route_pairs(perf.join(has_delay, "drop_name", "left_semi"), delay)
    return as_text_report(period_sort(pairs))


def build_common_report_dates(landing: Landing) -> DataFrame:
    perf = landing.perf_horizon("period").filter(F.col("report_date").isNotNull())
    delay = landing.delay_horizon("period").filter(F.col("report_date").isNotNull())
    pc = perf.groupBy("drop_name", "report_date").agg(F.count("*").alias("perf_rows"))
    dc = delay.groupBy("drop_name", "report_date").agg(F.count("*").alias("delay_rows"))
    return pc.join(dc, ["drop_name", "report_date"]).select("drop_name", "report_date", "perf_rows", "delay_rows")


def build_stage_shares(landing: Landing) -> DataFrame:
    return landing.delay.select(
        "file_id", "src_row", row_total(STAGE_QTY).alias("total_qty"),
        *[share(F.col(f"{s}_qty"), row_total(STAGE_QTY)).alias(f"{s}_share") for s in STAGE_NAMES],
    )


def build_route_delay_join(landing: Landing) -> DataFrame:
    return route_pairs(landing.perf, landing.delay).select("file_id", "src_row", "delay_file_id", "delay_src_row")


def _match_cond(a: DataFrame, b: DataFrame) -> Column:
    return (
        (a["drop_name"] == b["drop_name"]) & (a["horizon"] == b["horizon"])
        & a["report_date"].eqNullSafe(b["report_date"]) & a["route"].eqNullSafe(b["route"])
    )


def build_unmatched_perf_rows(landing: Landing) -> DataFrame:
    perf = landing.perf.select("file_id", "src_row", "drop_name", "horizon", "report_date", "route")
    keys = landing.delay.select("drop_name", "horizon", "report_date", "route").distinct()
    return perf.join(keys, _match_cond(perf, keys), "left_anti")


def build_orphan_delay_rows(landing: Landing) -> DataFrame:
    delay = landing.delay.select("file_id", "src_row", "drop_name", "horizon", "report_date", "route", "unmet_qty")
    keys = landing.perf.select("drop_name", "horizon", "report_date", "route").distinct()
    return delay.join(keys, _match_cond(delay, keys), "left_anti")


def build_format_percent_text(landing: Landing) -> DataFrame:
    return landing.perf.select(
        "file_id", "src_row",
        points_text("attainment_pct").alias("attainment_text"),
        points_text("gap_pct").alias("gap_text"),
    )


def build_parse_percent_text(landing: Landing) -> DataFrame:
    texts = as_text_report(period_pairs(landing)).select(F.col("gap_pct").alias("raw")).distinct()
    return texts.select("raw", parse_percent("raw").alias("value"))


def stage_value_columns() -> list[str]:
    return [c for s in STAGE_NAMES for c in (f"{s}_qty", f"{s}_share")]


def first_stage_values(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the first non-null count and share of each stage, in report order."""
    order = F.struct(*report_order())
    return first_non_null(with_share_text(pairs), keys, stage_value_columns(), order)


def build_first_non_null_stage_values(landing: Landing) -> DataFrame:
    keys = ["drop_name", "report_date", "route"]
    return first_stage_values(period_pairs(landing), keys).select(*keys, *stage_value_columns())


# -- jobs: (spark, landing folder) -> DataFrame ------------------------------------

def period_report_numeric(spark: SparkSession, path: str) -> DataFrame:
    return build_period_report_numeric(Landing.load(spark, path))


def route_report_for_date(spark: SparkSession, path: str) -> DataFrame:
    return build_route_report_for_date(Landing.load(spark, path))


def common_report_dates(spark: SparkSession, path: str) -> DataFrame:
    return build_common_report_dates(Landing.load(spark, path))


def stage_shares(spark: SparkSession, path: str) -> DataFrame:
    return build_stage_shares(Landing.load(spark, path))


def route_delay_join(spark: SparkSession, path: str) -> DataFrame:
    return build_route_delay_join(Landing.load(spark, path))


def unmatched_perf_rows(spark: SparkSession, path: str) -> DataFrame:
    return build_unmatched_perf_rows(Landing.load(spark, path))


def orphan_delay_rows(spark: SparkSession, path: str) -> DataFrame:
    return build_orphan_delay_rows(Landing.load(spark, path))


def format_percent_text(spark: SparkSession, path: str) -> DataFrame:
    return build_format_percent_text(Landing.load(spark, path))


def parse_percent_text(spark: SparkSession, path: str) -> DataFrame:
    return build_parse_percent_text(Landing.load(spark, path))


def first_non_null_stage_values(spark: SparkSession, path: str) -> DataFrame:
    return build_first_non_null_stage_values(Landing.load(spark, path))
