"""Route history over the period performance records: failure days and streaks,
re-sent values, latest values per key, ranked worst routes and dashboards.

All of it is grouped aggregation keyed by (drop, date, route) or (drop, route);
``max_by``/``min_by`` pick winners map-side, and top-k per date uses a
``row_number`` filter, which Spark turns into a partial group limit before the
shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.plans.review import fill_plan
from routewise.schema import SNAPSHOT_GAP_DIVISOR, STAGE_QTY
from routewise.sources import manifest as mf
from routewise.sources.landing import Landing

ROUTE_DAY = ("drop_name", "report_date", "route")
UPSERT_VALUES = ("standard", "attainment_pct", "gap_pct", "impact_qty", "file_id", "src_row")
UPSERT_COLUMNS = ("drop_name", "report_date", "route", *UPSERT_VALUES, "versions")


def period_routes(landing: Landing) -> DataFrame:
    """Period perf records with a date and a route."""
    return landing.perf_horizon("period").filter(F.col("report_date").isNotNull() & F.col("route").isNotNull())


def file_rank() -> Column:
    """Version order of a record: file time, then file name and id, then record number."""
    return F.struct("modified_at", "file_name", "file_id", "src_row")


def build_route_failure_days(landing: Landing) -> DataFrame:
    return period_routes(landing).groupBy("drop_name", "route").agg(
        F.countDistinct("report_date").alias("failing_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count("*").alias("records"),
    )


def build_route_failure_streaks(landing: Landing) -> DataFrame:
    """Longest run of consecutive failing days per route.

    One pass over a route's sorted dates gives each date the start of its run;
    the greatest length is then picked from the same sorted rows.
    """
    days = period_routes(landing).select("drop_name", "route", "report_date").distinct()
    w = Window.partitionBy("drop_name", "route").orderBy("report_date")
    follows = F.coalesce(F.date_diff("report_date", F.lag("report_date").over(w)) == 1, F.lit(False))
    starts = days.withColumn("first", F.when(~follows, F.col("report_date")))
    runs = starts.withColumn("start", F.last("first", ignorenulls=True).over(w))
    length = F.date_diff("report_date", "start").cast("bigint") + 1
    # Longest run first; among equals the earliest start wins.
    best = F.max(F.struct(length.alias("length"), F.date_diff(F.lit("9999-12-31"), "start").alias("earliness"), "start", F.col("report_date").alias("end")))
    return runs.groupBy("drop_name", "route").agg(best.alias("b")).select(
        "drop_name", "route",
        F.col("b.length").alias("longest_streak"), F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"),
    )


def build_late_restatements(landing: Landing) -> DataFrame:
    """Keys re-sent in later files, with the first and last file's value."""
    per_file = period_routes(landing).groupBy("drop_name", "report_date", "route", "file_id").agg(
        F.max_by("attainment_pct", "src_row").alias("attainment_pct"),
        F.first("modified_at").alias("modified_at"),
        F.first("file_name").alias("file_name"),
    )
    order = F.struct("modified_at", "file_name", "file_id")
    return (
        per_file.groupBy("drop_name", "report_date", "route")
        .agg(
            F.count("*").alias("files"),
            F.min_by("file_id", order).alias("first_file_id"),
            F.max_by("file_id", order).alias("last_file_id"),
            F.min_by("attainment_pct", order).alias("first_attainment"),
            F.max_by("attainment_pct", order).alias("last_attainment"),
        )
        .filter(F.col("files") >= 2)
    )


def build_stage_delay_totals_by_date(landing: Landing) -> DataFrame:
    rows = landing.delay_horizon("period").filter(F.col("report_date").isNotNull())
    return rows.groupBy("drop_name", "report_date").agg(
        F.count("*").alias("records"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("unmet_qty", *STAGE_QTY)],
    )


def latest_values(records: DataFrame) -> DataFrame:
    """Per (drop, date, route): the winning record's values and how many records were seen."""
    winner = F.max_by(F.struct(*[F.col(c) for c in UPSERT_VALUES]), file_rank())
    return records.groupBy("drop_name", "report_date", "route").agg(
        winner.alias("w"), F.count("*").alias("versions"), F.max(file_rank()).alias("rank")
    ).select("drop_name", "report_date", "route", *[F.col(f"w.{c}").alias(c) for c in UPSERT_VALUES], "versions", "rank")


def build_route_metric_latest(landing: Landing) -> DataFrame:
    return latest_values(period_routes(landing)).select(*UPSERT_COLUMNS)


def build_worst_routes_top10(landing: Landing) -> DataFrame:
    latest = latest_values(period_routes(landing)).filter(F.col("gap_pct").isNotNull())
    w = Window.partitionBy("drop_name", "report_date").orderBy(F.col("gap_pct").asc(), F.col("route").asc())
    ranked = latest.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= 10).select("drop_name", "report_date", "rank", "route", "gap_pct")


def build_approx_distinct_routes_per_day(landing: Landing) -> DataFrame:
    # HyperLogLog++ at 1% relative standard deviation; small days are counted exactly.
    return period_routes(landing).groupBy("drop_name", "report_date").agg(
        F.approx_count_distinct("route", rsd=0.01).cast("double").alias("routes_estimate"),
        F.count("*").alias("records"),
    )


def build_approx_attainment_quantiles(landing: Landing) -> DataFrame:
    rows = landing.perf_horizon("period").filter(
        F.col("report_date").isNotNull() & F.col("attainment_pct").isNotNull()
    )
    # Rank error of percentile_approx is at most n / accuracy.
    q = F.percentile_approx("attainment_pct", [0.1, 0.5, 0.9], 10000)
    return rows.groupBy("drop_name", "report_date").agg(F.count("*").alias("n"), q.alias("q")).select(
        "drop_name", "report_date", "n",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def build_snapshot_version_changes(landing: Landing) -> DataFrame:
    """Per route, the gap in the latest snapshot against the previous snapshot version."""
    versions = mf.ranked_versions(landing.manifest, "snapshot").filter(F.col("version_rank") <= 2)
    rows = landing.snapshot.filter(F.col("route").isNotNull()).join(
        versions.select("file_id", "version_rank"), "file_id"
    )
    gap = F.col("gap_raw") / F.lit(SNAPSHOT_GAP_DIVISOR)

    def first_in(rank: int) -> Column:
        return F.min_by(gap, F.when(F.col("version_rank") == rank, F.col("src_row")))

    out = rows.groupBy("drop_name", "route").agg(first_in(1).alias("latest_gap"), first_in(2).alias("previous_gap"))
    return out.withColumn("change", F.col("latest_gap") - F.col("previous_gap"))


def latest_route_days(landing: Landing) -> DataFrame:
    """One row per drop, date and route of the period data: origin city, month, affected parcels and late parcels per stage.

    Re-sent records count once: the latest perf and the latest delay record of each date and route.
    """
    def latest(records: DataFrame, *values: str) -> DataFrame:
        return records.groupBy(*ROUTE_DAY).agg(F.max_by(F.struct(*values), file_rank()).alias("w")).select(*ROUTE_DAY, "w.*")

    late = ("unmet_qty", *STAGE_QTY)
    delay = landing.delay_horizon("period").filter(F.col("report_date").isNotNull() & F.col("route").isNotNull())
    return latest(period_routes(landing), "origin_city", "impact_qty").join(
        latest(delay, *late).withColumn("has_delay", F.lit(True)), list(ROUTE_DAY), "left"
    ).withColumn("month", F.trunc("report_date", "month"))


def day_totals() -> list[Column]:
    """Totals over route days: how many, how many with delay figures, affected and late parcels."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("impact_qty", "unmet_qty", *STAGE_QTY)]
    return [F.count("*").alias("route_days"), F.count("has_delay").alias("matched_days"), *sums]


def build_monthly_city_summary(landing: Landing) -> DataFrame:
    """Per drop, month and origin city: failing routes, affected parcels and late parcels per stage."""
    return latest_route_days(landing).groupBy("drop_name", "month", "origin_city").agg(F.countDistinct("route").alias("routes"), *day_totals())


def build_delay_totals_all_levels(landing: Landing) -> DataFrame:
    """Late parcels per drop, month and origin city, with all totals above them, in one grouped pass.

    ``level`` tells what a row sums up: ``city_month``, ``month`` (all cities),
    ``city`` (all months), ``drop`` or ``all``. Columns summed over are null; a
    null ``origin_city`` at a city level is the group of routes without one.
    """
    keys = ("drop_name", "month", "origin_city")
    # Of the grouping id, bit 4 stands for the drop, 2 for the month and 1 for the city; a set bit is summed over.
    levels = {0: "city_month", 1: "month", 2: "city", 3: "drop", 7: "all"}
    sets = [[F.col(k) for bit, k in zip((4, 2, 1), keys, strict=True) if not summed & bit] for summed in levels]
    summed = F.grouping_id()
    level = F.coalesce(*[F.when(F.col("summed") == bits, F.lit(name)) for bits, name in levels.items()])
    totals = latest_route_days(landing).groupingSets(sets, *keys).agg(summed.alias("summed"), *day_totals())
    return totals.select(level.alias("level"), *keys, *[c for c in totals.columns if c not in ("summed", *keys)])


def build_daily_period_reconciliation(landing: Landing) -> DataFrame:
    """Routes whose daily and period exports disagree on a date that the drop has in both."""
    values = {"attainment": "attainment_pct", "gap": "gap_pct", "impact": "impact_qty"}
    rows = landing.perf.filter(F.col("report_date").isNotNull() & F.col("route").isNotNull())

    def latest_of(horizon: str) -> Column:
        # max_by skips rows whose rank is null.
        rank = F.when(F.col("horizon") == horizon, file_rank())
        return F.max_by(F.struct(*[F.col(c).alias(n) for n, c in values.items()]), rank).alias(horizon)

    sides = rows.groupBy(*ROUTE_DAY).agg(latest_of("daily"), latest_of("period"))
    shared = rows.groupBy("drop_name", "report_date").agg(F.countDistinct("horizon").alias("horizons")).filter("horizons = 2")
    differs = ~functools.reduce(Column.__and__, [F.col(f"daily.{n}").eqNullSafe(F.col(f"period.{n}")) for n in values])
    status = (
        F.when(F.col("period").isNull(), "only_daily").when(F.col("daily").isNull(), "only_period").when(differs, "differs")
    )
    return (
        sides.join(shared, ["drop_name", "report_date"], "left_semi").withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(*ROUTE_DAY, "status", *[F.col(f"{h}.{n}").alias(f"{h}_{n}") for n in values for h in ("daily", "period")])
    )


def build_plan_outcome_history(landing: Landing, days: int = 30) -> DataFrame:
    """Per plan version and listed route: failing days and mean gap in the ``days`` before and from the plan's day."""
    plan_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    listed = fill_plan(landing.plan_records).filter(F.col("route").isNotNull()).select(
        "drop_name", F.col("file_id").alias("plan_file"), plan_day.alias("plan_day"), "route"
    ).distinct()
    failing = latest_values(period_routes(landing)).select(
        F.col("drop_name").alias("f_drop"), F.col("route").alias("f_route"), "report_date", "gap_pct"
    )
    near = (
        (listed["drop_name"] == failing["f_drop"]) & (listed["route"] == failing["f_route"])
        & failing["report_date"].between(F.date_sub("plan_day", days), F.date_add("plan_day", days - 1))
    )
    before, after = F.col("report_date") < F.col("plan_day"), F.col("report_date") >= F.col("plan_day")
    return (
        listed.join(failing, near, "left").groupBy("drop_name", "plan_file", "plan_day", "route").agg(
            F.count_if(before).alias("days_before"), F.count_if(after).alias("days_after"),
            F.avg(F.when(before, F.col("gap_pct"))).alias("gap_before"), F.avg(F.when(after, F.col("gap_pct"))).alias("gap_after"),
        ).withColumnRenamed("plan_file", "file_id").select(
            "drop_name", "file_id", "plan_day", "route", "days_before", "days_after", "gap_before", "gap_after"
        )
    )


# -- jobs ---------------------------------------------------------------------------

def route_failure_days(spark: SparkSession, path: str) -> DataFrame:
    return build_route_failure_days(Landing.load(spark, path))


def route_failure_streaks(spark: SparkSession, path: str) -> DataFrame:
    return build_route_failure_streaks(Landing.load(spark, path))


def late_restatements(spark: SparkSession, path: str) -> DataFrame:
    return build_late_restatements(Landing.load(spark, path))


def stage_delay_totals_by_date(spark: SparkSession, path: str) -> DataFrame:
    return build_stage_delay_totals_by_date(Landing.load(spark, path))


def worst_routes_top10(spark: SparkSession, path: str) -> DataFrame:
    return build_worst_routes_top10(Landing.load(spark, path))


def approx_distinct_routes_per_day(spark: SparkSession, path: str) -> DataFrame:
    return build_approx_distinct_routes_per_day(Landing.load(spark, path))


def approx_attainment_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return build_approx_attainment_quantiles(Landing.load(spark, path))


def snapshot_version_changes(spark: SparkSession, path: str) -> DataFrame:
    return build_snapshot_version_changes(Landing.load(spark, path))


def monthly_city_summary(spark: SparkSession, path: str) -> DataFrame:
    return build_monthly_city_summary(Landing.load(spark, path))


def delay_totals_all_levels(spark: SparkSession, path: str) -> DataFrame:
    return build_delay_totals_all_levels(Landing.load(spark, path))


def daily_period_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return build_daily_period_reconciliation(Landing.load(spark, path))


def plan_outcome_history(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_outcome_history(Landing.load(spark, path))
