"""From reports to the next action plan: what to list, which reported figures to correct, what plans achieve, what fails next.

Plans name few routes and drops have few plan files, so the metric records are
cut down to the plans' keys or summed per window before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.percent import points_text, ratio_text
from routewise.functions.stages import classify_stage, pick_stage, row_total, share, share_text
from routewise.functions.text import null_if_missing, parse_double, parse_long, strip_ws
from routewise.plans.history import ROUTE_DAY, file_rank, period_routes
from routewise.plans.reports import among_keys, common_dates
from routewise.plans.review import Review, fill_plan
from routewise.plans.versions import utc_day
from routewise.schema import STAGE_NAMES, STAGE_QTY, STAGE_TOP3_LABELS
from routewise.session import output_dir
from routewise.sources.landing import Landing
from routewise.sources.sinks import write_report

AGREED = ("province", "site", "measure", "department", "owner", "due_date")
DRAFT_COLUMNS = (
    "drop_name", "province", "report_date", "route", "reported_gap", "reported_unmet_qty", "reported_delay_qty",
    "reported_delay_share", "core_stage", "site", "measure", "department", "owner", "due_date",
)
#: Texts that stand for a percentage without a number.
NO_PERCENT = (" nan%", " inf%", "-inf%")
#: Earlier windows whose outcomes a forecast learns from,
PAST_WINDOWS = 8
#: and the number of routes that the drop's mean counts for beside those of a group.
PRIOR_ROUTES = 20


def build_next_plan_draft(landing: Landing) -> DataFrame:
    """The routes that fail on each drop's latest daily date, with current figures and what its latest plan agreed for them."""
    perf, delay = landing.perf_horizon("daily"), landing.delay_horizon("daily")
    today = perf.groupBy("drop_name").agg(F.max("report_date").alias("report_date"))

    def latest(records: DataFrame, *values: str) -> DataFrame:
        current = records.filter(F.col("route").isNotNull()).join(today, ["drop_name", "report_date"], "left_semi")
        return current.groupBy(*ROUTE_DAY).agg(F.max_by(F.struct(*values), file_rank()).alias("w")).select(*ROUTE_DAY, "w.*")

    most = F.greatest(*STAGE_QTY)
    # The first stage with the greatest count wins.
    worst = F.when(most > 0, F.coalesce(*[F.when(F.col(q) == most, F.lit(s)) for s, q in zip(STAGE_NAMES, STAGE_QTY, strict=True)]))
    late = latest(delay, "unmet_qty", *STAGE_QTY).select(
        *ROUTE_DAY, F.col("unmet_qty").alias("reported_unmet_qty"), F.when(most > 0, most).alias("reported_delay_qty"),
        F.when(most > 0, share(most, row_total(STAGE_QTY))).alias("reported_delay_share"),
        pick_stage(worst, {s: F.lit(label) for s, label in STAGE_TOP3_LABELS.items()}).alias("core_stage"),
    )
    plan = Review(landing).plan.filter(F.col("route").isNotNull())
    agreed = plan.groupBy("drop_name", "route").agg(F.max_by(F.struct(*AGREED), "src_row").alias("a")).select("drop_name", "route", "a.*")
    rows = latest(perf, "gap_pct").withColumn("reported_gap", F.col("gap_pct") / 100)
    return rows.join(late, list(ROUTE_DAY), "left").join(agreed, ["drop_name", "route"], "left").select(*DRAFT_COLUMNS)


def _values(text: Column) -> Column:
    """The distinct texts of a group in code-point order, without those that hold no number."""
    return F.sort_array(F.collect_set(F.when(~text.isin(*NO_PERCENT), text)))


def reported_percent(text: Column) -> Column:
    """Reported percent or ratio text as the reports print it; null if it is no number."""
    trimmed = strip_ws(text)
    points = parse_double(F.regexp_replace(trimmed, "%$", ""))
    printed = F.when(trimmed.endswith("%"), points_text(points)).otherwise(ratio_text(points))
    return F.when(points.isNotNull(), printed)


def build_plan_figure_audit(landing: Landing) -> DataFrame:
    """Figures in any version of the action plan that no period report row of the same date and route confirms.

    Each key's report values are gathered from both inputs apart, so repeated
    records on both sides do not multiply.
    """
    plan = landing.stage(fill_plan(landing.plan_records).withColumn("stage", classify_stage("core_stage")), "all_plans")
    keys = plan.select("drop_name", F.col("plan_date").alias("report_date"), "route").dropna().distinct()
    perf, delay = landing.perf_horizon("period"), landing.delay_horizon("period")
    reported_days = common_dates(perf, delay)
    gaps = among_keys(perf, keys).join(reported_days, ["drop_name", "report_date"], "left_semi").groupBy(*ROUTE_DAY).agg(
        _values(points_text("gap_pct")).alias("gap")
    )
    late = among_keys(delay, keys).withColumn("total_qty", row_total(STAGE_QTY)).groupBy(*ROUTE_DAY).agg(
        *[_values(F.col(q).cast("string")).alias(f"all_{q}") for q in ("unmet_qty", *STAGE_QTY)],
        *[_values(share_text(f"{s}_qty", "total_qty")).alias(f"all_{s}_share") for s in STAGE_NAMES],
    )
    report = gaps.join(late, list(ROUTE_DAY), "left").withColumnRenamed("report_date", "plan_date")
    verified = {
        "gap": F.col("gap"), "unmet_qty": F.col("all_unmet_qty"),
        "delay_qty": pick_stage("stage", {s: F.col(f"all_{s}_qty") for s in STAGE_NAMES}),
        "delay_share": pick_stage("stage", {s: F.col(f"all_{s}_share") for s in STAGE_NAMES}),
    }

    def compared(figure: str) -> Column:
        reported = F.col(f"reported_{figure}")
        same = parse_long(reported).cast("string") if figure.endswith("_qty") else reported_percent(reported)
        return F.struct(F.lit(figure).alias("figure"), reported.alias("reported"), verified[figure].alias("verified"), same.alias("same"))

    figures = plan.join(report, ["drop_name", "plan_date", "route"]).select(
        "drop_name", "file_id", "src_row", F.inline(F.array(*map(compared, verified)))
    )
    confirmed = F.coalesce(F.array_contains("verified", F.col("same")), F.lit(False))
    wrong = null_if_missing("reported").isNotNull() & (F.size("verified") > 0) & ~confirmed
    return figures.filter(wrong).drop("same")


def build_plan_effect_estimate(landing: Landing, days: int = 30) -> DataFrame:
    """Per plan file, how often its routes failed in the ``days`` from its day on, against unlisted routes that had failed as often.

    Only files with complete records on both sides count. Routes are summed by
    the number of days on which they failed before, so no route meets another.
    """
    failing = landing.stage(period_routes(landing).select(*ROUTE_DAY).distinct(), "failing_days")
    covered = failing.groupBy("drop_name").agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    plans = landing.manifest.filter("readable AND is_plan").select("drop_name", "file_id", utc_day("modified_at").alias("plan_day"))
    inside = (F.date_sub("plan_day", days) >= F.col("first")) & (F.date_add("plan_day", days - 1) <= F.col("last"))
    plans = plans.join(covered, "drop_name").filter(inside).select("drop_name", "file_id", "plan_day")

    windows = plans.withColumnRenamed("drop_name", "plan_drop")
    near = F.col("report_date").between(F.date_sub("plan_day", days), F.date_add("plan_day", days - 1))
    routes = failing.join(windows, (F.col("drop_name") == F.col("plan_drop")) & near).groupBy("file_id", "route").agg(
        F.count_if(F.col("report_date") < F.col("plan_day")).alias("before"), F.count_if(F.col("report_date") >= F.col("plan_day")).alias("after")
    ).filter("before > 0")
    listed = fill_plan(landing.plan_records).filter(F.col("route").isNotNull()).select("file_id", "route", F.lit(True).alias("listed")).distinct()
    listed_too = F.col("listed").isNotNull()
    alike = routes.join(listed, ["file_id", "route"], "left").groupBy("file_id", "before").agg(
        F.count_if(listed_too).alias("n"), F.sum(F.when(listed_too, F.col("after"))).alias("after"),
        F.avg(F.when(~listed_too, F.col("after"))).alias("expected"),
    )
    matched = F.col("expected").isNotNull()
    totals = alike.groupBy("file_id").agg(
        F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("compared"), F.sum(F.when(matched, 0).otherwise(F.col("n"))).alias("unmatched"),
        F.sum(F.when(matched, F.col("after"))).alias("after"), F.sum(F.col("n") * F.col("expected")).alias("expected"),
    )
    some = F.when(F.col("compared") > 0, F.col("compared"))
    return plans.join(totals, "file_id", "left").select(
        "drop_name", "file_id", "plan_day", F.coalesce("compared", F.lit(0)).alias("compared"), F.coalesce("unmatched", F.lit(0)).alias("unmatched"),
        (F.col("after") / some).alias("mean_after"), (F.col("expected") / some).alias("expected_after"),
    ).withColumn("effect", F.col("mean_after") - F.col("expected_after"))


def build_route_failure_forecast(landing: Landing, days: int = 7) -> DataFrame:
    """The chance of each route to fail within the ``days`` after the drop's latest date, and, to check it, within the last ``days``.

    Routes are grouped by how often they have failed and how long ago they last
    did, both on a scale of doublings. The chance is the share of such routes
    that failed in the windows before, drawn towards the drop's mean where there were few.
    """
    # A route fails on as many days as the calendar has at most.
    routes = period_routes(landing).groupBy("drop_name", "route").agg(F.collect_set("report_date").alias("dates"))
    routes = landing.stage(routes, "route_dates")
    last = routes.groupBy("drop_name").agg(F.max(F.array_max("dates")).alias("last"))
    # Window 0 ends on the latest date and window 1 follows it.
    windows = last.select("drop_name", "last", F.explode(F.sequence(F.lit(-PAST_WINDOWS), F.lit(1))).alias("window"))
    windows = windows.withColumn("window_start", F.date_add("last", (1 + (F.col("window") - 1) * days).cast("int")))
    starts = windows.groupBy("drop_name").agg(F.collect_list(F.struct("window", "window_start")).alias("windows"))
    states = routes.join(starts, "drop_name").select("drop_name", "route", "dates", F.inline("windows"))
    states = states.withColumn("earlier", F.expr("filter(dates, d -> d < window_start)")).filter(F.size("earlier") > 0)
    states = states.select(
        "drop_name", "route", "window", "window_start",
        F.floor(F.log2(F.size("earlier") + 1)).alias("often"),
        F.floor(F.log2(F.datediff("window_start", F.array_max("earlier")) + 1)).alias("ago"),
        F.expr(f"exists(dates, d -> d >= window_start AND d < date_add(window_start, {days}))").alias("failed"),
    )
    seen = states.filter("window < 1").groupBy("drop_name", "window", "often", "ago").agg(F.count("*").alias("n"), F.count_if("failed").alias("hits"))
    # Each window's outcomes teach the forecasts of the next ones, never its own.
    taught = F.explode(F.sequence(F.col("window") + 1, F.col("window") + PAST_WINDOWS)).alias("window")
    seen = seen.select("drop_name", taught, "often", "ago", "n", "hits").filter("window >= 0 AND window <= 1")
    groups = seen.groupBy("drop_name", "window", "often", "ago").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    means = seen.groupBy("drop_name", "window").agg(((F.sum("hits") + 1) / (F.sum("n") + 2)).alias("mean"))
    known = states.filter("window >= 0").join(means, ["drop_name", "window"], "left").join(groups, ["drop_name", "window", "often", "ago"], "left")
    n, hits, mean = (F.coalesce(c, F.lit(other)) for c, other in (("n", 0), ("hits", 0), ("mean", 0.5)))
    return known.select(
        "drop_name", "window_start", "route", ((hits + PRIOR_ROUTES * mean) / (n + PRIOR_ROUTES)).alias("probability"),
        F.when(F.col("window") == 0, F.col("failed")).alias("failed"),
    )


# -- jobs ---------------------------------------------------------------------------

def next_plan_draft(spark: SparkSession, path: str) -> DataFrame:
    """Write the draft of every drop, replacing earlier ones, and return the same rows."""
    landing = Landing.load(spark, path)
    draft = landing.stage(build_next_plan_draft(landing), "plan_draft")
    drops = landing.manifest.select("drop_name").distinct()
    write_report(draft, output_dir(spark, "plan_drafts", path), DRAFT_COLUMNS, [F.col("route")], key_frame=drops)
    return draft


def plan_figure_audit(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_figure_audit(Landing.load(spark, path))


def plan_effect_estimate(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_effect_estimate(Landing.load(spark, path))


def route_failure_forecast(spark: SparkSession, path: str) -> DataFrame:
    return build_route_failure_forecast(Landing.load(spark, path))
