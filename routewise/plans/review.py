"""Province review: verify and review the latest action plan of each drop.

The plan is the drop's latest plan file, filled down (a blank means "same as
above") and its date parsed. Each plan row is then

* verified against the period report on (date, route): its gap and unmet
  count, and the count and share of the stage the plan blames;
* reviewed against the daily report on route alone: is the route still
  failing (else "eliminated"), with what gap, unmet count and stage values;
* compared with the latest route snapshot's gap, and the change from the
  verified gap.

Stage lookups use one grouped first-non-null aggregate per report (not one
pass per stage) and a single left join each; the blamed stage's columns are
picked with a ``when`` chain. Every left join keeps all plan rows and repeated
right keys multiply them, as the review defines.
"""

from __future__ import annotations

import warnings

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.dates import parse_date
from routewise.functions.percent import parse_percent, points_text, ratio_text
from routewise.functions.stages import classify_stage, mentions, pick_stage
from routewise.functions.text import null_if_missing, parse_double
from routewise.operators.fill import fill_down
from routewise.plans import reports
from routewise.schema import (
    ELIMINATED,
    PLAN_FIELDS,
    REVIEW_COLUMNS,
    ROLE_ORDER,
    SNAPSHOT_GAP_DIVISOR,
    STAGE_KEYWORDS,
    STAGE_NAMES,
)
from routewise.sources import manifest as mf
from routewise.sources.landing import Landing

FILLED_PLAN_COLUMNS = (
    "drop_name", "src_row", "province", "report_date", "plan_date", "route", "reported_gap",
    "reported_unmet_qty", "reported_delay_qty", "reported_delay_share", "core_stage", "site",
    "measure", "department", "owner", "due_date",
)


def fill_plan(records: DataFrame) -> DataFrame:
    """Fill every plan column down within its file, then parse the filled date leniently."""
    cleaned = records.withColumns({c: null_if_missing(c) for c in PLAN_FIELDS})
    filled = fill_down(cleaned, ["file_id"], "src_row", list(PLAN_FIELDS))
    return filled.withColumn("plan_date", parse_date("report_date"))


def enforce_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Project to ``columns`` in order, raising ValueError that names every missing one."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing report columns: {', '.join(missing)}")
    return df.select(*columns)


class Review:
    """The review's inputs for one landing, memoised as DataFrame plans."""

    def __init__(self, landing: Landing, daily_pairs: DataFrame | None = None, period_pairs: DataFrame | None = None):
        self.landing = landing
        # Callers that write the reports pass the same (checkpointed) rows they write.
        if daily_pairs is not None:
            self.__dict__["daily_pairs"] = daily_pairs
        if period_pairs is not None:
            self.__dict__["period_pairs"] = period_pairs

    @cached_property
    def plan(self) -> DataFrame:
        """Filled rows of each drop's latest plan file, with the blamed stage."""
        latest = self.landing.manifest.filter("is_latest_plan").select("file_id")
        rows = self.landing.plan_records.join(latest, "file_id", "left_semi")
        return self.landing.stage(fill_plan(rows).withColumn("stage", classify_stage("core_stage")), "plan")

    @cached_property
    def daily_pairs(self) -> DataFrame:
        keys = self.plan.select("drop_name", "route").distinct()
        return self.landing.stage(reports.daily_pairs(self.landing, keys), "daily_pairs")

    @cached_property
    def period_pairs(self) -> DataFrame:
        keys = self.plan.select("drop_name", F.col("plan_date").alias("report_date"), "route").distinct()
        return self.landing.stage(reports.period_pairs(self.landing, keys), "period_pairs")

    @cached_property
    def snapshot(self) -> DataFrame:
        latest = self.landing.manifest.filter("is_latest_snapshot").select("file_id")
        return self.landing.snapshot.join(latest, "file_id", "left_semi")

    # -- the five lookups ----------------------------------------------------
    def verify_period(self, plan: DataFrame) -> DataFrame:
        right = self.period_pairs.select(
            F.col("drop_name").alias("r_drop"), F.col("report_date").alias("r_date"),
            F.col("route").alias("r_route"), points_text("gap_pct").alias("verified_gap"),
            F.col("unmet_qty").alias("verified_unmet_qty"),
        )
        cond = (
            (plan["drop_name"] == right["r_drop"])
            & plan["plan_date"].eqNullSafe(right["r_date"])
            & plan["route"].eqNullSafe(right["r_route"])
        )
        return plan.join(right, cond, "left").drop("r_drop", "r_date", "r_route")

    def _stage_lookup(self, plan: DataFrame, firsts: DataFrame, keys: dict[str, str], prefix: str) -> DataFrame:
        right = firsts.select(
            *[F.col(k).alias(v) for k, v in keys.items()],
            *[F.col(c).alias(f"__{c}") for s in STAGE_NAMES for c in (f"{s}_qty", f"{s}_share")],
        )
        cond = F.col("stage").isNotNull() & F.col("plan_date").isNotNull() & F.col("route").isNotNull()
        for left_key, right_key in keys.items():
            plan_key = "plan_date" if left_key == "report_date" else left_key
            cond = cond & (plan[plan_key] == right[right_key])
        joined = plan.join(right, cond, "left")
        qty = pick_stage("stage", {s: F.col(f"__{s}_qty") for s in STAGE_NAMES})
        shr = pick_stage("stage", {s: F.col(f"__{s}_share") for s in STAGE_NAMES})
        return joined.withColumns({f"{prefix}_delay_qty": qty, f"{prefix}_delay_share": shr}).drop(
            *[c for c in right.columns]
        )

    def verify_stage(self, plan: DataFrame) -> DataFrame:
        keys = ["drop_name", "report_date", "route"]
        firsts = reports.first_stage_values(self.period_pairs, keys)
        return self._stage_lookup(
            plan, firsts, {"drop_name": "r_drop", "report_date": "r_date", "route": "r_route"}, "verified"
        )

    def review_daily(self, plan: DataFrame) -> DataFrame:
        right = self.daily_pairs.select(
            F.col("drop_name").alias("r_drop"), F.col("route").alias("r_route"),
            points_text("gap_pct").alias("review_gap"), F.col("unmet_qty").alias("review_unmet_qty"),
        )
        cond = (plan["drop_name"] == right["r_drop"]) & plan["route"].eqNullSafe(right["r_route"])
        joined = plan.join(right, cond, "left")
        status = F.when(F.col("r_drop").isNull(), F.lit(ELIMINATED)).otherwise(
            F.coalesce(F.col("r_route"), F.lit(ELIMINATED))
        )
        return joined.withColumn("review_status", status).drop("r_drop", "r_route")

    def review_stage(self, plan: DataFrame) -> DataFrame:
        keys = ["drop_name", "route"]
        firsts = reports.first_stage_values(self.daily_pairs, keys)
        return self._stage_lookup(plan, firsts, {"drop_name": "r_drop", "route": "r_route"}, "review")

    def snapshot_gap(self, plan: DataFrame) -> DataFrame:
        right = self.snapshot.select(
            F.col("drop_name").alias("r_drop"), F.col("route").alias("r_route"),
            (F.col("gap_raw") / F.lit(SNAPSHOT_GAP_DIVISOR)).alias("full_gap_value"),
        )
        cond = (plan["drop_name"] == right["r_drop"]) & plan["route"].eqNullSafe(right["r_route"])
        joined = plan.join(right, cond, "left").drop("r_drop", "r_route")
        return joined.withColumn("full_gap", ratio_text("full_gap_value"))

    # -- the review ----------------------------------------------------------
    def reported_gap(self, plan: DataFrame) -> DataFrame:
        """Adds ``reported_gap_value`` and ``reported_gap_ok`` (null or a number)."""
        value = parse_double("reported_gap")
        return plan.withColumns(
            {"reported_gap_value": value, "reported_gap_ok": F.col("reported_gap").isNull() | value.isNotNull()}
        )

    def province_review(self) -> DataFrame:
        plan = self.reported_gap(self.plan).filter("reported_gap_ok")
        rows = self.verify_period(plan)
        rows = self.verify_stage(rows)
        rows = self.review_daily(rows)
        rows = self.review_stage(rows)
        rows = self.snapshot_gap(rows)
        change = F.col("full_gap_value") - parse_percent("verified_gap")
        rows = rows.withColumns(
            {
                "gap_change": ratio_text(change),
                "reported_gap": ratio_text("reported_gap_value"),
                "report_date": F.col("plan_date"),
            }
        )
        return enforce_columns(rows, REVIEW_COLUMNS).orderBy("drop_name", "src_row")

    def reported_gap_quarantine(self) -> DataFrame:
        plan = self.reported_gap(self.plan).filter(~F.col("reported_gap_ok"))
        return plan.select("drop_name", "src_row", F.col("reported_gap").alias("raw"))


def missing_review_inputs(manifest: DataFrame, needs: tuple[str, ...]) -> DataFrame:
    """Per drop, the comma-joined roles it lacks among ``needs`` ('daily_perf', 'plan', ...).

    Role keys are '<horizon>_<role>' for metric inputs and '<role>' otherwise;
    the message lists roles in perf, delay, plan, snapshot order.
    """
    readable = manifest.filter("readable")
    flags = []
    for need in needs:
        if "_" in need:
            horizon, role = need.split("_", 1)
            cond = F.col(f"is_{role}") & (F.col("horizon") == horizon)
        else:
            role = need
            cond = F.col(f"is_{role}")
        flags.append(F.max(cond.cast("int")).alias(need))
    per_drop = manifest.select("drop_name").distinct().join(
        readable.groupBy("drop_name").agg(*flags), "drop_name", "left"
    )
    missing_roles = []
    for role in ROLE_ORDER:
        keys = [n for n in needs if n == role or n.endswith(f"_{role}")]
        if not keys:
            continue
        absent = None
        for k in keys:
            a = F.coalesce(F.col(k), F.lit(0)) == 0
            absent = a if absent is None else absent | a
        missing_roles.append(F.when(absent, F.lit(role)))
    return per_drop.select("drop_name", F.concat_ws(", ", *missing_roles).alias("missing"))


def check_review_inputs(landing: Landing) -> None:
    """Warn of each drop that lacks a plan or a snapshot file; raise ValueError if all do."""
    gaps = missing_review_inputs(landing.manifest, ("plan", "snapshot")).filter(F.col("missing") != "")
    bad = gaps.orderBy("drop_name").collect()
    listed = "; ".join(f"{r.drop_name}: missing input: {r.missing}" for r in bad)
    if bad and len(bad) == landing.manifest.select("drop_name").distinct().count():
        raise ValueError(f"province review cannot run: {listed}")
    if bad:
        warnings.warn(f"no province review for {listed}", stacklevel=2)


# -- builders for the single-step queries --------------------------------------------

def build_plan_fill_down(landing: Landing) -> DataFrame:
    return Review(landing).plan.select(*FILLED_PLAN_COLUMNS)


def build_plan_stage_class(landing: Landing) -> DataFrame:
    return Review(landing).plan.select("drop_name", "src_row", "stage")


def build_plan_stage_mentions(landing: Landing) -> DataFrame:
    return Review(landing).plan.select(
        "drop_name", "src_row",
        *[mentions("core_stage", STAGE_KEYWORDS[s]).alias(f"mentions_{s}") for s in STAGE_NAMES],
    )


def build_plan_verify_period(landing: Landing) -> DataFrame:
    r = Review(landing)
    return r.verify_period(r.plan).select("drop_name", "src_row", "verified_gap", "verified_unmet_qty")


def build_plan_verify_stage(landing: Landing) -> DataFrame:
    r = Review(landing)
    return r.verify_stage(r.plan).select("drop_name", "src_row", "stage", "verified_delay_qty", "verified_delay_share")


def build_plan_review_daily(landing: Landing) -> DataFrame:
    r = Review(landing)
    return r.review_daily(r.plan).select("drop_name", "src_row", "review_status", "review_gap", "review_unmet_qty")


def build_plan_review_stage(landing: Landing) -> DataFrame:
    r = Review(landing)
    return r.review_stage(r.plan).select("drop_name", "src_row", "review_delay_qty", "review_delay_share")


def build_plan_snapshot_gap(landing: Landing) -> DataFrame:
    r = Review(landing)
    return r.snapshot_gap(r.plan).select("drop_name", "src_row", "full_gap_value", "full_gap")


def build_gap_change_text(landing: Landing) -> DataFrame:
    r = Review(landing)
    verified = r.verify_period(r.plan).select("drop_name", "src_row", "verified_gap")
    snap = r.snapshot_gap(r.plan).select("drop_name", "src_row", "full_gap_value", "full_gap")
    pairs = verified.join(snap, ["drop_name", "src_row"])
    change = F.col("full_gap_value") - parse_percent("verified_gap")
    return pairs.select("drop_name", "src_row", "verified_gap", "full_gap", ratio_text(change).alias("gap_change"))


def build_reported_gap_text(landing: Landing) -> DataFrame:
    r = Review(landing)
    ok = r.reported_gap(r.plan).filter("reported_gap_ok")
    return ok.select("drop_name", "src_row", ratio_text("reported_gap_value").alias("reported_gap"))


def build_province_review(landing: Landing) -> DataFrame:
    """The review of every drop that has its plan and snapshot; the others are named in a warning."""
    check_review_inputs(landing)
    ready = missing_review_inputs(landing.manifest, ("plan", "snapshot")).filter(F.col("missing") == "")
    return Review(landing).province_review().join(ready.select("drop_name"), "drop_name", "left_semi")


def build_review_status_summary(landing: Landing) -> DataFrame:
    rows = Review(landing).province_review()
    elim = F.col("review_status") == ELIMINATED
    return rows.groupBy("drop_name", "province").agg(
        F.countDistinct("src_row").alias("plan_rows"),
        F.countDistinct(F.when(elim, F.col("src_row"))).alias("eliminated"),
        F.countDistinct(F.when(~elim, F.col("src_row"))).alias("still_failing"),
    )


def build_eliminated_plan_routes(landing: Landing) -> DataFrame:
    r = Review(landing)
    rows = r.review_daily(r.plan).filter((F.col("review_status") == ELIMINATED) & F.col("route").isNotNull())
    return rows.groupBy("drop_name", "route").agg(F.countDistinct("src_row").alias("plan_rows"))


def build_plan_routes_never_reported(landing: Landing) -> DataFrame:
    plan = Review(landing).plan.filter(F.col("route").isNotNull()).select("drop_name", "src_row", "route")
    seen = landing.perf.filter(F.col("route").isNotNull()).select("drop_name", "route").distinct()
    return plan.join(seen, ["drop_name", "route"], "left_anti").select("drop_name", "src_row", "route")


def build_plan_stage_load(landing: Landing) -> DataFrame:
    plan = Review(landing).plan
    return plan.groupBy("drop_name", "province", "stage").agg(
        F.count("*").alias("plan_rows"), F.countDistinct("route").alias("routes")
    )


def build_plan_version_changes(landing: Landing) -> DataFrame:
    """Routes that entered ('added') or left ('removed') the plan between its last two versions."""
    versions = mf.ranked_versions(landing.manifest, "plan").filter(F.col("version_rank") <= 2)
    rows = landing.plan_records.join(versions.select("file_id", "version_rank"), "file_id")
    filled = fill_down(
        rows.withColumns({c: null_if_missing(c) for c in PLAN_FIELDS}), ["file_id"], "src_row", list(PLAN_FIELDS)
    )
    routes = filled.filter(F.col("route").isNotNull()).groupBy("drop_name", "route").agg(
        F.max((F.col("version_rank") == 1).cast("int")).alias("in_latest"),
        F.max((F.col("version_rank") == 2).cast("int")).alias("in_previous"),
    )
    change = (
        F.when((F.col("in_latest") == 1) & (F.col("in_previous") == 0), F.lit("added"))
        .when((F.col("in_latest") == 0) & (F.col("in_previous") == 1), F.lit("removed"))
    )
    return routes.select("drop_name", "route", change.alias("change")).filter(F.col("change").isNotNull())


def build_report_row_counts(landing: Landing) -> DataFrame:
    """Per drop: typed input rows by horizon, filled plan rows, and plan rows per stage keyword."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("drop_name").agg(
            *[F.count(F.when(F.col("horizon") == h, 1)).alias(f"{name}_{h}") for h in ("daily", "period")]
        )

    plan = Review(landing).plan
    keywords = [STAGE_KEYWORDS[s] for s in STAGE_NAMES]
    plan_counts = plan.groupBy("drop_name").agg(
        F.count("*").alias("plan"),
        *[F.count(F.when(mentions("core_stage", k), 1)).alias(f"kw_{k}") for k in keywords],
    )
    drops = landing.manifest.select("drop_name").distinct()
    wide = (
        drops.join(counts(landing.perf, "perf"), "drop_name", "left")
        .join(counts(landing.delay, "delay"), "drop_name", "left")
        .join(plan_counts, "drop_name", "left")
    )
    measures = ["perf_daily", "perf_period", "delay_daily", "delay_period", "plan", *[f"kw_{k}" for k in keywords]]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("rows"))
                  for m in measures])
    )
    return wide.select("drop_name", stacked.alias("m")).select("drop_name", "m.measure", "m.rows")


# -- jobs ---------------------------------------------------------------------------

def plan_fill_down(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_fill_down(Landing.load(spark, path))


def plan_stage_class(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_stage_class(Landing.load(spark, path))


def plan_stage_mentions(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_stage_mentions(Landing.load(spark, path))


def plan_verify_period(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_verify_period(Landing.load(spark, path))


def plan_verify_stage(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_verify_stage(Landing.load(spark, path))


def plan_review_daily(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_review_daily(Landing.load(spark, path))


def plan_review_stage(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_review_stage(Landing.load(spark, path))


def plan_snapshot_gap(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_snapshot_gap(Landing.load(spark, path))


def gap_change_text(spark: SparkSession, path: str) -> DataFrame:
    return build_gap_change_text(Landing.load(spark, path))


def reported_gap_text(spark: SparkSession, path: str) -> DataFrame:
    return build_reported_gap_text(Landing.load(spark, path))


def reported_gap_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return Review(Landing.load(spark, path)).reported_gap_quarantine()


def review_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return build_review_status_summary(Landing.load(spark, path))


def eliminated_plan_routes(spark: SparkSession, path: str) -> DataFrame:
    return build_eliminated_plan_routes(Landing.load(spark, path))


def plan_routes_never_reported(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_routes_never_reported(Landing.load(spark, path))


def plan_stage_load(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_stage_load(Landing.load(spark, path))


def plan_version_changes(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_version_changes(Landing.load(spark, path))


def report_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return build_report_row_counts(Landing.load(spark, path))
