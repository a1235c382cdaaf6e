"""Plans and snapshots through all their versions: what was valid or in force on which day.

A drop gets a new action plan and a new route snapshot from time to time. Each
file holds from the UTC date it was last modified until the drop's next one
does. A drop has few such files, so they travel with each record as one short
list (snapshots) or meet it by route (plans); no record is compared with
another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.dates import parse_date
from routewise.plans.history import latest_values, period_routes
from routewise.plans.review import fill_plan
from routewise.schema import SNAPSHOT_GAP_DIVISOR
from routewise.sources.landing import Landing


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def file_versions(manifest: DataFrame, role: str) -> DataFrame:
    """Readable files of a role with the days on which they hold: drop_name, file_id, day, until (exclusive) and version.

    ``until`` is null for the last file. Of several files from one day only the
    last by time, name and id holds; the others have ``until`` = ``day``.
    ``version`` numbers all files of the drop in that order.
    """
    order = Window.partitionBy("drop_name").orderBy("modified_at", "file_name", "file_id")
    files = manifest.filter(F.col("readable") & F.col(f"is_{role}"))
    return files.select("drop_name", "file_id", "modified_at", "file_name", utc_day("modified_at").alias("day")).select(
        "drop_name", "file_id", "day", F.lead("day").over(order).alias("until"), F.row_number().over(order).alias("version")
    )


def build_plan_gap_at_plan_date(landing: Landing) -> DataFrame:
    """Every plan record with its route's gap in the snapshot valid on the plan's date, and in the latest one."""
    plan = fill_plan(landing.plan_records).select("drop_name", "file_id", "src_row", "plan_date", "route")
    versions = file_versions(landing.manifest, "snapshot").groupBy("drop_name").agg(
        F.sort_array(F.collect_list(F.struct("day", "version", "file_id"))).alias("versions")
    )
    latest = landing.manifest.filter("is_latest_snapshot").select("drop_name", F.col("file_id").alias("latest_file_id"))
    valid = F.expr("element_at(filter(versions, v -> v.day <= plan_date), -1).file_id")
    dated = plan.join(versions, "drop_name", "left").join(latest, "drop_name", "left").withColumn(
        "snapshot_file_id", F.when(F.size(F.expr("filter(versions, v -> v.day <= plan_date)")) > 0, valid)
    ).drop("versions")
    # The route's first record in a file counts, even if its gap is missing.
    gaps = landing.snapshot.filter(F.col("route").isNotNull()).groupBy("file_id", "route").agg(F.min_by("gap_raw", "src_row").alias("gap"))
    for file, name in (("snapshot_file_id", "gap_at_date"), ("latest_file_id", "latest_gap")):
        of_file = gaps.select(F.col("file_id").alias(file), "route", (F.col("gap") / F.lit(SNAPSHOT_GAP_DIVISOR)).alias(name))
        dated = dated.join(of_file, [file, "route"], "left")
    return dated.select(
        "drop_name", "file_id", "src_row", "plan_date", "route", "snapshot_file_id", "gap_at_date", "latest_gap",
        (F.col("latest_gap") - F.col("gap_at_date")).alias("change"),
    )


def build_plan_measure_lifetimes(landing: Landing) -> DataFrame:
    """Each agreed measure of a route: the plans that list it, and the days on which the route failed meanwhile and when overdue."""
    measure = ["drop_name", "route", "measure"]
    versions = file_versions(landing.manifest, "plan").drop("drop_name")
    records = fill_plan(landing.plan_records).filter(F.col("route").isNotNull() & F.col("measure").isNotNull())
    listed = records.groupBy(*measure, "file_id").agg(F.max(parse_date("due_date")).alias("due_day")).join(versions, "file_id")
    span = F.struct("day", F.coalesce("until", F.lit("9999-12-31").cast("date")).alias("until"))
    lives = listed.groupBy(*measure).agg(
        F.count("*").alias("files"), F.min("day").alias("first_listed"), F.max("day").alias("last_listed"),
        F.max_by("due_day", "version").alias("due_day"), F.collect_list(span).alias("spans"),
    )
    # A route fails on as many days as the calendar has at most, so its dates are one short list too.
    failures = latest_values(period_routes(landing)).groupBy("drop_name", "route").agg(F.collect_list("report_date").alias("dates"))
    in_force = F.expr("filter(dates, d -> exists(spans, s -> d >= s.day AND d < s.until))")
    overdue = F.expr("filter(dates, d -> d > due_day)")
    none = F.array().cast("array<date>")
    return lives.join(failures, ["drop_name", "route"], "left").withColumn("dates", F.coalesce("dates", none)).select(
        *measure, "files", "first_listed", "last_listed", F.size(in_force).cast("bigint").alias("failing_days"),
        "due_day", F.when(F.col("due_day").isNotNull(), F.size(overdue)).cast("bigint").alias("overdue_days"),
    )


def plan_gap_at_plan_date(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_gap_at_plan_date(Landing.load(spark, path))


def plan_measure_lifetimes(spark: SparkSession, path: str) -> DataFrame:
    return build_plan_measure_lifetimes(Landing.load(spark, path))
