"""The daily route report as it stood after every arrived file.

Files of a drop arrive one by one. A report row holds from the arrival of the
later of its two records on, and a performance record without stage values
from its own arrival until a matching delay record comes. So all states
together are one joined table with the first and last arrival of each row; the
report is not made again for every file.

Arrivals are numbered by file time, so a file that is seen late takes its place
among the earlier ones, whatever the batches were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.plans.reports import as_text_report, route_pairs
from routewise.schema import ROUTE_REPORT_COLUMNS
from routewise.sources import manifest as mf
from routewise.sources.landing import Landing
from routewise.streaming.maintained import arrived_files, maintained_report, run_refresh

STATE_COLUMNS = ("drop_name", "arrival", "file_id", *ROUTE_REPORT_COLUMNS[1:])


def numbered_arrivals(manifest: DataFrame) -> DataFrame:
    """The daily performance and delay files of each drop in order of arrival: drop_name, file_id and arrival."""
    order = Window.partitionBy("drop_name").orderBy("modified_at", "file_name", "file_id")
    files = manifest.filter("readable AND horizon = 'daily' AND (is_perf OR is_delay)")
    return files.select("drop_name", "file_id", F.row_number().over(order).cast("bigint").alias("arrival"))


def build_report_lifetimes(landing: Landing) -> DataFrame:
    """Every row that the daily report has had, with its first and last arrival (``since``, ``until``; null: still there)."""
    perf, delay = landing.perf_horizon("daily"), landing.delay_horizon("daily")
    came = numbered_arrivals(landing.manifest).select("file_id", F.col("arrival").alias("came"))
    delay_came = came.select(F.col("file_id").alias("delay_file_id"), F.col("came").alias("delay_came"))
    pairs = route_pairs(perf, delay).join(came, "file_id").join(delay_came, "delay_file_id", "left")
    joined = pairs.withColumns({"since": F.greatest("came", "delay_came"), "until": F.lit(None).cast("bigint")})

    keys = ("drop_name", "report_date", "route")
    filled = delay.join(came, "file_id").groupBy(*[F.col(k).alias(f"d_{k}") for k in keys]).agg(F.min("came").alias("filled"))
    alone = route_pairs(perf, delay.limit(0)).join(came, "file_id")
    same = [alone[k].eqNullSafe(filled[f"d_{k}"]) for k in keys]
    waiting = alone.join(filled, same).filter("came < filled").withColumns({"since": F.col("came"), "until": F.col("filled") - 1})
    return as_text_report(joined, ("since", "until")).unionByName(as_text_report(waiting, ("since", "until")))


def report_states(lifetimes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """All rows of all states: STATE_COLUMNS, one copy of a row for each arrival after which it holds."""
    after = arrivals.select(F.col("drop_name").alias("a_drop_name"), "file_id", "arrival")
    holds = (lifetimes["drop_name"] == after["a_drop_name"]) & after["arrival"].between(
        lifetimes["since"], F.coalesce(lifetimes["until"], after["arrival"])
    )
    return lifetimes.join(after, holds).select(*STATE_COLUMNS)


def run_state_recording(spark: SparkSession, static: Landing, arrivals_dir: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Take in every listing that has landed so far, then stop; resumes where it stopped."""
    run_refresh(spark, static, arrivals_dir, out_dir, build_report_lifetimes, files_per_batch, horizons=("daily",))


def recorded_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily report after each arrival that a recording has taken in."""
    lifetimes = maintained_report(spark, out_dir, (*ROUTE_REPORT_COLUMNS, "since", "until"))
    return report_states(lifetimes, numbered_arrivals(mf.build_manifest(arrived_files(spark, out_dir))))
