"""What moves routes: changes of level in their gap to first place, the cities at their ends, and stages that trouble spreads to."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.plans.history import ROUTE_DAY, file_rank, latest_values, period_routes
from routewise.schema import STAGE_NAMES, STAGE_QTY
from routewise.session import stage
from routewise.sources.landing import Landing

#: Errors of a split that differ by less than this share of the total count as equal.
EQUAL_ERROR = 1e-6
#: Most that an effect may be off, in percentage points.
EFFECT_ERROR = 1e-5


def build_route_gap_shifts(landing: Landing, min_days: int = 5) -> DataFrame:
    """Per route, the date that best parts its gaps into two levels.

    Running sums give both sides' means at every date in one pass. Gaps are
    taken relative to the route's mean, which keeps the sums exact.
    """
    route = ["drop_name", "route"]
    days = latest_values(period_routes(landing)).filter(F.col("gap_pct").isNotNull()).select(*route, "report_date", "gap_pct")
    whole = Window.partitionBy(*route)
    before = whole.orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    rows = days.withColumns({"days": F.count("*").over(whole), "mean": F.avg("gap_pct").over(whole)})
    rows = rows.withColumn("off", F.col("gap_pct") - F.col("mean"))
    rows = rows.withColumns({
        "days_before": F.count("*").over(before), "sum_before": F.sum("off").over(before), "total": F.sum(F.col("off") * F.col("off")).over(whole),
        "levels": F.max("gap_pct").over(whole) > F.min("gap_pct").over(whole),
    }).withColumn("days_after", F.col("days") - F.col("days_before"))
    rows = rows.filter(F.col("levels") & (F.col("days_before") >= min_days) & (F.col("days_after") >= min_days))
    # The offsets of both sides sum to zero.
    gain = F.col("sum_before") * F.col("sum_before") * (1 / F.col("days_before") + 1 / F.col("days_after"))
    rows = rows.withColumn("error", F.greatest(F.col("total") - gain, F.lit(0.0))).withColumn("least", F.min("error").over(whole))
    near = rows.filter(F.col("error") <= F.col("least") + F.col("total") * EQUAL_ERROR)
    first = near.groupBy(*route).agg(F.min_by(F.struct(*near.columns), "report_date").alias("r")).select("r.*")
    return first.select(
        *route, F.col("report_date").alias("shift_date"), "days_before", "days_after",
        (F.col("mean") + F.col("sum_before") / F.col("days_before")).alias("gap_before"),
        (F.col("mean") - F.col("sum_before") / F.col("days_after")).alias("gap_after"),
        (1 - F.col("error") / F.col("total")).alias("explained"),
    )


def city_effects(pairs: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Effects of origins and destinations from each pair's number of records and sum of gaps.

    The least squares with penalty are solved by conjugate gradients, which
    only pass over the pairs. No effect is off by more than the remaining
    residual divided by the penalty, so that bound ends the search.
    """
    origin, origins = pd.factorize(pairs["origin_city"])
    dest, dests = pd.factorize(pairs["dest_city"])
    n, gaps, k = pairs["n"].to_numpy(float), pairs["gaps"].to_numpy(float), len(origins)
    base = gaps.sum() / n.sum()
    ends = np.concatenate([origin, dest + k])
    records, sums = (np.bincount(ends, np.tile(v, 2), k + len(dests)) for v in (n, gaps))
    scale = records + penalty

    def applied(effects: np.ndarray) -> np.ndarray:
        other = np.concatenate([effects[dest + k], effects[origin]])
        return scale * effects + np.bincount(ends, np.tile(n, 2) * other, len(effects))

    effects = np.zeros(len(scale))
    left = sums - records * base
    step, size = left / scale, left @ (left / scale)
    while np.linalg.norm(left) > EFFECT_ERROR * penalty:
        moved = applied(step)
        length = size / (step @ moved)
        effects += length * step
        left -= length * moved
        size, last = left @ (left / scale), size
        step = left / scale + size / last * step
    side = np.repeat(["origin", "destination"], [k, len(dests)])
    return pd.DataFrame({"side": side, "city": np.concatenate([origins, dests]), "records": records.astype(int), "mean_gap": sums / records, "effect": effects})


def build_city_delay_effects(landing: Landing, penalty: float = 10.0) -> DataFrame:
    """How far each city pushes its routes behind first place, as origin and as destination.

    Records are summed per pair of cities first, so a drop's share of the work
    has a row per pair of its cities, however many days and routes it covers.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    values = F.struct("gap_pct", "origin_city", "dest_city")
    latest = period_routes(landing).groupBy(*ROUTE_DAY).agg(F.max_by(values, file_rank()).alias("w")).select("drop_name", "w.*")
    known = latest.dropna(subset=["gap_pct", "origin_city", "dest_city"])
    pairs = known.groupBy("drop_name", "origin_city", "dest_city").agg(F.count("*").alias("n"), F.sum("gap_pct").alias("gaps"))

    def solve(key: tuple[str], frames: pd.DataFrame) -> pd.DataFrame:
        return city_effects(frames, penalty).assign(drop_name=key[0])[["drop_name", "side", "city", "records", "mean_gap", "effect"]]

    return pairs.groupBy("drop_name").applyInPandas(solve, "drop_name string, side string, city string, records bigint, mean_gap double, effect double")


def worst_stages(landing: Landing) -> DataFrame:
    """The stage with most late parcels on each date of a route in the period delay records: drop_name, route, day and stage."""
    dated = landing.delay_horizon("period").filter(F.col("report_date").isNotNull() & F.col("route").isNotNull())
    latest = dated.groupBy(*ROUTE_DAY).agg(F.max_by(F.struct(*STAGE_QTY), file_rank()).alias("w")).select(*ROUTE_DAY, "w.*")
    most = F.greatest(*STAGE_QTY)
    # The first stage with the greatest count wins.
    worst = F.coalesce(*[F.when(F.col(f"{s}_qty") == most, F.lit(s)) for s in STAGE_NAMES])
    return latest.filter(most > 0).select("drop_name", "route", F.col("report_date").alias("day"), worst.alias("stage"))


def build_stage_escalations(landing: Landing, max_days: int = 14, least_routes: int = 10, least_share: float = 0.01) -> DataFrame:
    """Orders of worst stages that many routes of a drop go through.

    Patterns grow by one stage at a time. One that too few routes follow has no
    longer one that enough follow, so each step carries only the routes and
    days at which a frequent pattern ended.
    """
    worst = stage(worst_stages(landing), "worst_stages")
    totals = worst.groupBy("drop_name").agg(F.countDistinct("route").alias("total"))
    after = worst.select(F.col("drop_name").alias("d"), F.col("route").alias("r"), F.col("day").alias("next_day"), F.col("stage").alias("next_stage"))
    ends = worst.withColumn("pattern", F.col("stage"))
    found = []
    while not found or not found[-1].isEmpty():
        soon = F.col("next_day").between(F.date_add("day", 1), F.date_add("day", max_days))
        grown = ends.join(after, (F.col("drop_name") == F.col("d")) & (F.col("route") == F.col("r")) & soon & (F.col("stage") != F.col("next_stage")))
        pattern = F.concat_ws(">", "pattern", "next_stage").alias("pattern")
        grown = stage(grown.select("drop_name", "route", F.col("next_day").alias("day"), F.col("next_stage").alias("stage"), pattern).distinct(), "stage_patterns")
        counts = grown.groupBy("drop_name", "pattern").agg(F.countDistinct("route").alias("routes")).join(totals, "drop_name")
        counts = counts.select("drop_name", "pattern", "routes", (F.col("routes") / F.col("total")).alias("share"))
        found.append(stage(counts.filter((F.col("routes") >= least_routes) & (F.col("share") >= least_share)), "frequent_patterns"))
        ends = grown.join(found[-1], ["drop_name", "pattern"], "left_semi")
    return reduce(DataFrame.unionByName, found)


def stage_escalations(spark: SparkSession, path: str) -> DataFrame:
    return build_stage_escalations(Landing.load(spark, path))


def route_gap_shifts(spark: SparkSession, path: str) -> DataFrame:
    return build_route_gap_shifts(Landing.load(spark, path))


def city_delay_effects(spark: SparkSession, path: str) -> DataFrame:
    return build_city_delay_effects(Landing.load(spark, path))
