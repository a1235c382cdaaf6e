"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.session import stage


def _closest(links: DataFrame) -> DataFrame:
    """Every node that has a neighbour, with the least of its neighbours and itself."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _settled(links: DataFrame) -> bool:
    """Whether every node ``a`` has one link, to a node ``b`` that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns (node, component), one row per node that
    has a link to another node; no links give an empty table.

    Alternates two steps until every node hangs on the least of its group: tie
    each node's larger neighbours to its least neighbour, then tie its smaller
    ones to the least of them. The number of links never grows, and a node with
    very many links is only ever reduced by a grouped minimum and an ordinary
    join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, "component_links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_closest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stage(small.unionByName(nearest.withColumnRenamed("least", "b")).distinct(), "component_links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
