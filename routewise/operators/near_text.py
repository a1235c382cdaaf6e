"""Texts within a few edits of each other, found through the texts that deletions make of them.

If d edits turn one text into another, then deleting at most d characters from
each can make them equal. The same holds for their beginnings of any one
length. So each text is filed under what is left of its beginning after up to d
deletions; texts that share an entry are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a text's beginning; a longer one gives no more entries.
BEGINNING = 12


def deletions(text: Column, most: int) -> Column:
    """All distinct texts left when up to ``most`` characters of the text's beginning are deleted."""
    found = F.array(F.substring(text, 1, BEGINNING))
    for _ in range(most):
        found = F.array_distinct(F.flatten(F.transform(found, lambda t: F.when(
            F.length(t) > 0,
            F.array_prepend(F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1))), t),
        ).otherwise(F.array(t)))))
    return found


def nearest(texts: DataFrame, known: DataFrame, keys: list[str], column: str, most: int) -> DataFrame:
    """The known texts nearest to each text within ``most`` edits: keys, column, ``nearest`` and ``distance``.

    Both tables have the keys and the column, without nulls; only rows with
    equal keys are compared. An edit inserts, deletes or replaces one code
    point. Of equally near texts each has a row.
    """
    entry = deletions(F.col(column), most)
    # Entries only bring texts together, so their hashes do as well and take less room.
    left = texts.select(*keys, column, F.explode(entry).alias("entry")).withColumn("entry", F.xxhash64("entry"))
    right = known.select(*keys, F.col(column).alias("nearest"), F.explode(entry).alias("entry")).withColumn("entry", F.xxhash64("entry"))
    distance = F.levenshtein(column, "nearest", most)
    # A small table of texts has many entries: sent whole to every task, they would outgrow memory.
    pairs = left.join(right.hint("merge"), [*keys, "entry"]).select(*keys, column, "nearest").distinct().withColumn("distance", distance)
    found = pairs.filter(F.col("distance") >= 0).groupBy(*keys, column, "distance").agg(F.collect_list("nearest").alias("nearest"))
    least = found.groupBy(*keys, column).agg(F.min(F.struct("distance", "nearest")).alias("least"))
    return least.select(*keys, column, F.explode("least.nearest").alias("nearest"), F.col("least.distance").alias("distance"))
