"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A text becomes its set of word shingles. Register i of a set is the least of
its elements' exponentially distributed hash values, kept as a truncated
logarithm; the registers of a union are the larger ones of its parts, and
similar sets share many of them. Documents that share a band of registers are
candidates, a joint likelihood over all registers drops the hopeless ones, and
the rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.components import connected_components
from routewise.llm.textscan import BASE, mix, shingles, slices, words
from routewise.session import stage

BANDS, ROWS = 25, 5
#: Registers grow by one when the least hash value shrinks by this factor.
STEP = 1.05
#: Rounds in which each bucket's members are compared with one of them, before those still apart are compared in pairs.
CENTRE_ROUNDS = 2
#: Most entries of the table that tells which texts are worth a second look.
MOST_SLOTS = (1 << 26) - 5
#: Estimates may fall short of the true similarity by this much before a pair is dropped (5 standard errors).
SLACK = 0.18


def registers(elements: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """SetSketch registers (uint16) of a set of 64-bit element hashes."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64) * BASE) | np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max)
    for start in range(0, len(elements), 512):
        np.minimum(least, (elements[start : start + 512, None] * factors).min(axis=0), out=least)
    exponential = -np.log1p(-np.minimum((least.astype(np.float64) + 1) / 2.0**64, 1 - 2.0**-53))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(STEP)), 0, 65535).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair, given both register rows and both set sizes."""
    a, b = a.astype(np.int32), b.astype(np.int32)
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - higher - lower
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def above(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP)

    def gain(j: np.ndarray) -> np.ndarray:
        """Derivative of the log-likelihood by similarity; it falls as similarity grows."""
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        slope = (STEP - 1) / STEP / np.log(STEP)
        dx, dy = -v * slope / (1 - x * (STEP - 1) / STEP), -u * slope / (1 - y * (STEP - 1) / STEP)
        px, py = above(x), above(y)
        return higher * dx / px + lower * dy / py - equal * (dx + dy) / np.maximum(1 - px - py, 1e-12)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        middle = (low + high) / 2
        up = gain(middle) > 0
        low, high = np.where(up, middle, low), np.where(up, high, middle)
    return (low + high) / 2


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, registers) of every row; ``set_key`` is equal for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = words(part.column("text"))
                counts, keys, sketches = [], [], []
                for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
                    s = shingles(hashes[lo:hi], size)
                    counts.append(len(s))
                    keys.append(np.array([mix(s).sum(), mix(s ^ BASE).sum()], dtype=np.uint64).tobytes())
                    sketches.append(registers(s).tobytes() if len(s) else b"")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "registers"],
                )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key binary, registers binary"
    )


def _sets(documents: DataFrame, size: int, nodes: DataFrame) -> DataFrame:
    """(node, shingles): the full sorted shingle sets of all documents named in ``nodes``, and maybe of some more.

    Texts aren't shuffled. A table of doc_id remainders, 8 MB at most, tells
    which to leave out; the larger the corpus, the more others come along.
    """
    slots = min(8 * nodes.count() + 61, MOST_SLOTS)
    slot = nodes.select(F.pmod("node", F.lit(slots)).alias("slot"))
    taken = slot.selectExpr("slot DIV 8 AS at", "shiftleft(1, CAST(slot % 8 AS INT)) AS bit")
    taken = taken.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(slots // 8 + 1, dtype=np.uint8)
    bits[taken.column("at").to_numpy()] = taken.column("bits").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("doc_id").to_numpy() % slots
            for part in slices(batch.filter(pa.array(bits[slot // 8] >> (slot % 8) & 1 == 1)), "text"):
                hashes, offsets = words(part.column("text"))
                sets = [shingles(hashes[lo:hi], size).view(np.int64) for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
                )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL").mapInArrow(
        run, "node bigint, shingles array<bigint>"
    )


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs whose estimated similarity is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1) for c in ("ra", "rb"))
                na, nb = (batch.column(c).to_numpy().astype(np.float64) for c in ("na", "nb"))
                yield batch.select(["a", "b"]).filter(pa.array(similarity(a, b, na, nb) >= least))

    for side in ("a", "b"):
        own = nodes.select(F.col("node").alias(side), F.col("registers").alias(f"r{side}"), F.col("n_shingles").alias(f"n{side}"))
        pairs = pairs.join(own, side)
    return pairs.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by ``percent`` of their union or more."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of those buckets that still hold more than one group, with their group as ``component``."""
    members = members.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return stage(members.join(spread.select("bucket"), "bucket", "left_semi"), "near_dup_members")


def _against_core(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare each member with its bucket's core, the shingles that more than half of the members have.

    Returns the members with ``inside`` (how many core shingles they have) and
    ``needs`` (how many others they must share with any partner to be linked),
    and the rarest of their other shingles, of which linked members share one
    unless the core alone is enough for both.
    """
    texts = members.join(sets, "node").withColumn("size", F.size("shingles")).withColumn("text", F.xxhash64("node", "shingles"))
    texts = stage(texts, "near_dup_texts")
    counts = texts.select("bucket", F.explode("shingles").alias("shingle")).groupBy("bucket", "shingle").agg(F.count("*").alias("n"))
    totals = texts.groupBy("bucket").agg(F.count("*").alias("texts"), F.min("size").alias("smallest"))
    largest = texts.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", "count").alias("main"))
    totals = stage(totals.join(largest, "bucket"), "near_dup_totals")
    counts = stage(counts.where("n > 1").join(totals.select("bucket", "texts"), "bucket"), "near_dup_counts")
    core = counts.where("2 * n > texts").groupBy("bucket").agg(F.collect_list("shingle").alias("core"))
    texts = texts.join(totals, "bucket").join(core, "bucket", "left").withColumn("core", F.coalesce("core", F.array().cast("array<bigint>")))
    partner = F.greatest("smallest", F.ceil(percent * F.col("size") / 100))
    texts = texts.withColumn("inside", F.size(F.array_intersect("shingles", "core")))
    texts = texts.withColumn("needs", F.ceil(percent * (F.col("size") + partner) / (100 + percent)) - F.col("inside"))
    kept = ["bucket", "node", "component", "main", "size", "inside", "needs", "text"]
    others = texts.select(*kept, F.explode(F.array_except("shingles", "core")).alias("shingle")).join(counts.where("2 * n <= texts"), ["bucket", "shingle"])
    own = Window.partitionBy("bucket", "text")
    others = others.withColumns({"place": F.row_number().over(own.orderBy("n", "shingle")), "shared": F.count("*").over(own)})
    return texts.select(*kept), others.where(F.col("place") <= F.col("shared") - F.greatest("needs", F.lit(1)) + 1).select(*kept, "shingle")


def _pairs_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one bucket but different groups that may be linked, once however many buckets they share.

    Near copies of one text have most shingles in common, so these say little
    about who is linked. Two members share at most what each has of the core;
    where that is too little for a link, they must share a rarer shingle too,
    and are found by it. No possible link is lost.
    """
    buckets = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    pairs = []
    texts, others = _against_core(members, sets, percent)
    enough = F.least("l.inside", "r.inside") * (100 + percent) >= percent * (F.col("l.size") + F.col("r.size"))
    for rows, same, near in ((others, ["bucket", "shingle"], F.lit(True)), (texts.where("needs <= 0"), ["bucket"], enough)):
        rows = stage(rows.join(buckets, "node"), "near_dup_rows")
        # One side of each pair is outside the bucket's largest group.
        left, right = rows.where("component <> main").alias("l"), rows.alias("r")
        ordered = (F.col("r.component") == F.col("r.main")) | (F.col("l.component") < F.col("r.component"))
        alike = 100 * F.least("l.size", "r.size") >= percent * F.greatest("l.size", "r.size")
        once = F.col("l.bucket") == F.array_min(F.array_intersect("l.buckets", "r.buckets"))
        keys = F.expr(" AND ".join(f"l.{c} = r.{c}" for c in same) + " AND l.component <> r.component")
        pairs.append(left.join(right, keys & ordered & alike & near & once).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
    return pairs[0].unionByName(pairs[1])


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id,
    n_shingles (size of its set), component_id (smallest doc_id reachable over
    links, itself included) and kept (whether it is that document).

    Words are compared with A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; a null text, or one without words, has an empty
    set and no links. Rows that share a doc_id count as one document. A row
    without doc_id links with nothing, has a null component and is kept. Other
    columns are ignored. An empty table gives an empty result.

    Equal sets are merged before anything is compared. Documents that share a
    band form a bucket, and all of its members are compared with one of them:
    first with the set that has the most copies, then with one drawn by hash.
    A bucket is done when its members are in one group. What is still apart
    after a few rounds is compared in pairs, but only texts that share one of
    their rarer shingles or are both very close to what most of the bucket has
    in common. So a group of many near copies costs a few comparisons per
    member, and no link between groups is lost.
    """
    documents = documents.select("doc_id", "text")
    sketches = stage(_sketches(documents, shingle_words), "near_dup_sketches")
    nodes = stage(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "near_dup_nodes",
    )
    width = 2 * ROWS
    band = F.expr(f"explode(transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width}))))")
    buckets = nodes.select("node", "copies", band.alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stage(buckets.join(shared, "bucket", "left_semi").withColumn("component", F.col("node")), "near_dup_members")
    sets = stage(_sets(documents, shingle_words, members.select("node").distinct()), "near_dup_sets")

    def linked(pairs: DataFrame) -> DataFrame:
        likely = _likely(pairs.distinct(), nodes, percent / 100 - SLACK)
        return stage(_confirmed(likely, sets, percent), "near_dup_links")

    links = documents.sparkSession.createDataFrame([], "a bigint, b bigint")
    for turn in range(CENTRE_ROUNDS):
        order = F.xxhash64("bucket", "node", F.lit(turn)) if turn else F.col("copies")
        centres = members.groupBy("bucket").agg(F.max(F.struct(order.alias("order"), -F.col("node"))).alias("c"))
        centred = members.join(centres.select("bucket", (-F.col("c.col2")).alias("centre")), "bucket")
        found = linked(centred.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")))
        groups = connected_components(links.unionByName(found))
        links = groups.toDF("a", "b")
        members = _still_apart(centred.where("node <> centre").drop("centre"), groups)
        if members.isEmpty():
            break
    else:
        links = links.unionByName(linked(_pairs_apart(members, sets, percent)))

    copies = sketches.where("n_shingles > 0").join(nodes.select("set_key", "node"), "set_key").where("doc_id <> node")
    copies = copies.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    found = sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on four-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"), shingle_words=4)
