"""Mixing sources to target weights by drawing fixed-length blocks of words.

The words of each source's documents form one stream, cut into blocks of equal
length. Each source gets as many slots of the mix as its target asks for,
spread over the output shards by a multinomial draw. A source's slots run
through a pseudorandom permutation of its blocks, again and again where the
target is above its size, so no block is used a second time before all others
were used once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.textscan import BASE, SPACE, buffers, mix, slices
from routewise.session import stage

WEIGHTS = (5, 2, 1)
#: A source's target stops at this many times its size.
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096


def _word_starts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start, and the n + 1 offsets of the rows into them."""
    data, offsets = buffers(column)
    start = ~SPACE[data]
    inner = np.zeros(len(data) + 1, dtype=bool)
    inner[offsets] = True
    start[1:] &= SPACE[data[:-1]] | inner[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, offsets)


def with_sizes(documents: DataFrame) -> DataFrame:
    """(row, doc_id, source, size) of every row; size is its number of words, 0 for a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes = np.diff(_word_starts(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "doc_id", "source")), pa.array(sizes, pa.int64())], ["row", "doc_id", "source", "size"]
                )

    kept = documents.select("row", F.col("doc_id").cast("bigint").alias("doc_id"), "source", "text")
    return kept.mapInArrow(run, "row bigint, doc_id bigint, source string, size bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_id, source_size, target) of each source, targets in words.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them. A target above ``most`` times the source's size
    stops there; what is left over is shared among the others by weight. The
    level that settles this is the highest one found by capping sources one
    after another, those with the least room for their weight first. Works on
    one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.select("*", place.alias("source_id"), weight.alias("weight"), (F.col("source_size") * most).alias("room"))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("room") / F.col("weight"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = sources.withColumn("level", words / shares)
    level = level.withColumn("level", F.max("level").over(everything))
    return level.select("source", "source_id", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0..size-1 sends each index (uint64 arrays).

    A four-round Feistel network on the next even power of two; values that
    land outside the range are sent on until they are inside.
    """
    half = np.array([(max(int(n) - 1, 1).bit_length() + 1) // 2 for n in size], dtype=np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right * BASE + key[todo] + np.uint64(turn)) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo]]
    return out


def _slots(sources: DataFrame, shards: int) -> DataFrame:
    """One row per block that the mix takes: shard, source_id, block and turn (which pass over the source)."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chance = np.random.default_rng(zlib.crc32((row["source"] or "").encode()))
                drawn, given, first = row["draws"], 0, 0
                for lo in range(0, shards, 4096):
                    n = min(4096, shards - lo)
                    here = int(chance.binomial(drawn - given, n / (shards - lo))) if lo + n < shards else drawn - given
                    own = chance.multinomial(here, [1 / n] * n)
                    firsts = first + np.concatenate([[0], np.cumsum(own)[:-1]])
                    given, first = given + here, first + here
                    yield pa.RecordBatch.from_pydict({
                        "source_id": [row["source_id"]] * n, "blocks": [row["blocks"]] * n,
                        "shard": range(lo, lo + n), "first": firsts, "count": own,
                    })

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, blocks, source = (batch.column(c).to_numpy().astype(np.uint64) for c in ("slot", "blocks", "source_id"))
            turn = slot // blocks
            block = permuted(slot % blocks, blocks, mix(source * BASE + turn + np.uint64(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("source_id"), pa.array(block.astype(np.int64)), pa.array(turn.astype(np.int64))],
                ["shard", "source_id", "block", "turn"],
            )

    drawn = sources.where("draws > 0").select("source", "source_id", "blocks", "draws").mapInArrow(
        counts, "source_id bigint, blocks bigint, shard bigint, first bigint, count bigint"
    )
    slots = drawn.where("count > 0").repartition("source_id", "shard").select(
        "shard", "source_id", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("slot")
    )
    return slots.mapInArrow(places, "shard bigint, source_id bigint, block bigint, turn bigint")


def draw_mixture(sized: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Draw the mix. Returns the documents with their source's size and target, and the pieces taken.

    A piece is (shard, turn, row, first_word, end_word): a document's part of
    one drawn block. ``sized`` is a stored table as made by ``with_sizes``.
    Reruns over the same documents agree.
    """
    sources = source_targets(sized)
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0)
    sources = stage(
        sources.select("*", F.col("source_id").cast("bigint").alias("id"), blocks.cast("bigint").alias("blocks"), draws.cast("bigint").alias("draws"))
        .drop("source_id").withColumnRenamed("id", "source_id"), "mix_sources")
    rows, total = sized.count(), sources.agg(F.sum("draws")).first()[0] or 0

    own = sources.select(F.col("source").alias("name"), "source_id", "source_size", "target")
    documents = sized.join(own, sized["source"].eqNullSafe(own["name"])).drop("name")
    # Running sums in two steps, over about as many buckets as a bucket has rows.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(math.isqrt(rows) + 1))
    documents = documents.withColumn("bucket", bucket)
    before = documents.groupBy("source_id", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("source_id", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_id", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = documents.withColumn("end", F.sum("size").over(inside)).join(before, ["source_id", "bucket"])
    placed = placed.withColumn("end", F.col("end") + F.col("before")).withColumn("start", F.col("end") - F.col("size"))

    touched = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    parts = placed.where("size > 0").select("row", "source_id", "start", "end", touched.alias("block"))
    first = F.greatest(F.col("block") * block_words, "start") - F.col("start")
    last = F.least((F.col("block") + 1) * block_words, "end") - F.col("start")
    parts = parts.select("row", "source_id", "block", first.alias("first_word"), last.alias("end_word"))
    pieces = parts.join(_slots(sources, -(-total // SHARD_BLOCKS)), ["source_id", "block"])
    return documents.select("row", "doc_id", "size", "source_size", "target"), pieces.select("shard", "turn", "row", "first_word", "end_word")


def mixture_shares(documents: DataFrame) -> DataFrame:
    """How much of each document the mix takes, one row per input row.

    Reads ``doc_id``, ``text`` and ``source``; returns doc_id, size (its
    words), source_size, target (of its source, in words) and taken (words the
    mix takes of it, repeats counted). A null text has no words and is never
    taken. Null is a source of its own. An empty table gives an empty result.
    """
    sized = stage(with_sizes(documents.select("doc_id", "text", "source").withColumn("row", F.monotonically_increasing_id())), "mix_sizes")
    shares, pieces = draw_mixture(sized)
    taken = pieces.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return shares.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: for each pass over a source, what that pass takes of each document.

    Rows have all columns of ``documents``. A document taken whole keeps its
    text as it is; of one taken in part, the taken stretches stay, in order.
    ``n_chars``, where present, is brought up to date. A document taken in
    several passes appears once for each.
    """
    numbered = stage(documents.withColumn("__row", F.monotonically_increasing_id()), "mix_input")
    sized = with_sizes(numbered.select("doc_id", "text", "source", F.col("__row").alias("row")))
    _, pieces = draw_mixture(stage(sized, "mix_sizes"))
    spans = pieces.groupBy("row", "turn").agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("__spans"))
    spans = spans.select(F.col("row").alias("__row"), "__spans")
    chosen = numbered.join(spans, "__row").drop("__row")
    fields = [f for f in chosen.schema.fields if f.name != "__spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("__spans"), strict=True):
                data = text.as_py().encode()
                starts, _ = _word_starts(pa.array([text.as_py()]))
                bounds = [0, *starts[1:].tolist(), len(data)]
                texts.append(b"".join(data[bounds[s["first_word"]] : bounds[s["end_word"]]] for s in spans.as_py()).decode())
            columns = {f.name: batch.column(f.name) for f in fields} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    mixed = chosen.mapInArrow(cut, documents.schema)
    return mixed.withColumn("n_chars", F.length("text").cast(mixed.schema["n_chars"].dataType)) if "n_chars" in mixed.columns else mixed


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """Each document's part in the mix of all ``documents`` by source weight."""
    return mixture_shares(spark.read.parquet(f"{path}/documents.parquet"))
