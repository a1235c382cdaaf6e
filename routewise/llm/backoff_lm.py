"""Scoring texts with a word model learned from the same corpus: a weighted automaton that backs off.

The automaton has a state for every word that was read last. An arc leads on
for each word seen after it in training; for any other word the failure arc
falls back to the state without memory, which knows single words only. Weights
make the arcs of each state sum to one. Since a state is the last word, the
states along a text are known at once, and its score is a sum over them.

The automaton grows with the corpus and is never in one place. Texts are
handled in blocks of some millions of words. Each block asks for the counts of
its own words and word pairs, and gets back what it needs to walk its texts.
Counts travel packed, and only once per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.language import held_out
from routewise.llm.textscan import BASE, STEP, mix, slices, words
from routewise.session import stage

#: Added to the count of every word, seen or not.
ADDED = 0.1
#: Bytes of text in a block.
BLOCK_BYTES = 1 << 24
#: What stands for the end of a text, and for the state before its first word.
END = np.uint64(0x5EED_0F_7E47_E0D5)
#: Classes of states by how often they were left in training, in powers of two, and bins of probability ratios.
CLASSES, BINS = 40, 80
BLOCK_COLUMNS = "block bigint, doc_ids array<bigint>, held array<boolean>, ends array<bigint>, words binary, tokens binary"


def _blocks(documents: DataFrame) -> DataFrame:
    """Texts as blocks: the block's distinct words (hashes), and its texts as compressed indexes into them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                hashes, offsets = words(part.column("text"))
                stream = np.insert(hashes, offsets[1:], END)
                distinct, tokens, times = np.unique(stream, return_inverse=True, return_counts=True)
                frequent = np.argsort(-times, kind="stable")
                place = np.empty(len(frequent), dtype=np.uint32)
                place[frequent] = np.arange(len(frequent), dtype=np.uint32)
                row = {
                    "block": part.column("part")[0].as_py() * (1 << 32) + number,
                    "doc_ids": part.column("doc_id").to_pylist(), "held": part.column("held").to_pylist(),
                    "ends": (offsets[1:] + np.arange(1, len(offsets))).tolist(), "words": distinct[frequent].tobytes(),
                    "tokens": zlib.compress(np.ascontiguousarray(place[tokens].view(np.uint8).reshape(-1, 4).T).tobytes(), 1),
                }
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                    ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary()),
                ]))

    own = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out(10).alias("held"))
    return own.withColumn("part", F.spark_partition_id()).mapInArrow(run, BLOCK_COLUMNS)


class _Block:
    """A block's texts as word indexes, the index of the word before each, and its distinct pairs."""

    def __init__(self, row: dict) -> None:
        self.row, self.words = row, np.frombuffer(row["words"], dtype=np.uint64)
        planes = np.frombuffer(zlib.decompress(row["tokens"]), dtype=np.uint8)
        self.tokens = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()
        self.before = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        self.sizes = np.diff(np.concatenate([[0], row["ends"]]))
        self.learned = np.repeat(~np.array(row["held"], dtype=bool), self.sizes)
        pairs = mix(self.words[self.before] * STEP + BASE) + self.words[self.tokens]
        self.pairs, self.pair_at = np.unique(mix(pairs), return_inverse=True)
        self.order = np.argsort(self.words)


def _requests(blocks: DataFrame, buckets: int) -> DataFrame:
    """What each block asks of each bucket: the sorted hashes of words (size 1) and pairs (size 2), with its own training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch.slice(row, 1).to_pylist()[0])
                single = np.bincount(block.tokens, block.learned, len(block.words))[block.order]
                double = np.bincount(block.pair_at, block.learned, len(block.pairs))
                for size, keys, counts in ((1, block.words[block.order], single), (2, block.pairs, double)):
                    cuts = np.searchsorted(keys, _edges(buckets))
                    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array(range(buckets), pa.int64()), "block": pa.array([block.row["block"]] * buckets, pa.int64()),
                        "size": pa.array([size] * buckets, pa.int32()), "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                        "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
                    })

    return blocks.mapInArrow(run, "bucket bigint, block bigint, size int, keys binary, counts binary")


def _edges(buckets: int) -> np.ndarray:
    """Where the hashes of each bucket start, and the end of the last."""
    return np.array([min(i * (1 << 64) // buckets, (1 << 64) - 1) for i in range(buckets + 1)], dtype=np.uint64)


def _answer(table: pa.Table) -> pa.Table:
    """Counts over the whole corpus for every request of a bucket, and the bucket's training words and distinct ones."""
    out = []
    for size in (1, 2):
        rows = table.filter(pa.compute.equal(table.column("size"), size)).to_pylist()
        keys = [np.frombuffer(r["keys"], dtype=np.uint64) for r in rows]
        _, at = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_inverse=True)
        counts = np.concatenate([*(np.frombuffer(r["counts"], dtype=np.uint32) for r in rows), np.zeros(0, np.uint32)])
        totals = np.bincount(at, counts).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        for i, r in enumerate(rows):
            own = totals[at[ends[i] - len(keys[i]) : ends[i]]].astype(np.int64)
            first = size == 1 and i == 0
            out.append({
                "block": r["block"], "size": size, "bucket": r["bucket"], "totals": zlib.compress(own.tobytes(), 1),
                "n_tokens": int(totals.sum()) if first else 0, "n_types": int((totals > 0).sum()) if first else 0,
            })
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("block", pa.int64()), ("size", pa.int32()), ("bucket", pa.int64()), ("totals", pa.binary()), ("n_tokens", pa.int64()), ("n_types", pa.int64()),
    ]))


class _Walk:
    """Counts along a block's texts: of each word, of the word before it, and of the two together."""

    def __init__(self, block: _Block, answers: pa.Table, tokens: int, types: int) -> None:
        rows = sorted(answers.select(["size", "bucket", "totals"]).to_pylist(), key=lambda r: (r["size"], r["bucket"]))
        single, self_pairs = (
            np.concatenate([np.frombuffer(zlib.decompress(r["totals"]), dtype=np.int64) for r in rows if r["size"] == size]) for size in (1, 2)
        )
        counts = np.empty(len(block.words), dtype=np.int64)
        counts[block.order] = single
        self.word, self.state, self.pair = counts[block.tokens], counts[block.before], self_pairs[block.pair_at]
        self.base = (self.word + ADDED) / (tokens + ADDED * (types + 1))
        self.kind = np.ceil(np.log2(self.state + 1)).astype(np.int64)


def _ratio_counts(blocks: DataFrame, answers: DataFrame, tokens: int, types: int) -> np.ndarray:
    """How often training words were so many times likelier after their state than in general, by class of the state.

    Each word is judged as if it had not been seen there itself.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _Block(left.to_pylist()[0])
        walk = _Walk(block, right, tokens, types)
        use = block.learned & (walk.state > 1)
        ratio = (walk.pair[use] - 1) / (walk.state[use] - 1) / walk.base[use]
        place = np.where(ratio > 0, np.clip(np.round(4 * np.log2(np.maximum(ratio, 1e-9))) + 20, 1, BINS - 1), 0).astype(np.int64)
        found = np.bincount(walk.kind[use] * BINS + place, minlength=CLASSES * BINS)
        return pa.table({"at": pa.array(range(len(found)), pa.int64()), "n": pa.array(found, pa.int64())})

    seen = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, "at bigint, n bigint")
    rows = seen.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CLASSES * BINS)
    out[rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    return out.reshape(CLASSES, BINS)


def failure_weights(seen: np.ndarray) -> np.ndarray:
    """For each class of states, the failure arc's weight that makes the words seen most likely."""
    ratios = np.concatenate([[0], 2.0 ** ((np.arange(1, BINS) - 20) / 4)])
    choices = np.linspace(0.01, 0.99, 99)
    gain = (seen + np.eye(1, BINS)[0]) @ np.log(np.outer(ratios, 1 - choices) + choices)
    return choices[gain.argmax(axis=1)]


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text, one row per input row.

    Reads ``doc_id`` and ``text``. One document in ten, by checksum of its
    doc_id, is held out; the model learns from all others. A-Z are lower-cased,
    and the end of a text counts as a token. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by single-word counts, each raised by 0.1) and score
    (log10 probability by the automaton).

    A null or empty text is its end alone. Rows without doc_id are learned
    from. Repeated rows count each time; other columns are ignored. An empty
    table gives an empty result.
    """
    blocks = stage(_blocks(documents), "lm_blocks")
    requests = _requests(blocks, max(1, blocks.count()))
    answers = stage(requests.groupBy("bucket").applyInArrow(
        _answer, "block bigint, size int, bucket bigint, totals binary, n_tokens bigint, n_types bigint"), "lm_counts")
    tokens, types = answers.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_types"), F.lit(0))).first()
    answers = answers.select("block", "size", "bucket", "totals")
    weights = failure_weights(_ratio_counts(blocks, answers, tokens, types))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _Block(left.to_pylist()[0])
        walk = _Walk(block, right, tokens, types)
        fail = np.where(walk.state > 0, weights[walk.kind], 1.0)
        chance = (1 - fail) * walk.pair / np.maximum(walk.state, 1) + fail * walk.base
        starts = np.concatenate([[0], block.row["ends"][:-1]]).astype(np.int64)
        sums = [np.add.reduceat(x, starts) for x in ((walk.word > 0).astype(np.int64), np.log10(walk.base), np.log10(chance))]
        return pa.table({
            "doc_id": pa.array(block.row["doc_ids"], pa.int64()), "held_out": pa.array(block.row["held"], pa.bool_()),
            "n_tokens": pa.array(block.sizes, pa.int64()), "n_known": pa.array(sums[0]), "train_tokens": pa.array([tokens] * len(starts), pa.int64()),
            "base_score": pa.array(sums[1]), "score": pa.array(sums[2]),
        })

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        run, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of all ``documents`` by a model learned from nine in ten of them."""
    return score_texts(spark.read.parquet(f"{path}/documents.parquet"))
