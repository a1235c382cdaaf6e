"""Text quality: fixed rules on repetition and length, and a logistic regression on hashed n-grams.

The model's features are the shares that hashed words, word pairs and byte
triples have in a text. Its score is therefore a mean of learned weights, and
a batch is scored by table lookups and sums. A second, one-dimensional fit on
texts set aside turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.labelled import labelled_sample
from routewise.llm.textscan import BASE, SPACE, STEP, buffers, mix, segments, slices

LEAST_WORDS = 50
#: Percentage of a text's words that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: A text is kept if its calibrated probability of good quality is this or more.
LEAST_PROBABILITY = 0.5
#: Bounds of the labelled sample that the model is fitted on.
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 20_000
SLOTS = 1 << 15
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
RULE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _within(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def _of_rows(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes made different for different rows, so that equal values are repeats within one row."""
    return mix(hashes + np.repeat(np.arange(1, len(offsets), dtype=np.uint64), np.diff(offsets)) * BASE)


def rule_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, one value per text; null has none.

    n_words; word_chars, the characters in words; n_symbols, those that are one
    of ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in three-word windows found twice or more.
    """
    data, offsets = buffers(column)
    hashes, starts, _ = segments(data, offsets, SPACE[data])
    words = np.searchsorted(starts, offsets)
    lines, line_starts, line_ends = segments(data, offsets, data == 10)
    filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
    has_word = filled[line_ends] > filled[line_starts]
    lines, line_starts = lines[has_word], line_starts[has_word]
    line_offsets = np.searchsorted(line_starts, offsets)
    first = np.zeros(len(lines), dtype=bool)
    first[np.unique(_of_rows(lines, line_offsets), return_index=True)[1]] = True

    repeated = np.zeros(len(hashes) + 2, dtype=bool)
    if len(hashes) > 2:
        rows = np.repeat(np.arange(len(column)), np.diff(words))
        windows = mix(mix(hashes[:-2] * STEP + hashes[1:-1]) * STEP + hashes[2:]) + rows[:-2].astype(np.uint64) * BASE
        whole = np.flatnonzero(rows[:-2] == rows[2:])
        _, back, times = np.unique(windows[whole], return_inverse=True, return_counts=True)
        again = whole[times[back] > 1]
        for k in range(3):
            repeated[again + k] = True
    return {
        "n_words": np.diff(words),
        "word_chars": _within(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _within(SYMBOLS[data], offsets),
        "n_dup_lines": _within(~first, line_offsets),
        "n_repeat_words": _within(repeated[: len(hashes)], words),
    }


def _runs(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which positions start a run of ``size`` within their text, and the texts' offsets into those."""
    starts = np.ones(offsets[-1], dtype=bool)
    for k in range(1, size):
        last = offsets[1:] - k
        starts[last[last >= offsets[:-1]]] = False
    return starts, np.concatenate([[0], np.cumsum(starts)])[offsets]


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and character triples, the slot of every occurrence and the n + 1 offsets of the texts into them."""
    data, offsets = buffers(column)
    hashes, starts, _ = segments(data, offsets, SPACE[data])
    words = np.searchsorted(starts, offsets)
    yield (hashes % np.uint64(SLOTS)).astype(np.int64), words
    pairs, of_texts = _runs(words, 2)
    joined = mix(hashes * STEP + np.roll(hashes, -1))[pairs] % np.uint64(SLOTS)
    yield joined.astype(np.int64) + SLOTS, of_texts
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    triples, of_texts = _runs(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets], 3)
    # A code point has 21 bits.
    joined = (chars << np.uint64(42) | np.roll(chars, -1) << np.uint64(21) | np.roll(chars, -2))[triples] * BASE
    yield (joined >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64) + 2 * SLOTS, of_texts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class QualityModel:
    """Weights of the hashed features, and the slope and offset of the calibrated score."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, column: pa.Array) -> np.ndarray:
        total = np.zeros(len(column))
        for slots, offsets in features(column):
            sums = np.concatenate([[0], np.cumsum(self.weights[slots], dtype=np.float64)])
            total += np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1)
        return total

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(self.slope * self.scores(column) + self.offset)


def fit_quality(sample: pa.Table, steps: int = 120) -> QualityModel:
    """Fit on four fifths of a sample of ``text`` and ``label`` (1: good), calibrate on the rest.

    Without both labels in the sample every text gets the share of good ones,
    or a probability of one if the sample is empty.
    """
    labels = sample.column("label").to_numpy().astype(np.float64)
    texts = sample.column("text").combine_chunks() if len(sample) else pa.array([], pa.string())
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(3 * SLOTS, dtype=np.float32), offset=50.0 if labels.all() else -50.0)
    aside = np.arange(len(labels)) % 5 == 4
    fitted, y = texts.filter(pa.array(~aside)), labels[~aside]
    rows, slots, shares = [], [], []
    for own, offsets in features(fitted):
        sizes = np.diff(offsets)
        key = np.repeat(np.arange(len(y)), sizes) * (3 * SLOTS) + own[: offsets[-1]]
        key, times = np.unique(key, return_counts=True)
        rows.append(key // (3 * SLOTS))
        slots.append(key % (3 * SLOTS))
        shares.append(times / sizes[rows[-1]])
    rows, slots, shares = (np.concatenate(x) for x in (rows, slots, shares))
    weights, bias = np.zeros(3 * SLOTS + 1), 0.0
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = balance * (_sigmoid(np.bincount(rows, weights[slots] * shares, len(y)) + bias) - y) / len(y)
        slope = np.append(np.bincount(slots, error[rows] * shares, 3 * SLOTS), error.sum()) + 1e-7 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.5 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        bias = weights[-1]
    model = QualityModel(weights[:-1].astype(np.float32))
    score, y = model.scores(texts.filter(pa.array(aside))) + bias, labels[aside]
    centre, spread = score.mean(), score.std() or 1.0
    x, a, b = (score - centre) / spread, 1.0, 0.0
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        p = _sigmoid(a * x + b)
        v = p * (1 - p) + 1e-6
        hessian = np.array([[(v * x * x).sum() + 1e-3, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-3]])
        a, b = np.array([a, b]) - np.linalg.solve(hessian, [((p - target) * x).sum(), (p - target).sum()])
    return QualityModel(model.weights, a / spread, b + a * (bias - centre) / spread)


def judge_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Apply the fixed rules and the model to every text, one row per input row.

    Reads ``doc_id`` and ``text``; returns doc_id, the columns of
    ``rule_counts``, base_failed (too few words, or too many repeated ones),
    probability (of good quality) and kept (rules passed and the probability
    reaches LEAST_PROBABILITY). A null or empty text has no words and fails.
    Repeated rows are judged alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = rule_counts(part.column("text"))
                failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
                chance = model.probabilities(part.column("text"))
                found = [*(pa.array(counts[c], pa.int64()) for c in RULE_COLUMNS), pa.array(failed), pa.array(chance)]
                kept = pa.array(~failed & (chance >= LEAST_PROBABILITY))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found, kept], ["doc_id", *RULE_COLUMNS, "base_failed", "probability", "kept"])

    columns = ", ".join(f"{c} bigint" for c in RULE_COLUMNS)
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id bigint, {columns}, base_failed boolean, probability double, kept boolean"
    )


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of all ``documents``, learned from those that ``labels`` rates."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    labels = spark.read.parquet(f"{path}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("label"))
    # Drawn before the join, so that only the sample's texts are looked up.
    drawn = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return judge_quality(documents, fit_quality(labelled_sample(documents.join(drawn, "doc_id"), SAMPLE_ROWS, SAMPLE_CHARS)))
