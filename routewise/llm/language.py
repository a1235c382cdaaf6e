"""Language of texts by a linear-chain conditional random field over their words.

Each word has features that speak for or against each language: its first and
last letters, a triple from its middle, and the word itself. Learned
transitions say how likely the language changes from one word to the next. The
forward-backward algorithm gives each word's chance of each language, also in
texts that mix them; a document's language is the one with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.labelled import fit_in_task, sample_of_each_label
from routewise.llm.textscan import BASE, LOWER, SPACE, buffers, mix, segments, slices

UNKNOWN = "und"
#: Words of a chain; longer texts are several chains.
CHAIN = 64
SLOTS = 1 << 16
#: Bounds of the labelled sample that the model is fitted on: texts, texts of one language, characters of a text.
SAMPLE_ROWS, LANGUAGE_ROWS, SAMPLE_CHARS = 3000, 1000, 20_000
#: A text with less fit is in no learned language. Labelled texts that were not learned from have more, even
#: short ones that are half numbers; most texts of a language left out of the sample have less.
LEAST_FIT = 0.1
#: Familiar words added to each text before its fit is judged, since a few odd words in a short text say little.
ADDED_WORDS = 2
LETTER = regex.compile(r"\p{L}")


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word's features (words x 6), and the n + 1 offsets of the texts into the words."""
    data, offsets = buffers(column)
    hashes, starts, ends = segments(data, offsets, SPACE[data], LOWER)
    value = np.append(LOWER[data], np.uint64(0))

    def letters(first: np.ndarray, count: int) -> np.ndarray:
        found = np.zeros(len(starts), dtype=np.uint64)
        for k in range(count):
            at = first + k
            found = found * BASE + np.where((at >= starts) & (at < ends), value[np.clip(at, 0, len(data))], np.uint64(1))
        return found

    kinds = [letters(starts, 2), letters(starts, 3), letters(ends - 2, 2), letters(ends - 3, 3), letters((starts + ends) // 2 - 1, 3), hashes]
    slots = [(mix(h + np.uint64(i + 1)) % np.uint64(SLOTS)).astype(np.int32) for i, h in enumerate(kinds)]
    return np.stack(slots, axis=1), np.searchsorted(starts, offsets)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, their weight for each feature slot, the scores of changing from one to another, and how familiar each slot is."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray
    familiar: np.ndarray

    def posteriors(self, slots: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each language for each word of the chains, and expected changes between neighbours.

        ``slots`` is chains x words x features; ``filled`` marks the words that exist, which come first.
        """
        scores = self.weights[slots].sum(axis=2)
        fit = np.exp(scores - scores.max(axis=-1, keepdims=True)) + 1e-12
        change = np.exp(self.changes)
        ahead, back = np.empty_like(fit), np.ones_like(fit)
        ahead[:, 0] = _normal(fit[:, 0])
        for t in range(1, fit.shape[1]):
            ahead[:, t] = _normal(ahead[:, t - 1] @ change * fit[:, t])
        moves = np.zeros_like(change)
        for t in range(fit.shape[1] - 2, -1, -1):
            coming = fit[:, t + 1] * back[:, t + 1]
            back[:, t] = np.where(filled[:, t + 1, None], _normal(coming @ change.T), 1)
            both = ahead[:, t, :, None] * change * coming[:, None, :]
            moves += (both / both.sum(axis=(1, 2), keepdims=True) * filled[:, t + 1, None, None]).sum(axis=0)
        return _normal(ahead * back), moves


def chains(slots: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into chains: slots (chains x CHAIN x features), which words exist, and each chain's text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // CHAIN)
    inside = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    chain = np.repeat(np.cumsum(counts) - counts, sizes) + inside // CHAIN
    out = np.zeros((counts.sum(), CHAIN, slots.shape[1]), dtype=slots.dtype)
    filled = np.zeros(out.shape[:2], dtype=bool)
    out[chain, inside % CHAIN], filled[chain, inside % CHAIN] = slots, True
    return out, filled, np.repeat(np.arange(len(sizes)), counts)


def familiarity(slots: np.ndarray, labels: np.ndarray, odd: np.ndarray, languages: int) -> np.ndarray:
    """How much likelier each feature slot is in each language than by chance, as a logarithm.

    ``slots`` is words x features; ``labels`` has each word's language, and
    ``odd`` tells the texts apart in two halves. The unit is what a text of the
    language has on average when judged by the half that it is not in, so that
    languages with many and with few texts have the same scale.
    """
    table = np.zeros((SLOTS, languages))
    for k in range(languages):
        halves = [slots[(labels == k) & (odd == half)] for half in (False, True)]
        counts = [np.bincount(half.ravel(), minlength=SLOTS) for half in halves]
        own, first, second = (np.log((c + 0.1) / (c.sum() / SLOTS + 0.1)) for c in (counts[0] + counts[1], *counts))
        usual = (counts[0] @ second + counts[1] @ first) / max(1, counts[0].sum() + counts[1].sum())
        table[:, k] = own / max(usual, 0.1)
    return table


def fit_languages(sample: pa.Table, passes: int = 4, batch: int = 256) -> LanguageModel:
    """Fit on a sample of ``text`` and ``label``.

    Every word has its text's language, in short texts and in the ends of long
    ones too. So that changes can be learned, the second half of every other
    full chain is swapped with that of another one.
    """
    languages = sorted(set(sample.column("label").to_pylist()))
    model = LanguageModel(languages, np.zeros((SLOTS, len(languages))), np.zeros((len(languages),) * 2), np.zeros((SLOTS, len(languages))))
    if not languages:
        return model
    labels = np.searchsorted(languages, sample.column("label").to_pylist())
    slots, filled, text = chains(*word_features(sample.column("text").combine_chunks()))
    whose = np.repeat(text[:, None], CHAIN, axis=1)[filled]
    model.familiar = familiarity(slots[filled], labels[whose], whose % 2 == 1, len(languages))
    if len(languages) < 2:
        return model
    chance = np.random.default_rng(7)
    gold = np.repeat(labels[text, None], CHAIN, axis=1)
    full = np.flatnonzero(filled.all(axis=1))
    swapped = chance.permutation(full)[: len(full) // 2]
    for x in (slots, gold):
        x[swapped, CHAIN // 2 :] = x[np.roll(swapped, 1), CHAIN // 2 :]
    weight_size, change_size = np.full(model.weights.shape, 1e-4), np.full(model.changes.shape, 1e-4)
    one = np.eye(len(languages))
    for _ in range(passes):
        for own in np.array_split(chance.permutation(len(gold)), -(-len(gold) // batch)):
            seen, moves = model.posteriors(slots[own], filled[own])
            error = (one[gold[own]] - seen) * filled[own, :, None] / len(own)
            flat = slots[own].reshape(-1)
            each = np.repeat(error.reshape(-1, len(languages)), slots.shape[2], axis=0)
            slope = np.stack([np.bincount(flat, each[:, k], SLOTS) for k in range(len(languages))], axis=1)
            pairs = gold[own, :-1] * len(languages) + gold[own, 1:]
            real = np.bincount(pairs[filled[own, 1:]], minlength=len(languages) ** 2).reshape(moves.shape)
            turn = (real - moves) / len(own) - 1e-3 * model.changes
            weight_size += slope**2
            change_size += turn**2
            model.weights += 0.3 * slope / np.sqrt(weight_size)
            model.changes += 0.3 * turn / np.sqrt(change_size)
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text, one row per input row.

    Reads ``doc_id`` and ``text``; returns doc_id, lang_pred (a learned
    language), score (its share of the words, 0 to 1) and fit (how familiar the
    words are in the languages found for them: about 1 for texts like the
    learned ones, 0 or less for long ones of chance words). A null text, one without a letter, and
    any text when nothing was learned get ``und`` and a score and fit of 0. Ties go to the language that sorts first. Repeated rows are
    judged alike; other columns are ignored.
    """
    light = LanguageModel(model.languages, model.weights.astype(np.float32), model.changes.astype(np.float32), model.familiar.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shares, fit = np.zeros((len(part), max(len(light.languages), 1))), np.zeros(len(part))
                slots, filled, text = chains(*word_features(part.column("text")))
                for at in range(0, len(text) if light.languages else 0, 4096):
                    own = slice(at, at + 4096)
                    seen = light.posteriors(slots[own], filled[own])[0] * filled[own, :, None]
                    np.add.at(shares, text[own], seen.sum(axis=1))
                    np.add.at(fit, text[own], (light.familiar[slots[own]].mean(axis=2) * seen).sum(axis=(1, 2)))
                known = np.array([bool(light.languages and LETTER.search(t or "")) for t in part.column("text").to_pylist()], dtype=bool)
                names = np.array([*light.languages, UNKNOWN], dtype=object)[np.where(known, shares.argmax(axis=1), -1)]
                words = np.maximum(shares.sum(axis=1), 1e-9)
                score, fit = np.where(known, shares.max(axis=1) / words, 0.0), np.where(known, (fit + ADDED_WORDS) / (words + ADDED_WORDS), 0.0)
                columns = [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(fit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "fit"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double, fit double")


def held_out(folds: int):
    """Whether a document is never learned from: one in ``folds``, by checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Fit on a bounded sample, even over languages, of the documents that name their language and are not held out."""
    known = documents.where(~held_out(5)).select("doc_id", "text", F.col("lang").alias("label"))
    return fit_in_task(sample_of_each_label(known, SAMPLE_ROWS, LANGUAGE_ROWS, SAMPLE_CHARS), fit_languages)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted languages of all ``documents``, and which of them the model has not learned from."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    found = predict_languages(documents, learn_languages(documents))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")
