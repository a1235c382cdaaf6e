"""Phrases whose words belong together, mined by Toivonen's method.

A sample of the texts proposes phrases. One pass over all texts then counts
those exactly, and with them the negative border: every phrase that was not
proposed though both of its parts, without the last and without the first word,
were. If a phrase of the border turns out to be frequent, longer ones that
contain it may have been missed; further passes count these until none is left.

Which phrases were proposed is kept in a set of bits of fixed size. A phrase
that shares another one's bit is only counted in vain. Phrases are told apart by
63-bit hashes: with a billion different phrases, of which ten million are
frequent, the chance that any frequent one shares its hash is one in a thousand.
A last pass fetches the words of each frequent phrase from a text that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.textscan import LOWER, STEP, buffers, mix, segments, slices
from routewise.session import stage

#: Characters that end a piece, and those that only end a word.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[0x20, 0x09]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
LONGEST = 4
#: Bits of a set of phrases: 32 MB, whatever the size of the corpus.
SET_BITS = 28
#: Phrase hashes counted together before they are sent on.
COUNTED_TOGETHER = 2_500_000
#: Rows of a batch of counts.
BATCH_ROWS = 1 << 18
#: Bytes of text scanned together.
TEXT_TOGETHER = 1 << 21
#: Join keys that many phrases share, such as a common first word, are dealt to so many places.
SPREAD = 16


class PhraseSet:
    """A set of phrase hashes, one bit each; it may hold others by chance but never lacks one."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseSet:
        """The set of all ``phrase`` hashes of a table, built where its rows are; the driver gets the bits alone."""
        # Spark's bitmaps count from 1.
        place = F.col("phrase").bitwiseAND((1 << SET_BITS) - 1) + 1
        chunks = phrases.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("chunk")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")
        )
        bits = np.zeros(1 << SET_BITS - 3, dtype=np.uint8)
        for chunk, own in chunks.collect():
            bits[(chunk - 1) * len(own) : chunk * len(own)] = np.frombuffer(own, dtype=np.uint8)
        return cls(bits)

    def __reduce__(self):
        """Goes to the tasks compressed: most sets have few bits."""
        return _unpacked, (pa.compress(self.bits, "zstd", asbytes=True),)

    def __or__(self, other: PhraseSet) -> PhraseSet:
        return PhraseSet(self.bits | other.bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64((1 << SET_BITS) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _unpacked(bits: bytes) -> PhraseSet:
    return PhraseSet(np.frombuffer(pa.decompress(bits, 1 << SET_BITS - 3, "zstd"), dtype=np.uint8))


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class _Block:
    """The words of a few texts, and hashes of their phrases of each length with the language mixed in.

    ``phrases[n]`` has the phrases of n + 1 words by their first word, and
    ``whole[n]`` tells which of them lie within one piece. The lowest bit of a
    hash is left free. ``tag`` is a 16-bit hash of each text.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = buffers(batch.column("text"))
        words, self.starts, self.ends = segments(data, offsets, ENDS_WORD[data], LOWER)
        self.text = LOWERED[data].tobytes()
        self.row = np.searchsorted(offsets, self.starts, side="right") - 1
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
        piece = np.cumsum(ENDS_PIECE[data])[self.starts] if len(words) else self.starts
        joined = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        seeds = np.array([_seed(x) for x in self.langs], dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words)])
        places = np.searchsorted(self.starts, offsets)
        self.tag = (mix(sums[places[1:]] - sums[places[:-1]]) >> np.uint64(48)).astype(np.uint16)
        self.phrases, self.whole = [mix(words ^ seeds[self.lang[self.row]]) & ~np.uint64(1)], [np.ones(len(words), dtype=bool)]
        for n in range(1, LONGEST):
            left = max(len(words) - n, 0)
            self.phrases.append(mix(self.phrases[-1][:left] * STEP + words[n:]) & ~np.uint64(1))
            self.whole.append(self.whole[-1][:left] & joined[n - 1 :])

    def spell(self, first: int, n_words: int) -> str:
        return b" ".join(self.text[self.starts[i] : self.ends[i]] for i in range(first, first + n_words)).decode()


def _hash_counts(proposed: PhraseSet | None, counted: PhraseSet | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the proposed phrases and their negative border, or all phrases if there is no proposal.

    Leaves out what an earlier pass counted, for which ``counted`` was proposed.
    ``missed`` marks border phrases that longer ones could contain, and ``tag`` is
    that of a text with the phrase.
    """

    def pack(found: list[np.ndarray], tags: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        phrases = np.concatenate(found)
        found.clear()
        order = np.argsort(phrases)
        phrases = phrases[order]
        first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]])[: len(phrases)])
        counts, own = np.diff(first, append=len(phrases)), phrases[first]
        columns = [(own & ~np.uint64(1)).view(np.int64), (own & np.uint64(1)).astype(bool), np.concatenate(tags)[order[first]].astype(np.int32), counts]
        del phrases, order
        for start in range(0, len(own), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c[start : start + BATCH_ROWS]) for c in columns], ["phrase", "missed", "tag", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, tags, size = [], [], 0
        for batch in batches:
            for part in slices(batch, "text", TEXT_TOGETHER):
                block = _Block(part)
                word_tags = block.tag[block.row]
                within = [s.holds(block.phrases[0]) for s in (proposed, counted) if s]
                for n, (phrases, chosen) in enumerate(zip(block.phrases, block.whole)):
                    if n and proposed:
                        parts = [w[:-1] & w[1:] for w in within]
                        chosen = chosen & parts[0][: len(chosen)] & (~parts[1][: len(chosen)] if counted else True)
                        within = [s.holds(phrases) & block.whole[n] for s in (proposed, counted) if s]
                    elif counted:
                        continue
                    own = phrases[chosen]
                    if proposed and n < LONGEST - 1:
                        own = own | ~within[0][chosen]
                    found.append(own)
                    tags.append(word_tags[: len(chosen)][chosen])
                    size += len(own)
                if size > COUNTED_TOGETHER:
                    yield from pack(found, tags)
                    found, tags, size = [], [], 0
        if found:
            yield from pack(found, tags)

    return run


def _in_text(phrases: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """A hash of a phrase together with the tag of a text."""
    return mix(phrases ^ (tags.astype(np.uint64) << np.uint64(1)))


def _tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases, tags = (batch.column(c).to_numpy() for c in ("phrase", "tag"))
        yield pa.RecordBatch.from_arrays([pa.array(_in_text(phrases.view(np.uint64), tags).view(np.int64))], ["phrase"])


def _spellings(wanted: PhraseSet) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words of the phrases that are wanted from these texts, and under an empty phrase each language's number of words."""
    names, kinds = ["phrase", "lang", "words", "size", "count"], (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_TOGETHER):
                block = _Block(part)
                word_tags = block.tag[block.row]
                n_words = np.bincount(block.lang[block.row], minlength=len(block.langs)).tolist()
                rows = [(None, lang, "", 0, n) for lang, n in zip(block.langs, n_words)]
                for n, (phrases, whole) in enumerate(zip(block.phrases, block.whole)):
                    at = np.flatnonzero(whole & wanted.holds(_in_text(phrases, word_tags[: len(phrases)])))
                    own, first = np.unique(phrases[at], return_index=True)
                    rows += [(key, block.langs[block.lang[block.row[i]]], block.spell(i, n + 1), n + 1, None) for key, i in zip(own.view(np.int64).tolist(), at[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def frequent_phrases(texts: DataFrame, least: int = 30, sample: float = 0.1) -> DataFrame:
    """All phrases of 1 to 4 words that occur ``least`` times or more in a language: lang, phrase, size and count.

    ``texts`` has lang and text, neither null. A row with an empty phrase and
    size 0 gives each language's number of words. ``sample`` is the share of
    texts that proposes phrases; the result is the same for any share.
    """

    def frequent(rows: DataFrame, at_least: int, proposed: PhraseSet | None, counted: PhraseSet | None = None) -> DataFrame:
        counts = rows.mapInArrow(_hash_counts(proposed, counted), "phrase bigint, missed boolean, tag int, count bigint")
        total = counts.groupBy("phrase", "missed").agg(F.sum("count").alias("count"), F.min("tag").alias("tag"))
        return stage(total.where(F.col("count") >= at_least), "phrase_counts")

    proposed = PhraseSet.of(frequent(texts.sample(sample, seed=1), max(2, int(least * sample / 2)), None))
    found = frequent(texts, least, proposed)
    known = found
    while not found.where("missed").isEmpty():
        wider = proposed | PhraseSet.of(found)
        found = frequent(texts, least, wider, proposed)
        proposed, known = wider, known.unionByName(found)
    spelt = stage(texts.mapInArrow(_spellings(PhraseSet.of(known.mapInArrow(_tagged, "phrase bigint"))), "phrase bigint, lang string, words string, size int, count bigint"), "phrase_words")
    words = spelt.where("phrase IS NOT NULL").groupBy("phrase").agg(F.min(F.struct("lang", "words", "size")).alias("own"))
    counts = known.join(words, "phrase").select("own.lang", F.col("own.words").alias("phrase"), "own.size", "count")
    totals = spelt.where("phrase IS NULL").groupBy("lang").agg(F.sum("count").alias("count"))
    return stage(counts.unionByName(totals.selectExpr("lang", "'' AS phrase", "0 AS size", "count")), "phrases")


def _part_counts(cuts: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Adds the count of each cut's ``part``. Single words, which many phrases share, are dealt to several places."""
    shared = F.instr(part, " ") == 0
    cuts = cuts.withColumn("place", F.when(shared, F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).otherwise(0).cast("int"))
    places = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    counts = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name), F.explode(places).alias("place"))
    return cuts.join(counts, ["lang", part, "place"]).drop("place")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart.

    ``documents`` has text and lang; other columns are ignored. A-Z are
    lower-cased. Texts are split into pieces at line ends and any of ``.,;:!?``,
    and pieces into words at spaces and tabs. A null text counts as empty, a null
    lang as ``und``. Repeated rows count each time.

    A phrase of 2 to 4 words that occurs a >= ``least`` times is cut in two at
    each gap. With l and r occurrences of the parts the cut scores
    2,000,000 * a / (l + r), rounded down, and the lowest score counts; of equal
    ones, that of the first gap. A phrase is left out if a longer one contains it
    and occurs at least 80% as often. Returns the first ``top`` phrases of each
    language by score, a and phrase: lang, rank, phrase, a, l, r, n (the
    language's words) and score.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(texts, least)
    phrases = counts.where("size > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    cuts = _part_counts(_part_counts(cuts, counts, "head", "l"), counts, "tail", "r")
    # Decimals hold the products exactly.
    score = F.expr("2000000BD * CAST(a AS DECIMAL(20, 0)) div CAST(l + r AS DECIMAL(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    longer = phrases.where("size > 2").select("lang", F.expr(f"explode({inner})").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = F.expr("longer IS NULL OR 100BD * CAST(longer AS DECIMAL(20, 0)) < 80BD * CAST(a AS DECIMAL(20, 0))")
    scored = scored.join(longer, ["lang", "phrase"], "left").where(apart).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each share of a language's phrases first, so that no task sorts them all.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, path: str) -> DataFrame:
    """Collocations of all ``documents``."""
    return collocations(spark.read.parquet(f"{path}/documents.parquet"))
