"""Exact copies of texts, found by composable polynomial fingerprints and confirmed piece by piece.

A text's bytes are the digits of one number, taken modulo two primes. Chunks
are hashed side by side and combined in pairs: the left hash is shifted by the
right one's length and added to it. A text of any length therefore takes
little more memory than its own bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.session import stage

PRIMES = np.array([2_147_483_647, 2_147_483_629], dtype=np.uint64)
RADIX = np.array([1_103_515_245, 1_664_525_011], dtype=np.uint64)
#: Bytes of a chunk: 255 * 2**31 * CHUNK stays exact in double precision.
CHUNK = 1024
#: Bytes of the pieces in which texts with equal fingerprints are compared.
PIECE = 1 << 16
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _digit_weights() -> np.ndarray:
    weights = np.ones((CHUNK, 2), dtype=np.uint64)
    for i in range(CHUNK - 2, -1, -1):
        weights[i] = weights[i + 1] * RADIX % PRIMES
    return weights.astype(np.float64)


WEIGHTS = _digit_weights()
#: What a hash is multiplied by when one chunk follows it.
SHIFT = WEIGHTS[0].astype(np.uint64) * RADIX % PRIMES


def fingerprint(data: bytes) -> int:
    """A 62-bit polynomial fingerprint of the bytes; only compare those of equal lengths."""
    digits = np.zeros(-(-max(len(data), 1) // CHUNK) * CHUNK, dtype=np.uint8)
    digits[len(digits) - len(data) :] = np.frombuffer(data, dtype=np.uint8)
    parts = []
    for start in range(0, len(digits), CHUNK * 1024):
        parts.append(digits[start : start + CHUNK * 1024].reshape(-1, CHUNK).astype(np.float64) @ WEIGHTS)
    hashes, shift = np.concatenate(parts).astype(np.uint64) % PRIMES, SHIFT
    while len(hashes) > 1:
        if len(hashes) % 2:
            hashes = np.concatenate([np.zeros((1, 2), dtype=np.uint64), hashes])
        hashes = (hashes[0::2] * shift + hashes[1::2]) % PRIMES
        shift = shift * shift % PRIMES
    return int(hashes[0, 0]) << 31 | int(hashes[0, 1])


def _normal_texts(column: pa.Array) -> Iterator[bytes]:
    """Texts with A-Z lower-cased, as UTF-8; null counts as empty."""
    for value in column:
        yield (value.as_py() or "").encode().translate(LOWER)


def _fingerprints(hash_text: Callable[[bytes], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(hash_text(t), len(t), hashlib.sha256(t).hexdigest()) for t in _normal_texts(batch.column("text"))]
            own = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *own], ["doc_id", "row", "fingerprint", "n_bytes", "text_sha256"]
            )

    return run


def _pieces(hash_text: Callable[[bytes], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["fingerprint", "n_bytes", "piece", "data"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []
        held = 0
        for batch in batches:
            for text in _normal_texts(batch.column("text")):
                own = hash_text(text)
                for piece, at in enumerate(range(0, len(text), PIECE)):
                    rows.append((own, len(text), piece, text[at : at + PIECE]))
                    held += len(rows[-1][3])
                    if held > 64 * PIECE:
                        yield pack(rows)
                        rows, held = [], 0
        if rows:
            yield pack(rows)

    return run


def exact_duplicates(documents: DataFrame, hash_text: Callable[[bytes], int] = fingerprint) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id,
    keep_id (largest doc_id of the group), group_size, kept (true for exactly
    one row of each group, one with keep_id) and text_sha256 of the lower-cased
    text.

    A null text counts as empty, and all empty texts are copies of each other.
    Null doc_ids rank below all others. Other columns are ignored. An empty
    table gives an empty result.

    Texts with equal fingerprints are compared piece by piece: for each piece
    of a group, the least and the greatest value must be the same. Groups in
    which they differ are split by SHA-256.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    prints = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _fingerprints(hash_text), "doc_id bigint, row bigint, fingerprint bigint, n_bytes bigint, text_sha256 string"
    )
    key = ["fingerprint", "n_bytes"]
    prints = stage(prints, "text_fingerprints")
    repeated = prints.groupBy(*key).count().where("count > 1 AND n_bytes > 0").select(*key)
    ids = prints.join(repeated, key, "left_semi").select("doc_id").distinct()
    copies = documents.alias("d").join(ids.alias("i"), F.expr("d.doc_id <=> i.doc_id"), "left_semi")
    pieces = copies.mapInArrow(_pieces(hash_text), "fingerprint bigint, n_bytes bigint, piece bigint, data binary")
    differ = pieces.groupBy(*key, "piece").agg(F.min("data").alias("x"), F.max("data").alias("y")).where("x <> y")
    differ = stage(differ.select(*key).distinct().withColumn("other", F.lit(True)), "fingerprint_clashes")
    prints = prints.join(differ, key, "left").withColumn("other", F.when(F.col("other"), F.col("text_sha256")).otherwise(""))
    groups = prints.groupBy(*key, "other").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    return prints.join(groups, [*key, "other"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents left when one row stays of each group of exact copies, with all their columns.

    Follows ``exact_duplicates``. Only where rows that share a doc_id differ in
    their fate are texts hashed again to tell those rows apart.
    """
    found = stage(exact_duplicates(documents), "exact_copies")
    fates = found.groupBy("doc_id").agg(F.sum(F.col("kept").cast("int")).alias("kept_rows"), F.count("*").alias("n_rows"))
    fates = fates.where("kept_rows > 0").select(F.col("doc_id").alias("kept_doc_id"), (F.col("kept_rows") < F.col("n_rows")).alias("mixed"))

    def chosen(condition: str) -> DataFrame:
        return documents.join(fates.where(condition), documents["doc_id"].eqNullSafe(F.col("kept_doc_id")), "left_semi")

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), letters, letters.lower()), 256)
    stays = found.where("kept").select(F.col("doc_id").alias("kept_doc_id"), F.col("text_sha256").alias("kept_sha256"))
    mixed = chosen("mixed").withColumn("__sha256", digest)
    same = mixed["doc_id"].eqNullSafe(stays["kept_doc_id"]) & (mixed["__sha256"] == stays["kept_sha256"])
    mixed = mixed.join(stays, same, "left_semi").dropDuplicates(["doc_id", "__sha256"]).drop("__sha256")
    return chosen("NOT mixed").unionByName(mixed)


def exact_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Exact-copy groups of all ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
