"""Byte-level BPE by sentencepiece, with a model written directly from a vocabulary of ranks.

Each byte stands for one character, so sentencepiece sees plain strings: a
piece's score is its negative rank, which makes it merge in rank order, and its
id is its rank. The normaliser leaves texts as they are. Decoding maps the
pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.textscan import slices
from routewise.llm.units import UnitEncoder

#: How texts are split before merging; no token crosses a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space by the pattern's rules leaves out the four separators that Python adds.
MATCH = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
#: The character of byte 0; the others follow.
FIRST = 0x100
BYTE_TO_CHAR = {b: FIRST + b for b in range(256)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol buffer field: an integer, a 32-bit float, or bytes with their length."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def bpe_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece i is ``vocabulary[i]``; the unknown piece comes last."""
    pieces = [_field(1, v.decode("latin-1").translate(BYTE_TO_CHAR).encode()) + _field(2, float(-i)) for i, v in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.vocabulary = vocabulary
        self.ids = {v: i.to_bytes(4, "little") for i, v in enumerate(vocabulary)}
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(vocabulary))
        self.encode = UnitEncoder(self._encode_units)

    def _encode_units(self, units: list[str]) -> list[bytes]:
        split = [[m.encode() for m in MATCH.findall(u)] for u in units]
        rare = list({m for own in split for m in own if m not in self.ids})
        merged = self.merge.encode([m.decode("latin-1").translate(BYTE_TO_CHAR) for m in rare], num_threads=1) if rare else []
        found = {m: np.array(ids, dtype="<u4").tobytes() for m, ids in zip(rare, merged, strict=True)}
        return [b"".join([self.ids.get(m) or found[m] for m in own]) for own in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


def encode_texts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, token_ids) of every text, one row per input row.

    A null or empty text has no ids. Repeated rows are encoded alike; other
    columns are ignored. Every text decodes to its own bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.frombuffer(b, dtype="<i4") for b in bpe.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, token_ids array<int>")


def decode_digests(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded texts: digests of the ids as text, and of what they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, of_ids, of_bytes = [], [], []
            for row in batch.column("token_ids"):
                ids = row.values.to_numpy().tolist()
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(b"".join(map(vocabulary.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``; ``tokenizers`` is the folder of byte_bpe_50k.tiktoken."""
    vocabulary = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = spark.read.parquet(f"{path}/documents.parquet")
    return decode_digests(encode_texts(documents, vocabulary), vocabulary)
