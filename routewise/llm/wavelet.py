"""Token ids in files that can be searched as they are: a wavelet matrix for each shard.

The matrix keeps one bit of every id per plane, highest bit first. After each
plane the ids are sorted, stably, by its bit. Counts of ones in front of every
block of bits make it possible to follow a position, or an id, from plane to
plane, so that single tokens, their counts and their occurrences can be read
without unpacking the rest.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routewise.llm.textscan import slices
from routewise.llm.units import UnitEncoder
from routewise.session import work_dir

#: Tokens after which a shard is closed. A document is never split.
SHARD_TOKENS = 1 << 21
END_ID = 2
#: Bytes of a plane between stored counts of ones.
BLOCK = 64
SHARD_COLUMNS = "part int, shard int, doc_ids array<bigint>, ends array<bigint>, zeros array<bigint>, planes array<binary>"


class WaveletMatrix:
    """A sequence of ids as bit-planes. Positions and counts are plain integers."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]) -> None:
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ones = [np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p), np.arange(0, len(p), BLOCK), dtype=np.int64))]) if len(p) else np.zeros(1, np.int64) for p in self.planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        for bit in reversed(range(max(int(ids.max(initial=0)).bit_length(), 1))):
            up = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(up).tobytes())
            zeros.append(int(len(up) - up.sum()))
            ids = np.concatenate([ids[~up], ids[up]])
        return cls(len(ids), zeros, planes)

    def _ones_before(self, level: int, at: int) -> int:
        plane, block = self.planes[level], at // 8 // BLOCK
        part = plane[block * BLOCK : at // 8 + (at % 8 > 0)]
        ones = int(np.bitwise_count(part).sum())
        if at % 8:
            ones -= int(part[-1] & (0xFF >> at % 8)).bit_count()
        return int(self.ones[level][block]) + ones

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level, plane in enumerate(self.planes):
            up = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if up else at - ones
            found = found << 1 | up
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, stop)
            up = token >> (len(self.planes) - 1 - level) & 1
            start, stop = (self.zeros[level] + a, self.zeros[level] + b) if up else (start - a, stop - b)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs between two positions."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, start, self.size if stop is None else stop)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """The position of an id's nth occurrence, counted from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        at = self._range(token, 0, self.size)[0] + nth
        for level in reversed(range(len(self.planes))):
            up = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, up, at - self.zeros[level] * up)
        return at

    def _select(self, level: int, up: int, nth: int) -> int:
        """The position of the nth one or zero of a plane."""
        before = self.ones[level] if up else np.arange(len(self.ones[level])) * BLOCK * 8 - self.ones[level]
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK : (block + 1) * BLOCK])
        return block * BLOCK * 8 + int(np.flatnonzero(bits == up)[nth - int(before[block])])

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, dtype=np.uint32)
        for level in reversed(range(len(self.planes))):
            up = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above = np.empty_like(ids)
            above[~up] = ids[: self.zeros[level]]
            above[up] = ids[self.zeros[level] :] | np.uint32(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


@functools.lru_cache(1)
def _encoder(tokenizer: str) -> UnitEncoder:
    """One encoder per worker process, which keeps the words it knows from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_str(tokenizer)
    own.encode_special_tokens = True

    def encode(units: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in own.encode_batch_fast(units, add_special_tokens=False)]

    return UnitEncoder(encode)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts to ``folder``, in ascending doc_id order, one file per shard.

    ``tokenizer`` is the JSON of a byte-level tokenizer. Each document ends
    with ``end_id``; a null or empty text is that id alone. Null doc_ids come
    first, and repeated ones side by side. A file is a Parquet file of one row:
    part and shard (files are in order of these), the shard's doc_ids, where
    each document ends, and the wavelet matrix. An empty table writes no shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), end_id.to_bytes(4, "little")
        docs, texts, held, shard, part = [], [], 0, 0, 0

        def pack() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), dtype="<u4"))
            row = {
                "part": part, "shard": shard, "doc_ids": docs, "ends": np.cumsum([len(t) // 4 for t in texts]).tolist(),
                "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
            }
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
            ]))

        for batch in batches:
            for piece in slices(batch, "text"):
                part = piece.column("part")[0].as_py()
                for doc, ids in zip(piece.column("doc_id").to_pylist(), encode(piece.column("text").to_pylist()), strict=True):
                    docs.append(doc)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SHARD_TOKENS:
                        yield pack()
                        docs, texts, held, shard = [], [], 0, shard + 1
        if docs:
            yield pack()

    ordered = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, SHARD_COLUMNS)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in a folder of token files.

    ``start`` is the number of ids of all documents before it, over all files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"])
                ids = WaveletMatrix(int(ends[-1]), row["zeros"], row["planes"]).tokens().view(np.int32)
                starts = np.concatenate([[0], ends[:-1]])
                for lo in range(0, len(ends), 1000):
                    hi = min(lo + 1000, len(ends))
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.append(starts[lo:hi], ends[hi - 1]) - starts[lo], pa.int32()), pa.array(ids[starts[lo] : ends[hi - 1]])
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][lo:hi], pa.int64()), pa.array(starts[lo:hi] + row["before"], pa.int64()), lists], ["doc_id", "start", "token_ids"]
                    )

    files = spark.read.schema(SHARD_COLUMNS).parquet(folder)
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("part", "shard", F.element_at("ends", -1).alias("size"))
    before = sizes.select("part", "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return files.join(before, ["part", "shard"]).mapInArrow(run, "doc_id bigint, start bigint, token_ids array<int>")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents as read from token files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch.column("token_ids")]
            sums = [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array([len(i) for i in ids], pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, path: str, tokenizers: str | None = None, folder: str | None = None) -> DataFrame:
    """Write token files of all ``documents`` and return what they hold: each document's place, length and checksum.

    ``tokenizers`` is the folder of byte_bpe_50k.json; ``folder`` takes the files, by default a new one in the work folder.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = folder or work_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{path}/documents.parquet"), tokenizer, folder)
    return token_checksums(read_token_files(spark, folder))
