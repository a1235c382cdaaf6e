"""Streaming ingest of landed files: typed records appended as files arrive.

The stream's source is a folder of file listings (rows shaped like
``source_files``) that a landing process appends to; Structured Streaming
tracks which listing files were processed in its checkpoint. Each micro-batch

1. keeps readable files of the wanted role and drops file ids already
   ingested by earlier batches (a ledger table),
2. types those files' records with the same code as the batch jobs, and
3. writes rows, quarantine and ledger under ``batch_id=<n>`` with dynamic
   partition overwrite.

A micro-batch that is replayed after a failure rewrites exactly its own
partitions, and the ledger check only looks at earlier batches, so a restart
neither loses nor duplicates records.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routewise.plans.inputs import DELAY_TYPED_COLUMNS, PERF_TYPED_COLUMNS
from routewise.schema import DELAY_TYPES, PERF_TYPES
from routewise.session import stage
from routewise.sources import manifest as mf
from routewise.sources import records as rec
from routewise.sources.landing import RECORD_TABLES, Landing

LISTING_COLUMNS = ("file_id", "drop_name", "folder", "file_name", "file_ext", "size_bytes", "modified_at")
LISTING_SCHEMA = (
    "file_id bigint, drop_name string, folder string, file_name string, file_ext string, "
    "size_bytes bigint, modified_at timestamp"
)
TYPED_COLUMNS = {"perf": PERF_TYPED_COLUMNS, "delay": DELAY_TYPED_COLUMNS}
METRIC_TYPES = {"perf": PERF_TYPES, "delay": DELAY_TYPES}
SQL_TYPES = {"text": "string", "date": "date", "double": "double", "long": "bigint"}
LEDGER_SCHEMA = "file_id bigint, drop_name string"
#: Parts into which the span of a batch's file ids is cut to find ranges without foreign files.
ID_SLICES = 64


def listing_stream(spark: SparkSession, arrivals_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream of listing rows from parquet files landing in ``arrivals_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all when ``before`` is None), or None when none exist.

    The schema is given because a batch with no rows writes no data files.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def new_files(batch: DataFrame, ledger: DataFrame | None, role: str) -> DataFrame:
    """Readable files of ``role`` in this batch that no earlier batch ingested."""
    listed = mf.build_manifest(batch.select(*LISTING_COLUMNS)).filter(F.col("readable") & F.col(f"is_{role}"))
    ids = listed.select("file_id").distinct()
    if ledger is not None:
        ids = ids.join(ledger.select("file_id"), "file_id", "left_anti")
    return batch.select(*LISTING_COLUMNS).join(ids, "file_id", "left_semi").dropDuplicates(["file_id"])


def id_ranges(files: DataFrame) -> list[tuple[int, int]]:
    """Ranges that hold all ``file_id`` of some files: the least and the greatest one of each slice of their span."""
    low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
    if low is None:
        return []
    part = F.expr(f"file_id DIV {(high - low) // ID_SLICES + 1}L")
    return [(r.low, r.high) for r in files.groupBy(part).agg(F.min("file_id").alias("low"), F.max("file_id").alias("high")).collect()]


def records_of(static: Landing, files: DataFrame) -> Landing:
    """The landing of some listed files alone. Record tables skip the row groups that hold none of them.

    New files of several drops lie apart in the record tables, so these are read
    by several short ranges of ids instead of one that spans them all.
    """
    held = reduce(Column.__or__, [F.col("file_id").between(F.lit(low), F.lit(high)) for low, high in id_ranges(files)], F.lit(False))
    return Landing(source_files=files, **{t: getattr(static, t).filter(held) for t in RECORD_TABLES})


def ingest_handler(static: Landing, role: str, out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that types and appends the records of newly landed files."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = read_batches(spark, f"{out_dir}/files", LEDGER_SCHEMA, before=batch_id)
        files = stage(new_files(batch, ledger, role), "new_files")
        scoped = records_of(static, files)
        typed_all = scoped.perf_typed_all if role == "perf" else scoped.delay_typed_all
        write_batch_partition(rec.kept(typed_all).select(*TYPED_COLUMNS[role]), f"{out_dir}/rows", batch_id)
        write_batch_partition(rec.quarantine(typed_all), f"{out_dir}/quarantine", batch_id)
        write_batch_partition(files.select("file_id", "drop_name"), f"{out_dir}/files", batch_id)

    return handle


def run_ingest(
    spark: SparkSession, static: Landing, role: str, arrivals_dir: str, out_dir: str, files_per_batch: int = 1
) -> None:
    """Process every listing file that has landed so far, then stop (resumable)."""
    stream = listing_stream(spark, arrivals_dir, static.source_files.schema, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(ingest_handler(static, role, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, out_dir: str, role: str) -> DataFrame:
    """Typed records of all batches; the columns are given because batches without one write no data files."""
    types = {"drop_name": "text", "file_id": "long", "src_row": "long", "horizon": "text", **METRIC_TYPES[role]}
    schema = ", ".join(f"{c} {SQL_TYPES[types[c]]}" for c in TYPED_COLUMNS[role])
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_dir}/rows").drop("batch_id")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Failed values of all batches; the columns are given because batches without one write no data files."""
    schema = "file_id bigint, src_row bigint, column string, raw string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{out_dir}/quarantine").drop("batch_id")
