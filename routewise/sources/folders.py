"""Read a landing folder tree of CSV and .xlsx files into the landing tables.

Layout: ``<root>/<drop>/<folder>/<file>``. Spark's ``binaryFile`` source gives
one row per file, and the task that holds a file decodes it (see
``routewise.sources.raw_files``), so every job runs unchanged on raw folders.
``file_id`` is a 64-bit hash of the file's path, stable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.sources.landing import Landing
from routewise.sources.raw_files import convert_workbooks, landing_of
from routewise.sources.xlsx import file_name_of


def canonical_path(path: Column) -> Column:
    """A path without scheme or authority and with percent-escapes undone.

    File listings and scans spell the same file differently (``file:/x`` or
    ``file:///x``, escaped or not); this gives one spelling to join on.
    """
    bare = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(bare, F.lit("+"), F.lit("%2B")))


def path_id(path: Column) -> Column:
    return F.xxhash64(canonical_path(path))


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: its names, size, time and ``content``."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    parts = F.split(F.col("path"), "/")
    name = file_name_of("path")
    ext = F.when(name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return listed.select(
        path_id(F.col("path")).alias("file_id"),
        F.element_at(parts, -3).alias("drop_name"),
        F.element_at(parts, -2).alias("folder"),
        name.alias("file_name"),
        ext.alias("file_ext"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: the ``source_files`` columns. Contents are not read."""
    return read_folder(spark, root).drop("content")


def load_landing(spark: SparkSession, root: str, converted_dir: str | None = None) -> Landing:
    """The landing tables of a folder tree of CSV and .xlsx files.

    With ``converted_dir`` each workbook is first written there as a CSV file,
    and the records come from that file.
    """
    files = read_folder(spark, root)
    if converted_dir:
        converted = convert_workbooks(files, converted_dir)
        files = files.filter(F.col("file_ext") != ".xlsx").unionByName(converted)
    return landing_of(files)
