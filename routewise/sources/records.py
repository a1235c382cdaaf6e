"""Landing records of each input, combined from CSV rows and workbook rows, and typed.

Every record carries its file's metadata (drop, horizon, file name and time),
taken from the manifest by a join on ``file_id``; the manifest has one row
per file, so the planner broadcasts it when its measured size allows.

Typing turns missing tokens into null, parses dates, decimals and integers
with the rules in ``routewise.functions``, and splits the records in two: the
kept typed rows and a quarantine of (file_id, src_row, column, raw) for every
non-missing value that failed to parse. A record with any failure is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.dates import parse_date_trimmed
from routewise.functions.text import parse_double, parse_long, strip_column, stripped_missing
from routewise.schema import DELAY_FIELDS, PERF_FIELDS, PLAN_FIELDS

FILE_META = ("drop_name", "horizon", "file_name", "modified_at")


def pivot_fields(fields: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Long ``file_id, src_row, field, value`` rows to one column per field name.

    (file_id, src_row, field) is unique, so ``max`` just picks the one value;
    it is a partial aggregate, so the pivot needs a single shuffle.
    """
    return fields.groupBy("file_id", "src_row").agg(
        *[F.max(F.when(F.col("field") == n, F.col("value"))).alias(n) for n in names]
    )


def role_files(manifest: DataFrame, role: str) -> DataFrame:
    return manifest.filter(F.col("readable") & F.col(f"is_{role}")).select("file_id", *FILE_META)


def metric_records(
    csv_rows: DataFrame,
    wb_fields: DataFrame,
    manifest: DataFrame,
    role: str,
    names: tuple[str, ...],
) -> DataFrame:
    """CSV rows and workbook records of one role's readable files, combined by column name."""
    files = role_files(manifest, role)
    wb_files = files.join(manifest.filter(F.col("file_ext") == ".xlsx").select("file_id"), "file_id")
    from_csv = csv_rows.select("file_id", "src_row", *[c for c in names if c in csv_rows.columns])
    from_wb = pivot_fields(wb_fields.join(wb_files.select("file_id"), "file_id", "left_semi"), names)
    combined = from_csv.unionByName(from_wb, allowMissingColumns=True)
    for n in names:
        if n not in combined.columns:
            combined = combined.withColumn(n, F.lit(None).cast("string"))
    return combined.join(files, "file_id").select("file_id", "src_row", *FILE_META, *names)


def perf_records(csv_rows: DataFrame, wb_fields: DataFrame, manifest: DataFrame) -> DataFrame:
    return metric_records(csv_rows, wb_fields, manifest, "perf", PERF_FIELDS)


def delay_records(csv_rows: DataFrame, wb_fields: DataFrame, manifest: DataFrame) -> DataFrame:
    return metric_records(csv_rows, wb_fields, manifest, "delay", DELAY_FIELDS)


def plan_records(
    csv_rows: DataFrame, wb_fields: DataFrame, wb_layout: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Every plan record in file order, blank records included, fields as raw text.

    For a workbook, each row from the one after the header to the last used row
    is a record; rows without cells become all-null records.
    """
    files = role_files(manifest, "plan")
    from_csv = csv_rows.select("file_id", "src_row", *PLAN_FIELDS)
    wb_plan = wb_layout.join(
        files.join(manifest.filter(F.col("file_ext") == ".xlsx").select("file_id"), "file_id").select("file_id"),
        "file_id",
    )
    row_numbers = wb_plan.filter(F.col("max_row") > F.col("header_row")).select(
        "file_id", F.explode(F.sequence(F.col("header_row") + 1, F.col("max_row"))).alias("src_row")
    )
    values = pivot_fields(wb_fields.join(wb_plan.select("file_id"), "file_id", "left_semi"), PLAN_FIELDS)
    from_wb = row_numbers.join(values, ["file_id", "src_row"], "left")
    combined = from_csv.unionByName(from_wb)
    return combined.join(files, "file_id").select("file_id", "src_row", *FILE_META, *PLAN_FIELDS)


def snapshot_records(csv_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    files = manifest.select("file_id", *FILE_META)
    return csv_rows.join(files, "file_id").select("file_id", "src_row", *FILE_META, "route", "gap_raw")


def type_records(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Typed columns plus ``__failures``: an array of (column, raw) parse failures.

    Runs as narrow projections (trim once, flag missing values, parse, gather
    failures). So each is short enough for the JVM to compile what Spark
    generates from it, which it doesn't do with methods of over 8,000 bytes.
    """
    keep = [c for c in records.columns if c not in types]
    parsers = {
        "date": parse_date_trimmed,
        "double": lambda s: parse_double(s, trimmed=True),
        "long": lambda s: parse_long(s, trimmed=True),
    }
    parsed = [c for c, kind in types.items() if kind != "text"]
    trimmed = records.select(*keep, *types, *[strip_column(c).alias(f"__s_{c}") for c in types])
    flagged = trimmed.select(
        *keep, *types, *[f"__s_{c}" for c in parsed], *[stripped_missing(F.col(f"__s_{c}")).alias(f"__m_{c}") for c in types]
    )
    values = {c: parsers[types[c]](F.col(f"__s_{c}")) if c in parsed else F.col(c) for c in types}
    typed = flagged.select(
        *keep, *parsed, *[f"__m_{c}" for c in parsed], *[F.when(~F.col(f"__m_{c}"), v).alias(f"__v_{c}") for c, v in values.items()]
    )
    none = F.array().cast("array<struct<column:string,raw:string>>")
    failures = [
        F.when(~F.col(f"__m_{c}") & F.col(f"__v_{c}").isNull(), F.array(F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")))).otherwise(none)
        for c in parsed
    ]
    return typed.select(*keep, *[F.col(f"__v_{c}").alias(c) for c in types], F.concat(none, *failures).alias("__failures"))


def kept(typed: DataFrame) -> DataFrame:
    return typed.filter(F.size("__failures") == 0).drop("__failures")


def quarantine(typed: DataFrame) -> DataFrame:
    """One row per failed value: file_id, src_row, column, raw text."""
    return typed.filter(F.size("__failures") > 0).select(
        "file_id", "src_row", F.explode("__failures").alias("f")
    ).select("file_id", "src_row", F.col("f.column").alias("column"), F.col("f.raw").alias("raw"))
