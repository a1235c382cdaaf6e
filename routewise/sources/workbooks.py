"""Workbook rows to field values.

Input is decoded sheet rows: ``file_id, sheet_name, sheet_active, row_no,
cells array<struct<col, value, formula>>`` (the ``sheet_cells`` table, or the
output of ``routewise.sources.xlsx.decode_workbooks``). Only the active sheet
counts. The header is row 2 for plan files and row 1 otherwise; each header
cell's trimmed text maps to a field name, and data cells under unmapped
columns are ignored. Cached values are used, never formula text.

Cells are exploded once and joined to the small per-workbook header map on
(file_id, sheet, column), so work spreads over all rows and no workbook is
gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.text import strip_ws
from routewise.schema import METRIC_HEADER_ROW, METRIC_LABELS, PLAN_HEADER_ROW, PLAN_LABELS


def _label_map(labels: dict[str, str]):
    return F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])


def workbook_files(manifest: DataFrame) -> DataFrame:
    """Readable '.xlsx' files with their header row and role flags."""
    return manifest.filter(F.col("readable") & (F.col("file_ext") == ".xlsx")).select(
        "file_id", "drop_name", "is_perf", "is_delay", "is_plan",
        F.when(F.col("is_plan"), F.lit(PLAN_HEADER_ROW)).otherwise(F.lit(METRIC_HEADER_ROW)).alias("header_row"),
    )


def active_cells(sheet_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per cell of an active sheet of a readable workbook."""
    books = workbook_files(manifest)
    rows = sheet_rows.filter(F.col("sheet_active")).join(books, "file_id")
    return rows.select(
        "file_id", "sheet_name", "row_no", "is_plan", "header_row",
        F.explode("cells").alias("cell"),
    ).select(
        "file_id", "sheet_name", "row_no", "is_plan", "header_row",
        F.col("cell.col").alias("col"), F.col("cell.value").alias("value"),
        F.col("cell.formula").alias("formula"),
    )


def header_map(cells: DataFrame) -> DataFrame:
    """(file_id, sheet_name, col) -> field for each mapped header cell.

    A label repeated in one header keeps its leftmost column.
    """
    label = strip_ws(F.col("value"))
    field = F.when(F.col("is_plan"), _label_map(PLAN_LABELS)[label]).otherwise(_label_map(METRIC_LABELS)[label])
    mapped = cells.filter(F.col("row_no") == F.col("header_row")).select(
        "file_id", "sheet_name", "col", field.alias("field")
    ).filter(F.col("field").isNotNull())
    col_order = F.struct(F.length("col"), F.col("col"))
    return mapped.groupBy("file_id", "sheet_name", "field").agg(
        F.min_by("col", col_order).alias("col"), F.min(col_order).alias("col_order")
    )


def workbook_fields(sheet_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Long form ``file_id, src_row, field, value`` of every mapped data cell."""
    cells = active_cells(sheet_rows, manifest)
    headers = header_map(cells)
    data = cells.filter(F.col("row_no") > F.col("header_row"))
    return data.join(headers.select("file_id", "sheet_name", "col", "field"), ["file_id", "sheet_name", "col"]).select(
        "file_id", F.col("row_no").alias("src_row"), "field", "value"
    )


def workbook_rejects(sheet_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Readable workbooks whose active sheet has no mapped header, with a reason."""
    cells = active_cells(sheet_rows, manifest)
    mapped = header_map(cells).select("file_id").distinct()
    return (
        workbook_files(manifest)
        .join(mapped, "file_id", "left_anti")
        .select("file_id", "drop_name", F.lit("no mapped header on the active sheet").alias("reason"))
    )


def workbook_layout(sheet_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per accepted workbook: header row, greatest used row and mapped columns in order."""
    cells = active_cells(sheet_rows, manifest)
    headers = header_map(cells).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_order", "field"))).alias("columns")
    )
    # Rows stored without cells still count as used rows, so the extent comes from the rows.
    extent = (
        sheet_rows.filter(F.col("sheet_active"))
        .join(workbook_files(manifest), "file_id")
        .groupBy("file_id")
        .agg(F.max("row_no").alias("max_row"), F.first("header_row").alias("header_row"))
    )
    return headers.join(extent, "file_id").select(
        "file_id", "header_row", "max_row", F.transform("columns", lambda c: c["field"]).alias("fields")
    )


def workbook_sheet_audit(sheet_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per readable workbook: sheets, active sheet, whether it holds the data header, rows, formulas."""
    books = workbook_files(manifest)
    rows = sheet_rows.join(books, "file_id")
    cells = active_cells(sheet_rows, manifest)
    has_header = header_map(cells).select("file_id").distinct().withColumn("data_on_active", F.lit(True))
    formulas = cells.groupBy("file_id").agg(F.count(F.col("formula")).alias("formula_cells"))
    per_book = rows.groupBy("file_id").agg(
        F.countDistinct("sheet_name").alias("sheets"),
        F.countDistinct(F.when(F.col("sheet_active"), F.col("sheet_name"))).alias("active_sheets"),
        F.min(F.when(F.col("sheet_active"), F.col("sheet_name"))).alias("active_sheet"),
        F.countDistinct(F.when(F.col("sheet_active"), F.col("row_no"))).alias("used_rows"),
    )
    return (
        per_book.join(has_header, "file_id", "left")
        .join(formulas, "file_id", "left")
        .select(
            "file_id", "sheets", "active_sheets", "active_sheet",
            F.coalesce("data_on_active", F.lit(False)).alias("data_on_active"),
            "used_rows", F.coalesce("formula_cells", F.lit(0)).cast("bigint").alias("formula_cells"),
        )
    )
