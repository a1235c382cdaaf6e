"""The landing manifest: which listed files are readable, their roles and horizon.

Works on a file listing with columns ``file_id, drop_name, folder, file_name,
file_ext, modified_at`` (the ``source_files`` table, or a listing built by
``routewise.sources.folders.scan_folder``). One row per file, so everything
here is metadata-sized; per-drop "latest" picks use a window partitioned by
drop, never a global one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.schema import (
    DAILY_NAME_LIMIT,
    LOCK_FILE_PREFIX,
    READABLE_EXTENSIONS,
    ROLE_ORDER,
    ROLE_TOKENS,
)


def readable(name: Column, ext: Column) -> Column:
    """A folder scan reads '.csv' and '.xlsx' (case-sensitive), skipping lock files."""
    return ext.isin(*READABLE_EXTENSIONS) & ~name.startswith(LOCK_FILE_PREFIX)


def horizon(name: Column) -> Column:
    """'daily' for a name (suffix included) under 15 code points, else 'period'."""
    return F.when(F.length(name) < DAILY_NAME_LIMIT, F.lit("daily")).otherwise(F.lit("period"))


def _file_order() -> Column:
    # Latest = greatest file name (code-point order), then modification time, then id.
    return F.struct(F.col("file_name"), F.col("modified_at"), F.col("file_id"))


def build_manifest(files: DataFrame) -> DataFrame:
    """Every listed file with readability, role flags, horizon and latest-version flags."""
    name = F.col("file_name")
    base = files.select(
        "file_id", "drop_name", "folder", "file_name", "file_ext", "modified_at",
        readable(name, F.col("file_ext")).alias("readable"),
        *[name.contains(ROLE_TOKENS[r]).alias(f"is_{r}") for r in ROLE_ORDER],
        horizon(name).alias("horizon"),
    )
    per_drop = Window.partitionBy("drop_name")
    out = base
    for role in ("plan", "snapshot"):
        eligible = F.col("readable") & F.col(f"is_{role}")
        latest = F.max(F.when(eligible, _file_order())).over(per_drop)
        out = out.withColumn(f"is_latest_{role}", F.coalesce(eligible & (_file_order() == latest), F.lit(False)))
    return out


def landing_file_manifest(files: DataFrame) -> DataFrame:
    """The public manifest columns."""
    return build_manifest(files).select(
        "file_id", "drop_name", "folder", "file_name", "readable", "is_perf", "is_delay",
        "is_plan", "is_snapshot", "horizon", "is_latest_plan", "is_latest_snapshot",
    )


def scan_folder_files(files: DataFrame, ext: str | None = None) -> DataFrame:
    """Files whose suffix equals ``ext`` exactly; by default both '.csv' and '.xlsx'."""
    exts = [ext] if ext is not None else list(READABLE_EXTENSIONS)
    return files.filter(F.col("file_ext").isin(*exts)).select(
        "drop_name", "folder", "file_id", "file_name", "file_ext"
    )


def assign_file_roles(manifest: DataFrame) -> DataFrame:
    """One row per readable file and role whose token occurs in its name."""
    roles = F.filter(
        F.array(*[F.when(F.col(f"is_{r}"), F.lit(r)) for r in ROLE_ORDER]), lambda r: r.isNotNull()
    )
    return (
        manifest.filter("readable")
        .select("file_id", "drop_name", "horizon", F.explode(roles).alias("role"))
        .select("file_id", "role", "drop_name", "horizon")
    )


def ranked_versions(manifest: DataFrame, role: str) -> DataFrame:
    """Readable files of a role with their version rank per drop (1 = latest)."""
    w = Window.partitionBy("drop_name").orderBy(
        F.col("file_name").desc(), F.col("modified_at").desc(), F.col("file_id").desc()
    )
    return (
        manifest.filter(F.col("readable") & F.col(f"is_{role}"))
        .select("drop_name", "file_id", "file_name", "modified_at")
        .withColumn("version_rank", F.row_number().over(w))
    )


def latest_plan_and_snapshot(manifest: DataFrame) -> DataFrame:
    """Per drop and role ('plan', 'snapshot'), the single latest file."""
    parts = [
        manifest.filter(f"is_latest_{role}").select(
            "drop_name", F.lit(role).alias("role"), "file_id", "file_name"
        )
        for role in ("plan", "snapshot")
    ]
    return parts[0].unionByName(parts[1])
