"""A landing dataset: the listed files and their record tables, plus derived inputs.

``Landing.load(spark, path)`` reads the six Parquet tables of one landing
folder. Derived inputs (manifest, workbook fields, typed records) are built
lazily and memoised as DataFrame plans, so a report that needs the typed perf
records twice plans them once and Spark can reuse the exchange.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.schema import DELAY_TYPES, PERF_TYPES, SNAPSHOT_TYPES
from routewise.operators.partitioning import spread
from routewise.session import stage
from routewise.sources import manifest as mf
from routewise.sources import records as rec
from routewise.sources import workbooks as wb

TABLES = ("source_files", "route_perf", "stage_delay", "action_plan", "all_routes", "sheet_cells")
RECORD_TABLES = ("route_perf", "stage_delay", "action_plan", "all_routes", "sheet_cells")


@dataclass
class Landing:
    source_files: DataFrame
    route_perf: DataFrame
    stage_delay: DataFrame
    action_plan: DataFrame
    all_routes: DataFrame
    sheet_cells: DataFrame
    # Cut lineage after typing: typed records are computed once per job and
    # later plans start from the checkpointed rows instead of the raw tables.
    materialize: bool = True
    horizons: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str, materialize: bool = True) -> "Landing":
        """Read the landing tables stored as ``<path>/<table>.parquet``."""
        frames = {t: spark.read.parquet(f"{path.rstrip('/')}/{t}.parquet") for t in TABLES}
        # Record tables feed row-by-row parsing; make sure it runs on every core.
        for t in RECORD_TABLES:
            frames[t] = spread(frames[t])
        return cls(**frames, materialize=materialize)

    def stage(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

        Unlike ``checkpoint()``, which computes its input a second time to save
        it, this computes the rows once; later plans start from the table and
        get column pruning and filter pushdown on it. The table goes when the
        application ends.
        """
        if not self.materialize:
            return df
        return stage(df, f"staged/{name}")

    # -- files -------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return mf.build_manifest(self.source_files)

    # -- workbooks ---------------------------------------------------------
    @cached_property
    def workbook_fields(self) -> DataFrame:
        return wb.workbook_fields(self.sheet_cells, self.manifest)

    @cached_property
    def workbook_rows(self) -> DataFrame:
        """``workbook_fields`` written once per job: perf, delay and plan records all read it."""
        return self.stage(self.workbook_fields, "workbook_fields")

    @cached_property
    def workbook_layout(self) -> DataFrame:
        return wb.workbook_layout(self.sheet_cells, self.manifest)

    # -- raw records ---------------------------------------------------------
    @cached_property
    def perf_records(self) -> DataFrame:
        return rec.perf_records(self.route_perf, self.workbook_rows, self.manifest)

    @cached_property
    def delay_records(self) -> DataFrame:
        return rec.delay_records(self.stage_delay, self.workbook_rows, self.manifest)

    @cached_property
    def plan_records(self) -> DataFrame:
        return rec.plan_records(self.action_plan, self.workbook_rows, self.workbook_layout, self.manifest)

    @cached_property
    def snapshot_records(self) -> DataFrame:
        return rec.snapshot_records(self.all_routes, self.manifest)

    # -- typed records -------------------------------------------------------
    @cached_property
    def perf_typed_all(self) -> DataFrame:
        return self.stage(rec.type_records(self.perf_records, PERF_TYPES), "perf_typed")

    @cached_property
    def delay_typed_all(self) -> DataFrame:
        return self.stage(rec.type_records(self.delay_records, DELAY_TYPES), "delay_typed")

    @cached_property
    def snapshot_typed_all(self) -> DataFrame:
        return self.stage(rec.type_records(self.snapshot_records, SNAPSHOT_TYPES), "snapshot_typed")

    @cached_property
    def perf(self) -> DataFrame:
        """Kept typed perf records, with file metadata (file_name, modified_at) for ordering."""
        return rec.kept(self.perf_typed_all)

    @cached_property
    def delay(self) -> DataFrame:
        return rec.kept(self.delay_typed_all)

    @cached_property
    def snapshot(self) -> DataFrame:
        return rec.kept(self.snapshot_typed_all)

    def _typed_horizon(self, records: DataFrame, types: dict[str, str], horizon: str, name: str) -> DataFrame:
        """Kept typed records of one horizon; records of the other are never parsed."""
        key = f"{name}_{horizon}"
        if key not in self.horizons:
            chosen = records.filter(F.col("horizon") == horizon)
            self.horizons[key] = self.stage(rec.type_records(chosen, types), key)
        return rec.kept(self.horizons[key])

    def perf_horizon(self, horizon: str) -> DataFrame:
        return self._typed_horizon(self.perf_records, PERF_TYPES, horizon, "perf")

    def delay_horizon(self, horizon: str) -> DataFrame:
        return self._typed_horizon(self.delay_records, DELAY_TYPES, horizon, "delay")

    def quarantined(self) -> DataFrame:
        """Values that kept a metric or snapshot record out of the reports."""
        typed = [self.perf_typed_all, self.delay_typed_all] if not self.horizons else list(self.horizons.values())
        return reduce(DataFrame.unionByName, [rec.quarantine(t) for t in [*typed, self.snapshot_typed_all]])
