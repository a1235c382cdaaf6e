"""Keyed tables that grow by merges, kept month by month in versions.

A merge takes in the records of files that it has not seen, and writes anew
only the months that these records touch. A version is a small commit file: it
names the folder of each month and of the list of files taken in. It appears by
a rename, so a run that stops halfway changes nothing, and one that is repeated
finds its files on the list. Folders of earlier versions stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame]


class MonthlyTable:
    """A table with a non-null ``report_date``; ``schema`` lists its columns."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _hadoop(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def version(self) -> tuple[int, dict]:
        """The number of the last version, and its folders of months (``months``) and of file ids (``files``)."""
        fs, root = self._hadoop(self.path)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        last = max((n for n in names if n.startswith("_commit_")), default=None)
        if last is None:
            return 0, {"months": {}, "files": None}
        stream = fs.open(self._hadoop(f"{self.path}/{last}")[1])
        try:
            return int(last.removeprefix("_commit_")), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, version: dict) -> None:
        fs, draft = self._hadoop(f"{self.path}/_draft_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(version).encode()))
        finally:
            out.close()
        if not fs.rename(draft, self._hadoop(f"{self.path}/_commit_{number:08d}")[1]):
            raise RuntimeError(f"version {number} of {self.path} was committed by another run")

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The rows of the last version, of all months or of some (``yyyy-MM``)."""
        folders = [f for m, f in self.version()[1]["months"].items() if months is None or m in months]
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, records: DataFrame, summarise: Step, combine: Step) -> int:
        """Take in the records of new files; returns the last version's number.

        ``summarise`` turns records, which have a ``file_id``, into rows of this
        table; ``combine`` makes one row of all rows with the same key.
        """
        number, version = self.version()
        seen = self.spark.read.schema("file_id bigint").parquet(f"{self.path}/{version['files']}") if version["files"] else None
        fresh = records if seen is None else records.join(seen, "file_id", "left_anti")
        files = fresh.select("file_id").distinct()
        if files.isEmpty():
            return number
        month = F.date_format("report_date", "yyyy-MM")
        touched = [r[0] for r in fresh.select(month).distinct().collect()]
        folder = f"v{number + 1:08d}-{uuid.uuid4().hex[:12]}"
        rows = combine(self.read(touched).unionByName(summarise(fresh)))
        rows.withColumn("month", month).write.partitionBy("month").parquet(f"{self.path}/{folder}/table")
        (files if seen is None else seen.unionByName(files)).write.parquet(f"{self.path}/{folder}/files")
        months = version["months"] | {m: f"{folder}/table/month={m}" for m in touched}
        self._commit(number + 1, {"months": months, "files": f"{folder}/files"})
        return number + 1
