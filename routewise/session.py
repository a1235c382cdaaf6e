"""Spark session defaults and the shared work folder.

The library never invents a machine-local folder: jobs that must persist state
or outputs (merges, streams, exports) put them under the cluster's shared
``spark.checkpoint.dir``. ``ensure_checkpoint_dir`` only sets that setting
when it is unset, which is what tests and local runs need.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "routewise", **conf: str) -> SparkSession:
    """A session with the library's defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder; returns it.

    When the cluster names no checkpoint folder, one is set under the SQL
    warehouse folder, which is shared storage on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder.

    When the cluster names no checkpoint folder, one is set under the SQL
    warehouse folder, which is shared storage on a cluster.
    """
    root = checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = ensure_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/_checkpoints")
    return f"{root.rstrip('/')}/routewise/{name}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder that takes a job's output for one landing: the same on every run, so a rerun replaces it."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark, name).rpartition('/')[0]}/{key}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later plans read the stored rows: nothing is computed twice, the lineage is
    short, and a lost executor costs only the reads it was doing. The folder is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
