"""Spark session defaults and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage and is
read from the session; only when it is unset in local mode (a laptop, a test) is a
private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lobspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults layered under ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` from the session, else the context's checkpoint
    folder.  Only when neither is set and the session runs in local mode is a private
    folder created and registered; elsewhere that is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        # executors write the intermediate tables, so the folder must be shared storage
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="lobspark-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder under the shared root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df, job: str):
    """Write ``df`` once as Parquet to a fresh folder under the shared checkpoint folder
    and return a DataFrame reading it back.

    This cuts the lineage like a reliable checkpoint, but in one job (a reliable RDD
    checkpoint computes its input twice), with close columnar compression, and with file
    sizes the adaptive planner can use.  The folder belongs to this run.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df, key: str, job: str):
    """Like ``materialize``, for few rows of many megabytes: the files are bucketed by ``key``,
    so that later joins and groups by it leave these rows where they are."""
    spark = df.sparkSession
    path = scratch_path(spark, job)
    table = os.path.basename(path).replace("-", "_")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # pages are measured at every row, not first after a hundred
    (df.write.option("compression", "zstd").option("parquet.page.size.row.check.min", 1)
     .option("parquet.page.size.row.check.max", 1).bucketBy(n, key).option("path", path).saveAsTable(table))
    bucketed = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry: the files stay, as the table has a path of its own
    return bucketed
