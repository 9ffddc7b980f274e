"""Readers for the engine's tables.

Tables are Parquet files or folders named after the table (``order_log``,
``book_snapshots``, ``depth_polls``, ``harvested_depth``, ``instruments``,
``output_files``) inside one data folder.  Only the columns a query selects are read;
filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("order_log", "book_snapshots", "depth_polls", "harvested_depth", "instruments", "output_files")


def path_status(spark: SparkSession, path: str):
    """Status of a path in the file system that Spark itself reads from, or None."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(found) if store.exists(found) else None


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller made itself in the same run."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def table_path(spark: SparkSession, data_dir: str, name: str) -> tuple[str, bool]:
    """Path of a table and whether it is a folder: ``<name>.parquet``, a file or a folder,
    else the folder ``<name>``."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}"):
        status = path_status(spark, path)
        if status:
            return path, status.isDirectory()
    raise FileNotFoundError(f"no table {name} in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name)[0])


def read_snapshots(spark: SparkSession, *paths: str) -> DataFrame:
    """Read day files as one snapshot table: one Parquet file, a list of them or a folder.

    Plain day files do not say where a row comes from.  Their rows get ``source_file``, the
    name of the file, and ``row_in_file``, the row's 0-based position in it; files that have
    these columns are read as they are.  Fails when there is no file."""
    if not paths:
        raise ValueError("no snapshot path given")
    rows = spark.read.parquet(*paths)
    origin = {"source_file": F.col("_metadata.file_name"), "row_in_file": F.col("_metadata.row_index")}
    missing = [column.alias(name) for name, column in origin.items() if name not in rows.columns]
    return rows.select(*missing, *rows.columns) if missing else rows
