"""Streaming reads of the engine's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobspark.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a table, with the schema taken from the data.  A table
    that is a folder is watched for new files; a missing table is an error."""
    path, is_folder = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
