"""Writers and file-level reports.

All writers take the target folder as an argument and write Parquet (or CSV for
harvested depth files).  Partitioned writes put one folder per partition value so
later reads prune whole days, regimes or splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.functions.columns import BOOK_COLUMNS, SNAPSHOT_COLUMNS, grouped_level_columns
from lobspark.functions.filenames import day_file_name
from lobspark.functions.localtime import local_iso_text
from lobspark.operators.scans import rank_in_series
from lobspark.sources.tables import path_status

MIB = 1024.0 * 1024.0


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                max_records_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet.  With partition columns the rows are clustered by them
    through a ``rebalance`` hint: adaptive execution then splits an oversized partition
    value (one very long day) over several tasks and merges small ones, so neither one
    task nor thousands of tiny files result."""
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    w = out.write.mode(mode)
    if partition_by and mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a folder written from ``like`` with ``like``'s schema, so a run that wrote
    no rows still returns an empty table of the right shape."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet, and return
    the whole table."""
    spark = df.sparkSession
    if path_status(spark, path):
        df = df.join(read_back(spark, path, df).select(key), key, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)
    return read_back(spark, path, df)


def _day_folders(spark: SparkSession, path: str) -> DataFrame:
    types = ", ".join(f"{c} {'double' if '_px_' in c or c == 'mid_price' else 'string' if c in ('symbol', 'regime') else 'long'}"
                      for c in BOOK_COLUMNS)
    return spark.read.schema(types).parquet(path) if path_status(spark, path) else spark.createDataFrame([], types)


def written_day_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every day in a folder of day files; none when it does not exist."""
    days = _day_folders(spark, path).select("day_id", "regime").distinct()
    return days.select(day_file_name(F.col("day_id"), F.col("regime")).alias("file_name"))


def read_day_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of day files as a snapshot table: each series is one ``source_file``, named
    after its day, regime (``LEGACY`` when it has none) and symbol, and ``row_in_file`` is
    the position in time order."""
    rows = _day_folders(spark, path).withColumn("regime", F.coalesce("regime", F.lit("LEGACY")))
    name = F.format_string("sim_day_%d_%s_%s.parquet", "day_id", "regime", "symbol")
    ranked = rank_in_series(rows, ["symbol", "day_id"], "timestamp", "seq", TIME_SLICE_NS)
    return ranked.withColumns({"source_file": name, "row_in_file": F.col("rank") - 1}) \
        .select(*SNAPSHOT_COLUMNS, "day_id", "regime")


def written_sizes(like: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows and on-disk size in MiB of a Parquet folder written from ``like``, per partition
    columns ``by``.  Sizes come from the files' metadata (distinct files), rows from a
    zero-column scan.  A folder without files gives no rows, or 0 rows in all."""
    df = like.sparkSession.read.schema(like.schema).parquet(path)
    rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    files = df.select(*by, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s")).distinct()
    sizes = files.groupBy(*by).agg((F.sum("_s") / F.lit(MIB)).alias("size_mib"))
    if by:
        return rows.join(sizes, list(by), "left")
    return rows.withColumn("_k", F.lit(1)).join(sizes.withColumn("_k", F.lit(1)), "_k").drop("_k")


TIME_SLICE_NS = 600_000_000_000
HARVEST_CSV_SCHEMA = ("timestamp string, symbol string, ltp double, total_buy_qty bigint, total_sell_qty bigint, "
                      + ", ".join(f"{c} {'double' if '_px_' in c else 'bigint'}" for c in grouped_level_columns()))


def daily_csv_rows(flat: DataFrame) -> DataFrame:
    """Flat depth rows in the daily-file layout: local ISO 8601 time with its offset,
    symbol, ltp, totals, five bid pairs, five ask pairs; plus the ``trade_date``
    partition value."""
    return flat.select(F.col("trade_date").cast("string").alias("trade_date"),
                       local_iso_text("polled_at").alias("timestamp"), "symbol", "ltp",
                       "total_buy_qty", "total_sell_qty", *grouped_level_columns())


def append_depth_csv(flat: DataFrame, path: str, mode: str = "append") -> None:
    """Append flat depth rows to daily CSV file sets, one folder per exchange-local
    trade date, each file with one header line."""
    (daily_csv_rows(flat).hint("rebalance", "trade_date").write.mode(mode).partitionBy("trade_date")
     .option("header", True).csv(path))


def read_depth_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read daily depth CSV files with a declared schema; ``source_file`` is the file's
    name and ``trade_date`` its partition folder."""
    df = spark.read.schema(HARVEST_CSV_SCHEMA + ", trade_date date").option("header", True).csv(path)
    return df.select(F.col("_metadata.file_name").alias("source_file"), *df.columns)

