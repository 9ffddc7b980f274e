"""Minute bars of the live harvest basket, kept right while responses land late.

Each micro-batch is ingested like daily depth rows.  The minutes that got new rows are then
computed again from all their rows and written as a new version under ``bars/version=<id>``;
the newest version of a minute counts.  Only the trade dates of these minutes are read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.functions.columns import finite_positive, positive
from lobspark.session import materialize, scratch_path
from lobspark.sources.tables import read_table
from lobspark.streaming import ingest
from lobspark.streaming.sources import stream_table

BAR = ["polls", "open", "high", "low", "close", "spread_bps"]


def with_minute(rows: DataFrame) -> DataFrame:
    """Rows that have a price, with the full minute of their poll."""
    return rows.filter(finite_positive("ltp")).withColumn("minute", F.date_trunc("minute", "polled_at"))


def minute_bars(rows: DataFrame) -> DataFrame:
    """One bar per symbol and minute of ingested rows."""
    order = F.struct("polled_at", "poll_id")
    bid, ask = F.col("bid_px_1"), F.col("ask_px_1")
    spread = F.when(positive(bid) & positive(ask), (ask - bid) / ((ask + bid) / 2) * 10000)
    return with_minute(rows).groupBy("symbol", "minute").agg(
        F.count("*").alias("polls"), F.min_by("ltp", order).alias("open"), F.max("ltp").alias("high"),
        F.min("ltp").alias("low"), F.max_by("ltp", order).alias("close"), F.avg(spread).alias("spread_bps"))


def batch_writer(instruments: DataFrame, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Ingests one micro-batch and corrects the bars of the minutes that it touches."""
    ingest_batch = ingest.batch_writer(instruments, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id)
        new = batch.sparkSession.read.schema(ingest.ROW_SCHEMA).parquet(f"{out_dir}/rows/merged=1/batch={batch_id}")
        touched = materialize(with_minute(new).select("symbol", "minute", "trade_date").distinct(), "touched-minutes")
        days = [row[0] for row in touched.select("trade_date").distinct().collect()]
        rows = ingest.ingested_rows(batch.sparkSession, out_dir).filter(F.col("trade_date").isin(days))
        minute_bars(rows).join(touched.select("symbol", "minute"), ["symbol", "minute"], "left_semi").write.mode(
            "overwrite").parquet(f"{out_dir}/bars/version={batch_id}")

    return write


def stream_live_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over everything landed in ``data_dir`` until caught up and return the bars."""
    out_dir = out_dir or scratch_path(spark, "bar-stream")
    polls = stream_table(spark, data_dir, "depth_polls", max_files_per_trigger)
    polls.writeStream.foreachBatch(batch_writer(read_table(spark, data_dir, "instruments"), out_dir)).option(
        "checkpointLocation", checkpoint_dir or scratch_path(spark, "bar-stream-checkpoint")).trigger(
        availableNow=True).start().awaitTermination()
    bars = spark.read.parquet(f"{out_dir}/bars")
    return bars.groupBy("symbol", "minute").agg(F.max_by(F.struct(*BAR), "version").alias("bar")).select(
        "symbol", "minute", "bar.*")
