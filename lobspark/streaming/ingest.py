"""Streaming ingest of landed broker responses into daily depth files.

Each micro-batch (every 5 seconds by default) flattens the responses that landed, keeps
rows inside the exchange session whose symbol is in the harvest basket, and drops polls
already taken by an earlier batch, however long ago.  Only the ids of the batch's own trade
dates are read for that.  Every batch writes folders of its own, so a batch repeated after a
stop replaces what it wrote before:

- ``rows/merged=1/batch=<id>/trade_date=<day>``: the ingested rows with their poll id;
- ``daily/merged=1/batch=<id>/trade_date=<day>``: the daily CSV files.

Every ``MERGE_EVERY`` batches their rows are written once more, together, to
``merged=<MERGE_EVERY>``, so that a trading day leaves a few files instead of thousands.
``current_batches`` picks the folders that count; the small ones are deleted by the run that
made them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lobspark.functions.localtime import local_date
from lobspark.operators import harvest
from lobspark.session import scratch_path
from lobspark.sources import files
from lobspark.sources.tables import read_table, remove
from lobspark.streaming.sources import stream_table

ROW_SCHEMA = ("poll_id bigint, symbol string, polled_at timestamp, ltp double, total_buy_qty bigint, "
              "total_sell_qty bigint, " + files.HARVEST_CSV_SCHEMA.partition("total_sell_qty bigint, ")[2]
              + ", merged bigint, batch bigint, trade_date date")
MERGE_EVERY = 100


def current_batches(rows: DataFrame) -> DataFrame:
    """The rows of merged batches, and of the batches since."""
    last = rows.filter("merged > 1").agg(F.max("batch")).first()[0]
    return rows if last is None else rows.filter((F.col("merged") > 1) | (F.col("batch") > last))


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows ingested so far."""
    return current_batches(spark.read.schema(ROW_SCHEMA).parquet(f"{out_dir}/rows"))


def batch_writer(instruments: DataFrame, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Writes the new polls of one micro-batch."""
    made = []

    def store(rows: DataFrame, merged: int, batch_id: int) -> None:
        spark, at = rows.sparkSession, f"merged={merged}/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("trade_date").parquet(f"{out_dir}/rows/{at}")
        written = spark.read.schema(ROW_SCHEMA).parquet(f"{out_dir}/rows/{at}")
        files.append_depth_csv(written, f"{out_dir}/daily/{at}", mode="overwrite")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = harvest.ingest_rows(batch, instruments)
        if batch_id > 0:
            # a poll's trade date never changes, so only the folders of these days are read
            days = [row[0] for row in batch.select(local_date("polled_at")).distinct().collect()]
            taken = current_batches(spark.read.schema(ROW_SCHEMA).parquet(f"{out_dir}/rows").filter(
                (F.col("batch") < batch_id) & F.col("trade_date").isin(days)))
            rows = rows.join(taken.select("poll_id", "trade_date"), ["poll_id", "trade_date"], "left_anti")
        store(rows, 1, batch_id)
        made.append((batch_id, f"merged=1/batch={batch_id}"))
        if (batch_id + 1) % MERGE_EVERY == 0:
            small = spark.read.schema(ROW_SCHEMA).parquet(f"{out_dir}/rows").filter(
                (F.col("merged") == 1) & F.col("batch").between(batch_id + 1 - MERGE_EVERY, batch_id))
            store(small.drop("merged", "batch").hint("rebalance", "trade_date"), MERGE_EVERY, batch_id)
            # if this batch is repeated, it needs the batches that it merges again
            while made[0][0] <= batch_id - MERGE_EVERY:
                _, at = made.pop(0)
                remove(spark, f"{out_dir}/rows/{at}")
                remove(spark, f"{out_dir}/daily/{at}")

    return write


def start_depth_ingest(polls: DataFrame, instruments: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger_seconds: int = 5, available_now: bool = False) -> StreamingQuery:
    """Start the ingest of a stream of landed responses."""
    writer = polls.writeStream.foreachBatch(batch_writer(instruments, out_dir)).option(
        "checkpointLocation", checkpoint_dir)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def stream_depth_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest over everything landed in ``data_dir`` (until caught up) and return
    the ingested rows."""
    out_dir = out_dir or scratch_path(spark, "depth-stream")
    checkpoint_dir = checkpoint_dir or scratch_path(spark, "depth-stream-checkpoint")
    polls = stream_table(spark, data_dir, "depth_polls", max_files_per_trigger)
    start_depth_ingest(polls, read_table(spark, data_dir, "instruments"), out_dir, checkpoint_dir,
                       available_now=True).awaitTermination()
    return ingested_rows(spark, out_dir).select(*harvest.FLAT_COLUMNS)
