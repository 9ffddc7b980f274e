"""Book replays over the event log read as a stream.

A micro-batch replays only its own rows, from the book that an earlier batch saved.  Every
batch writes folders of its own, so a batch repeated after a stop replaces what it wrote
before:

- ``log/batch=<id>``: the landed rows that the replay uses;
- ``regimes/batch=<id>``: the largest regime of the series that got rows;
- ``replays/version=<id>``: per series, the event after which it was replayed (``start``) and
  its last event (``end``);
- ``state/version=<id>``: the book at ``end``, from which a later batch goes on;
- ``snapshots/version=<id>``: the snapshots after ``start``.  They replace those of earlier
  versions.

A row that lands late restarts its series from the last book saved before it, with the landed
rows since then; without such a book, from the start of the day.  Books are kept for
``CARRY_EVERY`` to twice as many batches.  Every so often those still in use are carried over
to the newest version, which leaves out closed days: the days of a symbol that got their last
row before another of its days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lobspark.functions.columns import BOOK_COLUMNS, DEPTH_BOOK_COLUMNS
from lobspark.operators import depth, orders
from lobspark.session import materialize, scratch_path
from lobspark.sources.tables import remove
from lobspark.streaming.sources import stream_table

SERIES = ["symbol", "day_id"]
CARRY_EVERY = 20
POSITION = "struct<event_time:bigint,seq:bigint>"
REPLAYS = f"symbol string, day_id bigint, start {POSITION}, end {POSITION}, landed bigint, saved boolean, book bigint, version bigint"


@dataclass(frozen=True)
class Replay:
    """``events`` picks the rows of the log that take part.  ``run`` replays them from an
    opening state and returns the snapshots and the closing state; the state has
    ``event_time`` and ``seq`` of the last event on the way in only."""

    events: Callable[[DataFrame], DataFrame]
    run: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
    state: str


def replay_orders(events: DataFrame, opening: DataFrame) -> tuple[DataFrame, DataFrame]:
    log = events.withColumn("regime", F.lit(None).cast("string"))
    replayed = orders.replay(log, opening=opening)
    replayed.levels = materialize(replayed.levels.select(
        *SERIES, "side", "price", "volume", "pos", "end_pos"), "stream-levels")
    return orders.two_sided(orders.top_from_replay(replayed)).drop("regime"), orders.closing_book(replayed)


def replay_depth(messages: DataFrame, opening: DataFrame) -> tuple[DataFrame, DataFrame]:
    sides = depth.message_sides(messages).withColumn("landed", F.lit(True))
    carried = materialize(depth.carried_sides(sides.unionByName(opening, allowMissingColumns=True)), "stream-sides")
    last = lambda side: F.max_by(f"{side}_carried", F.struct("event_time", "seq")).alias(side)
    return (depth.snapshots_from_sides(carried.filter("landed")),
            carried.groupBy(*SERIES).agg(last("bid_side"), last("ask_side")))


SIDE = "array<struct<price:double,qty:bigint>>"
ORDER_REPLAY = Replay(orders.order_events, replay_orders,
                      "symbol string, day_id bigint, order_id bigint, is_bid boolean, price double, quantity bigint")
DEPTH_REPLAY = Replay(depth.depth_events, replay_depth, f"symbol string, day_id bigint, bid_side {SIDE}, ask_side {SIDE}")


def with_cut(replays: DataFrame) -> DataFrame:
    """Adds ``cut``: what a version holds after it was replaced by later versions."""
    later = Window.partitionBy(*SERIES).orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    return replays.withColumn("cut", F.min("start").over(later))


def plan_replays(landed: DataFrame, replays: DataFrame, version: int) -> DataFrame:
    """Which series to replay, after which event, and from the ``book`` of which version.

    ``replays`` holds the versions since books were last carried over.  When they are due
    again, all series are in the result; those without new rows have none to replay."""
    position = F.struct("event_time", "seq")
    touched = landed.groupBy(*SERIES).agg(F.min(position).alias("first"), F.max(position).alias("last"))
    usable = F.col("saved") & (F.col("cut").isNull() | (F.col("end") <= F.col("cut"))) & (
        F.col("first").isNull() | (F.col("end") < F.col("first")))
    known = touched.join(with_cut(replays), SERIES, "left" if version % CARRY_EVERY else "full").groupBy(*SERIES).agg(
        F.first("first").alias("first"), F.first("last").alias("last"), F.max("end").alias("reached"),
        F.max("landed").alias("landed"), F.max(F.when(usable, F.struct("end", "version"))).alias("book"))
    new = F.col("first").isNotNull()
    landed_at = F.when(new, F.lit(version)).otherwise(F.col("landed"))
    in_use = new | (landed_at == F.max(landed_at).over(Window.partitionBy("symbol")))
    beginning = F.lit(-(1 << 63))
    return known.withColumn("saved", in_use).select(
        *SERIES, F.when(F.col("saved"), F.coalesce("book.end", F.struct(beginning.alias("event_time"), beginning.alias("seq"))))
        .otherwise(F.col("reached")).alias("start"),
        F.greatest("last", "reached").alias("end"), landed_at.cast("bigint").alias("landed"), "saved",
        F.when(F.col("saved"), F.col("book.version")).cast("bigint").alias("book"), "reached", new.alias("new"))


def earlier_rows(log: DataFrame, planned: DataFrame) -> DataFrame | None:
    """Rows of earlier batches that have to be replayed again: those after the book from which
    a series restarts.  None if no row is late."""
    late = planned.filter("new and start < reached")
    bounds = late.agg(F.min("day_id"), F.max("day_id"), F.min("start.event_time")).first()
    if bounds[0] is None:
        return None
    near = log.filter(F.col("day_id").between(bounds[0], bounds[1]) & (F.col("event_time") >= bounds[2]))
    return near.join(late.select(*SERIES, "start"), SERIES).filter(
        F.struct("event_time", "seq") > F.col("start")).select(log.columns)


def batch_writer(replay: Replay, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Replays the rows of one micro-batch."""
    made = []

    def write(batch: DataFrame, version: int) -> None:
        spark = batch.sparkSession
        folder = lambda table, kind="version": f"{out_dir}/{table}/{kind}={version}"
        rows = replay.events(batch)
        rows.write.mode("overwrite").parquet(folder("log", "batch"))
        orders.series_regimes(batch).write.mode("overwrite").parquet(folder("regimes", "batch"))
        landed = spark.read.schema(rows.schema).parquet(folder("log", "batch"))

        recent = range((version - 1) // CARRY_EVERY * CARRY_EVERY if version else 0, version)
        earlier = lambda table, schema: spark.read.schema(schema).option("basePath", f"{out_dir}/{table}").parquet(
            *(f"{out_dir}/{table}/version={v}" for v in recent)) if recent else spark.createDataFrame([], schema)
        plan = plan_replays(landed, earlier("replays", REPLAYS), version)
        plan.write.mode("overwrite").parquet(folder("replays"))
        planned = spark.read.schema(plan.schema).parquet(folder("replays"))
        log = spark.read.schema(StructType([*rows.schema, StructField("batch", LongType())])).parquet(f"{out_dir}/log")
        again = earlier_rows(log.filter(F.col("batch") < version).drop("batch"), planned)
        books = planned.filter("book is not null").select(*SERIES, F.col("book").alias("version"), "start.*")
        opening = earlier("state", f"{replay.state}, version bigint").join(books, [*SERIES, "version"]).drop("version")

        snapshots, state = replay.run(landed if again is None else landed.unionByName(again), opening)
        snapshots.write.mode("overwrite").parquet(folder("snapshots"))
        state.write.mode("overwrite").parquet(folder("state"))
        made.append((version, folder("state")))
        # a repeated batch may need the books of the last CARRY_EVERY versions again
        while version % CARRY_EVERY == 0 and made[0][0] < version - CARRY_EVERY:
            remove(spark, made.pop(0)[1])

    return write


def newest_snapshots(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """The snapshots of every series that no later version has replaced."""
    replays = with_cut(spark.read.schema(REPLAYS).parquet(f"{out_dir}/replays")).select(*SERIES, "version", "cut")
    regimes = spark.read.parquet(f"{out_dir}/regimes").groupBy(*SERIES).agg(F.max("regime").alias("regime"))
    written = spark.read.parquet(f"{out_dir}/snapshots")
    current = written.join(replays, [*SERIES, "version"]).filter(
        F.col("cut").isNull() | (F.struct(F.col("timestamp").alias("event_time"), "seq") <= F.col("cut")))
    return current.join(regimes, SERIES, "left").select(*columns)


def run_replay(spark: SparkSession, data_dir: str, replay: Replay, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None) -> None:
    """Replay everything landed in ``data_dir`` until caught up."""
    log = stream_table(spark, data_dir, "order_log", max_files_per_trigger)
    log.writeStream.foreachBatch(batch_writer(replay, out_dir)).option(
        "checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def stream_reconstruct_book(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Two-sided snapshots of the order replay, kept up to date as log files land."""
    out_dir = out_dir or scratch_path(spark, "book-stream")
    run_replay(spark, data_dir, ORDER_REPLAY, out_dir, checkpoint_dir or scratch_path(spark, "book-stream-checkpoint"),
               max_files_per_trigger)
    return newest_snapshots(spark, out_dir, BOOK_COLUMNS)


def stream_depth_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshots of the depth replay, kept up to date as log files land."""
    out_dir = out_dir or scratch_path(spark, "depth-snap-stream")
    run_replay(spark, data_dir, DEPTH_REPLAY, out_dir, checkpoint_dir or scratch_path(spark, "depth-snap-checkpoint"),
               max_files_per_trigger)
    return newest_snapshots(spark, out_dir, DEPTH_BOOK_COLUMNS)
