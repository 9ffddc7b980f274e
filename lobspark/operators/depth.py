"""Depth-message replay: rebuild five-level snapshots from one-sided depth updates.

Each ``BID_DEPTH`` / ``ASK_DEPTH`` message carries a whole side of the book as text.
A message replaces its own side; the other side is carried forward from the latest
message for it in the same series (symbol, day_id), in (event_time, seq) order.  Both
sides start empty.  Empty or malformed text clears its side.  The mid price has no
guard: a one-sided book gets half its best price and an empty book 0.

The carry-forward is an as-of lookup computed chunk by chunk
(``scans.carry_forward``), so a long series is not pinned to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobspark.functions.columns import LEVELS, DEPTH_BOOK_COLUMNS
from lobspark.functions.depth_text import best_first, level_price, level_qty, parse_depth_levels as parse_text
from lobspark.operators import scans, views

DEPTH_TYPES = ("BID_DEPTH", "ASK_DEPTH")
SERIES = ("symbol", "day_id")
ORDER = ("event_time", "seq")
CARRY_CHUNK_NS = 600_000_000_000


def depth_events(log: DataFrame, positive_time: bool = True) -> DataFrame:
    """Depth messages of the raw log; with ``positive_time`` only those after the
    simulated start (``event_time > 0``).  Repeated rows stay."""
    cond = F.col("event_type").isin(*DEPTH_TYPES)
    if positive_time:
        cond = cond & (F.col("event_time") > 0)
    return log.filter(cond).select("seq", "symbol", "day_id", "event_time", "event_type", "depth_text")


def preview_depth_messages(log: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` depth messages of every series in landing (``seq``) order, whatever
    their time, as landed."""
    return views.preview(depth_events(log, positive_time=False), ["seq"], n, by=["symbol", "day_id"])


def parse_depth_levels(log: DataFrame) -> DataFrame:
    """Levels of every distinct depth message, in text order, as
    ``array<struct<price double, qty bigint>>``."""
    msgs = depth_events(log, positive_time=False).dropDuplicates(["seq"])
    return msgs.select("seq", "event_type", parse_text("depth_text").alias("levels"))


def _sorted_levels(event_type: str = "event_type", text: str = "depth_text", depth: int | None = None):
    ordered = best_first(parse_text(text), F.col(event_type) == F.lit("BID_DEPTH"))
    return F.slice(ordered, 1, depth) if depth else ordered


def top_levels(log: DataFrame, depth: int = LEVELS) -> DataFrame:
    """Best ``depth`` levels of each distinct depth message, best first, zero padded."""
    msgs = depth_events(log, positive_time=False).dropDuplicates(["seq"])
    lv = _sorted_levels(depth=depth)
    out = msgs.select("seq", "symbol", "day_id", "event_type", lv.alias("_lv"))
    cols = []
    for i in range(1, depth + 1):
        cols += [level_price(F.col("_lv"), i).alias(f"px_{i}"), level_qty(F.col("_lv"), i).alias(f"qty_{i}")]
    return out.select("seq", "symbol", "day_id", "event_type", *cols)


def message_sides(log: DataFrame, depth: int = LEVELS) -> DataFrame:
    """Best levels of every depth message after the simulated start, on its own side; the
    other side is null."""
    top = _sorted_levels(depth=depth)
    is_bid = F.col("event_type") == F.lit("BID_DEPTH")
    return depth_events(log, positive_time=True).select(
        *SERIES, "seq", "event_time", F.when(is_bid, top).alias("bid_side"), F.when(~is_bid, top).alias("ask_side"))


def carried_sides(sides: DataFrame, chunk_ns: int = CARRY_CHUNK_NS) -> DataFrame:
    """Both sides known after each distinct message: its own and the latest other one."""
    return scans.carry_forward(sides, SERIES, list(ORDER), ["bid_side", "ask_side"],
                               F.floor(F.col("event_time") / F.lit(chunk_ns)), dedup_on="seq")


def snapshots_from_sides(carried: DataFrame, depth: int = LEVELS) -> DataFrame:
    """Snapshot columns of ``carried_sides``."""
    b, a = F.col("bid_side_carried"), F.col("ask_side_carried")
    cols = []
    for i in range(1, depth + 1):
        cols += [level_price(b, i).alias(f"bid_px_{i}"), level_qty(b, i).alias(f"bid_qty_{i}"),
                 level_price(a, i).alias(f"ask_px_{i}"), level_qty(a, i).alias(f"ask_qty_{i}")]
    out = carried.select(*SERIES, "seq", F.col("event_time").alias("timestamp"), *cols)
    return out.withColumn("mid_price", (F.col("bid_px_1") + F.col("ask_px_1")) / 2.0) \
        .select(*DEPTH_BOOK_COLUMNS)


def depth_to_snapshots(log: DataFrame, depth: int = LEVELS, chunk_ns: int = CARRY_CHUNK_NS) -> DataFrame:
    """One snapshot per depth message after the simulated start, the message's side
    replaced and the other side carried forward."""
    return snapshots_from_sides(carried_sides(message_sides(log, depth), chunk_ns), depth)


def depth_book_summary(snaps: DataFrame) -> DataFrame:
    """Per symbol: messages, two-sided / one-sided / empty book counts, level-5
    coverage and mean spread in basis points over two-sided rows."""
    bid1, ask1 = F.col("bid_px_1") > 0, F.col("ask_px_1") > 0
    n = F.count(F.lit(1))
    two = bid1 & ask1
    bps = F.when(two, F.try_divide(F.col("ask_px_1") - F.col("bid_px_1"), F.col("mid_price")) * 10000.0)
    return snaps.groupBy("symbol").agg(
        n.alias("messages"),
        F.sum(two.cast("long")).alias("two_sided"),
        F.sum((bid1 != ask1).cast("long")).alias("one_sided"),
        F.sum((~bid1 & ~ask1).cast("long")).alias("empty"),
        (F.least(F.sum((F.col("bid_px_5") > 0).cast("long")), F.sum((F.col("ask_px_5") > 0).cast("long")))
         * 100.0 / n).alias("level5_coverage"),
        F.avg(bps).alias("mean_bps"),
    )
