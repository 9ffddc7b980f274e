"""Compare order books: simulated with live ones, to calibrate a simulator, and the depth feed
with the book rebuilt from orders.

Measures do not depend on the unit of prices.  Both sources are reduced to counts per
distinct value, and medians and distances are read from their cumulative counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobspark.functions.columns import LEVELS, finite_positive, imbalance
from lobspark.functions.depth_text import level_price, level_qty
from lobspark.operators import depth, orders, scans
from lobspark.operators.harvest import in_written_session
from lobspark.operators.quantiles import at_rank, cumulative_counts

SOURCES = ("simulated", "live")
GROUP = ["symbol", "measure"]


def book_measures(rows: DataFrame) -> DataFrame:
    """``symbol``, ``measure`` and ``v`` of every defined measure of quoted rows."""
    bid, ask = F.col("bid_px_1"), F.col("ask_px_1")
    measures = {
        "spread_bps": (ask - bid) / ((ask + bid) / 2) * 10000,
        "imbalance": imbalance("bid_qty_1", "ask_qty_1"),
        "depth": sum(F.col(f"{side}_qty_{i}") for side in ("bid", "ask") for i in range(1, LEVELS + 1)).cast("double"),
    }
    values = F.array(*(F.struct(F.lit(name).alias("measure"), F.round(value, 6).alias("v"))
                       for name, value in measures.items()))
    return rows.filter(finite_positive(bid) & finite_positive(ask)).select("symbol", F.inline(values)) \
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))


def compare_books(simulated: DataFrame, harvested: DataFrame) -> DataFrame:
    """Per symbol and measure: rows and median of either source, and the largest distance
    between their cumulative distributions."""
    both = book_measures(simulated).withColumns({"simulated": F.lit(1), "live": F.lit(0)}).union(
        book_measures(in_written_session(harvested)).withColumns({"simulated": F.lit(0), "live": F.lit(1)}))
    counts = both.groupBy(*GROUP, "v").agg(*(F.sum(source).alias(source) for source in SOURCES))
    ranks = cumulative_counts(counts, GROUP, SOURCES)

    def median(source: str):
        middle = (F.col(f"{source}_n") - 1) / 2
        return (at_rank(F.floor(middle), source) + at_rank(F.ceil(middle), source)) / 2

    share = {source: F.try_divide(f"{source}_cum", f"{source}_n") for source in SOURCES}
    return ranks.groupBy(*GROUP).agg(
        *(F.sum(source).alias(f"{source}_rows") for source in SOURCES),
        *(median(source).alias(f"{source}_median") for source in SOURCES),
        F.max(F.abs(share["simulated"] - share["live"])).alias("distance"))


def reconcile_depth_feed(log: DataFrame) -> DataFrame:
    """Per depth message: its best level, and that of the same side in the latest book after an
    order event before it (null when there is none), with that book's ``seq`` and age."""
    own = F.coalesce("bid_side", "ask_side")
    messages = depth.message_sides(log, 1).dropDuplicates(["seq"]).select(
        *depth.SERIES, "seq", "event_time", F.when(F.col("bid_side").isNotNull(), "BID").otherwise("ASK").alias("side"),
        level_price(own, 1).alias("feed_px"), level_qty(own, 1).alias("feed_qty"))
    books = orders.top_of_book(log).withColumnRenamed("timestamp", "event_time").withColumn("book_seq", F.col("seq")) \
        .withColumn("book_time", F.col("event_time"))
    level = ["bid_px_1", "bid_qty_1", "ask_px_1", "ask_qty_1"]
    matched = scans.latest_before(messages, books, depth.SERIES, depth.ORDER, ["book_seq", "book_time", *level],
                                  F.floor(F.col("event_time") / F.lit(depth.CARRY_CHUNK_NS)), "book")
    of_side = lambda what: F.when(F.col("side") == "BID", F.col(f"book.bid_{what}_1")).otherwise(F.col(f"book.ask_{what}_1"))
    return matched.select(
        *depth.SERIES, "seq", F.col("event_time").alias("timestamp"), "side", "feed_px", "feed_qty", "book.book_seq",
        (F.col("event_time") - F.col("book.book_time")).alias("book_age"), of_side("px").alias("book_px"),
        of_side("qty").alias("book_qty")).withColumn(
        "px_diff", F.when((F.col("feed_px") > 0) & (F.col("book_px") > 0), F.col("feed_px") - F.col("book_px")))
