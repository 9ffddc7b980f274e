"""Per-minute order flow of simulated series, with the price path of the rebuilt book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobspark.operators import orders

MINUTE_NS = 60_000_000_000
BAR = [*orders.SERIES, "minute"]


def _minute(time: str):
    return F.floor(F.col(time) / F.lit(MINUTE_NS)).cast("long").alias("minute")


def flow_bars(deltas: DataFrame) -> DataFrame:
    """Arrivals, executed volume by direction, its average price and the net change of
    resting volume, from the volume changes of the replay."""
    executed = F.when(F.col("event_type") == "ORDER_EXECUTED", -F.col("delta"))
    bars = deltas.select("*", _minute("event_time"), executed.alias("executed")).groupBy(*BAR).agg(
        F.count_if(F.col("event_type") == orders.SUBMITTED).alias("arrivals"),
        F.coalesce(F.sum(F.when(~F.col("is_bid"), F.col("executed"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(F.col("is_bid"), F.col("executed"))), F.lit(0)).alias("sold"),
        F.sum(F.col("price") * F.col("executed")).alias("turnover"),
        F.sum(F.when(F.col("is_bid"), F.col("delta")).otherwise(-F.col("delta"))).alias("net_flow"))
    volume = F.col("bought") + F.col("sold")
    return bars.select(*BAR, "arrivals", "bought", "sold",
                       F.try_divide(F.col("bought") - F.col("sold"), volume).alias("trade_imbalance"),
                       F.try_divide("turnover", volume).alias("vwap"), "net_flow")


def price_bars(book: DataFrame) -> DataFrame:
    """First, highest, lowest and last mid of each minute and the deviation of its log
    changes between consecutive snapshots."""
    rows = book.select(*orders.SERIES, _minute("timestamp"), "timestamp", "seq", "mid_price")
    # a bar is short enough for one window, which also deals the rows out for the averages
    previous = F.lag("mid_price").over(Window.partitionBy(*BAR).orderBy("timestamp", "seq"))
    lagged = rows.withColumn("prev_mid_price", previous)
    at = F.struct("timestamp", "seq")
    return lagged.groupBy(*BAR).agg(
        F.min_by("mid_price", at).alias("open_mid"), F.max("mid_price").alias("high_mid"),
        F.min("mid_price").alias("low_mid"), F.max_by("mid_price", at).alias("close_mid"),
        F.stddev_samp(F.log("mid_price") - F.log("prev_mid_price")).alias("volatility"))


def order_flow_bars(log: DataFrame) -> DataFrame:
    """One row per series and minute in which the book moved; both halves come from one
    replay of the log."""
    replay = orders.replay(log)
    book = orders.two_sided(orders.top_from_replay(replay))
    return flow_bars(replay.deltas).join(price_bars(book), BAR, "left")
