"""Benchmark strategies over day files, traded at the quotes of the book.

A strategy holds a position of -1, 0 or 1 from each usable snapshot of a file to the next
and none after the last.  Changes of position buy at the ask and sell at the bid; ``gross``
results trade at the mid instead, so the difference is the cost of the spread.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobspark.functions.columns import finite_positive
from lobspark.functions.filenames import day_id_from_name, regime_from_name
from lobspark.operators import scans
from lobspark.operators.quality import FILE, ROW_CHUNK

TRADING_DAYS = 252


def file_results(snapshots: DataFrame) -> DataFrame:
    """``gross_bps`` and ``net_bps`` of each strategy in every file with two usable rows
    or more, in basis points of the file's first mid."""
    bid, ask = F.col("bid_px_1"), F.col("ask_px_1")
    usable = snapshots.filter(finite_positive(bid) & finite_positive(ask) & (bid < ask)).select(
        FILE, "row_in_file", bid.alias("bid"), ask.alias("ask"), ((bid + ask) / 2).alias("mid"),
        F.signum(F.col("bid_qty_1") - F.col("ask_qty_1")).alias("imbalance"))
    ends = usable.groupBy(FILE).agg(
        F.max("row_in_file").alias("last_row"), F.min_by("mid", "row_in_file").alias("first_mid"),
        F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    in_market = F.col("row_in_file") < F.col("last_row")
    held = usable.join(ends, FILE).withColumns({
        "HOLD": F.when(in_market, 1.0).otherwise(0.0),
        "IMBALANCE": F.when(in_market, F.coalesce("imbalance", F.lit(0.0))).otherwise(0.0)})
    steps = scans.lag_in_order(held, [FILE], ["row_in_file"], ["HOLD", "IMBALANCE"],
                               F.floor(F.col("row_in_file") / F.lit(ROW_CHUNK)))

    def result(strategy: str):
        bought = F.col(strategy) - F.coalesce(f"prev_{strategy}", F.lit(0.0))
        price = F.when(bought > 0, F.col("ask")).otherwise(F.col("bid"))
        scale = F.lit(10000.0) / F.first("first_mid")
        return F.struct(F.lit(strategy).alias("strategy"), (F.sum(-bought * F.col("mid")) * scale).alias("gross_bps"),
                        (F.sum(-bought * price) * scale).alias("net_bps"))

    per_file = steps.groupBy(FILE).agg(F.array(result("HOLD"), result("IMBALANCE")).alias("results"))
    return per_file.select(FILE, F.inline("results"))


def baseline_backtest(snapshots: DataFrame) -> DataFrame:
    """Per regime and strategy: mean results, share of winning days, yearly Sharpe ratio
    and largest fall of the running net result over the days."""
    results = file_results(snapshots).withColumns({
        "regime": regime_from_name(F.col(FILE)), "day_id": day_id_from_name(F.col(FILE))})
    # one row per day file and strategy, so these windows are small
    days = Window.partitionBy("regime", "strategy").orderBy(F.col("day_id").asc_nulls_last(), FILE) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = results.withColumn("total", F.sum("net_bps").over(days)) \
        .withColumn("peak", F.greatest(F.lit(0.0), F.max("total").over(days)))
    return curve.groupBy("regime", "strategy").agg(
        F.count(F.lit(1)).alias("days"), F.avg("gross_bps").alias("gross_bps"), F.avg("net_bps").alias("net_bps"),
        (F.avg((F.col("net_bps") > 0).cast("double")) * 100).alias("win_rate"),
        (F.try_divide(F.avg("net_bps"), F.stddev_samp("net_bps")) * math.sqrt(TRADING_DAYS)).alias("sharpe"),
        F.max(F.col("peak") - F.col("total")).alias("max_drawdown_bps"))
