"""Column names and expressions shared by every operator.

A snapshot has five levels per side.  Prices are doubles and quantities longs; an
absent level is 0, never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 5

# Seconds in a trading year used to annualise per-snapshot volatility:
# 252 trading days of 6.25 hours.
ANNUALISATION_SECONDS = 252 * 6.25 * 3600


def level_columns(depth: int = LEVELS) -> list[str]:
    """Snapshot level columns in the canonical interleaved order
    ``bid_px_i, bid_qty_i, ask_px_i, ask_qty_i`` for i = 1..depth."""
    cols = []
    for i in range(1, depth + 1):
        cols += [f"bid_px_{i}", f"bid_qty_{i}", f"ask_px_{i}", f"ask_qty_{i}"]
    return cols


def grouped_level_columns(depth: int = LEVELS) -> list[str]:
    """Level columns grouped by side, as harvested files store them:
    five ``bid_px_i, bid_qty_i`` pairs, then five ``ask_px_i, ask_qty_i`` pairs."""
    bids = [c for i in range(1, depth + 1) for c in (f"bid_px_{i}", f"bid_qty_{i}")]
    asks = [c for i in range(1, depth + 1) for c in (f"ask_px_{i}", f"ask_qty_{i}")]
    return bids + asks


SNAPSHOT_COLUMNS = ["source_file", "row_in_file", "timestamp", "symbol"] + level_columns() + ["mid_price"]
BOOK_COLUMNS = ["symbol", "day_id", "regime", "seq", "timestamp"] + level_columns() + ["mid_price"]
DEPTH_BOOK_COLUMNS = ["symbol", "day_id", "seq", "timestamp"] + level_columns() + ["mid_price"]


def positive(col: str | Column) -> Column:
    """True when the value is a real number above zero (NaN and null are not)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def finite_positive(col: str | Column) -> Column:
    """True for a finite value above zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        (c > 0) & ~F.isnan(c) & (c != F.lit(float("inf"))), F.lit(False))


def whole_number(text: Column) -> Column:
    """The text of a number as a bigint, exact to 64 bits; a fraction is cut off.  Null for
    other text and for numbers beyond 64 bits."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))


def guarded_mid(bid: str = "bid_px_1", ask: str = "ask_px_1") -> Column:
    """Mid price of a two-sided book, 0 unless both best prices are positive."""
    return F.when(positive(bid) & positive(ask),
                  (F.col(bid) + F.col(ask)) / 2.0).otherwise(F.lit(0.0))


def spread_abs() -> Column:
    return F.col("ask_px_1") - F.col("bid_px_1")


def spread_bps(mid: str | Column = "mid_price") -> Column:
    """Spread in basis points of the mid; null when the mid is zero."""
    m = F.col(mid) if isinstance(mid, str) else mid
    return F.try_divide(spread_abs(), m) * 10000.0


def imbalance(buy: str, sell: str) -> Column:
    """(buy - sell) / (buy + sell); null when the denominator is 0 or null."""
    b, s = F.col(buy), F.col(sell)
    den = b + s
    return F.when(den != 0, (b - s).cast("double") / den.cast("double"))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double, null when den is 0."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))
