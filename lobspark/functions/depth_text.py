"""Parsing of one-sided depth messages.

A message is the text of a list of ``(price, quantity)`` tuples, for example
``[(24000, 10), (23999, 5)]``; spaces are optional and a trailing comma is allowed.
Empty, null, malformed or non-numeric text parses to an empty list, which means the
side is cleared.  Parsing is pure Spark SQL: a whole-text validation regex, then the
pairs are extracted with ``regexp_extract_all`` and zipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobspark.functions.columns import whole_number

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PAIR = r"\(\s*" + _NUM + r"\s*,\s*" + _NUM + r"\s*\)"
# Whole text: "[", zero or more pairs separated by commas, optional trailing comma, "]".
# The possessive repeat keeps messages of thousands of levels off the stack.
VALID_DEPTH_TEXT = r"^\s*\[\s*(?:" + _PAIR + r"(?:\s*,\s*" + _PAIR + r")*+\s*,?\s*)?\]\s*$"
PAIR_CAPTURE = r"\(\s*(" + _NUM + r")\s*,\s*(" + _NUM + r")\s*\)"

LEVEL_TYPE = "array<struct<price:double,qty:bigint>>"


def parse_depth_levels(text: str | Column) -> Column:
    """Levels of a depth message in text order, as ``array<struct<price, qty>>``.  A
    quantity beyond 64 bits is null; the level keeps its price."""
    t = F.col(text) if isinstance(text, str) else text
    prices = F.regexp_extract_all(t, F.lit(PAIR_CAPTURE), 1)
    qtys = F.regexp_extract_all(t, F.lit(PAIR_CAPTURE), 2)
    pairs = F.arrays_zip(prices.alias("p"), qtys.alias("q"))
    levels = F.transform(
        pairs,
        lambda x: F.struct(
            x["p"].cast("double").alias("price"),
            whole_number(x["q"]).alias("qty"),
        ),
    )
    empty = F.array().cast(LEVEL_TYPE)
    ok = F.coalesce(t.rlike(VALID_DEPTH_TEXT), F.lit(False))
    return F.when(ok, levels.cast(LEVEL_TYPE)).otherwise(empty)


def best_first(levels: str | Column, is_bid: Column) -> Column:
    """Sort levels best first -- bids by price descending, asks ascending -- keeping
    equal prices in text order (a stable sort on price only)."""
    lv = F.col(levels) if isinstance(levels, str) else levels
    sign = F.when(is_bid, F.lit(-1.0)).otherwise(F.lit(1.0))
    keyed = F.transform(
        lv, lambda x, i: F.struct((x["price"] * sign).alias("k"), i.alias("pos"),
                                  x["price"].alias("price"), x["qty"].alias("qty")))
    ordered = F.array_sort(keyed)
    return F.transform(ordered, lambda x: F.struct(x["price"].alias("price"), x["qty"].alias("qty")))


def level_price(levels: Column, i: int) -> Column:
    """Price of the i-th (1-based) level, 0.0 when absent."""
    return F.coalesce(F.get(levels, i - 1)["price"], F.lit(0.0))


def level_qty(levels: Column, i: int) -> Column:
    """Quantity of the i-th (1-based) level, 0 when absent."""
    return F.coalesce(F.get(levels, i - 1)["qty"], F.lit(0).cast("bigint"))
