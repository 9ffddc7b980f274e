"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,gap:string,hit:string>>"
SPAN_BLOCK = 500


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text itself; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only.  Pure ASCII text takes the fast built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def match_spans(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match of ``pattern``: start and end in code
    points, the text between the previous match and this one, and the match itself.

    Splitting a text at its matches gives the gaps, so positions are running sums of
    lengths.  The sums run in blocks: appending to one array would take time in the
    square of the number of matches.
    """
    def number(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), ((F.size(items) - 1) / SPAN_BLOCK).cast("int")),
                             lambda b: F.slice(items, b * SPAN_BLOCK + 1, F.lit(SPAN_BLOCK)))
        return let(blocks, from_blocks)

    def from_blocks(blocks: Column) -> Column:
        width = lambda block: F.aggregate(
            block, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["hit"]))
        offsets = F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.concat(
            at, F.array(F.element_at(at, -1) + width(block))))
        return F.flatten(F.zip_with(blocks, F.slice(offsets, F.lit(1), F.size(blocks)), in_block))

    def in_block(block: Column, offset: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["gap"])
            end = start + F.length(x["hit"])
            span = F.struct(start.alias("start"), end.alias("end"), x["gap"].alias("gap"), x["hit"].alias("hit"))
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

        begin = F.struct(offset.alias("at"), F.array().cast(SPAN_TYPE).alias("out"))
        return F.aggregate(block, begin, step, lambda state: state["out"])

    def located(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        items = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        return F.when(F.size(hits) == 0, F.array().cast(SPAN_TYPE)).otherwise(let(items, number))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
