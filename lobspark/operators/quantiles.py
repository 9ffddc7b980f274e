"""Exact and approximate quantiles per group.

Exact quantiles are read from a value-count table: rows are first reduced to
``(group, value, count)`` with a map-side combined aggregate, then each distinct value
gets its cumulative count.  The value-count table is range-partitioned on (group,
value), as a global sort would be, so every partition holds a contiguous, sampled-to-be
balanced run of it; the partition id is the chunk.  Cumulative counts are computed per
(group, chunk) and shifted by the counts of earlier chunks, so no task holds more than
one range partition, however many distinct values a group has or how narrowly they
cluster.  A quantile is then a conditional aggregate over the value ranks.

Two interpolation rules are offered:

* ``linear``  -- position ``(n - 1) * q``, interpolated between neighbours (the usual
  median);
* ``nearest`` -- the value at 0-based index ``round((n - 1) * q)``.

``approx_quantiles`` uses Spark's ``percentile_approx`` for tables too large for an
exact rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobspark.session import materialize


def cumulative_counts(counts: DataFrame, by: Sequence[str], columns: Sequence[str],
                      n_chunks: int | None = None) -> DataFrame:
    """``counts`` has one row per group and distinct value ``v``; for each count column
    ``c`` add ``c_cum``, its sum up to and including ``v``, and ``c_n``, the group's total.
    ``n_chunks`` is the number of range partitions (default: the session's shuffle
    partitions).

    The chunked table is written once to the shared checkpoint folder: the partition id
    is only meaningful for the exchange that produced it, and both the in-chunk scan and
    the chunk offsets must see the same ids.
    """
    n_chunks = n_chunks or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(counts.repartitionByRange(n_chunks, *by, "v").withColumn("_chunk", F.spark_partition_id()),
                        "value-ranks")
    w_in = (Window.partitionBy(*by, "_chunk").orderBy("v")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunks = dealt.groupBy(*by, "_chunk").agg(*(F.sum(c).alias(f"_{c}") for c in columns))
    w_c = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    chunks = chunks.select(
        *by, "_chunk", *(F.coalesce(F.sum(f"_{c}").over(w_c), F.lit(0)).alias(f"{c}_base") for c in columns),
        *(F.sum(f"_{c}").over(w_all).alias(f"{c}_n") for c in columns))
    local = dealt.select("*", *(F.sum(c).over(w_in).alias(f"{c}_local") for c in columns))
    return local.join(chunks, [*by, "_chunk"]).select(
        *counts.columns, *(F.col(f"{c}_n") for c in columns),
        *((F.col(f"{c}_base") + F.col(f"{c}_local")).alias(f"{c}_cum") for c in columns))


def value_ranks(df: DataFrame, by: Sequence[str], value: str, n_chunks: int | None = None) -> DataFrame:
    """``(by..., v, cnt, cnt_n, cnt_cum)``: every distinct non-null value with its count,
    the group's total and the number of values up to it."""
    counts = (df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
              .groupBy(*by, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("cnt")))
    return cumulative_counts(counts, by, ["cnt"], n_chunks)


def at_rank(index: Column, count: str = "cnt") -> Column:
    """Value whose rank range holds the 0-based ``index``."""
    upto = F.col(f"{count}_cum")
    return F.max(F.when((upto - F.col(count) <= index) & (index < upto), F.col("v")))


def value_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    specs: Mapping[str, tuple[float, str]]) -> DataFrame:
    """Exact quantiles per group: ``specs`` maps an output name to ``(q, rule)`` with
    rule ``"linear"`` or ``"nearest"``.  Groups without values get no row."""
    ranks = value_ranks(df, by, value)
    aggs = []
    for name, (q, rule) in specs.items():
        pos = (F.col("cnt_n") - 1).cast("double") * F.lit(float(q))
        if rule == "nearest":
            aggs.append(at_rank(F.round(pos)).cast("double").alias(name))
        elif rule == "linear":
            lo, hi = F.floor(pos), F.ceil(pos)
            aggs += [at_rank(lo).cast("double").alias(f"_{name}_lo"),
                     at_rank(hi).cast("double").alias(f"_{name}_hi"),
                     F.max(pos - lo).alias(f"_{name}_f")]
        else:
            raise ValueError(f"unknown quantile rule {rule!r}")
    out = ranks.groupBy(*by).agg(*aggs)
    for name, (q, rule) in specs.items():
        if rule == "linear":
            lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
            out = out.withColumn(name, lo + (hi - lo) * fr).drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_f")
    return out


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     specs: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about ``1 / accuracy``) plus the exact row
    count, per group."""
    probs = list(specs.values())
    agg = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col(value), probs, accuracy).alias("_q"))
    return agg.select(*by, "rows", *[F.col("_q")[i].alias(name) for i, name in enumerate(specs)])
