"""Ordered scans that do not put a whole series into one task.

A series (one symbol-day, one day file) is a unit of order, but it can hold a large
share of all rows.  A plain ``Window.partitionBy(series)`` would send it to a single
task.  Every scan here works instead on *chunks*: a column that is monotone in the
scan order (a time slice, a block of row numbers).  Windows run per (series, chunk),
so a hot series spreads over many tasks, and the chunk boundaries are stitched from a
small per-chunk table (one row per chunk) that is itself scanned per series.

All helpers take ``keys`` (the series), ``order`` (a total order inside the series,
as column names) and ``chunk`` (a column expression monotone in ``order``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    return df.withColumn(_CHUNK, chunk)


def lag_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 cols: Sequence[str], chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the series.

    Inside a chunk this is ``lag``; the first row of a chunk takes the last row of the
    nearest earlier chunk, found on the per-chunk table.
    """
    df = _with_chunk(df, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    out = df.select("*", F.lag(F.lit(1)).over(w).isNull().alias("_first"),
                    *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in cols])
    ordkey = F.struct(*[F.col(o) for o in order])
    tails = (df.groupBy(*keys, _CHUNK)
             .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordkey).alias("_tail")))
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    tails = tails.select(*keys, _CHUNK, F.lag("_tail").over(wc).alias("_ptail"))
    joined = out.join(tails, on=[*keys, _CHUNK], how="left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_first"), F.col("_ptail")[c]).otherwise(F.col(f"{prefix}{c}")))
    return joined.drop("_first", "_ptail", _CHUNK)


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], chunk: Column, suffix: str = "_carried",
                  dedup_on: str | None = None) -> DataFrame:
    """Add ``<c><suffix>``: the last non-null value of ``c`` up to and including the
    current row of the series (an as-of lookup of the latest known value).

    With ``dedup_on`` (the last ``order`` column), exact copies sharing that value are
    kept once, inside the same window exchange.
    """
    df = _with_chunk(df, chunk)
    w = (Window.partitionBy(*keys, _CHUNK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    src = df
    if dedup_on:
        df = _drop_adjacent_copies(df, Window.partitionBy(*keys, _CHUNK).orderBy(*order), dedup_on)
    out = df.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_loc_{c}") for c in cols])
    ordkey = F.struct(*[F.col(o) for o in order])
    tails = src.groupBy(*keys, _CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordkey)).alias(f"_t_{c}") for c in cols])
    wc = (Window.partitionBy(*keys).orderBy(_CHUNK)
          .rowsBetween(Window.unboundedPreceding, -1))
    tails = tails.select(*keys, _CHUNK,
                         *[F.last(f"_t_{c}", ignorenulls=True).over(wc).alias(f"_p_{c}") for c in cols])
    joined = out.join(tails, on=[*keys, _CHUNK], how="left")
    for c in cols:
        joined = joined.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_loc_{c}"), F.col(f"_p_{c}")))
    return joined.drop(*[f"_loc_{c}" for c in cols], *[f"_p_{c}" for c in cols], _CHUNK)


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], chunk: Column, out: str = "found") -> DataFrame:
    """Backward as-of join: add to each row of ``left`` the struct ``out`` with ``cols`` of the
    latest row of ``right`` in the same series that is not after it, null if there is none.

    Both sides are scanned together chunk by chunk, so neither a long series nor a long time
    without a match needs more than its chunks."""
    rows = left.withColumn("_left", F.lit(True)).unionByName(
        right.select(*keys, *order, F.struct(*cols).alias(out)), allowMissingColumns=True)
    carried = carry_forward(rows, keys, order, [out], chunk)
    return carried.filter("_left").select(*left.columns, F.col(f"{out}_carried").alias(out))


def floored_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        delta: str, chunk: Column, out: str = "volume",
                        lead_cols: Sequence[str] = (), lead_prefix: str = "next_",
                        chunked: DataFrame | None = None) -> DataFrame:
    """Running sum of ``delta`` that never goes below zero:
    ``v_k = max(0, v_{k-1} + delta_k)``, ``v_0 = 0``.

    With ``S`` the plain running sum, ``v_k = S_k - min(0, min_{j<=k} S_j)``.  Both the
    sum and the running minimum are associative, so each chunk is scanned locally and
    shifted by its predecessors' total and minimum, taken from the per-chunk table.
    Adds ``out`` (value after the row) and ``<out>_before``.  ``lead_cols`` are also
    looked up on the next row of the series (``next_<c>``) in the same pass.

    ``chunked`` may list, by some of ``keys``, all series with more than one chunk.  The others
    need no shift, so only the rows of the listed ones are read again for the per-chunk table.
    """
    df = _with_chunk(df, chunk)
    wo = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    w = wo.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wprev = wo.rowsBetween(Window.unboundedPreceding, -1)
    summed = df.select("*", F.sum(delta).over(w).alias("_s"),
                       *[F.lead(c).over(wo).alias(f"{lead_prefix}{c}") for c in lead_cols],
                       *([F.lead(F.lit(1)).over(wo).isNull().alias("_last")] if lead_cols else []))
    local = summed.select("*", F.min("_s").over(w).alias("_m"), F.min("_s").over(wprev).alias("_mp"))
    ordkey = F.struct(*[F.col(o) for o in order])
    chunk_aggs = [F.sum(delta).alias("_tot"), F.min("_s").alias("_cmin")]
    if lead_cols:
        chunk_aggs.append(F.min_by(F.struct(*[F.col(c) for c in lead_cols]), ordkey).alias("_head"))
    if chunked is not None:
        summed = summed.join(chunked, chunked.columns, "left_semi")
    chunks = summed.groupBy(*keys, _CHUNK).agg(*chunk_aggs)
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    wp = wc.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(wp), F.lit(0)))
    extra = [F.lead("_head").over(wc).alias("_nhead")] if lead_cols else []
    chunks = chunks.select(*keys, _CHUNK, "_off",
                           F.least(F.lit(0), F.min(F.col("_off") + F.col("_cmin")).over(wp)).alias("_pmin"),
                           *extra)
    joined = local.join(chunks, on=[*keys, _CHUNK], how="left")
    offset, least_before = F.coalesce("_off", F.lit(0)), F.coalesce("_pmin", F.lit(0))
    s_now = offset + F.col("_s")
    s_prev = s_now - F.col(delta)
    # least() skips nulls, so the first row of a chunk uses the predecessors' minimum.
    m_now = F.least(least_before, offset + F.col("_m"))
    m_prev = F.least(least_before, offset + F.col("_mp"))
    joined = joined.withColumn(out, (s_now - m_now).cast("long")) \
        .withColumn(f"{out}_before", (s_prev - m_prev).cast("long"))
    for c in lead_cols:
        joined = joined.withColumn(
            f"{lead_prefix}{c}",
            F.when(F.col("_last"), F.col("_nhead")[c]).otherwise(F.col(f"{lead_prefix}{c}")))
    drop = ["_s", "_m", "_mp", "_off", "_pmin", _CHUNK] + (["_last", "_nhead"] if lead_cols else [])
    return joined.drop(*drop)


def _drop_adjacent_copies(df: DataFrame, w: Window, tie_col: str) -> DataFrame:
    """Drop rows whose ``tie_col`` equals the previous row's.  Exact copies share every
    column, so in (time, tie) order they sit next to each other; removing them here
    reuses the window's exchange instead of a separate distinct shuffle."""
    return df.withColumn("_prev_tie", F.lag(tie_col).over(w)) \
        .filter(F.col("_prev_tie").isNull() | (F.col("_prev_tie") != F.col(tie_col))) \
        .drop("_prev_tie")


def rank_in_series(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str,
                   slice_width: int, out: str = "rank", dedup: bool = False,
                   facts: DataFrame | None = None) -> DataFrame:
    """1-based position of each row in its series ordered by (time, tie).

    Rows are numbered inside (series, time slice); the slice offsets are running
    sums over the per-slice counts.  With ``dedup``, repeated ``tie_col`` values
    (exact copies) count once.

    ``facts`` may hold one row per series.  Its other columns are added by way of the slice
    offsets, so the rows are not shuffled once more to meet them.
    """
    sl = F.floor(F.col(time_col) / F.lit(slice_width))
    df = _with_chunk(df, sl)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(time_col, tie_col)
    if dedup:
        df = _drop_adjacent_copies(df, w, tie_col)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    counts = numbered.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    wp = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_base", F.coalesce(F.sum("_n").over(wp), F.lit(0)))
    if facts is not None:
        counts = counts.join(facts, on=list(keys), how="left")
    joined = numbered.join(counts.drop("_n"), on=[*keys, _CHUNK], how="left")
    return joined.withColumn(out, (F.col("_base") + F.col("_rn")).cast("long")).drop("_rn", "_base", _CHUNK)
