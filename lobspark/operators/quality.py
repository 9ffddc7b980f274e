"""Dataset quality statistics, checks and the machine-learning readiness grade.

Every statistic takes ``by`` -- grouping columns -- so one pass reports per regime,
per split, per file or (``by=()``) over the whole table.  Ordered statistics (log
returns, time gaps) are always computed inside a day file (``source_file``) and only
then pooled, so returns never cross from one day into the next.

Rules:

* level coverage: share of rows with a price > 0 at a level, per side; the level's
  coverage is the smaller of the two shares (not the share with both);
* spreads: over rows with ``mid_price > 0``; ``spread_bps = spread / mid * 10000``;
* returns: ``ln(mid) - ln(previous mid)`` within a file ordered by ``row_in_file``,
  only where both mids are finite and > 0; volatility is annualised with
  ``sqrt(252 * 6.25 * 3600)``; skewness is the population form, kurtosis the
  population excess form;
* gaps: within a file in (timestamp, row_in_file) order;
* checks: level-5 coverage >= 80; mean spread within 1..100 bps; annual volatility
  within 0.05..2.0; at least 4 of 5 microstructure flags; at least 1,000,000
  snapshots; regime balance when the table spans several files with some STANDARD day;
  a fat-tails note when kurtosis > 10.  An undefined metric is a warning;
* score: min(level-5 coverage * 0.25, 25) + 15 (spread passes) + 15 (volatility
  passes) + 20 when there are at most two warnings of any kind, else 10 +
  readiness * 0.25; grade A from 85, B from 70, C from 55, else D.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobspark.functions.columns import (ANNUALISATION_SECONDS, LEVELS, count_if, level_columns,
                                        pct, positive, spread_abs, spread_bps)
from lobspark.functions.filenames import REGIME_BANDS, REGIME_TARGET_PCT
from lobspark.operators import scans
from lobspark.operators.quantiles import value_quantiles

FILE = "source_file"
ROW_CHUNK = 65536
GAP_CHUNK_NS = 600_000_000_000
MIN_SNAPSHOTS = 1_000_000
BASIC_COLUMNS = ("bid_px_1", "bid_qty_1", "ask_px_1", "ask_qty_1", "mid_price", "timestamp")


def _keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Grouping keys, with a constant key standing in for the whole table so small
    per-group results can always be joined on equal keys."""
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(1)), ["_all"]


def _finish(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.drop("_all") if not by else df


# --------------------------------------------------------------------------- coverage

def depth_coverage(df: DataFrame, depth: int = LEVELS) -> DataFrame:
    """One row per level: % of rows with a bid price, with an ask price, and the
    smaller of the two."""
    n = F.count(F.lit(1))
    aggs = [n.alias("_n")]
    for i in range(1, depth + 1):
        aggs += [count_if(positive(f"bid_px_{i}")).alias(f"_b{i}"),
                 count_if(positive(f"ask_px_{i}")).alias(f"_a{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("level"),
                              pct(F.col(f"_b{i}"), F.col("_n")).alias("bid_pct"),
                              pct(F.col(f"_a{i}"), F.col("_n")).alias("ask_pct"))
                     for i in range(1, depth + 1)])
    long = wide.select(F.inline(rows))
    return long.withColumn("coverage", F.least("bid_pct", "ask_pct"))


def level5_coverage_agg(level: int = LEVELS) -> list[Column]:
    n = F.count(F.lit(1))
    bid = pct(count_if(positive(f"bid_px_{level}")), n)
    ask = pct(count_if(positive(f"ask_px_{level}")), n)
    return [bid.alias("bid5_pct"), ask.alias("ask5_pct"), F.least(bid, ask).alias("level5_coverage")]


# --------------------------------------------------------------------------- spreads

def snapshot_spreads(df: DataFrame) -> DataFrame:
    """Absolute and basis-point spread of every snapshot with a positive mid."""
    return (df.filter(positive("mid_price"))
            .select("source_file", "row_in_file", "timestamp", "symbol",
                    spread_abs().alias("spread_abs"), spread_bps().alias("spread_bps")))


def spread_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean, interpolated median and sample std of the spread; mean, median, p95 and
    p99 (nearest index) in basis points; variability = std / mean."""
    sp = df.filter(positive("mid_price")).select(
        *by, spread_abs().alias("spread_abs"), spread_bps().alias("spread_bps"))
    sp, keys = _keys(sp, by)
    moments = sp.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("spread_abs").alias("mean_spread"),
        F.stddev_samp("spread_abs").alias("std_spread"),
        F.avg("spread_bps").alias("mean_bps"))
    q_abs = value_quantiles(sp, keys, "spread_abs", {"median_spread": (0.5, "linear")})
    q_bps = value_quantiles(sp, keys, "spread_bps", {"median_bps": (0.5, "linear"),
                                                      "p95_bps": (0.95, "nearest"),
                                                      "p99_bps": (0.99, "nearest")})
    out = moments.join(q_abs, keys, "left").join(q_bps, keys, "left")
    out = out.withColumn("variability", F.try_divide(F.col("std_spread"), F.col("mean_spread")))
    return _finish(out.select(*keys, "rows", "mean_spread", "median_spread", "std_spread",
                              "mean_bps", "median_bps", "p95_bps", "p99_bps", "variability"), by)


# --------------------------------------------------------------------------- returns

def log_returns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``ln(mid) - ln(previous mid)`` within each file in ``row_in_file`` order, where
    both mids are finite and positive.  Keyed by the later row."""
    base = df.select(FILE, "row_in_file", "mid_price", *[c for c in keep if c not in (FILE,)])
    lagged = scans.lag_in_order(base, [FILE], ["row_in_file"], ["mid_price"],
                                F.floor(F.col("row_in_file") / F.lit(ROW_CHUNK)))
    ok = _finite_pos(F.col("mid_price")) & _finite_pos(F.col("prev_mid_price"))
    r = F.log(F.col("mid_price")) - F.log(F.col("prev_mid_price"))
    return lagged.filter(ok).select(FILE, "row_in_file", *[c for c in keep if c != FILE],
                                    r.alias("log_return"))


def _finite_pos(c: Column) -> Column:
    return F.coalesce((c > 0) & ~F.isnan(c) & (c != F.lit(float("inf"))), F.lit(False))


def volatility_stats(df: DataFrame, by: Sequence[str] = (), seconds_per_year: float = ANNUALISATION_SECONDS) -> DataFrame:
    """Return count, annualised volatility, mean absolute return, skewness and excess
    kurtosis of mid-price log returns."""
    rets = log_returns(df, keep=by)
    rets, keys = _keys(rets, by)
    out = rets.groupBy(*keys).agg(
        F.count("log_return").alias("returns"),
        (F.stddev_samp("log_return") * F.lit(math.sqrt(seconds_per_year))).alias("annual_vol"),
        F.avg(F.abs("log_return")).alias("mean_abs_return"),
        F.skewness("log_return").alias("skewness"),
        F.kurtosis("log_return").alias("kurtosis"))
    return _finish(out, by)


# --------------------------------------------------------------------------- time

def time_gaps(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nanoseconds between consecutive snapshots of each file in (timestamp,
    row_in_file) order, keyed by the later row."""
    base = df.select(FILE, "row_in_file", "timestamp", *[c for c in keep if c != FILE])
    lagged = scans.lag_in_order(base, [FILE], ["timestamp", "row_in_file"], ["timestamp"],
                                F.floor(F.col("timestamp") / F.lit(GAP_CHUNK_NS)))
    return (lagged.filter(F.col("prev_timestamp").isNotNull() & F.col("timestamp").isNotNull())
            .select(FILE, "row_in_file", *[c for c in keep if c != FILE],
                    (F.col("timestamp") - F.col("prev_timestamp")).alias("gap_ns")))


def temporal_coverage(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last time, non-null time count, and mean, interpolated median and
    maximum gap in nanoseconds."""
    d, keys = _keys(df, by)
    span = d.groupBy(*keys).agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                                F.count("timestamp").alias("rows"))
    gaps = time_gaps(df, keep=by)
    gaps, _ = _keys(gaps, by)
    g = gaps.groupBy(*keys).agg(F.avg("gap_ns").alias("mean_gap"), F.max("gap_ns").alias("max_gap"))
    med = value_quantiles(gaps, keys, "gap_ns", {"median_gap": (0.5, "linear")})
    out = span.join(g, keys, "left").join(med, keys, "left")
    return _finish(out.select(*keys, "first_ts", "last_ts", "rows", "mean_gap", "median_gap", "max_gap"), by)


# --------------------------------------------------------------------------- microstructure

def microstructure_readiness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Five scored feature-availability flags, readiness = flags / 5 * 100, and two
    unscored flags for trade direction and order arrival rate."""
    cols = set(df.columns)
    has_basic = all(c in cols for c in BASIC_COLUMNS)
    has_depth = all(c in cols for c in level_columns())
    d, keys = _keys(df, by)
    spread = (F.bool_or(F.coalesce(F.col("ask_px_1") > F.col("bid_px_1"), F.lit(False)))
              if {"ask_px_1", "bid_px_1"} <= cols else F.lit(False))
    imb = (F.bool_or(F.coalesce((F.col("bid_qty_1") > 0) & (F.col("ask_qty_1") > 0), F.lit(False)))
           if {"bid_qty_1", "ask_qty_1"} <= cols else F.lit(False))
    out = d.groupBy(*keys).agg(
        F.lit(has_basic).alias("basic"), F.lit(has_depth).alias("depth"),
        F.coalesce(spread, F.lit(False)).alias("spread"), F.coalesce(imb, F.lit(False)).alias("imbalance"),
        (F.count(F.lit(1)) > 100).alias("volume"))
    flags = sum(F.col(c).cast("int") for c in ("basic", "depth", "spread", "imbalance", "volume"))
    out = out.withColumn("readiness", flags.cast("double") / 5.0 * 100.0) \
        .withColumn("trade_direction", F.lit("trade_direction" in cols or "aggressor" in cols)) \
        .withColumn("arrival_rate", F.lit("order_arrival_rate" in cols))
    return _finish(out, by)


# --------------------------------------------------------------------------- prices and density

def price_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Kept (``mid_price > 0``) and dropped row counts and the low, mean, high and
    sample std of the mid over kept rows."""
    kept = positive("mid_price")
    mid = F.when(kept, F.col("mid_price"))
    return df.groupBy(*by).agg(
        count_if(kept).alias("kept"), count_if(~kept).alias("dropped"),
        F.min(mid).alias("min_mid"), F.avg(mid).alias("avg_mid"),
        F.max(mid).alias("max_mid"), F.stddev_samp(mid).alias("std_mid"))


def book_density(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Warm-up, valid (``bid_px_1 > 0``) and level-5-dense rows with a verdict:
    FAILED without valid rows, THIN below 50 % dense, else DENSE."""
    valid = positive("bid_px_1")
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), count_if(valid).alias("valid"),
        count_if(valid & (F.col("bid_qty_5") > 0)).alias("level5_rows"),
        F.stddev_samp(F.when(valid, F.col("mid_price"))).alias("mid_std"))
    out = out.withColumn("warmup", F.col("total") - F.col("valid")) \
        .withColumn("density_pct", pct(F.col("level5_rows"), F.col("valid")))
    status = (F.when(F.col("valid") == 0, F.lit("FAILED"))
              .when(F.col("density_pct") < 50, F.lit("THIN")).otherwise(F.lit("DENSE")))
    return out.select(*by, "total", "warmup", "valid", "level5_rows", "density_pct",
                      status.alias("status"), "mid_std")


# --------------------------------------------------------------------------- regimes

def regime_distribution(catalog: DataFrame) -> DataFrame:
    """Days (files) and % of days per regime, with the target share."""
    counts = catalog.groupBy("regime").agg(F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy()
    target = F.lit(None).cast("double")
    for name, val in REGIME_TARGET_PCT.items():
        target = F.when(F.col("regime") == name, F.lit(val)).otherwise(target)
    # the per-regime table has a handful of rows; its total comes from one window
    return counts.select("regime", "days", (F.col("days") * 100.0 / F.sum("days").over(w)).alias("pct"),
                         target.alias("target_pct"))


def regime_balance_agg(regime: Column) -> list[Column]:
    """Aggregates over one row per file: standard/volatile/momentum shares and the
    balance verdict (null without STANDARD days)."""
    n = F.count(F.lit(1))
    shares = {name: pct(count_if(regime == name), n) for name in REGIME_BANDS}
    inside = None
    for name, (lo, hi) in REGIME_BANDS.items():
        cond = shares[name].between(lo, hi)
        inside = cond if inside is None else inside & cond
    balanced = F.when(count_if(regime == "STANDARD") > 0, inside)
    return [shares["STANDARD"].alias("standard_pct"), shares["VOLATILE"].alias("volatile_pct"),
            shares["MOMENTUM"].alias("momentum_pct"), balanced.alias("balanced")]


def regime_balance(catalog: DataFrame) -> DataFrame:
    """Regime shares of days and whether each lies in its band
    (STANDARD 55-65, VOLATILE and MOMENTUM 15-25, inclusive)."""
    return catalog.agg(*regime_balance_agg(F.col("regime")))


# --------------------------------------------------------------------------- report

def quality_metrics(df: DataFrame, by: Sequence[str] = (), catalog_regime: Column | None = None,
                    regime_check: bool = True) -> DataFrame:
    """All metrics the checks and score need, one row per group.

    The snapshot table is read in four passes: a two-level aggregate (per file, then
    per group) for counts, coverage, time span, readiness flags, mean spread and the
    regime shares of the group's files; a value-count pass for the p99 spread; and
    one ordered pass each for returns and gaps.  ``catalog_regime`` is the regime
    expression of a file (from its name); with ``regime_check`` the regime shares are
    checked against their bands.
    """
    d, keys = _keys(df, by)
    cols = set(df.columns)
    basic = all(c in cols for c in BASIC_COLUMNS)
    depth = all(c in cols for c in level_columns())
    quoted = positive("mid_price")
    bps = F.when(quoted, spread_bps())
    per_file = d.groupBy(*keys, FILE).agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(positive(f"bid_px_{LEVELS}")).alias("_b5"), count_if(positive(f"ask_px_{LEVELS}")).alias("_a5"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"), F.count("timestamp").alias("_tn"),
        F.coalesce(F.bool_or(F.coalesce(F.col("ask_px_1") > F.col("bid_px_1"), F.lit(False))), F.lit(False)).alias("_fs"),
        F.coalesce(F.bool_or(F.coalesce((F.col("bid_qty_1") > 0) & (F.col("ask_qty_1") > 0), F.lit(False))),
                   F.lit(False)).alias("_fi"),
        F.sum(bps).alias("_bps_sum"), F.count(bps).alias("_bps_n"))
    regime = catalog_regime if catalog_regime is not None else F.lit(None).cast("string")
    per_file = per_file.withColumn("_regime", regime)
    n = F.sum("_n")
    main = per_file.groupBy(*keys).agg(
        n.alias("rows"),
        F.least(pct(F.sum("_b5"), n), pct(F.sum("_a5"), n)).alias("level5_coverage"),
        F.min("_t0").alias("first_ts"), F.max("_t1").alias("last_ts"), F.sum("_tn").alias("ts_count"),
        F.count(F.lit(1)).alias("files"),
        F.bool_or("_fs").alias("f_spread"), F.bool_or("_fi").alias("f_imbalance"),
        F.try_divide(F.sum("_bps_sum"), F.sum("_bps_n")).alias("mean_bps"),
        *regime_balance_agg(F.col("_regime")))
    flags = (F.lit(int(basic)) + F.lit(int(depth)) + F.col("f_spread").cast("int")
             + F.col("f_imbalance").cast("int") + (F.col("rows") > 100).cast("int"))
    main = main.withColumn("flags", flags).withColumn("readiness", flags.cast("double") / 5.0 * 100.0)

    sp = d.filter(quoted).select(*keys, spread_bps().alias("spread_bps"))
    p99 = value_quantiles(sp, keys, "spread_bps", {"p99_bps": (0.99, "nearest")})
    vol = volatility_stats(df, by)
    vol, _ = _keys(vol, by) if not by else (vol, keys)
    gaps = time_gaps(df, keep=by)
    gaps, _ = _keys(gaps, by)
    g = gaps.groupBy(*keys).agg(F.avg("gap_ns").alias("mean_gap"))
    out = (main.join(p99, keys, "left")
           .join(vol.select(*keys, "annual_vol", "kurtosis"), keys, "left")
           .join(g, keys, "left"))
    if catalog_regime is not None and regime_check:
        out = out.withColumn("regime_checked",
                             (F.col("files") > 1) & F.coalesce(F.col("standard_pct") > 0, F.lit(False)))
    else:
        out = out.withColumn("standard_pct", F.lit(None).cast("double")) \
            .withColumn("balanced", F.lit(None).cast("boolean")) \
            .withColumn("regime_checked", F.lit(False))
    return _finish(out, by)


def _check(name: str, passed: Column, value: Column, made: Column | None = None) -> Column:
    return F.struct(F.lit(name).alias("check"),
                    F.when(F.coalesce(passed, F.lit(False)), F.lit("pass")).otherwise(F.lit("warning")).alias("status"),
                    value.cast("double").alias("value"),
                    (made if made is not None else F.lit(True)).alias("_made"))


def _check_structs() -> Column:
    return F.array(
        _check("level5", F.col("level5_coverage") >= 80, F.col("level5_coverage")),
        _check("spread", F.col("mean_bps").between(1, 100), F.col("mean_bps")),
        _check("volatility", F.col("annual_vol").between(0.05, 2.0), F.col("annual_vol")),
        _check("fat_tails", F.lit(True), F.col("kurtosis"), F.coalesce(F.col("kurtosis") > 10, F.lit(False))),
        _check("microstructure", F.col("flags") >= 4, F.col("readiness")),
        _check("count", F.col("ts_count") >= MIN_SNAPSHOTS, F.col("ts_count")),
        _check("regime", F.col("balanced"), F.lit(None), F.col("regime_checked")),
    )


def _band(value: str, low: float, high: float, below: str, above: str) -> Column:
    v = F.col(value)
    return F.when(v < low, below).when(v <= high, "ok").when(~F.isnan(v), above)


def warning_kinds() -> dict[str, Column]:
    """What is wrong with the depth, spread and volatility of a metrics row: ``ok`` where
    the check passes, null where the metric is undefined."""
    coverage = F.col("level5_coverage")
    return {"depth": F.when(coverage >= 80, "ok").when(coverage >= 50, "thin").when(coverage < 50, "insufficient"),
            "spread": _band("mean_bps", 1, 100, "tight", "wide"),
            "volatility": _band("annual_vol", 0.05, 2.0, "low", "high")}


def explained_checks(metrics: DataFrame) -> DataFrame:
    """The checks with the ``kind`` of their result, where a check has kinds."""
    kinds = warning_kinds()
    by_check = F.create_map(F.lit("level5"), kinds["depth"], F.lit("spread"), kinds["spread"],
                            F.lit("volatility"), kinds["volatility"])
    rows = metrics.select(by_check.alias("_kinds"), F.inline(_check_structs()))
    return rows.filter("_made").select("check", "status", "value", F.try_element_at("_kinds", "check").alias("kind"))


def quality_checks(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One pass/warning row per check made (see the module rules)."""
    rows = metrics.select(*by, F.inline(_check_structs()))
    return rows.filter(F.col("_made")).drop("_made")


def with_score(metrics: DataFrame) -> DataFrame:
    """Add warnings, passes, score components, score and grade to a metrics table."""
    checks = F.filter(_check_structs(), lambda c: c["_made"])
    warnings = F.size(F.filter(checks, lambda c: c["status"] == "warning")).cast("long")
    passes = F.size(F.filter(checks, lambda c: c["status"] == "pass")).cast("long")
    m = metrics.withColumn("warnings", warnings).withColumn("passes", passes)
    m = m.withColumn("depth_points", F.least(F.coalesce(F.col("level5_coverage"), F.lit(0.0)) * 0.25, F.lit(25.0))) \
        .withColumn("spread_points", F.when(F.coalesce(F.col("mean_bps").between(1, 100), F.lit(False)), 15.0).otherwise(0.0)) \
        .withColumn("volatility_points", F.when(F.coalesce(F.col("annual_vol").between(0.05, 2.0), F.lit(False)), 15.0).otherwise(0.0)) \
        .withColumn("balance_points", F.when(F.col("warnings") <= 2, 20.0).otherwise(10.0)) \
        .withColumn("microstructure_points", F.coalesce(F.col("readiness"), F.lit(0.0)) * 0.25)
    score = (F.col("depth_points") + F.col("spread_points") + F.col("volatility_points")
             + F.col("balance_points") + F.col("microstructure_points"))
    m = m.withColumn("score", score)
    grade = (F.when(F.col("score") >= 85, "A").when(F.col("score") >= 70, "B")
             .when(F.col("score") >= 55, "C").otherwise("D"))
    return m.withColumn("grade", grade)


REPORT_COLUMNS = ["rows", "level5_coverage", "mean_bps", "p99_bps", "annual_vol", "kurtosis", "readiness",
                  "first_ts", "last_ts", "mean_gap", "standard_pct", "warnings", "passes", "score", "grade"]
