"""Approximate quantiles land within 1 % of the requested rank (brute force check)."""

import bisect
import os

import pytest

from lobspark.operators import quality
from lobspark.plans import jobs


def _rank_ok(sorted_vals, value, q, tol=0.01):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    target = q * n
    return value in sorted_vals and (lo - tol * n <= target <= hi + tol * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spread_quantiles_approx(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = jobs.spread_quantiles_approx(spark, d).collect()
    sp = quality.snapshot_spreads(spark.read.parquet(os.path.join(d, "book_snapshots.parquet")))
    by = {}
    for r in sp.select("symbol", "spread_bps").collect():
        by.setdefault(r["symbol"], []).append(r["spread_bps"])
    assert {r["symbol"] for r in got} == set(by)
    for r in got:
        vals = sorted(by[r["symbol"]])
        assert r["rows"] == len(vals)
        for name, q in (("q50_bps", 0.5), ("q95_bps", 0.95), ("q99_bps", 0.99)):
            assert _rank_ok(vals, r[name], q), (r["symbol"], name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_median_approx(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = jobs.gap_median_approx(spark, d).collect()
    gaps = quality.time_gaps(spark.read.parquet(os.path.join(d, "book_snapshots.parquet")), keep=["symbol"])
    by = {}
    for r in gaps.select("symbol", "gap_ns").collect():
        by.setdefault(r["symbol"], []).append(r["gap_ns"])
    assert {r["symbol"] for r in got} == set(by)
    for r in got:
        vals = sorted(by[r["symbol"]])
        assert r["gaps"] == len(vals)
        assert _rank_ok(vals, r["q50_gap"], 0.5) and _rank_ok(vals, r["q99_gap"], 0.99)
