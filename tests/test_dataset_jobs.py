"""Backtests, order-flow bars, book calibration, quarantine tables and finished datasets."""

import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from lobspark.operators import backtest
from lobspark.plans import jobs


def test_backtest_trades_at_the_quotes(spark):
    # invented quotes: source_file, row_in_file, bid, ask, bid quantity, ask quantity
    rows = [("sim_day_1_STANDARD.parquet", 0, 99.0, 101.0, 5, 1), ("sim_day_1_STANDARD.parquet", 1, 109.0, 111.0, 1, 5),
            ("sim_day_1_STANDARD.parquet", 2, 0.0, 111.0, 1, 5), ("sim_day_1_STANDARD.parquet", 3, 104.0, 106.0, 9, 1),
            ("sim_day_2_STANDARD.parquet", 0, 199.0, 201.0, 3, 3), ("sim_day_2_STANDARD.parquet", 1, 189.0, 191.0, 3, 3),
            ("sim_day_3_STANDARD.parquet", 0, 99.0, 101.0, 5, 1), ("sim_day_3_STANDARD.parquet", 1, 102.0, 101.0, 5, 1)]
    table = spark.createDataFrame(rows, "source_file string, row_in_file long, bid_px_1 double, ask_px_1 double, "
                                        "bid_qty_1 long, ask_qty_1 long")
    got = {r["strategy"]: r for r in backtest.baseline_backtest(table).collect()}
    hold, signal = got["HOLD"], got["IMBALANCE"]
    assert hold["days"] == signal["days"] == 2
    # day 1 buys at 101 and sells at 104; day 2 buys at 201 and sells at 189
    assert hold["net_bps"] == pytest.approx((300 - 600) / 2)
    assert hold["gross_bps"] == pytest.approx((500 - 500) / 2)
    assert hold["win_rate"] == 50 and hold["max_drawdown_bps"] == pytest.approx(600)
    assert hold["sharpe"] == pytest.approx(-150 / np.std([300, -600], ddof=1) * math.sqrt(252))
    # day 1 buys 1 at 101, sells 2 at 109 and buys 1 back at 106; day 2 never trades
    assert signal["net_bps"] == pytest.approx((-101 + 218 - 106) * 100 / 2)
    assert signal["max_drawdown_bps"] == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flow_bars_match_a_plain_grouping(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    kinds = {r["seq"]: r["event_type"] for r in jobs.order_events(spark, d).collect()}
    moves, mids = defaultdict(list), defaultdict(list)
    for r in jobs.order_deltas(spark, d).collect():
        moves[r["symbol"], r["day_id"], r["timestamp"] // 60_000_000_000].append(r)
    for r in jobs.reconstruct_book(spark, d).collect():
        mids[r["symbol"], r["day_id"], r["timestamp"] // 60_000_000_000].append((r["timestamp"], r["seq"], r["mid_price"]))
    bars = jobs.order_flow_bars(spark, d).collect()
    assert len(bars) == len(moves)
    for bar in bars:
        key = bar["symbol"], bar["day_id"], bar["minute"]
        taken = [(r["side"], r["price"], -r["delta"]) for r in moves[key] if kinds[r["seq"]] == "ORDER_EXECUTED"]
        bought, sold = (sum(v for s, _, v in taken if s == side) for side in ("ASK", "BID"))
        assert bar["arrivals"] == sum(kinds[r["seq"]] == "ORDER_SUBMITTED" for r in moves[key])
        assert (bar["bought"], bar["sold"]) == (bought, sold)
        assert bar["net_flow"] == sum(r["delta"] if r["side"] == "BID" else -r["delta"] for r in moves[key])
        if taken:
            assert bar["trade_imbalance"] == pytest.approx((bought - sold) / (bought + sold))
            assert bar["vwap"] == pytest.approx(sum(p * v for _, p, v in taken) / (bought + sold))
        else:
            assert bar["trade_imbalance"] is None and bar["vwap"] is None
        path = [mid for *_, mid in sorted(mids[key])]
        expected = (path[0], max(path), min(path), path[-1]) if path else (None,) * 4
        assert (bar["open_mid"], bar["high_mid"], bar["low_mid"], bar["close_mid"]) == expected
        if len(path) > 2:
            assert bar["volatility"] == pytest.approx(np.std(np.diff(np.log(path)), ddof=1), abs=1e-12)
        else:
            assert bar["volatility"] is None


def measures(rows):
    quoted = rows[(rows.bid_px_1 > 0) & (rows.ask_px_1 > 0) & np.isfinite(rows.bid_px_1) & np.isfinite(rows.ask_px_1)]
    with np.errstate(all="ignore"):
        yield "spread_bps", quoted, (quoted.ask_px_1 - quoted.bid_px_1) / (quoted.ask_px_1 + quoted.bid_px_1) * 20000
        yield "imbalance", quoted, (quoted.bid_qty_1 - quoted.ask_qty_1) / (quoted.bid_qty_1 + quoted.ask_qty_1)
        yield "depth", quoted, sum(quoted[f"{s}_qty_{i}"] for s in ("bid", "ask") for i in range(1, 6))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_book_comparison_matches_sorted_samples(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    live = spark.read.parquet(f"{d}/harvested_depth.parquet").toPandas()
    clock = live.timestamp.str[11:19]
    samples = defaultdict(lambda: ([], []))
    for side, rows in enumerate((spark.read.parquet(f"{d}/book_snapshots.parquet").toPandas(),
                                 live[(clock >= "09:15:00") & (clock < "15:30:00")])):
        for name, quoted, values in measures(rows):
            for symbol, value in zip(quoted.symbol, values.astype(float).round(6)):
                if not math.isnan(value):
                    samples[symbol, name][side].append(value)
    got = jobs.synthetic_vs_live_books(spark, d).collect()
    assert {(r["symbol"], r["measure"]) for r in got} == set(samples)
    for r in got:
        a, b = map(np.sort, samples[r["symbol"], r["measure"]])
        assert (r["simulated_rows"], r["live_rows"]) == (len(a), len(b))
        for median, values in ((r["simulated_median"], a), (r["live_median"], b)):
            assert median == (pytest.approx(np.median(values), abs=2e-6) if len(values) else None)
        if len(a) and len(b):
            every = np.concatenate([a, b])
            gap = np.abs(np.searchsorted(a, every, "right") / len(a) - np.searchsorted(b, every, "right") / len(b))
            assert r["distance"] == pytest.approx(gap.max(), abs=1e-9)
        else:
            assert r["distance"] is None


def test_quarantine_holds_each_record_once(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(map(str, jobs.quarantine_tables(spark, d, out).collect()))
    again = jobs.quarantine_tables(spark, d, out)
    assert sorted(map(str, again.collect())) == first
    assert again.select("source", "record_id").distinct().count() == len(first)
    invalid = jobs.normalize_orders(spark, d).filter("not valid").count()
    unusable = jobs.payload_outcomes(spark, d).filter("outcome != 'ok'").groupBy().sum("polls").collect()[0][0]
    assert len(first) == invalid + unusable
    landed = spark.read.parquet(f"{d}/order_log.parquet").columns
    assert spark.read.parquet(f"{out}/order_log").columns == [*landed, "reason"]


def test_finished_dataset_survives_a_rerun(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {(r["symbol"], r["day_id"]): r for r in jobs.dataset_from_order_log(spark, d, out).collect()}
    gate = {(r["symbol"], r["day_id"]): r["snapshots"] for r in jobs.day_row_gate(spark, d).filter("written").collect()}
    assert {key: r["rows"] for key, r in first.items()} == gate
    assert all((r["split"] == "TEST_OOD") == (r["day_id"] >= 20000) for r in first.values())
    assert len({(r["day_id"], r["split"]) for r in first.values()}) == len({r["day_id"] for r in first.values()})
    files = {f: os.path.getmtime(f) for f in map(str, _parquet(os.path.join(out, "days")))}
    again = {(r["symbol"], r["day_id"]): r for r in jobs.dataset_from_order_log(spark, d, out).collect()}
    assert again.keys() == first.keys()
    for key, row in again.items():
        assert (row["split"], row["rows"], row["grade"]) == (first[key]["split"], first[key]["rows"], first[key]["grade"])
        assert row["score"] == pytest.approx(first[key]["score"])
    # no day was replayed and written again
    assert {f: os.path.getmtime(f) for f in map(str, _parquet(os.path.join(out, "days")))} == files


def _parquet(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
