"""Order lifecycles and training labels against plain loops.  All rows are made up."""

import math
import random
import statistics

import pytest

from lobspark.functions.columns import SNAPSHOT_COLUMNS
from lobspark.operators import labels, orders
from tests.test_incremental_jobs import LOG, event


def plain_lives(rows):
    lives, open_orders, levels = {}, {}, {}
    for seq, symbol, day, _, time, kind, order_id, side, price, quantity, _ in sorted(
            set(rows), key=lambda r: (r[1], r[2], r[4], r[0])):
        key, series = (symbol, day, order_id), (symbol, day)
        if kind == "ORDER_SUBMITTED":
            if price == "nan" or not quantity or quantity <= 0:
                continue
            if key in open_orders:
                lives[open_orders[key][0]][-2:] = ["REPLACED", time - open_orders[key][1]]
            side = "BID" if "BID" in side else "ASK"
            level = (*series, side, float(price))
            lives[seq] = [symbol, day, seq, order_id, side, float(price), quantity, levels.get(level, 0), 0, None, "OPEN", None]
            levels[level] = levels.get(level, 0) + quantity
            open_orders[key] = [seq, time, quantity, level]
        elif kind in ("ORDER_CANCELLED", "ORDER_EXECUTED") and key in open_orders:
            first, start, left, level = open_orders[key]
            amount = quantity if quantity and quantity > 0 else left
            levels[level] = max(0, levels[level] - amount)
            life = lives[first]
            if kind == "ORDER_EXECUTED":
                life[8] += min(amount, left)
                life[9] = time - start if life[9] is None else life[9]
            open_orders[key][2] -= amount
            if amount >= left:
                life[-2:] = ["FILLED" if kind == "ORDER_EXECUTED" else "CANCELLED", time - start]
                del open_orders[key]
    return sorted(map(tuple, lives.values()))


def test_order_lifecycles(spark):
    rng = random.Random(11)
    rows = [event(rng, i, rng.choice("AB"), 1, rng.randrange(300) * 10**9) for i in range(900)]
    found = orders.order_lifecycles(spark.createDataFrame(rows + rows[:40], LOG)).collect()
    expected = plain_lives(rows)
    assert {life[-2] for life in expected} == {"FILLED", "CANCELLED", "REPLACED", "OPEN"}
    assert sorted(map(tuple, found)) == expected


def plain_labels(rows, window, horizons):
    out = {}
    for name in {r[0] for r in rows}:
        own = sorted((r[2], r[1], r[4], r[5], r[6], r[7], r[-1]) for r in rows if r[0] == name and r[4] > 0 and r[6] > 0 and r[-1] > 0)
        bps = [(ask - bid) / mid * 10000 for _, _, bid, _, ask, _, mid in own]
        returns = [math.log(b[-1] / a[-1]) for a, b in zip(own, own[1:])]
        for i, (t, row, _, bid_qty, _, ask_qty, mid) in enumerate(own):
            values = [bps[i], (bid_qty - ask_qty) / (bid_qty + ask_qty) if bid_qty + ask_qty else None,
                      statistics.stdev(returns[i - window:i]) if i >= window else None]
            moves, changes = [], []
            for h in horizons:
                due = t + h * 10**9
                j = max(k for k, r in enumerate(own) if r[0] <= due)
                inside = own[-1][0] >= due
                moves.append(math.log(own[j][-1] / mid) if inside else None)
                changes.append(bps[j] - bps[i] if inside else None)
            out[name, row] = values + moves + changes
    return out


def test_labels_and_features(spark, monkeypatch):
    monkeypatch.setattr(labels, "TIME_CHUNK", 7 * 10**9)
    rng, rows = random.Random(6), []
    for name, n in (("sim_day_1_STANDARD.parquet", 160), ("sim_day_2.parquet", 30), ("sim_day_3_X.parquet", 1)):
        for i in range(n):
            mid = rng.choice([100.0, 101.0, 99.5, 102.0])
            bid = mid - rng.choice([0.5, 1]) if rng.random() < 0.95 else 0.0
            deeper = [0.0, 0, 0.0, 0] * 4
            rows.append((name, i, rng.randrange(90) * 10**9 // 2, "S", bid, rng.randrange(3), mid + 0.5, rng.randrange(3), *deeper, mid))
    kinds = ["string", "long", "long", "string", *["double", "long"] * 10, "double"]
    snapshots = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(SNAPSHOT_COLUMNS, kinds)))
    found = labels.labelled_snapshots(snapshots).collect()
    expected = plain_labels(rows, labels.VOLATILITY_ROWS, labels.HORIZONS)
    assert len(found) == len(expected)
    for r in found:
        for value, right in zip(r[3:], expected[r["source_file"], r["row_in_file"]], strict=True):
            assert value == pytest.approx(right, abs=1e-9) if right is not None else value is None
    assert {r["regime"] for r in found} == {"STANDARD", "LEGACY", "X"}


def test_volatility_across_chunks(spark):
    rng = random.Random(8)
    mids = [100 + rng.random() for _ in range(60)]
    rows = spark.createDataFrame([("f", i + 1, mid) for i, mid in enumerate(mids)], "source_file string, position long, mid_price double")
    found = {r["position"]: r["volatility"] for r in labels.with_volatility(rows, window=5, chunk=8).collect()}
    returns = [math.log(b / a) for a, b in zip(mids, mids[1:])]
    assert found == {i + 1: pytest.approx(statistics.stdev(returns[i - 5:i])) if i >= 5 else None for i in range(60)}
