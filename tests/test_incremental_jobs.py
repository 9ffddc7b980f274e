"""Jobs that keep up with growing tables give the same as one run over everything.  All rows
are made up."""

import random

import pytest
from pyspark.sql import functions as F

from lobspark.functions.columns import BOOK_COLUMNS
from lobspark.operators import calibration, depth, orders, scans
from lobspark.plans import day_files
from lobspark.streaming import replay

LOG = ("seq long, symbol string, day_id long, regime string, event_time long, event_type string, "
       "order_id long, side string, limit_price string, quantity long, depth_text string")


def event(rng, seq, symbol, day, time):
    kind = rng.choice(["ORDER_SUBMITTED"] * 5 + ["ORDER_CANCELLED", "ORDER_EXECUTED"] * 2 + ["BID_DEPTH", "ASK_DEPTH", "OTHER"])
    bid = rng.random() < 0.5
    price = str(rng.randrange(95, 101) if bid else rng.randrange(100, 106))
    text = str([(rng.randrange(90, 110), rng.randrange(1, 9)) for _ in range(rng.randrange(4))])
    return (seq, symbol, day, rng.choice([None, "STANDARD"]), time, kind, rng.randrange(12),
            "Side.BID" if bid else "Side.ASK", rng.choice([price] * 9 + ["nan"]),
            rng.choice([1, 2, 5, 9, 0, None]), text if "DEPTH" in kind else None)


def deliveries(rng, n, size, days=(1, 2)):
    """``n`` deliveries, the earlier day first; some rows come late or again."""
    rows, seq, out = [], 0, []
    for i in range(n):
        batch = []
        for _ in range(size):
            day = days[i * len(days) // n]
            late = rng.random() < 0.06 and i
            seq += 1
            batch.append(event(rng, seq, rng.choice("AB"), rng.choice(days[:1]) if late else day,
                               rng.randrange(1, 10**11 * i) if late else 10**11 * i + seq * 10**7))
        if i and rng.random() < 0.5:
            batch.append(rng.choice(rows))
        rows += batch
        out.append(batch)
    return out, rows


def rows_of(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_replays_from_saved_books(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "CARRY_EVERY", 2)
    batches, rows = deliveries(random.Random(7), 8, 30)
    log = spark.createDataFrame(rows, LOG)
    for kind, whole in ((replay.ORDER_REPLAY, orders.reconstruct_book), (replay.DEPTH_REPLAY, depth.depth_to_snapshots)):
        out = f"{tmp_path}/{kind.events.__name__}"
        write = replay.batch_writer(kind, out)
        for version, batch in enumerate(batches):
            write(spark.createDataFrame(batch, LOG), version)
            if version in (3, 4):  # repeated, as after a stop
                replay.batch_writer(kind, out)(spark.createDataFrame(batch, LOG), version)
        expected = whole(log)
        assert rows_of(replay.newest_snapshots(spark, out, expected.columns), expected.columns) == rows_of(
            expected, expected.columns)


def test_batches_replay_only_their_own_rows(spark, tmp_path):
    replayed = []

    def run(events, opening):
        replayed.append(events.count())
        return replay.replay_orders(events, opening)

    counting = replay.Replay(orders.order_events, run, replay.ORDER_REPLAY.state)
    write = replay.batch_writer(counting, str(tmp_path))
    rng, sizes = random.Random(1), []
    for version in range(4):
        batch = [event(rng, version * 50 + i, "A", 1, version * 10**10 + i) for i in range(50)]
        sizes.append(sum(row[5].startswith("ORDER") for row in batch))
        write(spark.createDataFrame(batch, LOG), version)
    assert replayed == sizes
    late = [(1000, "A", 1, None, 2 * 10**10 - 1, "ORDER_SUBMITTED", 99, "BID", "99", 1, None)]
    write(spark.createDataFrame(late, LOG), 4)
    assert replayed[4] == 1 + sizes[2] + sizes[3]  # from the book saved after the second batch


def test_day_files_follow_the_log(spark, tmp_path, monkeypatch):
    batches, rows = deliveries(random.Random(3), 3, 120, days=(1, 2, 3))
    out, landed, replays = str(tmp_path / "days"), [], []
    whole = orders.reconstruct_book
    monkeypatch.setattr(day_files.orders, "reconstruct_book", lambda log: replays.append(
        {r[0] for r in log.select("day_id").distinct().collect()}) or whole(log))
    for batch in batches:
        landed += batch
        log = spark.createDataFrame(landed, LOG)
        states = day_files.refresh(log, out, min_rows=20)
    n = len(replays)
    assert replays[0] == {1}
    assert rows_of(day_files.refresh(log, out, min_rows=20), states.columns) == rows_of(states, states.columns)
    assert len(replays) == n
    at_once = day_files.refresh(log, str(tmp_path / "once"), min_rows=20)
    assert rows_of(states, states.columns) == rows_of(at_once, states.columns)
    book = whole(log).collect()
    per_series = {}
    for r in book:
        per_series.setdefault((r["day_id"], r["symbol"]), []).append(r["seq"])
    kept = {series: seqs for series, seqs in per_series.items() if len(seqs) > 20}
    assert kept and len(kept) < 6
    assert sorted(r["seq"] for r in day_files.current_days(spark, out).collect()) == sorted(sum(kept.values(), []))
    for r in states.collect():
        own = [seqs for (day, _), seqs in kept.items() if day == r["day_id"]]
        assert (r["series"], r["snapshots"], r["status"]) == (len(own), sum(map(len, own)), "written" if own else "below_gate")
        assert r["events"] == len({row[0] for row in rows if row[2] == r["day_id"]})


def test_latest_before(spark):
    rng = random.Random(2)
    left = [(rng.choice("hh" + "ab"), rng.randrange(50), 1000 + i) for i in range(200)]
    right = [(rng.choice("hhhb"), rng.randrange(5, 50), i, float(i)) for i in range(60)]
    found = scans.latest_before(
        spark.createDataFrame(left, "k string, t long, s long"), spark.createDataFrame(right, "k string, t long, s long, v double"),
        ["k"], ["t", "s"], ["v"], F.floor(F.col("t") / 7)).select("k", "t", "s", "found.v").collect()
    expected = [(k, t, s, max(((rt, rs, v) for rk, rt, rs, v in right if rk == k and (rt, rs) <= (t, s)),
                              default=(0, 0, None))[2]) for k, t, s in left]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_depth_feed_meets_the_book_before_it(spark):
    rows = [(1, "S", 1, None, 5, "BID_DEPTH", None, None, None, None, "[(99, 3)]"),
            (2, "S", 1, None, 10, "ORDER_SUBMITTED", 1, "BID", "100", 5, None),
            (3, "S", 1, None, 10, "BID_DEPTH", None, None, None, None, "[(98, 3), (101, 4),]"),
            (3, "S", 1, None, 10, "BID_DEPTH", None, None, None, None, "[(98, 3), (101, 4),]"),
            (4, "S", 1, None, 10, "ORDER_SUBMITTED", 2, "BID", "102", 5, None),
            (5, "S", 1, None, 10**12, "ASK_DEPTH", None, None, None, None, "[]")]
    found = calibration.reconcile_depth_feed(spark.createDataFrame(rows, LOG)).orderBy("seq").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, 5, "BID", 99.0, 3, None, None, None, None, None), (3, 10, "BID", 101.0, 4, 2, 0, 100.0, 5, 1.0),
        (5, 10**12, "ASK", 0.0, 0, 4, 10**12 - 10, 0.0, 0, None)]


def test_large_quantities_stay_exact(spark):
    big = 9007199254740993
    log = spark.createDataFrame([(1, "S", 1, None, 5, "BID_DEPTH", None, None, None, None, f"[(99, {big}), (98, 7.0)]")], LOG)
    assert [level["qty"] for level in depth.parse_depth_levels(log).first()["levels"]] == [big, 7]
