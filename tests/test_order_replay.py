"""Order-log replay against the sequential model and hand-worked cases."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lobspark.operators import flow, orders, scans
from lobspark.plans import jobs
from tests.sequential_model import replay_log

LOG_SCHEMA = ("seq long, symbol string, day_id long, regime string, event_time long, "
              "event_type string, order_id long, side string, limit_price string, "
              "quantity long, depth_text string")


def _golden_rows():
    # Hand-worked case: 13 events exercising warm-up, shared levels, invalid prices,
    # partial fills, unknown ids, over-removal, flooring, reused and closed ids.
    ev = [
        (1, "ORDER_SUBMITTED", 1, "Side.BID", "100", 10),
        (2, "ORDER_SUBMITTED", 2, "Side.ASK", "102", 5),
        (3, "ORDER_SUBMITTED", 3, "Side.BID", "100", 4),
        (4, "ORDER_SUBMITTED", 4, "Side.ASK", "0", 7),
        (5, "ORDER_EXECUTED", 1, None, None, 3),
        (6, "ORDER_CANCELLED", 99, None, None, None),
        (7, "ORDER_SUBMITTED", 5, "Side.BID", "99", 6),
        (8, "ORDER_EXECUTED", 3, None, None, 6),
        (9, "ORDER_CANCELLED", 1, None, None, None),
        (10, "ORDER_SUBMITTED", 6, "Side.BID", "100", 2),
        (11, "ORDER_SUBMITTED", 2, "Side.ASK", "103", 1),
        (12, "ORDER_CANCELLED", 2, None, None, None),
        (13, "ORDER_CANCELLED", 2, None, None, None),
    ]
    return [(s, "S", 1, "STANDARD", s * 1000, t, o, sd, p, q, None) for s, t, o, sd, p, q in ev]


def test_golden_case(spark):
    log = spark.createDataFrame(_golden_rows(), LOG_SCHEMA)
    book = {r["seq"]: r for r in orders.reconstruct_book(log).collect()}
    assert sorted(book) == [2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    assert (book[3]["bid_px_1"], book[3]["bid_qty_1"]) == (100.0, 14)
    assert book[5]["bid_qty_1"] == 11
    assert book[6]["bid_qty_1"] == 11
    assert (book[8]["bid_qty_1"], book[8]["bid_px_2"], book[8]["bid_qty_2"]) == (5, 99.0, 6)
    assert (book[9]["bid_px_1"], book[9]["bid_qty_1"], book[9]["mid_price"]) == (99.0, 6, 100.5)
    assert (book[10]["bid_px_1"], book[10]["bid_qty_1"]) == (100.0, 2)
    assert (book[11]["ask_px_2"], book[11]["ask_qty_2"]) == (103.0, 1)
    assert (book[12]["ask_px_1"], book[12]["ask_qty_1"], book[12]["ask_px_2"]) == (102.0, 5, 0.0)
    assert book[13]["ask_qty_1"] == 5
    anomalies = orders.replay_anomalies(log).collect()[0]
    assert anomalies["events"] == 13
    assert anomalies["invalid_submissions"] == 1
    assert anomalies["reused_ids"] == 1
    assert anomalies["idle_removals"] == 2
    assert anomalies["over_removals"] == 1
    assert anomalies["floored"] == 1


def _compare_with_model(spark, path, bucket_size=16):
    log = spark.read.parquet(path)
    rows = [r.asDict() for r in log.collect()]
    model = replay_log(rows)
    expected_top = {}
    for (sym, day), (tops, _, _, _) in model.items():
        for t in tops:
            expected_top[(sym, day, t["seq"])] = t
    got = orders.top_of_book(log, bucket_size=bucket_size).collect()
    got_map = {(r["symbol"], r["day_id"], r["seq"]): r for r in got}
    assert set(got_map) == set(expected_top)
    bad = 0
    for k, exp in expected_top.items():
        g = got_map[k]
        for c, v in exp.items():
            if g[c] != v:
                bad += 1
                break
    assert bad == 0
    for index, operator, columns in ((1, orders.order_deltas, ["seq", "side", "price", "delta"]),
                                     (2, orders.level_volumes, ["seq", "side", "price", "volume"])):
        exp_rows = {(*key, *row) for key, parts in model.items() for row in parts[index]}
        assert {tuple(r) for r in operator(log).select("symbol", "day_id", *columns).collect()} == exp_rows
    anomalies = {(r["symbol"], r["day_id"]): r.asDict() for r in orders.replay_anomalies(log).collect()}
    for key, (_, _, _, stats) in model.items():
        if stats["events"] == 0:
            continue
        for c, v in stats.items():
            assert anomalies[key][c] == v, (key, c)


def test_matches_sequential_model_small(spark, small_dir):
    _compare_with_model(spark, os.path.join(small_dir, "order_log.parquet"))


def test_matches_sequential_model_odd(spark):
    _compare_with_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd", "order_log.parquet"))


@pytest.mark.parametrize("bucket_size", [1, 3])
def test_bucket_size_does_not_change_result(spark, small_dir, bucket_size):
    _compare_with_model(spark, os.path.join(small_dir, "order_log.parquet"), bucket_size)


# Random logs: two series, a small id pool (reused and closed ids), prices on a grid of
# a dozen levels per side plus unusable texts, missing and non-positive quantities,
# equal event times, times out of landing order and exact copies of landed rows.
PRICE_TEXTS = [str(p) for p in range(90, 114)] + ["100.5", "0", "-5", "nan", "NaN", "abc", None]
EVENT = st.tuples(
    st.sampled_from(["ORDER_SUBMITTED"] * 4 + ["ORDER_CANCELLED", "ORDER_EXECUTED", "ORDER_ACCEPTED"]),
    st.integers(1, 8),
    st.sampled_from(["Side.BID", "Side.ASK", "BID", None]),
    st.sampled_from(PRICE_TEXTS),
    st.sampled_from([None, 0, -1, 1, 2, 3, 5, 10]),
    st.integers(0, 40),
    st.sampled_from(["A", "B"]),
    st.booleans(),
)


def _random_log(events):
    rows = []
    for seq, (etype, oid, side, price, qty, t, sym, copy) in enumerate(events, start=1):
        row = (seq, sym, 1, "STANDARD", t * 1000, etype, oid, side, price, qty, None)
        rows.append(row)
        if copy:
            rows.append(row)
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=120), bucket_size=st.sampled_from([1, 2, 16]))
def test_random_logs_match_sequential_model(spark, events, bucket_size):
    rows = _random_log(events)
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    model = replay_log([dict(zip(log.columns, r)) for r in rows])
    expected = {(sym, day, t["seq"]): t for (sym, day), (tops, _, _, _) in model.items() for t in tops}
    got = {(r["symbol"], r["day_id"], r["seq"]): r for r in orders.top_of_book(log, bucket_size=bucket_size).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        assert {c: got[key][c] for c in exp} == exp, key


def test_blocks_cover_every_whole_bucket_once_in_few_rows(spark):
    spans = [(0, 1), (0, 2), (3, 40), (15, 33), (0, 1 << 16), (7, 300_000), (65_535, 400_000)]
    intervals = spark.createDataFrame(spans, "start_b long, stop_b long")
    blocks = {span: [] for span in spans}
    for r in orders.whole_blocks(intervals).collect():
        first = r["block"] * r["block_size"]
        blocks[r["start_b"], r["stop_b"]].append((first, first + r["block_size"]))
    for (start, stop), found in blocks.items():
        at = start + 1
        for first, end in sorted(found):
            assert first == at
            at = end
        assert at == stop
        assert len(found) <= 30 * orders.BLOCK_RANKS


def test_long_resting_levels_match_sequential_model(spark):
    # made-up series: 40 levels rest all day under 600 short orders at changing prices
    resting = [(i, "ORDER_SUBMITTED", i, "BID" if i % 2 else "ASK", str(50 - i if i % 2 else 50 + i), i) for i in range(1, 41)]
    short = [(41 + i, "ORDER_SUBMITTED" if i % 2 == 0 else "ORDER_CANCELLED", 1000 + i // 2, "BID",
              str(10 + i // 2 % 37), 5) for i in range(600)]
    rows = [(s, "S", 1, "STANDARD", s * 1000, t, o, side, price, q, None) for s, t, o, side, price, q in resting + short]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    tops = replay_log([r.asDict() for r in log.collect()])["S", 1][0]
    got = {r["seq"]: r.asDict() for r in orders.top_of_book(log, bucket_size=1).collect()}
    assert len(got) == len(tops)
    assert all({k: got[top["seq"]][k] for k in top} == top for top in tops)


def test_replay_shuffles_positions_instead_of_times(spark):
    # made-up log: one order a second on one level, the book of a short trading day
    rows = [(i, "A", 1, "STANDARD", i * 10 ** 9, "ORDER_SUBMITTED", i, "BID", "5", 1, None) for i in range(1, 40)]
    log = spark.createDataFrame(rows, "seq long, symbol string, day_id long, regime string, event_time long, "
                                      "event_type string, order_id long, side string, limit_price string, quantity long, "
                                      "depth_text string")
    intervals = orders._intervals(orders.replay(log))
    assert intervals.schema["level"].dataType.names == ["k", "volume", "from", "until"]
    levels = [r["level"] for r in intervals.orderBy("level.from").collect()]
    assert [(r["from"], r["until"]) for r in levels] == [(i, i + 1 if i < 39 else None) for i in range(1, 40)]


def test_finished_book_is_not_shuffled_for_its_regime(spark, small_dir):
    # as with so many series that no list of them is broadcast
    log = spark.read.parquet(os.path.join(small_dir, "order_log.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = orders.top_of_book(log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "_bids" in plan.split("Exchange")[0]  # levels are picked after the last shuffle


def test_time_slices_hold_many_events():
    # an event a second: slices of a second would make one row each in the table of slices
    assert orders.SLICE_NS >= 100 * 10 ** 9


def test_only_series_of_several_chunks_are_stitched(spark):
    # made-up changes: "long" has 40 of them in chunks of 7, "short" has 6 in one chunk
    changes = {"long": [(i * 37) % 11 - 5 for i in range(40)], "short": [3, -5, 4, -1, -9, 2]}
    rows = [(name, i, change) for name, all_of in changes.items() for i, change in enumerate(all_of)]
    got = scans.floored_running_sum(
        spark.createDataFrame(rows, "series string, pos long, delta long"), ["series"], ["pos"], "delta",
        F.floor(F.col("pos") / 7), lead_cols=["pos"], chunked=spark.createDataFrame([("long",)], "series string"))
    found = {(r["series"], r["pos"]): (r["volume_before"], r["volume"], r["next_pos"]) for r in got.collect()}
    assert len(found) == len(rows)
    for name, all_of in changes.items():
        volume = 0
        for i, change in enumerate(all_of):
            before, volume = volume, max(0, volume + change)
            assert found[name, i] == (before, volume, i + 1 if i + 1 < len(all_of) else None)


@pytest.mark.parametrize("level_chunk", [5, 90])
def test_chunks_of_levels_do_not_change_result(spark, small_dir, level_chunk):
    log = spark.read.parquet(os.path.join(small_dir, "order_log.parquet"))
    whole, cut = orders.top_of_book(log), orders.top_of_book(log, level_chunk=level_chunk)
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))


def test_price_bars_shuffle_the_book_once(spark):
    book = spark.createDataFrame([("S", 1, 10 ** 9, 1, 5.0), ("S", 1, 2 * 10 ** 9, 2, 6.0), ("S", 1, 61 * 10 ** 9, 3, 4.0)],
                                 "symbol string, day_id long, timestamp long, seq long, mid_price double")
    bars = flow.price_bars(book)
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r["minute"], r["open_mid"], r["close_mid"]) for r in bars.orderBy("minute").collect()] == [(0, 5.0, 6.0), (1, 4.0, 4.0)]


def test_series_summary_reads_one_written_replay(spark, small_dir):
    summary = jobs.series_book_summary(spark, small_dir)
    assert summary.inputFiles() and all("series-book" in path for path in summary.inputFiles())


def test_short_lived_orders_are_candidates_where_they_begin_and_end(spark):
    """Orders that rest for 40 events each: their levels need no rows for whole buckets between."""
    n = F.col("id")
    order = F.floor(n / 80) * 40 + n % 40
    submits = n % 80 < 40
    log = spark.range(1600).select(
        n.alias("seq"), F.lit("S").alias("symbol"), F.lit(1).cast("long").alias("day_id"), F.lit(None).cast("string").alias("regime"),
        (n * 1000).alias("event_time"), F.when(submits, "ORDER_SUBMITTED").otherwise("ORDER_CANCELLED").alias("event_type"),
        order.alias("order_id"), F.when(submits, "BID").alias("side"),
        F.when(submits, (order + 100).cast("string")).alias("limit_price"), F.when(submits, F.lit(5).cast("long")).alias("quantity"))
    r = orders.replay(log)
    assert r.levels.filter("volume > 0").count() == 800
    assert orders.whole_blocks(orders._intervals(r)).count() == 0
