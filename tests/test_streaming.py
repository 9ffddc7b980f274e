"""Streams equal their batch jobs however the input is cut into micro-batches, across
a stop and a restart from the checkpoint."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lobspark.operators import depth, harvest, orders
from lobspark.plans import jobs
from lobspark.streaming import bars, ingest, replay
from lobspark.sources.tables import read_table


LANDING_EPOCH = 1_700_000_000


def _landed(path, i):
    # The file source takes files in modification-time order; parts written within the
    # same millisecond would tie, so each part gets its own landing second.
    os.utime(path, (LANDING_EPOCH + i, LANDING_EPOCH + i))


def _land(src_file, folder, parts, first, last, order_col):
    tbl = pq.read_table(src_file)
    tbl = tbl.take(pc.sort_indices(tbl, sort_keys=[(order_col, "ascending")]))
    n = tbl.num_rows
    for i in range(first, last):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(tbl.slice(lo, hi - lo), path)
        _landed(path, i)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_and_depth_streams_equal_batch_after_restart(spark, scratch, scale):
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    land = os.path.join(scratch, "land")
    os.makedirs(os.path.join(land, "order_log"))
    log_file = os.path.join(src, "order_log.parquet")
    _land(log_file, os.path.join(land, "order_log"), 5, 0, 2, "seq")
    paths = {k: (os.path.join(scratch, k), os.path.join(scratch, k + "-ck")) for k in ("book", "depth")}
    replay.stream_reconstruct_book(spark, land, *paths["book"], max_files_per_trigger=1)
    replay.stream_depth_snapshots(spark, land, *paths["depth"], max_files_per_trigger=1)
    _land(log_file, os.path.join(land, "order_log"), 5, 2, 5, "seq")
    book = replay.stream_reconstruct_book(spark, land, *paths["book"], max_files_per_trigger=1)
    snaps = replay.stream_depth_snapshots(spark, land, *paths["depth"], max_files_per_trigger=1)
    log = spark.read.parquet(log_file)
    exp_book = orders.reconstruct_book(log)
    exp_snaps = depth.depth_to_snapshots(log)
    assert _rows(book, exp_book.columns) == _rows(exp_book, exp_book.columns)
    assert _rows(snaps, exp_snaps.columns) == _rows(exp_snaps, exp_snaps.columns)


def test_late_row_is_placed_by_time(spark, scratch):
    # Made-up series: the row with seq 3 lands last but happened first.
    schema = ("seq long, symbol string, day_id long, regime string, event_time long, event_type string, "
              "order_id long, side string, limit_price string, quantity long, depth_text string")
    rows = [
        (1, "S", 1, None, 2000, "ORDER_SUBMITTED", 10, "Side.BID", "100", 5, None),
        (2, "S", 1, None, 3000, "ORDER_SUBMITTED", 11, "Side.ASK", "101", 5, None),
        (3, "S", 1, None, 1000, "ORDER_SUBMITTED", 12, "Side.ASK", "102", 7, None),
    ]
    land = os.path.join(scratch, "land")
    os.makedirs(os.path.join(land, "order_log"))
    df = spark.createDataFrame(rows, schema)
    for i, r in enumerate(rows):
        path = os.path.join(land, "order_log", f"p{i}.parquet")
        spark.createDataFrame([r], schema).toPandas().to_parquet(path)
        _landed(path, i)
    got = replay.stream_reconstruct_book(spark, land, os.path.join(scratch, "o"), os.path.join(scratch, "c"),
                                         max_files_per_trigger=1)
    exp = orders.reconstruct_book(df)
    cols = exp.columns
    assert _rows(got, cols) == _rows(exp, cols)
    assert len(_rows(got, cols)) == 2


def test_ingest_stream_equals_batch_after_restart(spark, scratch):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    land = os.path.join(scratch, "land")
    os.makedirs(os.path.join(land, "depth_polls"))
    read_table(spark, src, "instruments").write.parquet(os.path.join(land, "instruments.parquet"))
    polls_file = os.path.join(src, "depth_polls.parquet")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(polls_file, os.path.join(land, "depth_polls"), 4, 0, 2, "landed_at")
    ingest.stream_depth_ingest(spark, land, out, ck, max_files_per_trigger=1)
    _land(polls_file, os.path.join(land, "depth_polls"), 4, 2, 4, "landed_at")
    got = ingest.stream_depth_ingest(spark, land, out, ck, max_files_per_trigger=1)
    exp = jobs.ingest_depth_polls(spark, src, os.path.join(scratch, "batch"))
    cols = harvest.FLAT_COLUMNS
    assert _rows(got, cols) == _rows(exp, cols)
    assert got.count() == got.select("poll_id").distinct().count()


@pytest.mark.parametrize("merge_every", [2, 3, 100])
def test_polls_taken_once_however_late(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(ingest, "MERGE_EVERY", merge_every)
    # Made-up responses: poll 1 comes again hours later, poll 2 lands hours late.
    schema = "poll_id long, polled_at timestamp, landed_at timestamp, symbol string, collector string, payload string"
    payload = '{"s": "ok", "d": {"S": {"ltp": 5}}}'
    land = os.path.join(scratch, "land")
    # a table stored as a folder that is named like a file
    folder = os.path.join(land, "depth_polls.parquet")
    os.makedirs(folder)
    spark.createDataFrame([("S", True)], "symbol string, in_basket boolean").write.parquet(
        os.path.join(land, "instruments.parquet"))
    for i, (poll, polled, landed) in enumerate([(1, "05:00", "05:00"), (3, "09:30", "09:30"), (2, "05:10", "11:00"),
                                                (1, "05:00", "12:00")]):
        row = spark.sql(f"select timestamp'2024-01-02 {polled}:00' a, timestamp'2024-01-02 {landed}:00' b").first()
        part = spark.createDataFrame([(poll, row["a"], row["b"], "S", "c", payload)], schema)
        path = os.path.join(folder, f"p{i}.parquet")
        pq.write_table(part.toArrow(), path)
        _landed(path, i)
    got = ingest.stream_depth_ingest(spark, land, os.path.join(scratch, "o"), os.path.join(scratch, "c"),
                                     max_files_per_trigger=1)
    assert sorted(r["poll_id"] for r in got.collect()) == [1, 2, 3]
    # the last batch again, as after a stop, with one more poll
    again = part.union(part.withColumn("poll_id", part["poll_id"] + 3))
    ingest.batch_writer(spark.read.parquet(f"{land}/instruments.parquet"), os.path.join(scratch, "o"))(again, 3)
    assert sorted(r["poll_id"] for r in ingest.ingested_rows(spark, os.path.join(scratch, "o")).collect()) == [1, 2, 3, 4]
    folders = [f for f in os.listdir(os.path.join(scratch, "o", "rows", "merged=1")) if f.startswith("batch")]
    assert len(folders) == {2: 2, 3: 4, 100: 4}[merge_every]


def test_quiet_series_and_late_regime(spark, scratch):
    # Made-up series: its rows land very far apart, and its largest regime comes last on a
    # row that is no order event.
    schema = ("seq long, symbol string, day_id long, regime string, event_time long, event_type string, "
              "order_id long, side string, limit_price string, quantity long, depth_text string")
    rows = [
        (1, "S", 1, "MOMENTUM", 9 * 3600 * 10**9, "ORDER_SUBMITTED", 10, "Side.BID", "100", 5, None),
        (5_000_000, "S", 1, None, 14 * 3600 * 10**9, "ORDER_SUBMITTED", 11, "Side.ASK", "102", 5, None),
        (9_000_000, "S", 1, None, 10 * 3600 * 10**9, "ORDER_SUBMITTED", 12, "Side.BID", "101", 7, None),
        (9_000_001, "S", 1, "VOLATILE", 15 * 3600 * 10**9, "AGENT_WAKEUP", None, None, None, None, None),
    ]
    land = os.path.join(scratch, "land")
    os.makedirs(os.path.join(land, "order_log"))
    for i, row in enumerate(rows):
        path = os.path.join(land, "order_log", f"p{i}.parquet")
        pq.write_table(spark.createDataFrame([row], schema).toArrow(), path)
        _landed(path, i)
    got = replay.stream_reconstruct_book(spark, land, os.path.join(scratch, "o"), os.path.join(scratch, "c"),
                                         max_files_per_trigger=1).collect()
    assert [(r["seq"], r["regime"], r["bid_px_1"], r["bid_px_2"], r["ask_px_1"]) for r in got] == [
        (5_000_000, "VOLATILE", 101.0, 100.0, 102.0)]


def test_bars_are_corrected_by_late_polls(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "MERGE_EVERY", 2)
    src, land = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(scratch, "land")
    os.makedirs(os.path.join(land, "depth_polls"))
    read_table(spark, src, "instruments").write.parquet(os.path.join(land, "instruments.parquet"))
    polls, out, ck = os.path.join(src, "depth_polls.parquet"), os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(polls, os.path.join(land, "depth_polls"), 4, 0, 2, "landed_at")
    bars.stream_live_bars(spark, land, out, ck, max_files_per_trigger=1)
    _land(polls, os.path.join(land, "depth_polls"), 4, 2, 4, "landed_at")
    got = bars.stream_live_bars(spark, land, out, ck, max_files_per_trigger=1)
    minutes = {}
    for r in jobs.ingest_depth_polls(spark, src, os.path.join(scratch, "batch")).collect():
        if r["ltp"] and r["ltp"] > 0:
            minutes.setdefault((r["symbol"], r["polled_at"].replace(second=0, microsecond=0)), []).append(r)
    expected = []
    for key, rows in minutes.items():
        rows.sort(key=lambda r: (r["polled_at"], r["poll_id"]))
        prices = [r["ltp"] for r in rows]
        spreads = [(r["ask_px_1"] - r["bid_px_1"]) / ((r["ask_px_1"] + r["bid_px_1"]) / 2) * 10000
                   for r in rows if r["ask_px_1"] > 0 and r["bid_px_1"] > 0]
        mean = round(sum(spreads) / len(spreads), 6) if spreads else None
        expected.append((*key, len(rows), prices[0], max(prices), min(prices), prices[-1], mean))
    found = [(*r[:7], None if r[7] is None else round(r[7], 6)) for r in got.collect()]
    assert expected and sorted(found, key=str) == sorted(expected, key=str)
