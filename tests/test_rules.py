"""Hand-worked cases for scores, checks, split sizes, sessions, gates, payloads and
file-name catalogs."""

import datetime
import math

import pytest

from lobspark.functions.columns import level_columns
from lobspark.operators import datasets, depth, harvest, quality

METRIC_SCHEMA = ("level5_coverage double, mean_bps double, annual_vol double, kurtosis double, flags int, "
                 "readiness double, ts_count long, balanced boolean, regime_checked boolean")


def _metrics(spark, rows):
    return spark.createDataFrame(rows, METRIC_SCHEMA)


@pytest.mark.parametrize("cov,bps,vol,readiness,extra_warnings,total,grade", [
    (80, 10, 0.3, 100, 0, 95, "A"),
    (40, 100, 0.05, 100, 0, 85, "A"),
    (40, 100, 0.05, 100, 1, 75, "B"),
    (60, 0.5, 0.3, 80, 0, 60, "C"),
    (40, 0.5, 3.0, 80, 0, 40, "D"),
])
def test_score_and_grade(spark, cov, bps, vol, readiness, extra_warnings, total, grade):
    # the snapshot-count check always warns below a million rows; a failed regime
    # check adds one more warning where a case needs it
    flags = int(readiness / 20)
    m = _metrics(spark, [(float(cov), float(bps), float(vol), 0.0, flags, float(readiness), 10,
                          False if extra_warnings else None, bool(extra_warnings))])
    r = quality.with_score(m).collect()[0]
    assert r["score"] == pytest.approx(total)
    assert r["grade"] == grade


@pytest.mark.parametrize("check,value,status", [
    ("level5", 80.0, "pass"), ("level5", 79.99, "warning"),
    ("spread", 1.0, "pass"), ("spread", 100.0, "pass"), ("spread", 0.99, "warning"), ("spread", 100.01, "warning"),
    ("volatility", 0.05, "pass"), ("volatility", 2.0, "pass"), ("volatility", 0.049, "warning"),
    ("volatility", 2.01, "warning"),
])
def test_threshold_sides(spark, check, value, status):
    base = {"level5_coverage": 90.0, "mean_bps": 10.0, "annual_vol": 0.3}
    key = {"level5": "level5_coverage", "spread": "mean_bps", "volatility": "annual_vol"}[check]
    base[key] = value
    m = _metrics(spark, [(base["level5_coverage"], base["mean_bps"], base["annual_vol"], 1.0, 5, 100.0,
                          1_000_000, None, False)])
    rows = {r["check"]: r for r in quality.quality_checks(m).collect()}
    assert rows[check]["status"] == status
    assert rows["count"]["status"] == "pass"
    assert "regime" not in rows and "fat_tails" not in rows


def test_undefined_metrics_warn_and_fat_tails_note(spark):
    m = _metrics(spark, [(None, None, None, 11.0, 3, 60.0, 999_999, True, True)])
    rows = {r["check"]: r["status"] for r in quality.quality_checks(m).collect()}
    assert rows == {"level5": "warning", "spread": "warning", "volatility": "warning", "fat_tails": "pass",
                    "microstructure": "warning", "count": "warning", "regime": "pass"}


def test_moments_of_returns(spark):
    # mids whose consecutive log returns are 1, 2, 3, 4, 10
    mids = [math.exp(x) for x in (0, 1, 3, 6, 10, 20)]
    rows = [("f", i, 0, "S", *([1.0, 1] * 10), m) for i, m in enumerate(mids)]
    schema = ("source_file string, row_in_file long, timestamp long, symbol string, "
              + ", ".join(f"{c} {'double' if '_px_' in c else 'long'}" for c in level_columns())
              + ", mid_price double")
    v = quality.volatility_stats(spark.createDataFrame(rows, schema)).collect()[0]
    assert v["returns"] == 5
    assert v["annual_vol"] / math.sqrt(252 * 6.25 * 3600) == pytest.approx(3.535534, rel=1e-6)
    assert v["skewness"] == pytest.approx(1.138420, rel=1e-5)
    assert v["kurtosis"] == pytest.approx(-0.212, abs=1e-3)


@pytest.mark.parametrize("n,train,val,test", [
    (1, 0, 0, 1), (2, 1, 0, 1), (3, 2, 0, 1), (7, 4, 1, 2), (10, 7, 1, 2), (20, 14, 3, 3),
    (90, 62, 14, 14), (100, 70, 15, 15)])
def test_split_sizes(spark, n, train, val, test):
    catalog = spark.createDataFrame([(f"sim_day_{i}_STANDARD.parquet", i, "STANDARD") for i in range(n)],
                                    "file_name string, day_id long, regime string")
    a = datasets.stratified_split(catalog)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert (counts.get("TRAIN", 0), counts.get("VAL", 0), counts.get("TEST", 0)) == (train, val, test)
    again = {r["source_file"]: r["split"] for r in datasets.stratified_split(catalog).collect()}
    assert again == {r["source_file"]: r["split"] for r in a.collect()}
    audit = datasets.split_audit(a, catalog).collect()[0]
    assert audit["complete"] and audit["train_val"] == audit["train_test"] == audit["val_test"] == 0


def test_catalog_names(spark):
    names = ["sim_day_1000_STANDARD.parquet", "sim_day_19999_VOLATILE.parquet", "sim_day_20000_MOMENTUM.parquet",
             "sim_day_20001.parquet", "sim_day_x_STANDARD.parquet", "notes.parquet"]
    snaps = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = {r["file_name"]: (r["day_id"], r["regime"], r["is_ood"]) for r in datasets.day_catalog(snaps).collect()}
    assert got == {
        "sim_day_1000_STANDARD.parquet": (1000, "STANDARD", False),
        "sim_day_19999_VOLATILE.parquet": (19999, "VOLATILE", False),
        "sim_day_20000_MOMENTUM.parquet": (20000, "MOMENTUM", True),
        "sim_day_20001.parquet": (20001, "LEGACY", True),
        "sim_day_x_STANDARD.parquet": (None, "STANDARD", False),
        "notes.parquet": (None, "LEGACY", False),
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_session_bounds_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        utc = datetime.timezone.utc
        # local 09:14:59, 09:15:00, 15:29:59, 15:30:00 at UTC+05:30
        times = [datetime.datetime(2026, 1, 5, 3, 44, 59, tzinfo=utc), datetime.datetime(2026, 1, 5, 3, 45, 0, tzinfo=utc),
                 datetime.datetime(2026, 1, 5, 9, 59, 59, tzinfo=utc), datetime.datetime(2026, 1, 5, 10, 0, 0, tzinfo=utc)]
        df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "poll_id long, polled_at timestamp")
        kept = sorted(r["poll_id"] for r in harvest.market_session(df).collect())
        assert kept == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_day_gate_keeps_more_than_100(spark):
    rows = [("A", 1, i) for i in range(100)] + [("B", 1, i) for i in range(101)]
    book = spark.createDataFrame(rows, "symbol string, day_id long, seq long")
    kept = {r["symbol"]: r["count"] for r in datasets.gate_series(book).groupBy("symbol").count().collect()}
    assert kept == {"B": 101}


def test_depth_replay_golden(spark):
    rows = [(1, "S", 1, 0, "BID_DEPTH", "[(100, 1)]"),
            (2, "S", 1, 1, "BID_DEPTH", "[(99, 5), (100, 10)]"),
            (3, "S", 1, 2, "ASK_DEPTH", "[(103, 2), (102, 7)]"),
            (4, "S", 1, 3, "BID_DEPTH", "junk"),
            (5, "S", 1, 4, "ASK_DEPTH", "[]")]
    log = spark.createDataFrame(rows, "seq long, symbol string, day_id long, event_time long, event_type string, "
                                      "depth_text string")
    got = {r["timestamp"]: r for r in depth.depth_to_snapshots(log).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1]["bid_px_1"], got[1]["bid_qty_1"], got[1]["bid_px_2"], got[1]["mid_price"]) == (100.0, 10, 99.0, 50.0)
    assert (got[2]["ask_px_1"], got[2]["ask_qty_1"], got[2]["ask_px_2"], got[2]["mid_price"]) == (102.0, 7, 103.0, 101.0)
    assert (got[3]["bid_px_1"], got[3]["ask_px_1"], got[3]["mid_price"]) == (0.0, 102.0, 51.0)
    assert (got[4]["bid_px_1"], got[4]["ask_px_1"], got[4]["mid_price"]) == (0.0, 0.0, 0.0)


def test_equal_prices_keep_text_order(spark):
    log = spark.createDataFrame([(1, "S", 1, 5, "ASK_DEPTH", "[(101, 1), (100, 2), (101, 3), (100, 4),]")],
                                "seq long, symbol string, day_id long, event_time long, event_type string, "
                                "depth_text string")
    r = depth.top_levels(log).collect()[0]
    assert [(r[f"px_{i}"], r[f"qty_{i}"]) for i in range(1, 6)] == [(100.0, 2), (100.0, 4), (101.0, 1), (101.0, 3),
                                                                     (0.0, 0)]


def test_payload_edge_cases(spark):
    # made-up broker responses for the test
    lv = ", ".join(f'{{"price": {100 - i}, "volume": {i + 1}}}' for i in range(7))
    payloads = [
        (1, "A", '{"s": "ok", "d": {}}'),
        (2, "A", '{"s": "ok", "d": {"B": {"ltp": 1}}}'),
        (3, "A", '{"s": "ok", "d": {"A": {"totalbuyqty": 5, "bids": [{"price": 10, "qty": 3}], "ask": []}}}'),
        (4, "A", '{"s": "ok", "d": {"A": {"ltp": null, "totalbuyqty": 5, "totalsellqty": 6, "bids": [' + lv + '], "ask": []}}}'),
        (5, "A", '{"s": "ok", "d": {"A": {"ltp": 2'),
        (6, "A", '{"s": "error", "code": 500}'),
    ]
    ts = datetime.datetime(2026, 1, 5, 5, 0, 0, tzinfo=datetime.timezone.utc)
    polls = spark.createDataFrame([(i, ts, ts, s, "c1", p) for i, s, p in payloads],
                                  "poll_id long, polled_at timestamp, landed_at timestamp, symbol string, "
                                  "collector string, payload string")
    flat = {r["poll_id"]: r for r in harvest.flatten_depth_payload(polls).collect()}
    assert sorted(flat) == [3, 4]
    assert (flat[3]["ltp"], flat[3]["total_buy_qty"], flat[3]["total_sell_qty"]) == (0.0, 5, 0)
    assert (flat[3]["bid_px_1"], flat[3]["bid_qty_1"], flat[3]["bid_px_2"]) == (10.0, 3, 0.0)
    assert flat[4]["ltp"] is None
    assert [flat[4][f"bid_px_{i}"] for i in range(1, 6)] == [100.0, 99.0, 98.0, 97.0, 96.0]
    assert flat[4]["trade_date"] == datetime.date(2026, 1, 5)
    outcomes = {(r["outcome"]): r["polls"] for r in harvest.payload_outcomes(polls).collect()}
    assert outcomes == {"empty": 2, "missing_symbol": 1, "ok": 2, "invalid": 1}


def test_preview_keeps_first_rows_per_group(spark):
    from lobspark.operators import views
    rows = [("A", 1, 3), ("A", 1, 1), ("A", 1, 2), ("A", 1, 2), ("A", 2, 9),
            (None, 1, 5), (None, 1, 4), ("B", None, 7), ("B", 1, 8), ("B", 1, 6)]
    df = spark.createDataFrame(rows, "symbol string, day_id long, seq long")
    got = sorted(views.preview(df, ["seq"], 2, by=["symbol", "day_id"]).collect(),
                 key=lambda r: (str(r["symbol"]), str(r["day_id"]), r["seq"]))
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    want = sorted((r for g in groups.values() for r in sorted(g, key=lambda x: x[2])[:2]),
                  key=lambda r: (str(r[0]), str(r[1]), r[2]))
    assert [tuple(r) for r in got] == want
    whole = views.preview(df, ["seq"], 3, columns=["seq"]).collect()
    assert [r["seq"] for r in whole] == [1, 2, 2]
