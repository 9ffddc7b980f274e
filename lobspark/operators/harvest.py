"""Broker depth feeds: landed responses, flat depth rows and harvested daily files.

A landed response is one poll of one symbol: ``{"s": status, "d": {SYMBOL: {"ltp",
"totalbuyqty", "totalsellqty", "bids": [{"price", "volume" | "qty"}...], "ask": [...]}}}``.
Flattening keeps the levels as sent (no re-sort), takes ``volume`` else ``qty`` else 0
for a level's quantity, 0 for a missing field and null for a field sent as null.  A
response that is not JSON, has no usable ``d`` or lacks the requested symbol yields no
row and never affects other rows.

The payload is decoded with ``from_json`` into string maps, which keeps "field
missing" (no key) apart from "field null" (key with a null value) and leaves invalid
JSON as null -- all inside the JVM, one row at a time, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobspark.functions.columns import LEVELS, grouped_level_columns, imbalance, pct, positive, whole_number
from lobspark.functions.localtime import EXCHANGE_OFFSET_SECONDS, in_session, local_date

SMAP = "map<string,string>"
LEVEL_ARRAY = "array<map<string,string>>"
FLAT_PREFIX = ["poll_id", "symbol", "polled_at", "trade_date", "ltp", "total_buy_qty", "total_sell_qty"]
FLAT_COLUMNS = FLAT_PREFIX + grouped_level_columns()
HARVEST_COLUMNS = (["source_file", "timestamp", "symbol", "ltp", "total_buy_qty", "total_sell_qty"]
                   + grouped_level_columns())


def _payload_parts(payload: Column, symbol: Column) -> tuple[Column, Column, Column]:
    top = F.from_json(payload, SMAP)
    d = F.from_json(top["d"], SMAP)
    entry = F.from_json(F.try_element_at(d, symbol), SMAP)
    return top, d, entry


def payload_outcome(payload: Column, symbol: Column) -> Column:
    """'invalid' (not JSON), 'empty' (no, null or empty ``d``), 'missing_symbol' (no key
    equal to the symbol) or 'ok'."""
    _, d, _ = _payload_parts(payload, symbol)
    # inside brackets, text after the first value makes the array invalid or longer
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", strict)
    return (F.when(whole.isNull() | (F.size(whole) != 1), F.lit("invalid"))
            .when(d.isNull() | (F.size(d) == 0), F.lit("empty"))
            .when(~F.map_contains_key(d, symbol), F.lit("missing_symbol"))
            .otherwise(F.lit("ok")))


def _field(entry: Column, key: str, typ: str) -> Column:
    """0 when the key is missing, null when it is sent as null, else the value."""
    raw = entry[key]
    val = whole_number(raw) if typ == "bigint" else raw.try_cast(typ)
    return F.when(F.map_contains_key(entry, key), val).otherwise(F.lit(0).cast(typ))


def _levels(entry: Column, key: str, prefix: str, depth: int) -> list[Column]:
    arr = F.from_json(entry[key], LEVEL_ARRAY)
    cols = []
    for i in range(1, depth + 1):
        lv = F.get(arr, i - 1)
        px = F.coalesce(lv["price"].try_cast("double"), F.lit(0.0))
        qty = F.coalesce(whole_number(lv["volume"]), whole_number(lv["qty"]), F.lit(0).cast("bigint"))
        cols += [px.alias(f"{prefix}_px_{i}"), qty.alias(f"{prefix}_qty_{i}")]
    return cols


def flatten_depth_payload(polls: DataFrame, depth: int = LEVELS,
                          offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> DataFrame:
    """One flat depth row per distinct usable poll: ltp, totals, five bid then five ask
    (price, quantity) pairs as sent, and the exchange-local trade date."""
    return flatten_rows(polls.dropDuplicates(["poll_id"]), depth, offset_seconds)


def flatten_rows(polls: DataFrame, depth: int = LEVELS,
                 offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> DataFrame:
    """Row-wise flattening of landed responses (no deduplication), usable on a stream."""
    sym = F.col("symbol")
    staged = polls.select("poll_id", "symbol", "polled_at", payload_outcome(F.col("payload"), sym).alias("_outcome"),
                          _payload_parts(F.col("payload"), sym)[2].alias("_e"))
    e = F.col("_e")
    bids = [c for c in _levels(e, "bids", "bid", depth)]
    asks = [c for c in _levels(e, "ask", "ask", depth)]
    return staged.filter(F.col("_outcome") == "ok").select(
        "poll_id", "symbol", "polled_at",
        local_date("polled_at", offset_seconds).alias("trade_date"),
        _field(e, "ltp", "double").alias("ltp"),
        _field(e, "totalbuyqty", "bigint").alias("total_buy_qty"),
        _field(e, "totalsellqty", "bigint").alias("total_sell_qty"),
        *bids, *asks)


def market_session(flat: DataFrame, ts: str = "polled_at") -> DataFrame:
    """Rows whose exchange-local time is in [09:15:00, 15:30:00)."""
    return flat.filter(in_session(ts))


def payload_outcomes(polls: DataFrame, offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> DataFrame:
    """Polls per (collector, local trade date, outcome), a repeated poll_id once."""
    p = polls.dropDuplicates(["poll_id"])
    return (p.select("collector", local_date("polled_at", offset_seconds).alias("trade_date"),
                     payload_outcome(F.col("payload"), F.col("symbol")).alias("outcome"))
            .groupBy("collector", "trade_date", "outcome").agg(F.count(F.lit(1)).alias("polls")))


def quarantined_polls(polls: DataFrame) -> DataFrame:
    """Distinct polls that are not usable, with their outcome, for a quarantine table."""
    p = polls.dropDuplicates(["poll_id"])
    return p.withColumn("outcome", payload_outcome(F.col("payload"), F.col("symbol"))) \
        .filter(F.col("outcome") != "ok")


def basket(instruments: DataFrame) -> DataFrame:
    """Symbols of the harvest basket."""
    return instruments.filter(F.col("in_basket")).select("symbol").distinct()


def in_basket(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows whose symbol is in the basket, exact case-sensitive match."""
    return rows.join(basket(instruments), "symbol", "left_semi")


def basket_depth_rows(harvested: DataFrame, instruments: DataFrame) -> DataFrame:
    return in_basket(harvested, instruments).select(*HARVEST_COLUMNS)


def ingest_rows(polls: DataFrame, instruments: DataFrame) -> DataFrame:
    """Flat in-session rows of basket symbols, one per distinct poll."""
    wanted = in_basket(market_session(polls), instruments)
    return flatten_depth_payload(wanted).select(*FLAT_COLUMNS)


# --------------------------------------------------------------------------- harvested files

_LOCAL_TEXT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})"


def with_parsed_time(harvested: DataFrame) -> DataFrame:
    """Add ``ts`` (the instant written in the ISO 8601 text, null when unreadable) and
    ``trade_date`` (the local date written in the text)."""
    text = F.col("timestamp")
    return harvested.withColumn("ts", text.try_cast("timestamp")) \
        .withColumn("trade_date", F.regexp_extract(text, _LOCAL_TEXT, 1).try_cast("date"))


def distinct_readings(harvested: DataFrame) -> DataFrame:
    """Readable rows, those that differ in ``source_file`` only as one, with ``trade_date``, the
    number of rows ``landed`` and how many of them lay in another day's file."""
    rows = with_parsed_time(harvested).filter("ts is not null").drop("ts")
    own_file = F.concat(F.lit("market_depth_"), F.col("trade_date").cast("string"), F.lit(".csv"))
    misfiled = ~F.col("source_file").eqNullSafe(own_file)
    return rows.groupBy(*(c for c in rows.columns if c != "source_file")).agg(
        F.count("*").alias("landed"), F.count_if(misfiled).alias("misfiled"))


def depth_imbalance(harvested: DataFrame) -> DataFrame:
    """Total-quantity and level-1 imbalance of every harvested row."""
    return harvested.select("source_file", "timestamp", "symbol",
                            imbalance("total_buy_qty", "total_sell_qty").alias("imbalance"),
                            imbalance("bid_qty_1", "ask_qty_1").alias("l1_imbalance"))


def imbalance_stats(harvested: DataFrame) -> DataFrame:
    """Daily mean imbalances per symbol."""
    rows = with_parsed_time(harvested).select(
        "symbol", "trade_date", imbalance("total_buy_qty", "total_sell_qty").alias("imb"),
        imbalance("bid_qty_1", "ask_qty_1").alias("l1"))
    return rows.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("imb").alias("mean_imbalance"), F.avg("l1").alias("mean_l1_imbalance"))


def in_written_session(harvested: DataFrame, open_: str = "09:15:00", close: str = "15:30:00") -> DataFrame:
    """Rows whose local time of day, as written in the text, lies in the session."""
    tod = F.regexp_extract(F.col("timestamp"), _LOCAL_TEXT, 2)
    return harvested.filter((tod != "") & (tod >= F.lit(open_)) & (tod < F.lit(close)))


def harvest_spread_coverage(harvested: DataFrame, open_: str = "09:15:00", close: str = "15:30:00") -> DataFrame:
    """Per symbol and local date, inside the session by the written local time: rows,
    level-5 coverage, quoted rows and their mean spread in basis points."""
    rows = with_parsed_time(in_written_session(harvested, open_, close))
    n = F.count(F.lit(1))
    quoted = positive("bid_px_1") & positive("ask_px_1")
    mid = (F.col("ask_px_1") + F.col("bid_px_1")) / 2.0
    bps = F.when(quoted, (F.col("ask_px_1") - F.col("bid_px_1")) / mid * 10000.0)
    cov = F.least(pct(F.sum(positive("bid_px_5").cast("long")), n), pct(F.sum(positive("ask_px_5").cast("long")), n))
    return rows.groupBy("symbol", "trade_date").agg(
        n.alias("rows"), cov.alias("level5_coverage"), F.sum(quoted.cast("long")).alias("quoted"),
        F.avg(bps).alias("mean_bps"))


def harvest_gap_report(harvested: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Poll cadence per symbol and local trade date: polls, first and last instant,
    largest and interpolated median gap in seconds between consecutive polls.  Rows
    without a readable time are left out and a repeated (symbol, instant) counts once."""
    from lobspark.operators import scans
    from lobspark.operators.quantiles import value_quantiles

    rows = (with_parsed_time(harvested).filter(F.col("ts").isNotNull())
            .select("symbol", "trade_date", "ts").dropDuplicates(["symbol", "ts"]))
    rows = rows.withColumn("_us", F.unix_micros("ts"))
    keys = ["symbol", "trade_date"]
    lagged = scans.lag_in_order(rows, keys, ["_us"], ["_us"],
                                F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000)))
    gaps = lagged.withColumn("gap_s", (F.col("_us") - F.col("prev__us")) / 1e6)
    summary = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("polls"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("gap_s").alias("max_gap_s"))
    med = value_quantiles(gaps.filter(F.col("gap_s").isNotNull()), keys, "gap_s",
                          {"median_gap_s": (0.5, "linear")})
    return summary.join(med, keys, "left").select(*keys, "polls", "first_ts", "last_ts", "max_gap_s", "median_gap_s")
