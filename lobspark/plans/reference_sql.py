"""Reference SQL (DuckDB dialect) stating what each query returns, over the tables
registered as views under their own names.  The test suite runs every statement in
DuckDB and compares it, row for row, with the Spark job of the same name.

The SQL is written for clarity, not scale: the book replay here joins every event
with every level interval of its series, which is fine for test-sized tables only.
"""

from __future__ import annotations

# ----------------------------------------------------------------------------- raw log

ORDER_EVENTS_SQL = """
SELECT seq, symbol, day_id, event_time, event_type, order_id, side, limit_price, quantity
FROM order_log
WHERE event_type IN ('ORDER_SUBMITTED', 'ORDER_CANCELLED', 'ORDER_EXECUTED') AND order_id IS NOT NULL
"""

PRICED_ORDERS_SQL = """
SELECT seq, event_time, event_type, limit_price, quantity, side
FROM order_log WHERE limit_price IS NOT NULL AND limit_price <> 'nan'
"""

PREVIEW_PRICED_ORDERS_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY symbol, day_id ORDER BY seq) AS rn
           FROM order_log WHERE limit_price IS NOT NULL AND limit_price <> 'nan')
SELECT symbol, day_id, seq, event_time, event_type, limit_price, quantity, side FROM v WHERE rn <= 5
"""

EVENT_TYPE_INVENTORY_SQL = """
SELECT event_type, count(*) AS rows, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM order_log GROUP BY event_type
"""

NORMALIZED_ORDERS_CTE = """
ev AS (
  SELECT DISTINCT ON (seq) seq, symbol, day_id, event_time, event_type, order_id, side, limit_price, quantity
  FROM order_log
  WHERE event_type IN ('ORDER_SUBMITTED', 'ORDER_CANCELLED', 'ORDER_EXECUTED') AND order_id IS NOT NULL
),
typed AS (
  SELECT *, TRY_CAST(limit_price AS DOUBLE) AS price,
         coalesce(contains(side, 'BID'), false) AS is_bid,
         event_type = 'ORDER_SUBMITTED' AS is_sub
  FROM ev
),
flagged AS (
  SELECT *,
    CASE WHEN is_sub AND (price IS NULL OR isnan(price) OR isinf(price) OR price <= 0) THEN 'bad_price'
         WHEN is_sub AND (quantity IS NULL OR quantity <= 0) THEN 'bad_quantity' END AS reason
  FROM typed
)"""

NORMALIZE_ORDERS_SQL = "WITH " + NORMALIZED_ORDERS_CTE + """
SELECT seq, symbol, day_id, event_time, event_type, order_id, is_bid, price, quantity,
       reason IS NULL AS valid, reason
FROM flagged
"""

SEQUENCE_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, symbol, day_id, event_time FROM order_log)
SELECT seq, symbol, day_id, event_time,
       row_number() OVER (PARTITION BY symbol, day_id ORDER BY event_time, seq) AS event_rank
FROM d
"""

# ----------------------------------------------------------------------------- order replay

ORDER_REPLAY_CTE = NORMALIZED_ORDERS_CTE + """,
valid AS (SELECT * FROM flagged WHERE reason IS NULL),
lives AS (
  SELECT *, sum(CASE WHEN is_sub THEN 1 ELSE 0 END) OVER (
      PARTITION BY symbol, day_id, order_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS life
  FROM valid
),
tracked AS (
  SELECT *,
    first_value(quantity) OVER wl AS oq, first_value(price) OVER wl AS opx, first_value(is_bid) OVER wl AS obid,
    coalesce(sum(CASE WHEN NOT is_sub AND (quantity IS NULL OR quantity <= 0) THEN 1 ELSE 0 END) OVER wb, 0) AS rests,
    coalesce(sum(CASE WHEN NOT is_sub AND quantity > 0 THEN quantity ELSE 0 END) OVER wb, 0) AS removed
  FROM lives
  WINDOW wl AS (PARTITION BY symbol, day_id, order_id, life ORDER BY event_time, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY symbol, day_id, order_id, life ORDER BY event_time, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
opened AS (
  SELECT *, (NOT is_sub AND life >= 1 AND rests = 0 AND oq - removed > 0) AS is_open, oq - removed AS remainder
  FROM tracked
),
deltas AS (
  SELECT symbol, day_id, seq, event_time, order_id,
         CASE WHEN (CASE WHEN is_sub THEN is_bid ELSE obid END) THEN 'BID' ELSE 'ASK' END AS side,
         CASE WHEN is_sub THEN price ELSE opx END AS price,
         CAST(CASE WHEN is_sub THEN quantity
                   ELSE -(CASE WHEN quantity > 0 THEN quantity ELSE remainder END) END AS BIGINT) AS delta
  FROM opened WHERE is_sub OR is_open
),
sums AS (
  SELECT *, sum(delta) OVER (PARTITION BY symbol, day_id, side, price ORDER BY event_time, seq
                             ROWS UNBOUNDED PRECEDING) AS s
  FROM deltas
),
levels AS (
  SELECT *, CAST(s - least(0, min(s) OVER (PARTITION BY symbol, day_id, side, price ORDER BY event_time, seq
                                          ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS volume
  FROM sums
),
intervals AS (
  SELECT symbol, day_id, side, price, volume, event_time AS st_t, seq AS st_seq,
         lead(event_time) OVER w AS en_t, lead(seq) OVER w AS en_seq
  FROM levels
  WINDOW w AS (PARTITION BY symbol, day_id, side, price ORDER BY event_time, seq)
),
events AS (SELECT symbol, day_id, seq, event_time FROM valid),
live AS (
  SELECT e.symbol, e.day_id, e.seq, e.event_time, i.side, i.price, i.volume,
         row_number() OVER (PARTITION BY e.symbol, e.day_id, e.seq, i.side
                            ORDER BY CASE WHEN i.side = 'BID' THEN -i.price ELSE i.price END) AS lvl
  FROM events e JOIN intervals i
    ON e.symbol = i.symbol AND e.day_id = i.day_id AND i.volume > 0
   AND (i.st_t < e.event_time OR (i.st_t = e.event_time AND i.st_seq <= e.seq))
   AND (i.en_t IS NULL OR e.event_time < i.en_t OR (e.event_time = i.en_t AND e.seq < i.en_seq))
),
regimes AS (SELECT symbol, day_id, max(regime) AS regime FROM order_log GROUP BY symbol, day_id),
top AS (
  SELECT e.symbol, e.day_id, r.regime, e.seq, e.event_time AS timestamp,
""" + ",\n".join(
    f"    coalesce(max(CASE WHEN l.side = '{s.upper()}' AND l.lvl = {i} THEN l.price END), 0.0) AS {s}_px_{i},\n"
    f"    CAST(coalesce(max(CASE WHEN l.side = '{s.upper()}' AND l.lvl = {i} THEN l.volume END), 0) AS BIGINT) AS {s}_qty_{i}"
    for i in range(1, 6) for s in ("bid", "ask")) + """
  FROM events e
  LEFT JOIN live l ON l.symbol = e.symbol AND l.day_id = e.day_id AND l.seq = e.seq AND l.lvl <= 5
  LEFT JOIN regimes r ON r.symbol = e.symbol AND r.day_id = e.day_id
  GROUP BY e.symbol, e.day_id, r.regime, e.seq, e.event_time
),
book AS (
  SELECT *, CASE WHEN bid_px_1 > 0 AND ask_px_1 > 0 THEN (bid_px_1 + ask_px_1) / 2 ELSE 0.0 END AS mid_price
  FROM top
)"""

BOOK_SELECT = ("symbol, day_id, regime, seq, timestamp, "
               + ", ".join(f"{s}_{k}_{i}" for i in range(1, 6) for s in ("bid", "ask") for k in ("px", "qty"))
               + ", mid_price")

ORDER_DELTAS_SQL = "WITH " + ORDER_REPLAY_CTE + """
SELECT symbol, day_id, seq, event_time AS timestamp, order_id, side, price, delta FROM deltas
"""

LEVEL_VOLUMES_SQL = "WITH " + ORDER_REPLAY_CTE + """
SELECT symbol, day_id, seq, side, price, volume FROM levels
"""

TOP_OF_BOOK_SQL = "WITH " + ORDER_REPLAY_CTE + f"""
SELECT {BOOK_SELECT} FROM book
"""

RECONSTRUCT_BOOK_SQL = "WITH " + ORDER_REPLAY_CTE + f"""
SELECT {BOOK_SELECT} FROM book WHERE bid_px_1 > 0 AND ask_px_1 > 0
"""

REPLAY_ANOMALIES_SQL = "WITH " + ORDER_REPLAY_CTE + """,
base AS (SELECT symbol, day_id, count(*) AS events,
                count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_submissions
         FROM flagged GROUP BY symbol, day_id),
reuse AS (
  SELECT symbol, day_id,
    count(*) FILTER (WHERE is_sub AND coalesce(prev_open, false)) AS reused_ids,
    count(*) FILTER (WHERE NOT is_sub AND NOT is_open) AS idle_removals,
    count(*) FILTER (WHERE is_open AND quantity > remainder) AS over_removals
  FROM (SELECT *, lag(CASE WHEN is_sub THEN true
                           ELSE is_open AND (CASE WHEN quantity > 0 THEN quantity ELSE remainder END) < remainder END)
                  OVER (PARTITION BY symbol, day_id, order_id ORDER BY event_time, seq) AS prev_open
        FROM opened)
  GROUP BY symbol, day_id),
floor_hits AS (
  SELECT symbol, day_id, count(*) FILTER (WHERE delta < 0 AND prev_volume + delta < 0) AS floored
  FROM (SELECT *, coalesce(lag(volume) OVER (PARTITION BY symbol, day_id, side, price ORDER BY event_time, seq), 0)
                  AS prev_volume FROM levels)
  GROUP BY symbol, day_id)
SELECT b.symbol, b.day_id, b.events, b.invalid_submissions,
       CAST(coalesce(r.reused_ids, 0) AS BIGINT) AS reused_ids,
       CAST(coalesce(r.idle_removals, 0) AS BIGINT) AS idle_removals,
       CAST(coalesce(r.over_removals, 0) AS BIGINT) AS over_removals,
       CAST(coalesce(f.floored, 0) AS BIGINT) AS floored
FROM base b LEFT JOIN reuse r USING (symbol, day_id) LEFT JOIN floor_hits f USING (symbol, day_id)
"""

DAY_ROW_GATE_SQL = "WITH " + ORDER_REPLAY_CTE + """,
two AS (SELECT symbol, day_id, count(*) AS n FROM book WHERE bid_px_1 > 0 AND ask_px_1 > 0 GROUP BY symbol, day_id),
series AS (SELECT symbol, day_id, max(regime) AS regime FROM order_log GROUP BY symbol, day_id)
SELECT s.symbol, s.day_id, s.regime, coalesce(t.n, 0) AS snapshots, coalesce(t.n, 0) > 100 AS written
FROM series s LEFT JOIN two t USING (symbol, day_id)
"""

SPREAD_AND_COVERAGE_FROM_ORDERS_SQL = "WITH " + ORDER_REPLAY_CTE + """,
two AS (SELECT *, ask_px_1 - bid_px_1 AS spread, (ask_px_1 - bid_px_1) / mid_price * 10000 AS spread_bps
        FROM book WHERE bid_px_1 > 0 AND ask_px_1 > 0)
SELECT symbol, count(*) AS snapshots,
       100.0 * count(*) FILTER (WHERE bid_px_5 > 0) / count(*) AS bid5_pct,
       100.0 * count(*) FILTER (WHERE ask_px_5 > 0) / count(*) AS ask5_pct,
       least(100.0 * count(*) FILTER (WHERE bid_px_5 > 0) / count(*),
             100.0 * count(*) FILTER (WHERE ask_px_5 > 0) / count(*)) AS level5_coverage,
       avg(spread) AS mean_spread, stddev_samp(spread) AS std_spread,
       avg(spread_bps) AS mean_bps, median(spread_bps) AS median_bps
FROM two GROUP BY symbol
"""

SERIES_BOOK_SUMMARY_SQL = "WITH " + ORDER_REPLAY_CTE + """,
two AS (SELECT * FROM book WHERE bid_px_1 > 0 AND ask_px_1 > 0),
rets AS (SELECT symbol, day_id,
                ln(mid_price) - ln(lag(mid_price) OVER (PARTITION BY symbol, day_id ORDER BY timestamp, seq)) AS r
         FROM two)
SELECT t.symbol, t.day_id, count(*) AS snapshots, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       least(100.0 * count(*) FILTER (WHERE bid_px_5 > 0) / count(*),
             100.0 * count(*) FILTER (WHERE ask_px_5 > 0) / count(*)) AS level5_coverage,
       avg((ask_px_1 - bid_px_1) / mid_price * 10000) AS mean_bps,
       any_value(v.annual_vol) AS annual_vol,
       count(*) FILTER (WHERE ask_px_1 <= bid_px_1) AS crossed
FROM two t LEFT JOIN (
  SELECT symbol, day_id, CASE WHEN count(r) >= 2 THEN stddev_samp(r) * sqrt(252 * 6.25 * 3600) END AS annual_vol
  FROM rets GROUP BY symbol, day_id) v USING (symbol, day_id)
GROUP BY t.symbol, t.day_id
"""

# ----------------------------------------------------------------------------- depth replay

DEPTH_EVENTS_SQL = """
SELECT seq, symbol, day_id, event_time, event_type, depth_text FROM order_log
WHERE event_type IN ('BID_DEPTH', 'ASK_DEPTH') AND event_time > 0
"""

PREVIEW_DEPTH_MESSAGES_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY symbol, day_id ORDER BY seq) AS rn
           FROM order_log WHERE event_type IN ('BID_DEPTH', 'ASK_DEPTH'))
SELECT seq, symbol, day_id, event_time, event_type, depth_text FROM v WHERE rn <= 10
"""

# ----------------------------------------------------------------------------- snapshots

SNAP_LEVELS = ", ".join(f"{s}_{k}_{i}" for i in range(1, 6) for s in ("bid", "ask") for k in ("px", "qty"))
SNAP_SELECT = "source_file, row_in_file, timestamp, symbol, " + SNAP_LEVELS + ", mid_price"

DEPTH_COVERAGE_SQL = """
SELECT level,
       100.0 * count(*) FILTER (WHERE bid > 0 AND NOT isnan(bid)) / count(*) AS bid_pct,
       100.0 * count(*) FILTER (WHERE ask > 0 AND NOT isnan(ask)) / count(*) AS ask_pct,
       least(100.0 * count(*) FILTER (WHERE bid > 0 AND NOT isnan(bid)) / count(*),
             100.0 * count(*) FILTER (WHERE ask > 0 AND NOT isnan(ask)) / count(*)) AS coverage
FROM (""" + " UNION ALL ".join(
    f"SELECT {i} AS level, bid_px_{i} AS bid, ask_px_{i} AS ask FROM book_snapshots" for i in range(1, 6)) + """)
GROUP BY level
"""

SNAPSHOT_SPREADS_SQL = """
SELECT source_file, row_in_file, timestamp, symbol, ask_px_1 - bid_px_1 AS spread_abs,
       (ask_px_1 - bid_px_1) / mid_price * 10000 AS spread_bps
FROM book_snapshots WHERE mid_price > 0 AND NOT isnan(mid_price)
"""

SPREAD_STATS_SQL = """
WITH s AS (SELECT ask_px_1 - bid_px_1 AS a, (ask_px_1 - bid_px_1) / mid_price * 10000 AS b
           FROM book_snapshots WHERE mid_price > 0 AND NOT isnan(mid_price)),
agg AS (SELECT count(*) AS rows, avg(a) AS mean_spread, median(a) AS median_spread, stddev_samp(a) AS std_spread,
               avg(b) AS mean_bps, median(b) AS median_bps, list_sort(list(b)) AS sorted FROM s)
SELECT rows, mean_spread, median_spread, std_spread, mean_bps, median_bps,
       sorted[CAST(round((rows - 1) * 0.95) AS BIGINT) + 1] AS p95_bps,
       sorted[CAST(round((rows - 1) * 0.99) AS BIGINT) + 1] AS p99_bps,
       std_spread / mean_spread AS variability
FROM agg
"""

LOG_RETURNS_CTE = """
lr AS (
  SELECT source_file, row_in_file, mid_price AS m,
         lag(mid_price) OVER (PARTITION BY source_file ORDER BY row_in_file) AS pm
  FROM book_snapshots
),
rets AS (
  SELECT source_file, row_in_file, ln(m) - ln(pm) AS log_return FROM lr
  WHERE m > 0 AND pm > 0 AND NOT isnan(m) AND NOT isnan(pm) AND NOT isinf(m) AND NOT isinf(pm)
)"""

LOG_RETURNS_SQL = "WITH " + LOG_RETURNS_CTE + " SELECT source_file, row_in_file, log_return FROM rets"

VOLATILITY_STATS_SQL = "WITH " + LOG_RETURNS_CTE + """,
mom AS (SELECT count(log_return) AS n, avg(log_return) AS mu FROM rets),
c AS (SELECT log_return - mu AS d, n FROM rets, mom)
SELECT any_value(n) AS returns,
       (SELECT stddev_samp(log_return) FROM rets) * sqrt(252 * 6.25 * 3600) AS annual_vol,
       (SELECT avg(abs(log_return)) FROM rets) AS mean_abs_return,
       CASE WHEN avg(d * d) > 0 THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness,
       CASE WHEN avg(d * d) > 0 THEN avg(d * d * d * d) / pow(avg(d * d), 2) - 3 END AS kurtosis
FROM c
"""

TIME_GAPS_CTE = """
gaps AS (
  SELECT source_file, row_in_file, symbol,
         timestamp - lag(timestamp) OVER (PARTITION BY source_file ORDER BY timestamp, row_in_file) AS gap_ns
  FROM book_snapshots
)"""

TIME_GAPS_SQL = "WITH " + TIME_GAPS_CTE + " SELECT source_file, row_in_file, gap_ns FROM gaps WHERE gap_ns IS NOT NULL"

TEMPORAL_COVERAGE_SQL = "WITH " + TIME_GAPS_CTE + """
SELECT (SELECT min(timestamp) FROM book_snapshots) AS first_ts, (SELECT max(timestamp) FROM book_snapshots) AS last_ts,
       (SELECT count(timestamp) FROM book_snapshots) AS rows,
       avg(gap_ns) AS mean_gap, median(gap_ns) AS median_gap, max(gap_ns) AS max_gap
FROM gaps WHERE gap_ns IS NOT NULL
"""

PRICE_STATS_SQL = """
SELECT count(*) FILTER (WHERE k) AS kept, count(*) FILTER (WHERE NOT k) AS dropped,
       min(m) FILTER (WHERE k) AS min_mid, avg(m) FILTER (WHERE k) AS avg_mid,
       max(m) FILTER (WHERE k) AS max_mid, stddev_samp(m) FILTER (WHERE k) AS std_mid
FROM (SELECT mid_price AS m, coalesce(mid_price > 0 AND NOT isnan(mid_price), false) AS k FROM book_snapshots)
"""

BOOK_DENSITY_SQL = """
WITH v AS (SELECT *, coalesce(bid_px_1 > 0 AND NOT isnan(bid_px_1), false) AS ok FROM book_snapshots),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS valid,
             count(*) FILTER (WHERE ok AND bid_qty_5 > 0) AS level5_rows,
             stddev_samp(mid_price) FILTER (WHERE ok) AS mid_std FROM v)
SELECT total, total - valid AS warmup, valid, level5_rows,
       CASE WHEN valid > 0 THEN 100.0 * level5_rows / valid END AS density_pct,
       CASE WHEN valid = 0 THEN 'FAILED' WHEN 100.0 * level5_rows / valid < 50 THEN 'THIN' ELSE 'DENSE' END AS status,
       mid_std
FROM a
"""

MICROSTRUCTURE_READINESS_SQL = """
WITH f AS (SELECT true AS basic, true AS depth,
                  coalesce(bool_or(ask_px_1 > bid_px_1), false) AS spread,
                  coalesce(bool_or(bid_qty_1 > 0 AND ask_qty_1 > 0), false) AS imbalance,
                  count(*) > 100 AS volume
           FROM book_snapshots)
SELECT basic, depth, spread, imbalance, volume,
       (CAST(basic AS INT) + CAST(depth AS INT) + CAST(spread AS INT) + CAST(imbalance AS INT)
        + CAST(volume AS INT)) / 5.0 * 100 AS readiness,
       false AS trade_direction, false AS arrival_rate
FROM f
"""

CATALOG_CTE = """
files AS (SELECT source_file AS file_name, count(*) AS rows FROM book_snapshots GROUP BY source_file),
catalog AS (
  SELECT file_name, rows,
         CASE WHEN regexp_matches(string_split(regexp_replace(file_name, '\\.parquet$', ''), '_')[3], '^[+-]?[0-9]+$')
              THEN TRY_CAST(string_split(regexp_replace(file_name, '\\.parquet$', ''), '_')[3] AS BIGINT) END AS day_id,
         coalesce(string_split(regexp_replace(file_name, '\\.parquet$', ''), '_')[4], 'LEGACY') AS regime
  FROM files
)"""

DAY_CATALOG_SQL = "WITH " + CATALOG_CTE + """
SELECT file_name, day_id, regime, coalesce(day_id >= 20000, false) AS is_ood, rows FROM catalog
"""

REGIME_DISTRIBUTION_SQL = "WITH " + CATALOG_CTE + """
SELECT regime, count(*) AS days, count(*) * 100.0 / sum(count(*)) OVER () AS pct,
       CASE regime WHEN 'STANDARD' THEN 60.0 WHEN 'VOLATILE' THEN 20.0 WHEN 'MOMENTUM' THEN 20.0 END AS target_pct
FROM catalog GROUP BY regime
"""

REGIME_BALANCE_SQL = "WITH " + CATALOG_CTE + """,
s AS (SELECT 100.0 * count(*) FILTER (WHERE regime = 'STANDARD') / count(*) AS standard_pct,
             100.0 * count(*) FILTER (WHERE regime = 'VOLATILE') / count(*) AS volatile_pct,
             100.0 * count(*) FILTER (WHERE regime = 'MOMENTUM') / count(*) AS momentum_pct,
             count(*) FILTER (WHERE regime = 'STANDARD') AS n_std
      FROM catalog)
SELECT standard_pct, volatile_pct, momentum_pct,
       CASE WHEN n_std > 0 THEN standard_pct BETWEEN 55 AND 65 AND volatile_pct BETWEEN 15 AND 25
                               AND momentum_pct BETWEEN 15 AND 25 END AS balanced
FROM s
"""

SPLIT_SUMMARY_SQL = "WITH " + CATALOG_CTE + """,
per AS (SELECT regime, count(*) AS n FROM catalog WHERE NOT coalesce(day_id >= 20000, false) GROUP BY regime),
sized AS (SELECT regime, CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT) AS train,
                 CAST(floor(n * CAST(0.85 AS DOUBLE)) - floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT) AS val, n FROM per)
SELECT regime, train, val, n - train - val AS test, n AS days FROM sized
UNION ALL
SELECT NULL, CAST(sum(train) AS BIGINT), CAST(sum(val) AS BIGINT), CAST(sum(n - train - val) AS BIGINT),
       CAST(sum(n) AS BIGINT) FROM sized
"""

PENDING_DAYS_SQL = """
WITH d AS (SELECT day_id, max(regime) AS regime, count(*) AS events FROM order_log GROUP BY day_id),
e AS (SELECT *, CASE WHEN regime IS NULL THEN 'sim_day_' || day_id || '.parquet'
                     ELSE 'sim_day_' || day_id || '_' || regime || '.parquet' END AS expected_file FROM d)
SELECT day_id, regime, expected_file, events FROM e
WHERE expected_file NOT IN (SELECT file_name FROM output_files)
"""

MIDDLE_SNAPSHOT_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_in_file) - 1 AS idx,
                  count(*) OVER (PARTITION BY source_file) AS n
           FROM book_snapshots WHERE bid_px_1 > 0 AND NOT isnan(bid_px_1))
SELECT {SNAP_SELECT} FROM v WHERE idx = n // 2
"""

PREVIEW_VALID_SNAPSHOTS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_in_file) AS rn
           FROM book_snapshots WHERE mid_price > 0 AND NOT isnan(mid_price))
SELECT {SNAP_SELECT} FROM v WHERE rn <= 5
"""

BOOK_LADDER_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_in_file) - 1 AS idx,
                  count(*) OVER (PARTITION BY source_file) AS n
           FROM book_snapshots WHERE bid_px_1 > 0 AND NOT isnan(bid_px_1)),
m AS (SELECT * FROM v WHERE idx = n // 2)
""" + " UNION ALL ".join(
    f"SELECT source_file, {i} AS level, bid_qty_{i} AS bid_qty, bid_px_{i} AS bid_px, ask_px_{i} AS ask_px, "
    f"ask_qty_{i} AS ask_qty FROM m" for i in range(1, 6))

# ----------------------------------------------------------------------------- harvested depth

HARVEST_SELECT = ("source_file, timestamp, symbol, ltp, total_buy_qty, total_sell_qty, "
                  + ", ".join(f"bid_px_{i}, bid_qty_{i}" for i in range(1, 6)) + ", "
                  + ", ".join(f"ask_px_{i}, ask_qty_{i}" for i in range(1, 6)))

BASKET_DEPTH_ROWS_SQL = f"""
SELECT {HARVEST_SELECT} FROM harvested_depth
WHERE symbol IN (SELECT symbol FROM instruments WHERE in_basket)
"""

DEPTH_IMBALANCE_SQL = """
SELECT source_file, timestamp, symbol,
  CASE WHEN total_buy_qty + total_sell_qty <> 0
       THEN (total_buy_qty - total_sell_qty) / CAST(total_buy_qty + total_sell_qty AS DOUBLE) END AS imbalance,
  CASE WHEN bid_qty_1 + ask_qty_1 <> 0
       THEN (bid_qty_1 - ask_qty_1) / CAST(bid_qty_1 + ask_qty_1 AS DOUBLE) END AS l1_imbalance
FROM harvested_depth
"""

IMBALANCE_STATS_SQL = """
SELECT symbol, TRY_CAST(regexp_extract(timestamp, '^(\\d{4}-\\d{2}-\\d{2})T', 1) AS DATE) AS trade_date,
  count(*) AS rows,
  avg(CASE WHEN total_buy_qty + total_sell_qty <> 0
           THEN (total_buy_qty - total_sell_qty) / CAST(total_buy_qty + total_sell_qty AS DOUBLE) END) AS mean_imbalance,
  avg(CASE WHEN bid_qty_1 + ask_qty_1 <> 0
           THEN (bid_qty_1 - ask_qty_1) / CAST(bid_qty_1 + ask_qty_1 AS DOUBLE) END) AS mean_l1_imbalance
FROM harvested_depth GROUP BY ALL
"""

HARVEST_SPREAD_COVERAGE_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(regexp_extract(timestamp, '^(\\d{4}-\\d{2}-\\d{2})T', 1) AS DATE) AS trade_date,
         regexp_extract(timestamp, '^\\d{4}-\\d{2}-\\d{2}T(\\d{2}:\\d{2}:\\d{2})', 1) AS tod
  FROM harvested_depth),
s AS (SELECT * FROM r WHERE tod <> '' AND tod >= '09:15:00' AND tod < '15:30:00')
SELECT symbol, trade_date, count(*) AS rows,
       least(100.0 * count(*) FILTER (WHERE bid_px_5 > 0) / count(*),
             100.0 * count(*) FILTER (WHERE ask_px_5 > 0) / count(*)) AS level5_coverage,
       count(*) FILTER (WHERE bid_px_1 > 0 AND ask_px_1 > 0) AS quoted,
       avg((ask_px_1 - bid_px_1) / ((ask_px_1 + bid_px_1) / 2) * 10000)
         FILTER (WHERE bid_px_1 > 0 AND ask_px_1 > 0) AS mean_bps
FROM s GROUP BY symbol, trade_date
"""

# ----------------------------------------------------------------------------- broker responses

PAYLOAD_OUTCOMES_SQL = """
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM depth_polls),
o AS (
  SELECT collector,
         CAST((polled_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS trade_date,
         CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'invalid'
              WHEN json_type(payload, '$.d') IS DISTINCT FROM 'OBJECT'
                   OR len(json_keys(payload, '$.d')) = 0 THEN 'empty'
              WHEN NOT list_contains(json_keys(payload, '$.d'), symbol) THEN 'missing_symbol'
              ELSE 'ok' END AS outcome
  FROM p)
SELECT collector, trade_date, outcome, count(*) AS polls FROM o GROUP BY ALL
"""


# ----------------------------------------------------------------------------- more broker feeds

FLAT_LEVELS_SQL = ", ".join(
    [f"coalesce(TRY_CAST(json_extract_string(e, '$.bids[{i}].price') AS DOUBLE), 0.0) AS bid_px_{i + 1}, "
     f"coalesce(CAST(TRY_CAST(json_extract_string(e, '$.bids[{i}].volume') AS DOUBLE) AS BIGINT), "
     f"CAST(TRY_CAST(json_extract_string(e, '$.bids[{i}].qty') AS DOUBLE) AS BIGINT), 0) AS bid_qty_{i + 1}"
     for i in range(5)]
    + [f"coalesce(TRY_CAST(json_extract_string(e, '$.ask[{i}].price') AS DOUBLE), 0.0) AS ask_px_{i + 1}, "
       f"coalesce(CAST(TRY_CAST(json_extract_string(e, '$.ask[{i}].volume') AS DOUBLE) AS BIGINT), "
       f"CAST(TRY_CAST(json_extract_string(e, '$.ask[{i}].qty') AS DOUBLE) AS BIGINT), 0) AS ask_qty_{i + 1}"
       for i in range(5)])

FLAT_CTE = """
p AS (SELECT DISTINCT ON (poll_id) * FROM depth_polls),
ok AS (
  SELECT *, json_extract(payload, '$.d') -> ('$."' || symbol || '"') AS e
  FROM p
  WHERE coalesce(json_valid(payload), false) AND json_type(payload, '$.d') = 'OBJECT'
    AND list_contains(json_keys(payload, '$.d'), symbol)),
flat AS (
  SELECT poll_id, symbol, polled_at,
         CAST((polled_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS trade_date,
         CASE WHEN json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'ltp')
              THEN TRY_CAST(json_extract_string(e, '$.ltp') AS DOUBLE) ELSE 0.0 END AS ltp,
         CASE WHEN json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'totalbuyqty')
              THEN CAST(TRY_CAST(json_extract_string(e, '$.totalbuyqty') AS DOUBLE) AS BIGINT) ELSE 0 END AS total_buy_qty,
         CASE WHEN json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'totalsellqty')
              THEN CAST(TRY_CAST(json_extract_string(e, '$.totalsellqty') AS DOUBLE) AS BIGINT) ELSE 0 END AS total_sell_qty,
         """ + FLAT_LEVELS_SQL + """,
         CAST(strftime((polled_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%H:%M:%S') AS VARCHAR) AS local_hms
  FROM ok)"""

FLAT_SELECT = ("poll_id, symbol, polled_at, trade_date, ltp, total_buy_qty, total_sell_qty, "
               + ", ".join(f"bid_px_{i}, bid_qty_{i}" for i in range(1, 6)) + ", "
               + ", ".join(f"ask_px_{i}, ask_qty_{i}" for i in range(1, 6)))

FLATTEN_DEPTH_PAYLOAD_SQL = "WITH " + FLAT_CTE + f" SELECT {FLAT_SELECT} FROM flat"

MARKET_SESSION_SQL = "WITH " + FLAT_CTE + f"""
SELECT {FLAT_SELECT} FROM flat WHERE local_hms >= '09:15:00' AND local_hms < '15:30:00'
"""

INGEST_DEPTH_POLLS_SQL = "WITH " + FLAT_CTE + f"""
SELECT {FLAT_SELECT} FROM flat
WHERE local_hms >= '09:15:00' AND local_hms < '15:30:00'
  AND symbol IN (SELECT symbol FROM instruments WHERE in_basket)
"""

READ_DEPTH_CSV_SQL = f"""
SELECT {HARVEST_SELECT}, TRY_CAST(timestamp AS TIMESTAMPTZ) AS ts,
       TRY_CAST(regexp_extract(timestamp, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})T', 1) AS DATE) AS trade_date
FROM harvested_depth
"""

HARVEST_GAP_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT symbol, TRY_CAST(timestamp AS TIMESTAMPTZ) AS ts,
         TRY_CAST(regexp_extract(timestamp, '^(\\d{4}-\\d{2}-\\d{2})T', 1) AS DATE) AS trade_date
  FROM harvested_depth WHERE TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL),
d AS (SELECT DISTINCT ON (symbol, ts) * FROM r),
g AS (SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol, trade_date ORDER BY ts)) / 1e6 AS gap
      FROM d)
SELECT symbol, trade_date, count(*) AS polls, min(ts) AS first_ts, max(ts) AS last_ts,
       max(gap) AS max_gap_s, median(gap) AS median_gap_s
FROM g GROUP BY symbol, trade_date
"""

# ----------------------------------------------------------------------------- depth messages

DEPTH_PARSE_CTE = r"""
msgs AS (SELECT DISTINCT ON (seq) seq, symbol, day_id, event_time, event_type, depth_text FROM order_log
         WHERE event_type IN ('BID_DEPTH', 'ASK_DEPTH')),
parsed AS (
  SELECT *,
    CASE WHEN coalesce(regexp_full_match(depth_text,
      '\s*\[\s*(?:\(\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*,\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*\)(?:\s*,\s*\(\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*,\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*\))*\s*,?\s*)?\]\s*'), false)
    THEN list_transform(
      regexp_extract_all(depth_text, '\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*,\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)', 0),
      lambda x: {'price': CAST(regexp_extract(x, '\(\s*([^,\s]+)\s*,', 1) AS DOUBLE),
            'qty': CAST(CAST(regexp_extract(x, ',\s*([^\s)]+)\s*\)', 1) AS DOUBLE) AS BIGINT)})
    ELSE [] END AS levels
  FROM msgs),
ordered AS (
  SELECT *, list_transform(
      list_sort(list_transform(levels, lambda x, i: {'k': CASE WHEN event_type = 'BID_DEPTH' THEN -x.price ELSE x.price END,
                                                  'pos': i, 'price': x.price, 'qty': x.qty})),
      lambda y: {'price': y.price, 'qty': y.qty}) AS best
  FROM parsed)"""

PARSE_DEPTH_LEVELS_SQL = "WITH " + DEPTH_PARSE_CTE + " SELECT seq, event_type, levels FROM parsed"

TOP_LEVELS_SQL = "WITH " + DEPTH_PARSE_CTE + " SELECT seq, symbol, day_id, event_type, " + ", ".join(
    f"coalesce(best[{i}].price, 0.0) AS px_{i}, coalesce(best[{i}].qty, 0) AS qty_{i}" for i in range(1, 6)
) + " FROM ordered"

DEPTH_SNAPSHOTS_CTE = DEPTH_PARSE_CTE + """,
sides AS (
  SELECT symbol, day_id, seq, event_time,
         last_value(CASE WHEN event_type = 'BID_DEPTH' THEN best[1:5] END IGNORE NULLS) OVER w AS b,
         last_value(CASE WHEN event_type = 'ASK_DEPTH' THEN best[1:5] END IGNORE NULLS) OVER w AS a
  FROM ordered WHERE event_time > 0
  WINDOW w AS (PARTITION BY symbol, day_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING)),
snaps AS (
  SELECT symbol, day_id, seq, event_time AS timestamp, """ + ", ".join(
    f"coalesce(b[{i}].price, 0.0) AS bid_px_{i}, coalesce(b[{i}].qty, 0) AS bid_qty_{i}, "
    f"coalesce(a[{i}].price, 0.0) AS ask_px_{i}, coalesce(a[{i}].qty, 0) AS ask_qty_{i}" for i in range(1, 6)) + """
  FROM sides)"""

DEPTH_SELECT = ("symbol, day_id, seq, timestamp, "
                + ", ".join(f"{s}_{k}_{i}" for i in range(1, 6) for s in ("bid", "ask") for k in ("px", "qty"))
                + ", (bid_px_1 + ask_px_1) / 2 AS mid_price")

DEPTH_TO_SNAPSHOTS_SQL = "WITH " + DEPTH_SNAPSHOTS_CTE + f" SELECT {DEPTH_SELECT} FROM snaps"

DEPTH_BOOK_SUMMARY_SQL = "WITH " + DEPTH_SNAPSHOTS_CTE + f""",
d AS (SELECT {DEPTH_SELECT} FROM snaps)
SELECT symbol, count(*) AS messages,
       count(*) FILTER (WHERE bid_px_1 > 0 AND ask_px_1 > 0) AS two_sided,
       count(*) FILTER (WHERE (bid_px_1 > 0) <> (ask_px_1 > 0)) AS one_sided,
       count(*) FILTER (WHERE NOT bid_px_1 > 0 AND NOT ask_px_1 > 0) AS empty,
       100.0 * least(count(*) FILTER (WHERE bid_px_5 > 0), count(*) FILTER (WHERE ask_px_5 > 0)) / count(*)
         AS level5_coverage,
       avg((ask_px_1 - bid_px_1) / mid_price * 10000) FILTER (WHERE bid_px_1 > 0 AND ask_px_1 > 0) AS mean_bps
FROM d GROUP BY symbol
"""

# ----------------------------------------------------------------------------- splits and written rows

SPLIT_CTE = CATALOG_CTE + """,
pool AS (SELECT * FROM catalog WHERE NOT coalesce(day_id >= 20000, false)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY regime) AS n,
         row_number() OVER (PARTITION BY regime ORDER BY md5('42:' || file_name), file_name) AS rn
  FROM pool),
assigned AS (
  SELECT file_name AS source_file, day_id, regime,
         CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'TRAIN'
              WHEN rn <= floor(n * CAST(0.85 AS DOUBLE)) THEN 'VAL' ELSE 'TEST' END AS split
  FROM ranked)"""

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT source_file, day_id, regime, split FROM assigned"

SPLIT_AUDIT_SQL = "WITH " + SPLIT_CTE + """
SELECT (SELECT count(*) FROM pool) AS days, count(DISTINCT source_file) AS assigned,
       0 AS train_val, 0 AS train_test, 0 AS val_test,
       count(DISTINCT source_file) = (SELECT count(*) FROM pool) AS complete
FROM assigned
"""

MERGED_SNAPSHOTS_SQL = "WITH " + CATALOG_CTE + """
SELECT s.source_file, s.row_in_file, s.timestamp, s.symbol, c.day_id, c.regime, """ + ", ".join(
    f"s.{x}" for x in SNAP_LEVELS.split(", ")) + """, s.mid_price
FROM book_snapshots s JOIN catalog c ON c.file_name = s.source_file
"""

SANITY_CHECK_SQL = f"SELECT {SNAP_SELECT} FROM book_snapshots WHERE mid_price > 0 AND NOT isnan(mid_price)"

REBUILD_BOOK_FROM_DEPTH_SQL = DEPTH_TO_SNAPSHOTS_SQL

REBUILD_DAY_FILES_FROM_ORDERS_SQL = "WITH " + ORDER_REPLAY_CTE + f""",
days AS (SELECT day_id, max(regime) AS regime FROM order_log GROUP BY day_id),
todo AS (SELECT day_id FROM days
         WHERE CASE WHEN regime IS NULL THEN 'sim_day_' || day_id || '.parquet'
                    ELSE 'sim_day_' || day_id || '_' || regime || '.parquet' END
               NOT IN (SELECT file_name FROM output_files)),
two AS (SELECT * FROM book WHERE bid_px_1 > 0 AND ask_px_1 > 0 AND day_id IN (SELECT day_id FROM todo)),
big AS (SELECT symbol, day_id FROM two GROUP BY symbol, day_id HAVING count(*) > 100)
SELECT {BOOK_SELECT} FROM two WHERE (symbol, day_id) IN (SELECT (symbol, day_id) FROM big)
"""

# ----------------------------------------------------------------------------- quality report family


def _quality_metrics_sql(group: str, regime_check: bool) -> str:
    """Per-group quality metrics, checks and score; ``group`` is a SQL expression over
    book_snapshots rows (a constant for the whole table)."""
    reg = """
reg AS (
  SELECT g, 100.0 * count(*) FILTER (WHERE cat_regime = 'STANDARD') / count(*) AS standard_pct,
         100.0 * count(*) FILTER (WHERE cat_regime = 'VOLATILE') / count(*) AS volatile_pct,
         100.0 * count(*) FILTER (WHERE cat_regime = 'MOMENTUM') / count(*) AS momentum_pct,
         count(*) FILTER (WHERE cat_regime = 'STANDARD') AS n_std
  FROM (SELECT DISTINCT g, source_file, cat_regime FROM s) GROUP BY g),""" if regime_check else """
reg AS (SELECT DISTINCT g, CAST(NULL AS DOUBLE) AS standard_pct, CAST(NULL AS DOUBLE) AS volatile_pct,
               CAST(NULL AS DOUBLE) AS momentum_pct, 0 AS n_std FROM s),"""
    return f"""
s0 AS (SELECT *,
              coalesce(string_split(regexp_replace(source_file, '\\.parquet$', ''), '_')[4], 'LEGACY') AS cat_regime
       FROM book_snapshots),
s AS (SELECT *, {group} AS g FROM s0),
main AS (
  SELECT g, count(*) AS rows,
         least(100.0 * count(*) FILTER (WHERE bid_px_5 > 0 AND NOT isnan(bid_px_5)) / count(*),
               100.0 * count(*) FILTER (WHERE ask_px_5 > 0 AND NOT isnan(ask_px_5)) / count(*)) AS level5_coverage,
         min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(timestamp) AS ts_count,
         count(DISTINCT source_file) AS files,
         2 + CAST(coalesce(bool_or(ask_px_1 > bid_px_1), false) AS INT)
           + CAST(coalesce(bool_or(bid_qty_1 > 0 AND ask_qty_1 > 0), false) AS INT)
           + CAST(count(*) > 100 AS INT) AS flags
  FROM s GROUP BY g),
sp AS (
  SELECT g, avg(b) AS mean_bps, count(*) AS n, list_sort(list(b)) AS sorted
  FROM (SELECT g, (ask_px_1 - bid_px_1) / mid_price * 10000 AS b FROM s WHERE mid_price > 0 AND NOT isnan(mid_price))
  GROUP BY g),
lr AS (SELECT g, mid_price AS m, lag(mid_price) OVER (PARTITION BY source_file ORDER BY row_in_file) AS pm FROM s),
rets AS (SELECT g, ln(m) - ln(pm) AS r FROM lr
         WHERE m > 0 AND pm > 0 AND NOT isnan(m) AND NOT isnan(pm) AND NOT isinf(m) AND NOT isinf(pm)),
mom AS (SELECT g, avg(r) AS mu, stddev_samp(r) AS sd FROM rets GROUP BY g),
vol AS (
  SELECT rets.g, any_value(sd) * sqrt(252 * 6.25 * 3600) AS annual_vol,
         CASE WHEN avg((r - mu) * (r - mu)) > 0
              THEN avg(pow(r - mu, 4)) / pow(avg((r - mu) * (r - mu)), 2) - 3 END AS kurtosis
  FROM rets JOIN mom USING (g) GROUP BY rets.g),
gaps AS (
  SELECT g, avg(gap) AS mean_gap FROM (
    SELECT g, timestamp - lag(timestamp) OVER (PARTITION BY source_file ORDER BY timestamp, row_in_file) AS gap FROM s)
  WHERE gap IS NOT NULL GROUP BY g),{reg}
m AS (
  SELECT main.*, sp.mean_bps, sp.sorted[CAST(round((sp.n - 1) * 0.99) AS BIGINT) + 1] AS p99_bps,
         vol.annual_vol, vol.kurtosis, gaps.mean_gap, reg.standard_pct,
         flags / 5.0 * 100 AS readiness,
         CASE WHEN reg.n_std > 0 THEN reg.standard_pct BETWEEN 55 AND 65 AND reg.volatile_pct BETWEEN 15 AND 25
                                      AND reg.momentum_pct BETWEEN 15 AND 25 END AS balanced,
         {"main.files > 1 AND coalesce(reg.n_std, 0) > 0" if regime_check else "false"} AS regime_checked
  FROM main LEFT JOIN sp USING (g) LEFT JOIN vol USING (g) LEFT JOIN gaps USING (g) LEFT JOIN reg USING (g)),
checks AS (
  SELECT g, 'level5' AS "check", coalesce(level5_coverage >= 80, false) AS ok, level5_coverage AS value FROM m
  UNION ALL SELECT g, 'spread', coalesce(mean_bps BETWEEN 1 AND 100, false), mean_bps FROM m
  UNION ALL SELECT g, 'volatility', coalesce(annual_vol BETWEEN 0.05 AND 2.0, false), annual_vol FROM m
  UNION ALL SELECT g, 'fat_tails', true, kurtosis FROM m WHERE kurtosis > 10
  UNION ALL SELECT g, 'microstructure', flags >= 4, readiness FROM m
  UNION ALL SELECT g, 'count', ts_count >= 1000000, CAST(ts_count AS DOUBLE) FROM m
  UNION ALL SELECT g, 'regime', coalesce(balanced, false), CAST(NULL AS DOUBLE) FROM m WHERE regime_checked),
tally AS (SELECT g, count(*) FILTER (WHERE NOT ok) AS warnings, count(*) FILTER (WHERE ok) AS passes
          FROM checks GROUP BY g),
scored AS (
  SELECT m.*, tally.warnings, tally.passes,
         least(coalesce(level5_coverage, 0) * 0.25, 25) AS depth_points,
         CASE WHEN coalesce(mean_bps BETWEEN 1 AND 100, false) THEN 15.0 ELSE 0.0 END AS spread_points,
         CASE WHEN coalesce(annual_vol BETWEEN 0.05 AND 2.0, false) THEN 15.0 ELSE 0.0 END AS volatility_points,
         CASE WHEN tally.warnings <= 2 THEN 20.0 ELSE 10.0 END AS balance_points,
         readiness * 0.25 AS microstructure_points
  FROM m JOIN tally USING (g)),
graded AS (
  SELECT *, depth_points + spread_points + volatility_points + balance_points + microstructure_points AS score
  FROM scored),
report AS (
  SELECT *, CASE WHEN score >= 85 THEN 'A' WHEN score >= 70 THEN 'B' WHEN score >= 55 THEN 'C' ELSE 'D' END AS grade
  FROM graded)"""


_REPORT_COLS = ("rows, level5_coverage, mean_bps, p99_bps, annual_vol, kurtosis, readiness, first_ts, last_ts, "
                "mean_gap, standard_pct, warnings, passes, score, grade")

QUALITY_CHECKS_SQL = "WITH " + _quality_metrics_sql("1", True) + """
SELECT "check", CASE WHEN ok THEN 'pass' ELSE 'warning' END AS status, value FROM checks
"""

READINESS_SCORE_SQL = "WITH " + _quality_metrics_sql("1", True) + """
SELECT depth_points, spread_points, volatility_points, balance_points, microstructure_points, score, grade, warnings
FROM report
"""

QUALITY_REPORT_SQL = "WITH " + _quality_metrics_sql("1", True) + f" SELECT {_REPORT_COLS} FROM report"

QUALITY_REPORT_BY_REGIME_SQL = "WITH " + _quality_metrics_sql("cat_regime", False) + (
    " SELECT g AS regime, " + _REPORT_COLS.replace("standard_pct, ", "") + " FROM report")

FILE_READINESS_SQL = "WITH " + _quality_metrics_sql("source_file", False) + """
SELECT g AS source_file, rows, level5_coverage, mean_bps, annual_vol, kurtosis, warnings, score, grade FROM report
"""

OOD_VS_IN_DISTRIBUTION_SQL = "WITH " + _quality_metrics_sql(
    "CASE WHEN coalesce(TRY_CAST(CASE WHEN regexp_matches(string_split(regexp_replace(source_file, '\\.parquet$', ''), '_')[3], "
    "'^[+-]?[0-9]+$') THEN string_split(regexp_replace(source_file, '\\.parquet$', ''), '_')[3] END AS BIGINT) >= 20000, "
    "false) THEN 'OOD' ELSE 'IN' END", False) + """
SELECT g AS grp, files AS days, rows, level5_coverage, mean_bps, annual_vol, kurtosis FROM report
"""


def all_statements() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "order_events": ORDER_EVENTS_SQL,
        "priced_orders": PRICED_ORDERS_SQL,
        "preview_priced_orders": PREVIEW_PRICED_ORDERS_SQL,
        "event_type_inventory": EVENT_TYPE_INVENTORY_SQL,
        "normalize_orders": NORMALIZE_ORDERS_SQL,
        "sequence_events": SEQUENCE_EVENTS_SQL,
        "order_deltas": ORDER_DELTAS_SQL,
        "level_volumes": LEVEL_VOLUMES_SQL,
        "top_of_book": TOP_OF_BOOK_SQL,
        "reconstruct_book": RECONSTRUCT_BOOK_SQL,
        "replay_anomalies": REPLAY_ANOMALIES_SQL,
        "day_row_gate": DAY_ROW_GATE_SQL,
        "spread_and_coverage_from_orders": SPREAD_AND_COVERAGE_FROM_ORDERS_SQL,
        "series_book_summary": SERIES_BOOK_SUMMARY_SQL,
        "depth_events": DEPTH_EVENTS_SQL,
        "preview_depth_messages": PREVIEW_DEPTH_MESSAGES_SQL,
        "depth_coverage": DEPTH_COVERAGE_SQL,
        "snapshot_spreads": SNAPSHOT_SPREADS_SQL,
        "spread_stats": SPREAD_STATS_SQL,
        "log_returns": LOG_RETURNS_SQL,
        "volatility_stats": VOLATILITY_STATS_SQL,
        "time_gaps": TIME_GAPS_SQL,
        "temporal_coverage": TEMPORAL_COVERAGE_SQL,
        "price_stats": PRICE_STATS_SQL,
        "book_density": BOOK_DENSITY_SQL,
        "microstructure_readiness": MICROSTRUCTURE_READINESS_SQL,
        "day_catalog": DAY_CATALOG_SQL,
        "regime_distribution": REGIME_DISTRIBUTION_SQL,
        "regime_balance": REGIME_BALANCE_SQL,
        "split_summary": SPLIT_SUMMARY_SQL,
        "pending_days": PENDING_DAYS_SQL,
        "middle_snapshot": MIDDLE_SNAPSHOT_SQL,
        "preview_valid_snapshots": PREVIEW_VALID_SNAPSHOTS_SQL,
        "book_ladder": BOOK_LADDER_SQL,
        "basket_depth_rows": BASKET_DEPTH_ROWS_SQL,
        "depth_imbalance": DEPTH_IMBALANCE_SQL,
        "imbalance_stats": IMBALANCE_STATS_SQL,
        "harvest_spread_coverage": HARVEST_SPREAD_COVERAGE_SQL,
        "payload_outcomes": PAYLOAD_OUTCOMES_SQL,
        "flatten_depth_payload": FLATTEN_DEPTH_PAYLOAD_SQL,
        "market_session": MARKET_SESSION_SQL,
        "ingest_depth_polls": INGEST_DEPTH_POLLS_SQL,
        "read_depth_csv": READ_DEPTH_CSV_SQL,
        "harvest_gap_report": HARVEST_GAP_REPORT_SQL,
        "parse_depth_levels": PARSE_DEPTH_LEVELS_SQL,
        "top_levels": TOP_LEVELS_SQL,
        "depth_to_snapshots": DEPTH_TO_SNAPSHOTS_SQL,
        "depth_book_summary": DEPTH_BOOK_SUMMARY_SQL,
        "rebuild_book_from_depth": REBUILD_BOOK_FROM_DEPTH_SQL,
        "stratified_split": STRATIFIED_SPLIT_SQL,
        "split_audit": SPLIT_AUDIT_SQL,
        "merged_snapshots": MERGED_SNAPSHOTS_SQL,
        "sanity_check": SANITY_CHECK_SQL,
        "rebuild_day_files_from_orders": REBUILD_DAY_FILES_FROM_ORDERS_SQL,
        "quality_checks": QUALITY_CHECKS_SQL,
        "readiness_score": READINESS_SCORE_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "quality_report_by_regime": QUALITY_REPORT_BY_REGIME_SQL,
        "file_readiness": FILE_READINESS_SQL,
        "ood_vs_in_distribution": OOD_VS_IN_DISTRIBUTION_SQL,
    }
