"""End-to-end jobs.  Each takes a session and the folder holding the tables, reads what
it needs by table name and returns a DataFrame.  Jobs that write take an output folder
(default: a fresh folder under the session's shared checkpoint folder) and return the
rows they wrote, read back from that folder.
"""

from __future__ import annotations

import logging
import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.functions.columns import (ANNUALISATION_SECONDS, BOOK_COLUMNS, DEPTH_BOOK_COLUMNS, SNAPSHOT_COLUMNS,
                                        positive)
from lobspark.functions.filenames import OOD_START_DAY, day_file_name, day_id_from_name, is_ood, regime_from_name
from lobspark.operators import (backtest, calibration, datasets, depth, flow, harvest, labels, model, orders,
                                quality, scans, views)
from lobspark.operators.quantiles import approx_quantiles, value_quantiles
from lobspark.plans import day_files, summaries
from lobspark.session import materialize, scratch_path
from lobspark.sources import files
from lobspark.sources.tables import read_snapshots, read_table, table_path

log = logging.getLogger(__name__)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(spark, data_dir, "book_snapshots")[0])


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or scratch_path(spark, job)


# --------------------------------------------------------------------------- order replay

def reconstruct_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided five-level snapshots rebuilt from the order log, one per order event."""
    return orders.reconstruct_book(_log(spark, data_dir))


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best five levels after every order event, one-sided and empty books included."""
    return orders.top_of_book(_log(spark, data_dir))


def order_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_deltas(_log(spark, data_dir))


def level_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.level_volumes(_log(spark, data_dir))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_events(_log(spark, data_dir))


def normalize_orders(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed order events, one per seq, with validity flags; the invalid submissions
    are also written, with their reason, to a quarantine table."""
    typed = orders.normalize_orders(orders.order_events(_log(spark, data_dir)))
    path = _out(spark, quarantine_dir, "order-quarantine")
    files.write_table(orders.quarantined_orders(_log(spark, data_dir)), path)
    log.info("invalid submissions quarantined in %s", path)
    return typed


def sequence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.sequence_events(_log(spark, data_dir))


def event_type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.event_type_inventory(_log(spark, data_dir))


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.priced_orders(_log(spark, data_dir))


def preview_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five priced rows of every series, for a look at what the log carries."""
    return orders.preview_priced_orders(_log(spark, data_dir))


def replay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.replay_anomalies(_log(spark, data_dir))


def day_row_gate(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    log = _log(spark, data_dir)
    return datasets.day_row_gate(log, orders.reconstruct_book(log), min_rows)


def series_book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol-day of the rebuilt book: snapshots, time span, level-5 coverage, mean
    spread in bps, annualised volatility of consecutive mid log returns and crossed
    books."""
    keys = ["symbol", "day_id"]
    # written once: the summary and both sides of the lag come from one replay
    book = materialize(orders.reconstruct_book(_log(spark, data_dir)).select(
        *keys, "seq", "timestamp", "bid_px_1", "ask_px_1", "bid_px_5", "ask_px_5", "mid_price"), "series-book")
    lagged = scans.lag_in_order(book.select(*keys, "seq", "timestamp", "mid_price"), keys,
                                ["timestamp", "seq"], ["mid_price"],
                                F.floor(F.col("timestamp") / F.lit(orders.SLICE_NS)))
    rets = lagged.filter(positive("prev_mid_price") & positive("mid_price")).select(
        *keys, (F.log("mid_price") - F.log("prev_mid_price")).alias("r"))
    vol = rets.groupBy(*keys).agg(
        F.when(F.count("r") >= 2, F.stddev_samp("r") * F.lit(math.sqrt(ANNUALISATION_SECONDS))).alias("annual_vol"))
    n = F.count(F.lit(1))
    main = book.groupBy(*keys).agg(
        n.alias("snapshots"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        quality.level5_coverage_agg()[2],
        F.avg(F.try_divide(F.col("ask_px_1") - F.col("bid_px_1"), F.col("mid_price")) * 10000.0).alias("mean_bps"),
        F.sum((F.col("ask_px_1") <= F.col("bid_px_1")).cast("long")).alias("crossed"))
    return main.join(vol, keys, "left").select(*keys, "snapshots", "first_ts", "last_ts", "level5_coverage",
                                               "mean_bps", "annual_vol", "crossed")


def spread_and_coverage_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per symbol, spread and level-5 coverage of the book rebuilt from its
    order log."""
    book = orders.reconstruct_book(_log(spark, data_dir))
    sp = book.select("symbol", "bid_px_5", "ask_px_5",
                     (F.col("ask_px_1") - F.col("bid_px_1")).alias("spread"),
                     (F.try_divide(F.col("ask_px_1") - F.col("bid_px_1"), F.col("mid_price")) * 10000.0).alias("spread_bps"))
    # written once: both the averages and the median come from one replay
    sp = materialize(sp, "spreads")
    main = sp.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("snapshots"), *quality.level5_coverage_agg(),
        F.avg("spread").alias("mean_spread"), F.stddev_samp("spread").alias("std_spread"),
        F.avg("spread_bps").alias("mean_bps"))
    med = value_quantiles(sp, ["symbol"], "spread_bps", {"median_bps": (0.5, "linear")})
    return main.join(med, "symbol", "left").select(
        "symbol", "snapshots", "bid5_pct", "ask5_pct", "level5_coverage", "mean_spread", "std_spread",
        "mean_bps", "median_bps")


def rebuild_day_files_from_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  min_rows: int = 100) -> DataFrame:
    """Replay the days whose day file is not written yet, keep series with more than
    ``min_rows`` snapshots and write them partitioned by regime and day; returns the
    rows this run wrote."""
    log = _log(spark, data_dir)
    written = read_table(spark, data_dir, "output_files")
    return rebuild_day_files(spark, log, written, _out(spark, out_dir, "day-files"), min_rows)


def rebuild_day_files(spark: SparkSession, log: DataFrame, written: DataFrame, out_dir: str,
                      min_rows: int = 100) -> DataFrame:
    todo = materialize(datasets.pending_days(log, written).select("day_id", "regime"), "pending-list")
    pending_log = log.join(todo, "day_id", "left_semi")
    book = datasets.gate_series(materialize(orders.reconstruct_book(pending_log), "pending-days"), min_rows)
    # a day whose listing was lost in a stop is written over, not twice; its folder has the
    # regime of the whole day, by which its file is listed
    files.write_table(book.drop("regime").join(todo, "day_id"), out_dir, partition_by=("regime", "day_id"), mode="overwrite")
    return book.select(*BOOK_COLUMNS)


def refresh_day_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the day files under ``out_dir`` up to date with the order log; returns the
    manifest.  See ``lobspark.plans.day_files``."""
    return day_files.refresh(_log(spark, data_dir), _out(spark, out_dir, "day-files"))


def incremental_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise the day files that ``out_dir`` has no summary of, then report per regime from
    the stored summaries."""
    return summaries.report(summaries.add_new(_snaps(spark, data_dir), _out(spark, out_dir, "summaries")))


def reconcile_depth_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the book rebuilt from orders showed when each depth message was sent."""
    return calibration.reconcile_depth_feed(_log(spark, data_dir))


def order_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every limit order from submission to its end."""
    return orders.order_lifecycles(_log(spark, data_dir))


def labelled_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write features and labels of all quoted snapshots, partitioned by the split of their
    day; returns them as written."""
    snaps, catalog, assignment = _assignment(spark, data_dir)
    _require_sound_split(assignment, catalog)
    held_out = catalog.filter("is_ood").select(F.col("file_name").alias("source_file"), F.lit("TEST_OOD").alias("split"))
    members = materialize(assignment.select("source_file", "split").union(held_out), "split-members")
    rows = labels.labelled_snapshots(snaps).join(members, "source_file")
    path = _out(spark, out_dir, "labelled")
    files.write_table(rows, path, partition_by=("split",))
    columns = rows.columns
    return files.read_back(spark, path, rows).select(*columns[:3], "split", *columns[3:-1])


def dataset_from_order_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order log to finished dataset: write the missing day files under ``out_dir/days``,
    grade every series as read back, split whole days and write each split to a folder of
    this run.  Returns one row per series; a rerun replays only days without a file."""
    path = _out(spark, out_dir, "dataset")
    days_dir = os.path.join(path, "days")
    rebuild_day_files(spark, _log(spark, data_dir), files.written_day_files(spark, days_dir), days_dir)
    rows = materialize(files.read_day_files(spark, days_dir), "day-rows")

    keys = ["symbol", "day_id", "regime"]
    days = rows.groupBy("day_id", "regime").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("file_name", day_file_name(F.col("day_id"), F.col("regime")))
    assignment = datasets.stratified_split(days)
    _require_sound_split(assignment, days)
    splits = days.join(assignment.select("day_id", "split"), "day_id", "left") \
        .select("day_id", F.coalesce("split", F.lit("TEST_OOD")).alias("split"))
    split_dir = scratch_path(spark, "splits") if out_dir is None else os.path.join(path, f"splits-{uuid.uuid4().hex[:12]}")
    # few splits, and rows in files of even size: no need to shuffle them by split
    rows.join(splits, "day_id").write.partitionBy("split").parquet(split_dir)
    log.info("splits written to %s", split_dir)

    graded = quality.with_score(quality.quality_metrics(rows, by=keys, regime_check=False))
    return graded.withColumns(quality.warning_kinds()).join(splits, "day_id").select(
        *keys, "split", "rows", "level5_coverage", "mean_bps", "annual_vol", "depth", "spread", "volatility",
        "score", "grade")


def order_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute arrivals, trade direction, flow imbalance and price path of every series."""
    return flow.order_flow_bars(_log(spark, data_dir))


def quarantine_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep rejected submissions and broker responses, as landed and with their reason, in
    ``out_dir/order_log`` and ``out_dir/depth_polls``; returns both in one layout.  A rerun
    adds only records that are not there yet."""
    path = _out(spark, out_dir, "quarantine")
    submissions = files.append_new(orders.quarantined_orders(_log(spark, data_dir)), os.path.join(path, "order_log"), "seq")
    polls = harvest.quarantined_polls(_polls(spark, data_dir)).withColumnRenamed("outcome", "reason")
    responses = files.append_new(polls, os.path.join(path, "depth_polls"), "poll_id")
    nothing = F.lit(None)
    return submissions.select(
        F.lit("order_log").alias("source"), F.col("seq").alias("record_id"), "symbol", "reason", "limit_price", "quantity",
        nothing.cast("string").alias("payload")).union(responses.select(
            F.lit("depth_polls"), "poll_id", "symbol", "reason", nothing.cast("string"), nothing.cast("long"), "payload"))


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.pending_days(_log(spark, data_dir), read_table(spark, data_dir, "output_files"))


# --------------------------------------------------------------------------- depth replay

def depth_events(spark: SparkSession, data_dir: str, positive_time: bool = True) -> DataFrame:
    return depth.depth_events(_log(spark, data_dir), positive_time)


def preview_depth_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten depth messages of every series, for a look at the raw depth text."""
    return depth.preview_depth_messages(_log(spark, data_dir))


def parse_depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth.parse_depth_levels(_log(spark, data_dir))


def top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth.top_levels(_log(spark, data_dir))


def depth_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth.depth_to_snapshots(_log(spark, data_dir))


def depth_book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth.depth_book_summary(depth.depth_to_snapshots(_log(spark, data_dir)))


def rebuild_book_from_depth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Depth messages to a written snapshot table (no warm-up filter, no row gate)."""
    path = _out(spark, out_dir, "depth-book")
    snaps = depth.depth_to_snapshots(_log(spark, data_dir))
    files.write_table(snaps, path)
    return files.read_back(spark, path, snaps).select(*DEPTH_BOOK_COLUMNS)


# --------------------------------------------------------------------------- day files and datasets

def day_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.day_catalog(_snaps(spark, data_dir))


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.regime_distribution(datasets.day_catalog(_snaps(spark, data_dir)))


def regime_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.regime_balance(datasets.day_catalog(_snaps(spark, data_dir)))


def _assignment(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    snaps = _snaps(spark, data_dir)
    catalog = datasets.day_catalog(snaps)
    return snaps, catalog, datasets.stratified_split(catalog)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assignment(spark, data_dir)[2]


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.split_summary(_assignment(spark, data_dir)[2])


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog, assignment = _assignment(spark, data_dir)
    return datasets.split_audit(assignment, catalog)


def merged_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All day files as one table with day_id and regime columns, written partitioned
    by regime and day; no deduplication."""
    path = _out(spark, out_dir, "merged")
    merged = datasets.with_day_columns(_snaps(spark, data_dir))
    files.write_table(merged, path, partition_by=("regime", "day_id"))
    cols = ["source_file", "row_in_file", "timestamp", "symbol", "day_id", "regime"] + SNAPSHOT_COLUMNS[4:]
    return files.read_back(spark, path, merged).select(*cols)


def _require_sound_split(assignment: DataFrame, catalog: DataFrame) -> None:
    audit = datasets.split_audit(assignment, catalog).collect()[0]
    if not audit["complete"] or audit["train_val"] or audit["train_test"] or audit["val_test"]:
        raise RuntimeError(f"split assignment is not complete and disjoint: {audit.asDict()}")


def assemble_training_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write TRAIN / VAL / TEST sets of whole in-distribution days, partitioned by
    split, after auditing the assignment; report days, rows and MiB per split."""
    snaps, catalog, assignment = _assignment(spark, data_dir)
    _require_sound_split(assignment, catalog)
    path = _out(spark, out_dir, "splits")
    # written out, so that the planner sees how short the list is and can spare a shuffle of all rows
    members = materialize(assignment.select("source_file", "split"), "split-members")
    rows = datasets.with_day_columns(snaps).join(members, "source_file")
    files.write_table(rows, path, partition_by=("split",))
    sizes = files.written_sizes(rows, path, ["split"])
    days = assignment.groupBy("split").agg(F.count(F.lit(1)).alias("days"))
    return sizes.join(days, "split").select("split", "days", "rows", "size_mib")


def assemble_ood_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         start_id: int = OOD_START_DAY) -> DataFrame:
    """Merge the out-of-distribution days (day id >= ``start_id``) into a held-out
    TEST_OOD set with day_id and regime; report days, rows and share of days per
    regime.  Stops with an error when there is no such day."""
    snaps = _snaps(spark, data_dir)
    catalog = datasets.day_catalog(snaps, ood_start=start_id).filter(F.col("is_ood"))
    per_regime = catalog.groupBy("regime").agg(F.count(F.lit(1)).alias("days"), F.sum("rows").alias("rows"))
    summary = per_regime.collect()
    total_days = sum(r["days"] for r in summary)
    if total_days == 0:
        raise RuntimeError(f"no out-of-distribution day (day id >= {start_id}) found")
    path = _out(spark, out_dir, "test-ood")
    ood_rows = datasets.with_day_columns(snaps).filter(is_ood(F.col("day_id"), start_id))
    ood_rows = ood_rows.withColumn("split", F.lit("TEST_OOD"))
    files.write_table(ood_rows, path)
    size = files.written_sizes(ood_rows, path).collect()[0]
    log.info("TEST_OOD: %d days, %d rows, %.2f MiB written to %s", total_days, size["rows"], size["size_mib"], path)
    return per_regime.select("regime", "days", F.col("rows").cast("long").alias("rows"),
                             (F.col("days") * 100.0 / F.lit(float(total_days))).alias("pct_days"))


# --------------------------------------------------------------------------- quality

def _catalog_regime() -> F.Column:
    return regime_from_name(F.col("source_file"))


def depth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.depth_coverage(_snaps(spark, data_dir))


def snapshot_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_spreads(_snaps(spark, data_dir))


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spread_stats(_snaps(spark, data_dir))


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    sp = quality.snapshot_spreads(_snaps(spark, data_dir))
    return approx_quantiles(sp, ["symbol"], "spread_bps", {"q50_bps": 0.5, "q95_bps": 0.95, "q99_bps": 0.99})


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.log_returns(_snaps(spark, data_dir))


def volatility_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.volatility_stats(_snaps(spark, data_dir))


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.time_gaps(_snaps(spark, data_dir))


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.temporal_coverage(_snaps(spark, data_dir))


def gap_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = quality.time_gaps(_snaps(spark, data_dir), keep=["symbol"])
    out = approx_quantiles(gaps, ["symbol"], "gap_ns", {"q50_gap": 0.5, "q99_gap": 0.99})
    return out.select("symbol", F.col("rows").alias("gaps"), "q50_gap", "q99_gap")


def microstructure_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.microstructure_readiness(_snaps(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_stats(_snaps(spark, data_dir))


def book_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.book_density(_snaps(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = quality.quality_metrics(_snaps(spark, data_dir), catalog_regime=_catalog_regime())
    return quality.quality_checks(m)


def readiness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    m = quality.with_score(quality.quality_metrics(_snaps(spark, data_dir), catalog_regime=_catalog_regime()))
    return m.select("depth_points", "spread_points", "volatility_points", "balance_points",
                    "microstructure_points", "score", "grade", "warnings")


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coverage, spread, volatility, microstructure, time coverage, regime balance,
    check counts and grade of the whole snapshot table, in one row.  The full metrics
    table and the checks table (one pass or warning row per check) are written to
    ``out_dir/metrics`` and ``out_dir/checks``."""
    metrics = quality.quality_metrics(_snaps(spark, data_dir), catalog_regime=_catalog_regime())
    path = _out(spark, out_dir, "quality-report")
    files.write_table(metrics, os.path.join(path, "metrics"))
    m = spark.read.parquet(os.path.join(path, "metrics"))
    files.write_table(quality.explained_checks(m), os.path.join(path, "checks"))
    return quality.with_score(m).select(*quality.REPORT_COLUMNS)


def quality_report_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snaps(spark, data_dir).withColumn("regime", _catalog_regime())
    m = quality.with_score(quality.quality_metrics(snaps, by=["regime"], regime_check=False))
    return m.select("regime", *[c for c in quality.REPORT_COLUMNS if c != "standard_pct"])


def file_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snaps(spark, data_dir).withColumn("_file", F.col("source_file"))
    m = quality.with_score(quality.quality_metrics(snaps, by=["_file"], regime_check=False))
    return m.select(F.col("_file").alias("source_file"), "rows", "level5_coverage", "mean_bps", "annual_vol",
                    "kurtosis", "warnings", "score", "grade")


def ood_vs_in_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = _snaps(spark, data_dir)
    grp = F.when(is_ood(day_id_from_name(F.col("source_file"))), F.lit("OOD")).otherwise(F.lit("IN"))
    snaps = snaps.withColumn("grp", grp)
    m = quality.quality_metrics(snaps, by=["grp"], regime_check=False)
    return m.select("grp", F.col("files").alias("days"), "rows", "level5_coverage", "mean_bps", "annual_vol", "kurtosis")


def sanity_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop warm-up rows (mid price not > 0), check that some rows remain, write the
    cleaned table and return it; the counts and mid statistics are ``price_stats``."""
    snaps = _snaps(spark, data_dir)
    stats = quality.price_stats(snaps).collect()[0]
    log.info("sanity check: kept %d, dropped %d warm-up rows; mid min %s mean %s max %s std %s",
             stats["kept"], stats["dropped"], stats["min_mid"], stats["avg_mid"], stats["max_mid"], stats["std_mid"])
    if not stats["kept"]:
        raise RuntimeError("no snapshot with a positive mid price: nothing to keep")
    path = _out(spark, out_dir, "clean")
    clean = snaps.filter(positive("mid_price"))
    files.write_table(clean, path)
    return files.read_back(spark, path, clean).select(*SNAPSHOT_COLUMNS)


def middle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.middle_snapshot(_snaps(spark, data_dir))


def book_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.book_ladder(views.middle_snapshot(_snaps(spark, data_dir)))


def preview_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.preview_valid_snapshots(_snaps(spark, data_dir))


# --------------------------------------------------------------------------- broker feeds

def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depth_polls")


def _harvested(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harvested_depth")


def flatten_depth_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.flatten_depth_payload(_polls(spark, data_dir))


def market_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.market_session(harvest.flatten_depth_payload(_polls(spark, data_dir)))


def payload_outcomes(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Outcome counts per collector and trade date; responses that are not usable are
    also written, with their outcome, to a quarantine table."""
    polls = _polls(spark, data_dir)
    path = _out(spark, quarantine_dir, "poll-quarantine")
    files.write_table(harvest.quarantined_polls(polls), path)
    log.info("unusable broker responses quarantined in %s", path)
    return harvest.payload_outcomes(polls)


def ingest_depth_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append in-session basket rows of the landed responses to daily CSV files and
    return the ingested rows."""
    rows = harvest.ingest_rows(_polls(spark, data_dir), read_table(spark, data_dir, "instruments"))
    rows = materialize(rows, "depth-rows")
    files.append_depth_csv(rows, _out(spark, out_dir, "depth-csv"))
    return rows


def read_depth_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.with_parsed_time(_harvested(spark, data_dir))


def consolidate_harvest_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the harvested rows as one clean table by trade date under ``out_dir/clean``, each
    reading once and under its own date, and rows without a readable time to
    ``out_dir/unreadable``.  Returns what was done per trade date; a rerun leaves the same."""
    path, harvested = _out(spark, out_dir, "harvest"), _harvested(spark, data_dir)
    readings = materialize(harvest.distinct_readings(harvested), "readings")
    files.write_table(readings.drop("landed", "misfiled"), os.path.join(path, "clean"), ("trade_date",), mode="overwrite")
    unreadable = harvest.with_parsed_time(harvested).filter("ts is null").select(*harvested.columns)
    files.write_table(unreadable, os.path.join(path, "unreadable"), mode="overwrite")
    return readings.groupBy("trade_date").agg(
        F.sum("landed").alias("landed"), F.count("*").alias("kept"), (F.sum("landed") - F.count("*")).alias("repeats"),
        F.sum("misfiled").alias("misfiled"), F.count_distinct("symbol").alias("symbols"))


def basket_depth_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.basket_depth_rows(_harvested(spark, data_dir), read_table(spark, data_dir, "instruments"))


def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.depth_imbalance(_harvested(spark, data_dir))


def imbalance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.imbalance_stats(_harvested(spark, data_dir))


def harvest_spread_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.harvest_spread_coverage(_harvested(spark, data_dir))


def harvest_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.harvest_gap_report(_harvested(spark, data_dir))


def synthetic_vs_live_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, imbalance and depth of simulated and live books side by side, per symbol."""
    return calibration.compare_books(_snaps(spark, data_dir), _harvested(spark, data_dir))


# --------------------------------------------------------------------------- modelling

def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold and order-book imbalance strategies over all day files, per regime."""
    return backtest.baseline_backtest(_snaps(spark, data_dir))


def lob_price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime: train a next-mid-move classifier on TRAIN days, apply it to TEST
    days and report held-out accuracy against the majority-label baseline."""
    snaps, catalog, assignment = _assignment(spark, data_dir)
    regimes = sorted(r["regime"] for r in assignment.select("regime").distinct().collect())
    _, evaluation = model.train_and_apply(model.labelled_features(snaps), assignment, regimes)
    return evaluation
