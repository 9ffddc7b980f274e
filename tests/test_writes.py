"""Jobs that write: totals, layout, restart behaviour."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lobspark.functions.filenames import day_file_name
from lobspark.operators import datasets
from lobspark.plans import jobs
from lobspark.session import materialize


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_training_splits_cover_in_distribution_rows(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = os.path.join(scratch, "splits")
    report = {r["split"]: r for r in jobs.assemble_training_splits(spark, d, out).collect()}
    catalog = datasets.day_catalog(spark.read.parquet(os.path.join(d, "book_snapshots.parquet")))
    ind = catalog.filter(~F.col("is_ood")).agg(F.sum("rows"), F.count("*")).collect()[0]
    assert sum(r["rows"] for r in report.values()) == ind[0]
    assert sum(r["days"] for r in report.values()) == ind[1]
    assert all(r["size_mib"] > 0 for r in report.values())
    written = spark.read.parquet(out)
    assert {"day_id", "regime", "split"} <= set(written.columns)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "split=*"))) == \
        sorted(f"split={s}" for s in report)


def test_ood_holdout_and_stop_without_ood(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = os.path.join(scratch, "ood")
    rep = jobs.assemble_ood_holdout(spark, d, out).collect()
    assert sum(r["pct_days"] for r in rep) == pytest.approx(100.0)
    assert spark.read.parquet(out).count() == sum(r["rows"] for r in rep)
    with pytest.raises(RuntimeError, match="no out-of-distribution day"):
        jobs.assemble_ood_holdout(spark, d, os.path.join(scratch, "none"), start_id=10**9)


def test_rerun_skips_written_days(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    log = spark.read.parquet(os.path.join(d, "order_log.parquet"))
    written = spark.read.parquet(os.path.join(d, "output_files.parquet"))
    out = os.path.join(scratch, "days")
    first = jobs.rebuild_day_files(spark, log, written, out, min_rows=100)
    n_first = first.count()
    assert n_first > 0
    counts = first.groupBy("symbol", "day_id").count().collect()
    assert all(c["count"] > 100 for c in counts)
    # after a stop: the written days are now listed as done, so a rerun adds nothing
    done_days = first.select("day_id", "regime").distinct() \
        .select(day_file_name(F.col("day_id"), F.col("regime")).alias("file_name"))
    rerun = jobs.rebuild_day_files(spark, log, written.select("file_name").unionByName(done_days), out, 100)
    assert rerun.count() == 0
    assert spark.read.parquet(out).count() == n_first
    # the listing was lost: the days are written over, not twice
    again = jobs.rebuild_day_files(spark, log, written, out, min_rows=100)
    assert again.count() == n_first == spark.read.parquet(out).count()
    assert glob.glob(os.path.join(out, "regime=*", "day_id=*"))


def test_daily_csv_has_one_header_per_file(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = os.path.join(scratch, "csv")
    rows = jobs.ingest_depth_polls(spark, d, out)
    files = glob.glob(os.path.join(out, "trade_date=*", "*.csv"))
    assert files
    lines = 0
    for f in files:
        with open(f) as fh:
            text = fh.read().splitlines()
        assert text[0].startswith("timestamp,symbol,ltp")
        assert sum(1 for t in text if t.startswith("timestamp,")) == 1
        lines += len(text) - 1
    assert lines == rows.count()


def test_consolidated_harvest_days(spark, scratch):
    # made-up readings: one repeated in the next day's file, one unreadable, one that differs
    schema = "source_file string, timestamp string, symbol string, ltp double, total_buy_qty long"
    file, at = "market_depth_2024-01-{:02d}.csv".format, "2024-01-{:02d}T10:00:00+05:30".format
    rows = [(file(2), at(2), "S", 1.0, None), (file(3), at(2), "S", 1.0, None), (file(2), at(2), "S", 1.5, None),
            (file(2), at(3), "T", 1.0, 4), (file(3), "soon", "T", 1.0, 4), (file(3), at(3), "t", 1.0, 4)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "harvested_depth.parquet"))
    out = os.path.join(scratch, "out")
    for _ in range(2):
        report = jobs.consolidate_harvest_days(spark, scratch, out)
        assert sorted(tuple(r)[1:] for r in report.collect()) == [(2, 2, 0, 1, 2), (3, 2, 1, 1, 1)]
        clean = spark.read.parquet(os.path.join(out, "clean"))
        assert sorted((str(r["trade_date"]), r["symbol"], r["ltp"], r["total_buy_qty"]) for r in clean.collect()) == [
            ("2024-01-02", "S", 1.0, None), ("2024-01-02", "S", 1.5, None), ("2024-01-03", "T", 1.0, 4), ("2024-01-03", "t", 1.0, 4)]
        assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "unreadable")).collect()] == [rows[4]]


def test_training_splits_of_held_out_days_only(spark, scratch):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "book_snapshots.parquet"))
    stored.withColumn("source_file", F.lit("sim_day_20001_STANDARD.parquet")).write.parquet(
        os.path.join(scratch, "book_snapshots.parquet"))
    assert jobs.assemble_training_splits(spark, scratch, os.path.join(scratch, "out")).collect() == []


def test_working_tables_are_closely_compressed(spark):
    table = materialize(spark.range(100), "numbers")
    assert sorted(r["id"] for r in table.collect()) == list(range(100))
    for path in table.inputFiles():
        written = pq.ParquetFile(path.removeprefix("file://")).metadata
        assert all(written.row_group(i).column(0).compression == "ZSTD" for i in range(written.num_row_groups))
