"""Day files that follow a growing order log.

The manifest remembers the state of every day, also of those without enough snapshots.  A run
replays only days whose events have changed since, and writes the manifest last: after a stop,
the next run does the same days again.

Layout of a folder:

- ``manifest/run=<n>``: one row per day as of that run;
- ``days/run=<n>/day_id=<day>``: the snapshots of the days replayed in that run.  The
  manifest's ``run`` names the one that counts, so a reopened day leaves no old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.functions.columns import BOOK_COLUMNS
from lobspark.operators import datasets, orders
from lobspark.session import materialize
from lobspark.sources.tables import path_status

MANIFEST = ("day_id bigint, regime string, events bigint, last_seq bigint, series bigint, snapshots bigint, "
            "status string, written_in bigint")
MANIFEST_COLUMNS = ["day_id", "regime", "events", "last_seq", "series", "snapshots", "status"]


def manifest(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The newest manifest and its run; run 0 and no rows before the first one."""
    if not path_status(spark, f"{path}/manifest"):
        return spark.createDataFrame([], MANIFEST), 0
    runs = spark.read.schema(f"{MANIFEST}, run bigint").parquet(f"{path}/manifest")
    newest = runs.agg(F.max("run")).first()[0] or 0
    return runs.filter(F.col("run") == newest).drop("run"), newest


def day_states(log: DataFrame) -> DataFrame:
    """What tells whether a day has changed: its distinct events, and its regime."""
    per_event = log.groupBy("day_id", "seq").agg(F.max("regime").alias("regime"))
    return per_event.groupBy("day_id").agg(F.max("regime").alias("regime"), F.count("seq").alias("events"),
                                           F.max("seq").alias("last_seq"))


def refresh(log: DataFrame, path: str, min_rows: int = 100) -> DataFrame:
    """Replay the days of ``log`` that are new or have new rows, keep their series with more
    than ``min_rows`` snapshots as day files and return the manifest.  Without new rows
    nothing is replayed or written."""
    spark = log.sparkSession
    known, last_run = manifest(spark, path)
    changed = materialize(day_states(log).join(known.select("day_id", "events", "last_seq"),
                                               ["day_id", "events", "last_seq"], "left_anti"), "changed-days")
    if changed.head(1):
        run = last_run + 1
        book = orders.reconstruct_book(log.join(changed.select("day_id"), "day_id", "left_semi")).drop("regime")
        days_dir = f"{path}/days/run={run}"
        datasets.gate_series(materialize(book, "day-snapshots"), min_rows).join(
            changed.select("day_id", "regime"), "day_id").hint("rebalance", "day_id").write.mode("overwrite").partitionBy(
            "day_id").parquet(days_dir)
        written = read_days(spark, days_dir).groupBy("day_id", "symbol").agg(F.count("*").alias("n")).groupBy(
            "day_id").agg(F.count("*").alias("series"), F.sum("n").alias("snapshots"))
        counted = changed.join(written, "day_id", "left").fillna(0, ["series", "snapshots"]).withColumns({
            "status": F.when(F.col("series") > 0, "written").otherwise("below_gate"), "written_in": F.lit(run)})
        known.join(changed, "day_id", "left_anti").unionByName(counted).coalesce(1).write.mode("overwrite").parquet(
            f"{path}/manifest/run={run}")
        known = manifest(spark, path)[0]
    return known.select(*MANIFEST_COLUMNS)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    kinds = {"symbol": "string", "regime": "string"}
    kinds |= {name: "double" for name in BOOK_COLUMNS if "_px_" in name or name == "mid_price"}
    return spark.read.schema(", ".join(f"{name} {kinds.get(name, 'bigint')}" for name in [*BOOK_COLUMNS, "run"])).parquet(path)


def current_days(spark: SparkSession, path: str) -> DataFrame:
    """The snapshots that the day files hold now."""
    known = manifest(spark, path)[0].select("day_id", F.col("written_in").alias("run"))
    return read_days(spark, f"{path}/days").join(known, ["day_id", "run"]).select(*BOOK_COLUMNS)
