"""Day catalogs, regime-stratified splits and the row-count gate for day files.

A day file holds one symbol-day of snapshots; its day id and regime are known only
from its name (``lobspark.functions.filenames``).  Splits assign *whole files* to
TRAIN / VAL / TEST per regime with exact sizes: for n days, ``floor(n * 0.70)``
train and ``floor(n * 0.85) - train`` validation, computed in binary floating point,
the rest test.  Which files land where is decided by a seeded hash of the file name,
so a rerun gives the same assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobspark.functions.filenames import OOD_START_DAY, day_file_name, day_id_from_name, is_ood, regime_from_name
from lobspark.session import materialize

SPLITS = ("TRAIN", "VAL", "TEST")


def day_catalog(snapshots: DataFrame, name_col: str = "source_file",
                ood_start: int = OOD_START_DAY) -> DataFrame:
    """One row per day file: ``file_name, day_id, regime, is_ood, rows``."""
    files = snapshots.groupBy(name_col).agg(F.count(F.lit(1)).alias("rows"))
    did = day_id_from_name(F.col(name_col))
    return files.select(F.col(name_col).alias("file_name"), did.alias("day_id"),
                        regime_from_name(F.col(name_col)).alias("regime"),
                        is_ood(did, ood_start).alias("is_ood"), "rows")


def with_day_columns(snapshots: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add ``day_id`` and ``regime`` parsed from each row's file name."""
    return snapshots.withColumn("day_id", day_id_from_name(F.col(name_col))) \
        .withColumn("regime", regime_from_name(F.col(name_col)))


def split_sizes(n: F.Column, train: float = 0.70, val: float = 0.15) -> tuple[F.Column, F.Column]:
    """(train, val) counts for n days; products in double precision, so 90 days give
    62 / 14 / 14."""
    n_train = F.floor(n.cast("double") * F.lit(float(train))).cast("long")
    n_val = (F.floor(n.cast("double") * F.lit(float(train + val))) - n_train).cast("long")
    return n_train, n_val


def stratified_split(catalog: DataFrame, ratios: tuple[float, float, float] = (0.70, 0.15, 0.15),
                     seed: int = 42, ood_start: int | None = OOD_START_DAY) -> DataFrame:
    """Assign every in-distribution day file to TRAIN, VAL or TEST, per regime, with
    exact sizes.  ``ood_start=None`` keeps out-of-distribution files in the pool."""
    days = catalog
    if ood_start is not None:
        days = days.filter(~is_ood(F.col("day_id"), ood_start))
    # the catalog has one row per day file, so a per-regime window is small
    w = Window.partitionBy("regime")
    order = Window.partitionBy("regime").orderBy(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("file_name"))), "file_name")
    ranked = days.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_rn", F.row_number().over(order))
    n_train, n_val = split_sizes(F.col("_n"), ratios[0], ratios[1])
    split = (F.when(F.col("_rn") <= n_train, F.lit("TRAIN"))
             .when(F.col("_rn") <= n_train + n_val, F.lit("VAL")).otherwise(F.lit("TEST")))
    return ranked.select(F.col("file_name").alias("source_file"), "day_id", "regime", split.alias("split"))


def split_summary(assignment: DataFrame) -> DataFrame:
    """Train, val and test day counts per regime plus a total row (regime null)."""
    return assignment.rollup("regime").agg(
        *[F.sum((F.col("split") == s).cast("long")).alias(s.lower()) for s in SPLITS],
        F.count(F.lit(1)).alias("days"))


def split_audit(assignment: DataFrame, catalog: DataFrame, ood_start: int | None = OOD_START_DAY) -> DataFrame:
    """Completeness and pairwise overlap of an assignment (overlaps 0 and complete
    true for a correct one)."""
    days = catalog if ood_start is None else catalog.filter(~is_ood(F.col("day_id"), ood_start))
    expected = days.agg(F.count(F.lit(1)).alias("days"))
    per_file = assignment.groupBy("source_file").agg(F.collect_set("split").alias("_s"))

    def both(a: str, b: str):
        return F.sum((F.array_contains("_s", a) & F.array_contains("_s", b)).cast("long"))

    got = per_file.agg(F.count(F.lit(1)).alias("assigned"), both("TRAIN", "VAL").alias("train_val"),
                       both("TRAIN", "TEST").alias("train_test"), both("VAL", "TEST").alias("val_test"))
    sizes = assignment.agg(F.count(F.lit(1)).alias("_sized"))
    out = (expected.withColumn("_k", F.lit(1))
           .join(got.withColumn("_k", F.lit(1)), "_k")
           .join(sizes.withColumn("_k", F.lit(1)), "_k"))
    complete = (F.col("assigned") == F.col("days")) & (F.col("_sized") == F.col("days"))
    return out.select("days", "assigned", "train_val", "train_test", "val_test", complete.alias("complete"))


def day_regimes(log: DataFrame) -> DataFrame:
    """Largest non-null regime of every day of an event log, its expected day-file
    name and its row count."""
    days = log.groupBy("day_id").agg(F.max("regime").alias("regime"), F.count(F.lit(1)).alias("events"))
    return days.withColumn("expected_file", day_file_name(F.col("day_id"), F.col("regime")))


def pending_days(log: DataFrame, written: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Days whose expected day file is not among ``written`` names (exact match), so a
    rerun only produces those."""
    days = day_regimes(log)
    done = written.select(F.col(name_col).alias("expected_file"))
    return days.join(done, "expected_file", "left_anti").select("day_id", "regime", "expected_file", "events")


def day_row_gate(log: DataFrame, book: DataFrame, min_rows: int = 100) -> DataFrame:
    """Per series: rebuilt snapshot count and whether it passes the more-than-
    ``min_rows`` rule."""
    series = log.groupBy("symbol", "day_id").agg(F.max("regime").alias("regime"))
    counts = book.groupBy("symbol", "day_id").agg(F.count(F.lit(1)).alias("snapshots"))
    out = series.join(counts, ["symbol", "day_id"], "left") \
        .withColumn("snapshots", F.coalesce(F.col("snapshots"), F.lit(0)).cast("long"))
    return out.select("symbol", "day_id", "regime", "snapshots", (F.col("snapshots") > min_rows).alias("written"))


def gate_series(book: DataFrame, min_rows: int = 100) -> DataFrame:
    """Keep the rows of series with more than ``min_rows`` snapshots (a semi-join
    against the per-series counts).  ``book`` is read twice, so it should be a written table."""
    counts = book.groupBy("symbol", "day_id").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > min_rows).select("symbol", "day_id")
    # written out, so that the planner knows its size: a short list spares a shuffle of the book
    return book.join(materialize(counts, "kept-series"), ["symbol", "day_id"], "left_semi")
