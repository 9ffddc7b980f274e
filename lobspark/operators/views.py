"""Inspection views of day files: previews, the middle snapshot and a price ladder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobspark.functions.columns import LEVELS, SNAPSHOT_COLUMNS, positive
from lobspark.operators import scans

FILE = "source_file"


def preview(df: DataFrame, order: list[str], n: int, by: list[str] | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in ``order`` -- per group of ``by`` when given (a group limit
    applied before the shuffle), else over the whole table (a top-n sort)."""
    cols = columns or df.columns
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select(*cols)
    return df.orderBy(*order).limit(n).select(*cols)


def preview_valid_snapshots(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` snapshots with a positive mid of each file, by ``row_in_file``.
    The ``row_number() <= n`` filter becomes a per-partition group limit, so at most
    ``n`` rows per file and task reach the shuffle."""
    return preview(snapshots.filter(positive("mid_price")), ["row_in_file"], n, by=[FILE],
                   columns=SNAPSHOT_COLUMNS)


def middle_snapshot(snapshots: DataFrame, row_chunk: int = 65536) -> DataFrame:
    """The valid (``bid_px_1 > 0``) row at 0-based index ``floor(n / 2)`` of each
    file's valid rows ordered by ``row_in_file``."""
    valid = snapshots.filter(positive("bid_px_1"))
    ranked = scans.rank_in_series(valid, [FILE], "row_in_file", "row_in_file", row_chunk, out="_rank")
    counts = valid.groupBy(FILE).agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.join(counts, FILE)
            .filter(F.col("_rank") == F.floor(F.col("_n") / 2) + 1)
            .select(*SNAPSHOT_COLUMNS))


def book_ladder(snapshots: DataFrame, depth: int = LEVELS) -> DataFrame:
    """One row per level of each snapshot: bid quantity and price, ask price and
    quantity (an unpivot)."""
    rows = F.array(*[F.struct(F.lit(i).alias("level"), F.col(f"bid_qty_{i}").alias("bid_qty"),
                              F.col(f"bid_px_{i}").alias("bid_px"), F.col(f"ask_px_{i}").alias("ask_px"),
                              F.col(f"ask_qty_{i}").alias("ask_qty")) for i in range(1, depth + 1)])
    return snapshots.select(FILE, F.inline(rows))
