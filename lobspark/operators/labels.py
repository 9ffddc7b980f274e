"""Features and labels for supervised learning on day files.

Every quoted snapshot gets what was known at its time and, as labels, how the mid price and
the spread had moved some seconds later.  A day file is a series of its own, so neither looks
into another day.  Long files are handled in chunks of rows or of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobspark.functions.columns import finite_positive, imbalance, spread_bps
from lobspark.functions.filenames import regime_from_name
from lobspark.operators import scans

FILE = ["source_file"]
SECOND = 1_000_000_000
HORIZONS = (1, 10, 60)
VOLATILITY_ROWS = 100
ROW_CHUNK = 16384
TIME_CHUNK = 600 * SECOND


def with_volatility(rows: DataFrame, window: int = VOLATILITY_ROWS, chunk: int = ROW_CHUNK) -> DataFrame:
    """Adds ``volatility``: the sample deviation of the latest ``window`` log returns between
    neighbouring rows by ``position``, null where there are fewer.

    Each chunk also gets the last rows of the chunk before it, from which its first returns
    come."""
    own = F.floor((F.col("position") - 1) / chunk)
    next_too = F.when(F.pmod(F.col("position") - 1, F.lit(chunk)) >= chunk - window, own + 1)
    dealt = rows.withColumn("own", own).withColumn("chunk", F.explode(F.array_compact(F.array(own, next_too))))
    along = Window.partitionBy(*FILE, "chunk").orderBy("position")
    returns = dealt.withColumn("r", F.log("mid_price") - F.log(F.lag("mid_price").over(along)))
    latest = along.rowsBetween(1 - window, Window.currentRow)
    return returns.withColumn("volatility", F.when(F.count("r").over(latest) == window, F.stddev_samp("r").over(latest))).filter(
        F.col("chunk") == F.col("own")).drop("own", "chunk", "r")


def with_future(rows: DataFrame, seconds: int) -> DataFrame:
    """Adds ``return_<seconds>`` and ``spread_change_<seconds>``: the moves up to the last row
    that is at most so much later, null where the file ends before that time."""
    due = rows.withColumns({"due": F.col("timestamp") + seconds * SECOND, "after": F.lit((1 << 63) - 1)})
    known = rows.select(*FILE, F.col("timestamp").alias("due"), F.col("position").alias("after"),
                        F.struct("mid_price", "spread_bps").alias("later"))
    found = scans.latest_before(due, known, FILE, ["due", "after"], ["later"], F.floor(F.col("due") / TIME_CHUNK))
    inside = F.col("due") <= F.col("last")
    later = F.col("found.later")
    return found.withColumns({
        f"return_{seconds}": F.when(inside, F.log(later["mid_price"] / F.col("mid_price"))),
        f"spread_change_{seconds}": F.when(inside, later["spread_bps"] - F.col("spread_bps"))}).drop("due", "after", "found")


def labelled_snapshots(snapshots: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Features and labels of every snapshot with a finite, positive best bid, best ask and mid."""
    quoted = snapshots.filter(finite_positive("bid_px_1") & finite_positive("ask_px_1") & finite_positive("mid_price")).select(
        *FILE, "row_in_file", "timestamp", "mid_price", spread_bps().alias("spread_bps"),
        imbalance("bid_qty_1", "ask_qty_1").alias("imbalance"))
    rows = scans.rank_in_series(quoted, FILE, "timestamp", "row_in_file", TIME_CHUNK, out="position")
    ends = quoted.groupBy(*FILE).agg(F.max("timestamp").alias("last"))
    labelled = with_volatility(rows).join(ends, FILE)
    for seconds in horizons:
        labelled = with_future(labelled, seconds)
    return labelled.select(
        *FILE, "row_in_file", regime_from_name("source_file").alias("regime"), "spread_bps", "imbalance", "volatility",
        *(f"{label}_{seconds}" for label in ("return", "spread_change") for seconds in horizons))
