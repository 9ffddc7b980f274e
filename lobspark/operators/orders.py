"""Order-log replay: rebuild a five-level book after every order event.

Replay rules, per series (symbol, day_id), in (event_time, seq) order, starting from an
empty book:

* Only ``ORDER_SUBMITTED``, ``ORDER_CANCELLED`` and ``ORDER_EXECUTED`` rows with an
  ``order_id`` take part; a repeated ``seq`` is one event.
* A submission without a finite ``limit_price > 0`` and a ``quantity > 0`` is ignored
  and produces no snapshot.
* A valid submission is a bid when its side text contains ``BID`` (anything else is an
  ask).  It adds its quantity at its price and becomes its id's tracked open order; a
  previous order under the same id is forgotten but its volume stays on its level.
* A cancel or execution of a tracked open order removes ``quantity`` (or, when that is
  null or not positive, the order's remainder) from the tracked side and price.  The
  amount is not capped, the level is floored at 0, and the order closes once the
  amount reaches its remainder.  Removals of unknown or closed orders change nothing
  but still produce a snapshot.

The replay is written as data-parallel steps, never as a loop over a series:

1. ``order_deltas`` -- windows per (series, order_id) number each life of an id and
   find, for every removal, whether its order is still open and how much it removes.
2. ``level_volumes`` -- the floored running sum per (series, side, price), computed
   chunk by chunk (``scans.floored_running_sum``).
3. ``top_of_book`` -- each level volume is live from its change until the level's next
   change.  Events are cut into consecutive buckets of ``bucket_size`` events.  A level is
   a candidate in the two buckets where its interval begins and ends; the whole buckets
   between are cut into aligned blocks of 1, 16, 256, ... buckets, and only the best
   ``depth`` levels of a block are candidates in its buckets.  A level that rests all day
   so costs a few rows, not one per bucket.  Each bucket's candidates are gathered into
   one best-first sorted array per side, and each event keeps the first ``depth`` entries
   live at its position.  No step holds a whole series in one task.

The numbered events are read by two later steps (the order windows and the final
per-bucket join), so they are written once as a Parquet table in the session's checkpoint folder
rather than recomputed; this also bounds the work lost when an executor goes away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobspark.functions.columns import LEVELS, BOOK_COLUMNS, finite_positive, guarded_mid, positive
from lobspark.operators import scans, views
from lobspark.session import materialize as write_and_read

ORDER_TYPES = ("ORDER_SUBMITTED", "ORDER_CANCELLED", "ORDER_EXECUTED")
SUBMITTED = "ORDER_SUBMITTED"
SERIES = ("symbol", "day_id")
ORDER = ("event_time", "seq")
ORDER_EVENT_COLUMNS = ["seq", "symbol", "day_id", "event_time", "event_type", "order_id",
                       "side", "limit_price", "quantity"]

# Tuning knobs of the replay; results do not depend on them.
SLICE_NS = 600_000_000_000        # time slice used to number events without a series-wide window
BUCKET_SIZE = 64                  # events per top-of-book bucket
BLOCK = 16                        # blocks of buckets hold 1, 16, 256, ... buckets
BLOCK_RANKS = 5                   # the largest block holds 65,536 buckets, 4 million events
LEVEL_CHUNK = 1 << 18             # events of a series per chunk of the per-level running sums


def order_events(log: DataFrame) -> DataFrame:
    """Order-lifecycle rows of the raw log (exact, case-sensitive event types) that carry
    an ``order_id``, with the replay columns.  Repeated rows stay."""
    return (log.filter(F.col("event_type").isin(*ORDER_TYPES) & F.col("order_id").isNotNull())
            .select(*ORDER_EVENT_COLUMNS))


def _price() -> F.Column:
    return F.col("limit_price").cast("string").try_cast("double")


def _rejection() -> F.Column:
    is_sub = F.col("event_type") == F.lit(SUBMITTED)
    bad_qty = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    return (F.when(is_sub & ~finite_positive(_price()), F.lit("bad_price"))
            .when(is_sub & bad_qty, F.lit("bad_quantity")))


def _typed(events: DataFrame) -> DataFrame:
    price, reason = _price(), _rejection()
    return events.select(
        "seq", "symbol", "day_id", "event_time", "event_type", "order_id",
        F.coalesce(F.col("side").contains("BID"), F.lit(False)).alias("is_bid"),
        price.alias("price"), "quantity",
        reason.isNull().alias("valid"), reason.alias("reason"))


def normalize_orders(events: DataFrame) -> DataFrame:
    """Typed order events, one per ``seq``: ``price`` read from the text (NaN kept),
    ``is_bid`` from the side text, and ``valid``/``reason`` flagging submissions whose
    price (``bad_price``) or quantity (``bad_quantity``) makes them unusable."""
    return _typed(events.dropDuplicates(["seq"]))


def quarantined_orders(log: DataFrame) -> DataFrame:
    """The invalid submissions as landed, one per ``seq``, with their reason."""
    submitted = log.filter((F.col("event_type") == SUBMITTED) & F.col("order_id").isNotNull())
    return submitted.withColumn("reason", _rejection()).filter("reason is not null").dropDuplicates(["seq"])


@dataclass
class Replay:
    """Intermediate tables of one order-log replay."""

    events: DataFrame      # valid events, one per seq, with their position in the series and its regime
    deltas: DataFrame      # one row per event that moves the book, with its flags
    levels: DataFrame      # level volume after every delta
    bucket_size: int       # events per bucket of positions
    last_bucket: DataFrame  # (symbol, day_id, last_bucket)
    typed: DataFrame       # all order events, one per seq, typed and flagged
    tracked: DataFrame     # events, and before them the open orders that the replay began with


def series_regimes(log: DataFrame) -> DataFrame:
    """Largest non-null regime of every series (null when it has none)."""
    return log.groupBy(*SERIES).agg(F.max("regime").alias("regime"))


BOOK_STATE = ["symbol", "day_id", "event_time", "seq", "order_id", "is_bid", "price", "quantity"]


def replay(log: DataFrame, slice_ns: int = SLICE_NS, bucket_size: int = BUCKET_SIZE,
           level_chunk: int = LEVEL_CHUNK, materialize: bool = True, opening: DataFrame | None = None) -> Replay:
    """Run the replay steps up to level volumes.

    With ``materialize`` the numbered events are written once to the session's
    checkpoint folder because several later steps read them.

    ``opening`` is a ``closing_book`` saved by a replay of earlier events, with the
    ``event_time`` and ``seq`` of the last of them: the series in it go on from there, the
    others start with an empty book.
    """
    typed = _typed(order_events(log))
    valid = typed.filter(F.col("valid"))
    events = scans.rank_in_series(valid, SERIES, "event_time", "seq", slice_ns, out="pos", dedup=True,
                                  facts=series_regimes(log))
    if materialize:
        # The numbered events feed both the order windows (and through them the level
        # scan) and the final per-event join; they are written once to the shared
        # checkpoint folder instead of recomputing the numbering for each branch.
        events = write_and_read(events, "replay-events")
    lengths = events.groupBy(*SERIES).agg(F.max("pos").alias("length"))
    if materialize:  # one row per series: once written, the planner knows how short it is
        lengths = write_and_read(lengths, "replay-lengths")
    last_bucket = lengths.select(*SERIES, _bucket(F.col("length"), bucket_size).alias("last_bucket"))

    is_sub = F.col("event_type") == F.lit(SUBMITTED)
    w_id = (Window.partitionBy(*SERIES, "order_id").orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tracked = events
    if opening is not None:  # an order open by then acts as one submitted before all events
        tracked = events.unionByName(opening.filter("order_id is not null").select(
            *BOOK_STATE, F.lit(0).cast("bigint").alias("pos"), F.lit(SUBMITTED).alias("event_type"), F.lit(True).alias("valid")), allowMissingColumns=True)
    ev = tracked.withColumn("is_sub", is_sub) \
        .withColumn("life", F.sum(F.col("is_sub").cast("int")).over(w_id))
    w_life = Window.partitionBy(*SERIES, "order_id", "life").orderBy("pos")
    upto = w_life.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w_life.rowsBetween(Window.unboundedPreceding, -1)
    q = F.col("quantity")
    rest_flag = F.when(~F.col("is_sub") & (q.isNull() | (q <= 0)), F.lit(1)).otherwise(F.lit(0))
    removed = F.when(~F.col("is_sub") & (q > 0), q).otherwise(F.lit(0))
    ev = ev.select(
        "*",
        F.first(F.when(F.col("is_sub"), q), ignorenulls=True).over(upto).alias("order_qty"),
        F.first(F.when(F.col("is_sub"), F.col("price")), ignorenulls=True).over(upto).alias("order_px"),
        F.first(F.when(F.col("is_sub"), F.col("is_bid")), ignorenulls=True).over(upto).alias("order_bid"),
        F.coalesce(F.sum(rest_flag).over(before), F.lit(0)).alias("rests_before"),
        F.coalesce(F.sum(removed).over(before), F.lit(0)).alias("removed_before"),
    )
    remainder = F.col("order_qty") - F.col("removed_before")
    is_open = (~F.col("is_sub") & (F.col("life") >= 1) & (F.col("rests_before") == 0)
               & (remainder > 0))
    amount = F.when(q > 0, q).otherwise(remainder)
    ev = ev.withColumn("remainder", F.when(is_open, remainder)) \
        .withColumn("is_open", is_open) \
        .withColumn("amount", F.when(is_open, amount))
    # State of the id after this row, so a new submission can tell whether it replaced
    # an order that was still open.
    open_after = F.when(F.col("is_sub"), F.lit(True)) \
        .otherwise(F.col("is_open") & (F.col("amount") < F.col("remainder")))
    w_prev = Window.partitionBy(*SERIES, "order_id").orderBy("pos")
    ev = ev.withColumn("_open_after", F.coalesce(open_after, F.lit(False))) \
        .withColumn("reused_id", F.col("is_sub") & F.coalesce(F.lag("_open_after").over(w_prev), F.lit(False)))

    tracked = ev
    if opening is not None:
        ev = ev.filter("pos > 0")
    deltas = ev.filter(F.col("is_sub") | F.col("is_open")).select(
        *SERIES, "seq", "event_time", "pos", "order_id", "event_type",
        F.when(F.col("is_sub"), F.col("is_bid")).otherwise(F.col("order_bid")).alias("is_bid"),
        F.when(F.col("is_sub"), F.col("price")).otherwise(F.col("order_px")).alias("price"),
        F.when(F.col("is_sub"), q).otherwise(-F.col("amount")).cast("long").alias("delta"),
        (~F.col("is_sub") & (q > F.col("remainder"))).alias("over_removal"),
    )
    if opening is not None:
        deltas = deltas.unionByName(opening.filter("order_id is null").select(
            *BOOK_STATE[:4], F.lit(0).cast("bigint").alias("pos"), "is_bid", "price", F.col("quantity").alias("delta")),
            allowMissingColumns=True)
    deltas = deltas.withColumn("side", F.when(F.col("is_bid"), F.lit("BID")).otherwise(F.lit("ASK")))

    levels = scans.floored_running_sum(
        deltas, [*SERIES, "side", "price"], ["pos"], "delta", F.floor(F.col("pos") / F.lit(level_chunk)),
        out="volume", lead_cols=["pos"], lead_prefix="end_",
        chunked=lengths.filter(F.col("length") >= level_chunk).select(*SERIES))

    return Replay(events=ev, deltas=deltas, levels=levels, bucket_size=bucket_size, last_bucket=last_bucket,
                  typed=typed, tracked=tracked)


def _bucket(pos: F.Column, size: int) -> F.Column:
    """Bucket of a position; the opening book (position 0) is in the first one."""
    return F.floor((F.greatest(pos, F.lit(1)) - 1) / F.lit(size)).cast("long")


def closing_book(r: Replay) -> DataFrame:
    """State of every series after its last event: one row per open order with what is left
    of it, and one per level (no ``order_id``) with its volume."""
    last = lambda value: F.max_by(value, "pos")
    left = F.when(F.col("is_sub"), F.col("quantity")).otherwise(F.col("remainder") - F.col("amount"))
    own = lambda submitted, tracked: F.when(F.col("is_sub"), F.col(submitted)).otherwise(F.col(tracked))
    orders = r.tracked.groupBy(*SERIES, "order_id").agg(last(F.struct(
        "_open_after", own("is_bid", "order_bid").alias("is_bid"), own("price", "order_px").alias("price"),
        left.alias("quantity"))).alias("state")).filter("state._open_after")
    levels = r.levels.groupBy(*SERIES, "side", "price").agg(last("volume").alias("quantity")).filter("quantity > 0")
    return orders.select(*SERIES, "order_id", "state.is_bid", "state.price", "state.quantity").unionByName(
        levels.select(*SERIES, (F.col("side") == "BID").alias("is_bid"), "price", "quantity"), allowMissingColumns=True)


def order_deltas(log: DataFrame) -> DataFrame:
    """Signed volume change (side, tracked price, delta) of every event that moves the
    book: +quantity for a valid submission, -amount for a removal of an open order."""
    r = replay(log)
    return r.deltas.select(*SERIES, "seq", F.col("event_time").alias("timestamp"),
                           "order_id", "side", "price", "delta")


def level_volumes(log: DataFrame) -> DataFrame:
    """Resting volume of the changed level after every delta, floored at zero."""
    r = replay(log)
    return r.levels.select(*SERIES, "seq", "side", "price", "volume")


def _intervals(r: Replay) -> DataFrame:
    """Level volumes with the time they are live: from their change to the level's next one,
    in bucket ``end_b`` (null: to the end of the series, which is before ``stop_b``)."""
    return (r.levels.filter(F.col("volume") > 0)
            .join(r.last_bucket, on=list(SERIES), how="left")
            .select(*SERIES, "side", _candidate(), _bucket(F.col("pos"), r.bucket_size).alias("start_b"),
                    F.when(F.col("end_pos").isNotNull(), _bucket(F.col("end_pos"), r.bucket_size)).alias("end_b"),
                    "last_bucket")
            .withColumn("stop_b", F.coalesce(F.col("end_b"), F.col("last_bucket") + 1)).drop("last_bucket"))


def _candidate() -> F.Column:
    """A live level: its price, negative for bids, so that it sorts best first, its volume
    and the positions from which and before which it is live."""
    return F.struct(_best_first_key().alias("k"), "volume", F.col("pos").alias("from"),
                    F.col("end_pos").alias("until")).alias("level")


def _span(start: F.Column, stop: F.Column) -> F.Column:
    """The whole numbers from ``start`` up to, but not including, ``stop``."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))


def whole_blocks(intervals: DataFrame) -> DataFrame:
    """Cut the buckets strictly between ``start_b`` and ``stop_b`` into aligned blocks.

    A block of rank r holds ``BLOCK ** r`` buckets.  Every bucket is covered once, by the
    largest block that fits, so the number of blocks grows with the logarithm of the span
    up to the largest rank."""
    start, stop = (F.col("start_b") + 1).cast("bigint"), F.col("stop_b").cast("bigint")
    sizes = F.array(*(F.lit(BLOCK ** rank).cast("bigint") for rank in range(BLOCK_RANKS)))
    size = F.col("block_size")
    first, last = F.ceil(start / size), F.floor(stop / size)
    outer_first, outer_last = F.ceil(start / (size * BLOCK)), F.floor(stop / (size * BLOCK))
    in_larger = (size < BLOCK ** (BLOCK_RANKS - 1)) & (outer_first < outer_last)
    blocks = F.when(in_larger, F.concat(_span(first, outer_first * BLOCK), _span(outer_last * BLOCK, last))) \
        .otherwise(_span(first, last))
    return (intervals.filter(start < stop)
            .withColumn("block_size", F.explode(F.filter(sizes, lambda s: s <= stop - start)))
            .withColumn("block", F.explode(blocks)))


def _best_first_key() -> F.Column:
    return F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))


def top_of_book(log: DataFrame, depth: int = LEVELS, bucket_size: int = BUCKET_SIZE,
                slice_ns: int = SLICE_NS, level_chunk: int = LEVEL_CHUNK) -> DataFrame:
    """Best ``depth`` bid and ask levels after every event except invalid submissions,
    whatever the book holds; ``mid_price`` is 0 unless both sides are present."""
    r = replay(log, slice_ns, bucket_size, level_chunk)
    return top_from_replay(r, depth)


def top_from_replay(r: Replay, depth: int = LEVELS) -> DataFrame:
    intervals = _intervals(r)
    # Live in part of a bucket: at most two levels for each of its events.
    ends = F.array_distinct(F.array_compact(F.array("start_b", "end_b")))
    partly = intervals.select(*SERIES, "side", F.explode(ends.cast("array<bigint>")).alias("b"),
                              F.array("level").alias("found"))
    # Live throughout a block: only the best ``depth`` of them can be in the top ``depth``.
    block = [*SERIES, "side", "block_size", "block"]
    best = (whole_blocks(intervals)
            .withColumn("_r", F.row_number().over(Window.partitionBy(*block).orderBy("level.k")))
            .filter(F.col("_r") <= depth).groupBy(*block).agg(F.collect_list("level").alias("found")))
    first = F.col("block") * F.col("block_size")
    throughout = best.select(*SERIES, "side", F.explode(_span(first, first + F.col("block_size"))).alias("b"), "found")
    # One row per bucket with each side's candidates sorted best first.
    of_side = lambda side: F.sort_array(F.flatten(F.collect_list(F.when(F.col("side") == side, F.col("found")))))
    per_bucket = partly.union(throughout).groupBy(*SERIES, "b").agg(
        of_side("BID").alias("_bids"), of_side("ASK").alias("_asks"))

    # Every event meets its bucket's row; the levels live at the event keep their
    # best-first order, so the top ``depth`` are the first ones left.
    def live(c: F.Column) -> F.Column:
        return (c["from"] <= F.col("pos")) & (c["until"].isNull() | (F.col("pos") < c["until"]))

    ev = r.events.select(*SERIES, _bucket(F.col("pos"), r.bucket_size).alias("b"), "pos", "seq", "event_time", "regime")
    top = ev.join(per_bucket, [*SERIES, "b"], "left").select(
        *SERIES, "regime", "seq", "event_time",
        F.slice(F.filter(F.col("_bids"), live), 1, depth).alias("_tb"),
        F.slice(F.filter(F.col("_asks"), live), 1, depth).alias("_ta"))
    levels = []
    for i in range(depth):
        for arr, name in (("_tb", "bid"), ("_ta", "ask")):
            lvl = F.get(F.col(arr), i)
            levels.append(F.coalesce(F.abs(lvl["k"]), F.lit(0.0)).alias(f"{name}_px_{i + 1}"))
            levels.append(F.coalesce(lvl["volume"], F.lit(0)).cast("long").alias(f"{name}_qty_{i + 1}"))
    # the regime came with the events: the wide book is not joined, so never shuffled, again
    top = top.select(*SERIES, "regime", "seq", F.col("event_time").alias("timestamp"), *levels)
    return top.select(*BOOK_COLUMNS[:-1], guarded_mid().alias("mid_price"))


def two_sided(book: DataFrame) -> DataFrame:
    """Keep snapshots with both a best bid and a best ask (the warm-up filter)."""
    return book.filter(positive("bid_px_1") & positive("ask_px_1"))


def reconstruct_book(log: DataFrame, depth: int = LEVELS, bucket_size: int = BUCKET_SIZE,
                     slice_ns: int = SLICE_NS, level_chunk: int = LEVEL_CHUNK) -> DataFrame:
    """Two-sided five-level snapshots, one per order event, from the raw order log."""
    return two_sided(top_of_book(log, depth, bucket_size, slice_ns, level_chunk))


def replay_anomalies(log: DataFrame) -> DataFrame:
    """Per series: events, ignored submissions, reused ids, idle removals, removals
    above the order's remainder and removals that hit the level floor."""
    r = replay(log)
    # one row per (series, seq) first, so both distinct counts come from one plain sum
    per_seq = r.typed.groupBy(*SERIES, "seq").agg(F.max((~F.col("valid")).cast("long")).alias("_bad"))
    per_event = per_seq.groupBy(*SERIES).agg(
        F.count("seq").alias("events"),
        F.sum(F.when(F.col("seq").isNotNull(), F.col("_bad")).otherwise(F.lit(0))).alias("invalid_submissions"))
    ev = r.events.groupBy(*SERIES).agg(
        F.sum(F.col("reused_id").cast("long")).alias("reused_ids"),
        F.sum((~F.col("is_sub") & ~F.col("is_open")).cast("long")).alias("idle_removals"),
        F.sum(F.coalesce(F.col("is_open") & (F.col("quantity") > F.col("remainder")), F.lit(False))
              .cast("long")).alias("over_removals"))
    fl = r.levels.groupBy(*SERIES).agg(
        F.sum(((F.col("delta") < 0) & (F.col("volume_before") + F.col("delta") < 0)).cast("long"))
        .alias("floored"))
    out = per_event.join(ev, list(SERIES), "left").join(fl, list(SERIES), "left")
    return out.select(*SERIES, "events", "invalid_submissions",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("reused_ids", "idle_removals", "over_removals", "floored")])


def order_lifecycles(log: DataFrame) -> DataFrame:
    """Every valid submission with the volume ``ahead`` of it on its level, what was ``filled``,
    and how and when it ended: ``FILLED``, ``CANCELLED``, ``REPLACED`` by a submission under the
    same id, or still ``OPEN``."""
    r = replay(log)
    submitted = lambda name: F.max(F.when(F.col("is_sub"), F.col(name)))
    fill = F.col("is_open") & (F.col("event_type") == "ORDER_EXECUTED")
    closing = F.when(F.col("is_open") & (F.col("amount") >= F.col("remainder")), F.struct("event_time", "event_type"))
    lives = r.events.filter("life > 0").groupBy(*SERIES, "order_id", "life").agg(
        *(submitted(name).alias(name) for name in ("seq", "event_time", "quantity", "is_bid", "price")),
        F.coalesce(F.sum(F.when(fill, F.least("amount", "remainder"))), F.lit(0)).alias("filled"),
        F.min(F.when(fill, F.col("event_time"))).alias("first_fill"), F.max(closing).alias("closed"))
    replaced_at = F.lead("event_time").over(Window.partitionBy(*SERIES, "order_id").orderBy("life"))
    ended = lives.withColumn("replaced_at", F.when(F.col("closed").isNull(), replaced_at))
    ahead = r.levels.filter(F.col("event_type") == SUBMITTED).select(*SERIES, "seq", F.col("volume_before").alias("ahead"))
    outcome = (F.when(F.col("closed.event_type") == "ORDER_EXECUTED", "FILLED").when(F.col("closed").isNotNull(), "CANCELLED")
               .when(F.col("replaced_at").isNotNull(), "REPLACED").otherwise("OPEN"))
    return ended.join(ahead, [*SERIES, "seq"]).select(
        *SERIES, "seq", "order_id", F.when(F.col("is_bid"), "BID").otherwise("ASK").alias("side"), "price", "quantity",
        "ahead", "filled", (F.col("first_fill") - F.col("event_time")).alias("first_fill_ns"), outcome.alias("outcome"),
        (F.coalesce("closed.event_time", "replaced_at") - F.col("event_time")).alias("lifetime_ns"))


def sequence_events(log: DataFrame, slice_ns: int = SLICE_NS) -> DataFrame:
    """1-based replay position of every distinct ``seq`` within its series, ordered by
    (event_time, seq)."""
    ranked = scans.rank_in_series(log.select("seq", *SERIES, "event_time"), SERIES,
                                  "event_time", "seq", slice_ns, out="event_rank", dedup=True)
    return ranked.select("seq", *SERIES, "event_time", "event_rank")


def event_type_inventory(log: DataFrame) -> DataFrame:
    """Rows per exact event-type text (null is its own group) and its share in percent."""
    counts = log.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # the per-type table is tiny; the share needs the grand total of it
    return counts.select("event_type", "rows",
                         (F.col("rows") * 100.0 / F.sum("rows").over(w)).alias("share_pct"))


PRICED_COLUMNS = ["seq", "event_time", "event_type", "limit_price", "quantity", "side"]


def _priced(log: DataFrame) -> DataFrame:
    return log.filter(F.col("limit_price").isNotNull() & (F.col("limit_price") != F.lit("nan")))


def priced_orders(log: DataFrame) -> DataFrame:
    """Rows whose ``limit_price`` is present and not the text ``nan``, as an inspection
    listing."""
    return _priced(log).select(*PRICED_COLUMNS)


def preview_priced_orders(log: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` priced rows of every series in landing (``seq``) order, as landed."""
    return views.preview(_priced(log), ["seq"], n, by=list(SERIES), columns=[*SERIES, *PRICED_COLUMNS])
