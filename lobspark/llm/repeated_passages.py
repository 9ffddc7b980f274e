"""Byte-exact removal of long repeated passages with a distributed, sparse suffix array.

Every byte covered by a string of 200 bytes that also starts elsewhere in the corpus is
removed.  Sorting a suffix for each byte would move many times the corpus, so the array is
built in two passes of the same sort:

1. Each 200-byte window holds one anchor, the 100-byte string with the smallest hash, which
   equal windows share.  Neighbouring windows with the same anchor form a segment.  One
   suffix per segment is sorted by its anchor, then by its content.  A segment next to an
   equal one is repeated as a whole; one next to a different segment with the same anchor
   may be repeated in part.
2. Only of segments that may be repeated in part is a suffix sorted for every window.

In both passes sampled splitters deal the suffixes out by their leading tokens, each
bucket is ordered by multikey quicksort, and suffixes are compared with their neighbours,
across bucket boundaries too.  Equal suffixes may fill several buckets, so a passage that
a third of the corpus shares needs no large task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lobspark.llm.columns import read, whole_text
from lobspark.session import materialize

LENGTH = 200
ANCHOR = 100
CHUNK = 1 << 20
SENT_SEGMENTS = 1000
POSITION = np.uint64((CHUNK << 1) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
SUFFIX = "lead long, rest long, text_id long, at long, windows long"


def powers(base: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64."""
    steps = np.full(CHUNK + LENGTH, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


BASE = 0x9E3779B97F4A7C15
UP, DOWN = powers(BASE), powers(pow(BASE, -1, 1 << 64))
LETTERS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def window_hashes(piece: np.ndarray, *widths: int) -> Iterator[np.ndarray]:
    """For each width, the hashes of all windows of that many bytes: differences of a
    running polynomial, scaled back to the start of the window and mixed."""
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(LETTERS[piece] * UP[:len(piece)], out=sums[1:])
    for width in widths:
        values = sums[width:] - sums[:-width]
        values *= DOWN[:len(values)]
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(29)
        yield values


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling."""
    power = 1
    while power * 2 <= width:
        values = np.minimum(values[:-power], values[power:])
        power *= 2
    return values if power == width else np.minimum(values[:power - width], values[width - power:])


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and number of windows of each segment of a text."""
    parts = []
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        anchors, windows = window_hashes(data[start:start + CHUNK + LENGTH - 1], ANCHOR, LENGTH)
        ranked = (anchors & ~POSITION) | np.arange(len(anchors), dtype=np.uint64)
        chosen = (smallest_in_windows(ranked, LENGTH - ANCHOR + 1) & POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        count = np.diff(np.r_[first, len(chosen)])
        # the first and last window overlap, so together they are the whole content
        content = (windows[first] * MIX ^ windows[first + count - 1]) * MIX ^ count.astype(np.uint64)
        parts.append((anchors[chosen[first]].view(np.int64), content.view(np.int64), first + start, count))
    return tuple(map(np.concatenate, zip(*parts)))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column:
        yield np.frombuffer(value.as_buffer(), np.uint8)


def as_batch(rows: list) -> pa.RecordBatch:
    """Groups of suffixes, each a list of columns, as one batch."""
    columns = [pa.array(np.concatenate(parts)) for parts in zip(*rows)]
    return pa.RecordBatch.from_arrays(columns, names=["lead", "rest", "text_id", "at", "windows"])


def segment_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One suffix per segment: ``lead`` is its anchor, ``rest`` its content."""
    for batch in batches:
        rows = []
        for text_id, data in zip(batch["text_id"].to_numpy(), text_bytes(batch["text"])):
            if len(data) >= LENGTH:
                anchor, content, at, count = segments(data)
                rows.append((anchor, content, np.full(len(at), text_id), at, count))
        if rows:
            yield as_batch(rows)


def window_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One suffix per window of the listed segments: ``lead`` is its first eight bytes,
    ``rest`` the hash of all 200."""
    rows: list[list[np.ndarray]] = []
    for batch in batches:
        for text_id, data, opened in zip(batch["text_id"].to_numpy(), text_bytes(batch["text"]), batch["opened"]):
            for at, count in {(s["at"], s["windows"]) for s in opened.as_py()}:
                piece = data[at:at + count + LENGTH - 1]
                window, = window_hashes(piece, LENGTH)
                lead = np.lib.stride_tricks.sliding_window_view(piece, 8)[:count].copy().view(">i8").ravel()
                rows.append([lead.astype(np.int64), window.view(np.int64), np.full(count, text_id),
                             np.arange(at, at + count), np.ones(count, np.int64)])
                if len(rows) >= SENT_SEGMENTS:
                    yield as_batch(rows)
                    rows = []
    if rows:
        yield as_batch(rows)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order by the first key; only runs of equal keys are ordered further by the next."""
    order = np.argsort(keys[0])
    run = np.cumsum(np.r_[False, keys[0][order][1:] != keys[0][order][:-1]])
    for key in keys[1:]:
        tied = np.r_[False, run[1:] == run[:-1]]
        tied[:-1] |= tied[1:]
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], run[tied]))]
        run = np.cumsum(np.r_[False, (run[1:] != run[:-1]) | (key[order][1:] != key[order][:-1])])
    return order


def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order one bucket and compare neighbours.  Returned are suffixes with an equal
    neighbour (``twin``) or one that shares only the lead (``cousin``), and the first and
    last of the bucket, whose other neighbour lies elsewhere."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held)
    lead, rest = table["lead"].to_numpy(), table["rest"].to_numpy()
    order = multikey_order([lead, rest])
    same_lead = lead[order][1:] == lead[order][:-1]
    same = same_lead & (rest[order][1:] == rest[order][:-1])
    beside = lambda pair: np.r_[pair, False] | np.r_[False, pair]
    twin, cousin, edge = beside(same), beside(same_lead & ~same), np.zeros(len(order), np.int64)
    edge[0], edge[-1] = 1, 2
    wanted = twin | cousin | (edge > 0)
    found = table.take(pa.array(order[wanted])).combine_chunks()
    for at, keys in enumerate((lead, rest)):  # only suffixes at the edge are compared again
        found = found.set_column(at, found.schema[at], pa.array(np.where(edge[wanted] > 0, keys[order[wanted]], 0)))
    bucket = np.full(int(wanted.sum()), TaskContext.get().partitionId())
    for name, column in (("twin", twin), ("cousin", cousin), ("edge", edge)):
        found = found.append_column(name, pa.array(column[wanted]))
    yield from found.append_column("bucket", pa.array(bucket)).to_batches()


def compared_neighbours(suffixes: DataFrame, name: str) -> DataFrame:
    """``text_id``, ``at``, ``windows``, ``twin`` and ``cousin`` of all suffixes that have
    either kind of neighbour in the order of the whole corpus."""
    buckets = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = suffixes.repartitionByRange(buckets, "lead", "rest", "text_id", "at")
    found = materialize(dealt.mapInArrow(
        compare_bucket, SUFFIX + ", twin boolean, cousin boolean, edge long, bucket long"), name)
    # two rows per bucket
    along = Window.partitionBy(F.lit(0)).orderBy("bucket", "edge")
    edges = found.filter("edge > 0")
    for step in (F.lag, F.lead):
        same_lead = F.coalesce(step("lead").over(along) == F.col("lead"), F.lit(False))
        same = same_lead & (step("rest").over(along) == F.col("rest"))
        across = step("bucket").over(along) != F.col("bucket")
        edges = edges.withColumns({f"twin_{step.__name__}": across & same, f"cousin_{step.__name__}": across & same_lead & ~same})
    whole = edges.select("text_id", "at", "windows", *(
        (F.col(kind) | F.coalesce(f"{kind}_lag", F.lit(False)) | F.coalesce(f"{kind}_lead", F.lit(False))).alias(kind)
        for kind in ("twin", "cousin")))
    return found.filter("edge = 0").select(*whole.columns).union(whole.filter("twin or cousin"))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``text_id`` and ``runs`` (start and number of windows) of all repeated windows, from
    rows of ``text_id`` and ``text``."""
    first = compared_neighbours(texts.mapInArrow(segment_suffixes, SUFFIX), "passage-segments")
    opened = first.filter("cousin").groupBy("text_id").agg(F.collect_set(F.struct("at", "windows")).alias("opened"))
    windows = texts.join(opened, "text_id").mapInArrow(window_suffixes, SUFFIX)
    second = compared_neighbours(windows, "passage-windows")
    return first.filter("twin").union(second.filter("twin")).groupBy("text_id").agg(
        F.collect_list(F.struct("at", "windows")).alias("runs"))


CUT = StructType([StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")] + [
    StructField("kept_sha256", StringType()), StructField("kept", StringType())])


def removed_mask(size: int, runs: np.ndarray | None) -> np.ndarray:
    """Bytes covered by the windows of any run."""
    depth = np.zeros(size + 1, np.int64)
    for run in runs if runs is not None else ():
        depth[run["at"]] += 1
        depth[run["at"] + run["windows"] + LENGTH - 1] -= 1
    return np.cumsum(depth[:-1]) > 0


def cut_text(text: str, runs: np.ndarray | None, keep: bool) -> tuple:
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    removed = removed_mask(len(data), runs)
    rest = data[~removed].tobytes()
    spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return (len(data), int(removed.sum()), spans, hashlib.sha256(rest).hexdigest(),
            rest.decode("utf-8", "ignore") if keep else None)


def cut_repeats(docs: DataFrame, *columns: str, keep_text: bool = True) -> DataFrame:
    """``columns`` of every row of ``docs`` with its size, removed bytes, spans, digest and
    what is left of its text (``kept``; characters cut in half are left out of it).

    Null texts count as empty, and texts under 200 bytes lose nothing.  Two equal rows are
    two occurrences, so both lose what they share.
    """
    texts = docs.select(F.xxhash64(*columns, whole_text()).alias("text_id"), whole_text().alias("text"))

    @F.pandas_udf(CUT)
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_text(t, r, keep_text) for t, r in zip(text, runs)], columns=CUT.names)

    keyed = docs.select(*columns, whole_text().alias("text"), F.xxhash64(*columns, whole_text()).alias("text_id"))
    return keyed.join(repeated_runs(texts), "text_id", "left").select(
        *columns, cut("text", "runs").alias("cut")).select(*columns, "cut.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and digest of the remaining bytes of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, "doc_id", keep_text=False).drop("kept")
