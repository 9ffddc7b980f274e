"""Benchmark passages in training texts.

Benchmark texts become a hash set of normalised word windows, small enough to travel with
the plan.  Every window of every document is tested against it, a hit is confirmed word by
word, and the words it covers are reported or the document is removed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.llm.columns import let, lower_ascii, read, whole_text

WINDOW = 10
# Everything in ASCII but digits and lower-case letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Most benchmark windows that are sent along with the plan; more are joined instead.
MAX_SENT_WINDOWS = 200_000
HIT_TYPE = "array<struct<at:int,len:int,gram:string>>"


def words(text: str) -> Column:
    """Normalised words of a text column; a null text has none."""
    return F.array_remove(F.split(lower_ascii(whole_text(text)), SEPARATORS, -1), "")


def gram_at(tokens: Column, at: Column, length: int) -> Column:
    return F.array_join(F.slice(tokens, at, F.lit(length)), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``gram``, ``len``, ``hash`` and the ``items`` that hold it.  An item of fewer words
    than a window is one window; an item without words has none."""
    items = benchmark.select("item_id", words("text").alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    grams = items.select("item_id", length.alias("len"), F.explode(F.transform(
        starts, lambda at: F.slice("w", at, length))).alias("gram"))
    return grams.groupBy("len", F.xxhash64("gram").alias("hash"), F.array_join("gram", " ").alias("gram")).agg(
        F.collect_set("item_id").alias("items"))


def block_length(window: int) -> int:
    """Blocks of this many words, laid end to end over a text, leave no room for a window
    of ``window`` words that holds no whole block."""
    return (window + 1) // 2


def hash_table(hashes: set[int]) -> Column:
    """A constant array of buckets, each with the hashes that fall into it."""
    buckets: list[list[int]] = [[] for _ in range(len(hashes) or 1)]
    for value in hashes:
        buckets[value % len(buckets)].append(value)
    return F.from_json(F.lit(json.dumps(buckets)), "array<array<bigint>>")


def in_table(value: Column, table: Column, size: int) -> Column:
    return F.array_contains(F.element_at(table, (F.pmod(value, F.lit(size or 1)) + 1).cast("int")), value)


def hash_sets(windows: DataFrame) -> dict[int, tuple[set[int], set[int]]] | None:
    """Hashes of all windows, and of all blocks inside them, by window length; None where
    the benchmark has more windows than may be sent along with a plan."""
    length = ((F.col("len") + 1) / 2).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.col("len") - length + 1),
                         lambda at: F.xxhash64(F.slice(F.split("gram", " "), at, length)))
    sent = windows.select("len", "hash", blocks.alias("blocks")).limit(MAX_SENT_WINDOWS + 1).collect()
    if len(sent) > MAX_SENT_WINDOWS:
        return None
    return {n: ({row["hash"] for row in sent if row["len"] == n},
                {block for row in sent if row["len"] == n for block in row["blocks"]})
            for n in sorted({row["len"] for row in sent})}


def candidate_hits(tokens: Column, hashes: dict[int, tuple[set[int], set[int]]] | None) -> Column:
    """Windows of a document whose hash is in the set, or all windows without a set.

    Few documents hold any: those without a benchmark block at any multiple of the block
    length are passed over, which tests a fraction of the positions and misses none.
    """
    def of_length(length: int) -> Column:
        starts = F.when(F.size(tokens) >= length, F.sequence(F.lit(1), F.size(tokens) - length + 1))
        if hashes is not None:
            in_windows, in_blocks = hashes[length]
            step = block_length(length)
            aligned = F.sequence(F.lit(1), F.size(tokens) - step + 1, F.lit(step))
            known = lambda at, n, hashes: in_table(
                F.xxhash64(F.slice(tokens, at, F.lit(n))), hash_table(hashes), len(hashes))
            worth_it = F.exists(aligned, lambda at: known(at, step, in_blocks))
            starts = F.when((F.size(tokens) >= length) & worth_it, F.filter(
                starts, lambda at: known(at, length, in_windows)))
        hits = F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.lit(length).alias("len"), gram_at(tokens, at, length).alias("gram")))
        return F.coalesce(hits, F.array().cast(HIT_TYPE))

    lengths = range(1, WINDOW + 1) if hashes is None else hashes
    return F.concat(F.array().cast(HIT_TYPE), *map(of_length, lengths))


def find_windows(docs: DataFrame, benchmark: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Documents with ``text_hash``, ``n_words`` and candidate ``hits``, and the benchmark
    windows to confirm them with."""
    windows = benchmark_windows(benchmark)
    hashes = hash_sets(windows)
    scanned = let(words("text"), lambda w: F.struct(
        F.size(w).alias("n_words"), candidate_hits(w, hashes).alias("hits")))
    return docs.select(*keep, F.xxhash64(whole_text("text")).alias("text_hash"), scanned.alias("s")).select(
        *keep, "text_hash", "s.n_words", "s.hits"), windows


def covered_words(hits: Column) -> Column:
    """How many words lie inside any of the given windows, which may overlap."""
    begin = F.struct(F.lit(1).alias("free"), F.lit(0).alias("n"))

    def add(state: Column, hit: Column) -> Column:
        end = hit["at"] + hit["len"]
        new = F.greatest(end - F.greatest(state["free"], hit["at"]), F.lit(0))
        return F.struct(F.greatest(state["free"], end).alias("free"), (state["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(hits), begin, add, lambda state: state["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``text_hash``, ``n_words``, ``n_hit`` and ``items``.

    Null and empty texts have no words and no hits.  Repeated rows come back as often as
    they went in.
    """
    found, windows = find_windows(docs, benchmark, key)
    single = found.select(key, "text_hash", "n_words", F.posexplode_outer("hits").alias("no", "hit"))
    confirmed = single.join(windows.select("gram", "items"), F.col("hit.gram") == F.col("gram"), "left")
    spot = F.when(F.col("gram").isNotNull(), F.struct("hit.at", "hit.len"))
    per_text = confirmed.groupBy(key, "text_hash", "n_words").agg(
        F.collect_set(spot).alias("spots"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.sum(F.when(F.coalesce("no", F.lit(0)) == 0, 1).otherwise(0)).cast("int").alias("copies"))
    return per_text.select(key, "text_hash", "n_words", covered_words(F.col("spots")).alias("n_hit"), "items",
                           F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns stay.

    Texts without words are kept.  An empty benchmark removes nothing.
    """
    found, windows = find_windows(docs, benchmark)
    hit = found.select("text_hash", F.explode("hits.gram").alias("gram")).join(windows, "gram", "left_semi")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(whole_text("text")).alias("text_hash"))
    return rows.join(hit.select("text_hash").distinct(), "text_hash", "left_anti").select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, and the items they are from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return contamination(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
