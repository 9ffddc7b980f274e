"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in at most 3 bits.

A fingerprint bit is set when more than half of the text's shingles have it set in their
hash.  Two fingerprints with 3 differing bits or fewer, cut into two halves, differ in at most
one bit of one half.  So each fingerprint is indexed under its halves, whole and with each
single bit left out; two that link share such a key, and the fingerprints under one key are
compared.  Only links that join classes are kept, as the result is the class of each text.

Equal fingerprints are compared once, however many texts have them.  Where more than
``CROWDED`` fingerprints share a key, they are indexed again under the halves of their other
half: what then still shares a key differs in 18 bits at most, so no task ever holds more
than 2**18 of them, and they are compared by looking up the neighbours of each rather than by
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lobspark.llm.columns import read, whole_text
from lobspark.llm.near_duplicates import connected
from lobspark.session import materialize

SHINGLE = 3
HASH_SEED = 42
DISTANCE = 3
CROWDED = 256
CHUNK = 65536
CODE_BITS = 7


def text_fingerprint(text: bytes) -> int:
    """Fingerprint of a UTF-8 text over its shingles of three words, repeats included.
    Fewer words are one shingle; a text without words has fingerprint zero."""
    words = text.lower().split()  # of bytes: A to Z and ASCII white space only
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts, ends = [0, *ends], [end - 1 for end in ends[min(SHINGLE, len(words)) - 1:]]
    joined = b" ".join(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)),
                         np.uint64, len(ends))
    ones = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[at:at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([text_fingerprint(text) for text in texts], dtype="int64")


def with_keys(prints: DataFrame, value: Column, width: int) -> DataFrame:
    """Each row once for every key of the two parts of ``width`` bits of ``value``: the part
    whole, and with each of its bits left out.  ``left_out`` is the value of that bit, null
    for a whole part.  A ``key`` that the row has already is kept in front of the new one."""
    keys = []
    for at, part in enumerate((value.bitwiseAND(F.lit((1 << width) - 1)), F.shiftrightunsigned(value, width))):
        code = at * (width + 1)
        keys.append((code, part, F.lit(None).cast("bigint")))
        keys += [(code + 1 + i, part.bitwiseAND(F.lit(~(1 << i))), F.shiftright(part, i).bitwiseAND(F.lit(1)))
                 for i in range(width)]
    before = F.shiftleft("key", CODE_BITS + width) if "key" in prints.columns else F.lit(0)
    found = F.explode(F.array(*(F.struct((F.lit(code << width) + part).alias("key"), bit.cast("bigint").alias("left_out"))
                                for code, part, bit in keys)))
    return prints.select("print", before.cast("bigint").alias("before"), found.alias("found")).select(
        "print", F.col("before").bitwiseOR(F.col("found.key")).alias("key"), "found.left_out")


def sharing(indexed: DataFrame) -> DataFrame:
    """The rows whose key others share, and their number ``n``.  Where a bit is left out, both
    its values must occur: fingerprints equal in it meet under the whole part."""
    of_key = Window.partitionBy("key")
    counted = indexed.select("print", "key", F.count("*").over(of_key).alias("n"),
                             F.min("left_out").over(of_key).alias("low"), F.max("left_out").over(of_key).alias("high"))
    return counted.filter((F.col("n") > 1) & (F.col("low").isNull() | (F.col("low") < F.col("high")))).drop("low", "high")


def pairs_nearby(prints: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs with equal keys; the keys are sorted and none is crowded."""
    left, right, apart = [], [], 1
    rows = np.flatnonzero(keys[1:] == keys[:-1])
    while len(rows):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + apart]) <= DISTANCE]
        left.append(near)
        right.append(near + apart)
        apart += 1
        rows = rows[rows + apart < len(keys)]
        rows = rows[keys[rows] == keys[rows + apart]]
    return np.concatenate([[], *left]).astype(int), np.concatenate([[], *right]).astype(int)


def pairs_by_neighbour(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked pairs among sorted distinct fingerprints: every change of up to
    three of the bits in which they differ at all is looked up."""
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << i) for i in range(64) if int(varying) >> i & 1]
    for changed in range(1, DISTANCE + 1):
        for chosen in combinations(bits, changed):
            wanted = prints ^ np.bitwise_or.reduce(np.array(chosen, np.uint64))
            places = np.minimum(np.searchsorted(prints, wanted), len(prints) - 1)
            found = np.flatnonzero(prints[places] == wanted)
            yield found, places[found]


def join_classes(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each pair; a label is the first position of a class."""
    while len(left):
        a, b = label[left], label[right]
        differ = a != b
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def links_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``a``, ``b`` that join the classes of the fingerprints under each key."""
    rows = rows.sort_values(["key", "print"], ignore_index=True)
    prints, keys = rows["print"].to_numpy().view(np.uint64), rows["key"].to_numpy()
    crowded = rows["n"].to_numpy() > CROWDED
    label = np.arange(len(rows))
    few = np.flatnonzero(~crowded)
    left, right = pairs_nearby(prints[few], keys[few])
    label = join_classes(label, few[left], few[right])
    for key in np.unique(keys[crowded]):
        many = np.flatnonzero(keys == key)
        many = many[np.argsort(prints[many])]
        for left, right in pairs_by_neighbour(prints[many]):
            label = join_classes(label, many[left], many[right])
            if (label[many] == label[many[0]]).all():
                break
    joined = np.flatnonzero(label != np.arange(len(rows)))
    return pd.DataFrame({"a": prints[label[joined]].view(np.int64), "b": prints[joined].view(np.int64)})


def links_of_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``links_within`` over rows that arrive sorted by key; the last key of a batch waits for
    the next one."""
    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["key"].to_numpy() == batch["key"].iloc[-1]
        if last.all() and (not waiting or waiting[0]["key"].iloc[-1] == batch["key"].iloc[0]):
            waiting.append(batch)
            continue
        yield links_within(pd.concat([*waiting, batch[~last]]))
        waiting = [batch[last]]
    if waiting:
        yield links_within(pd.concat(waiting))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the classes of distinct fingerprints ``print``."""
    shared = materialize(sharing(with_keys(prints, F.col("print"), 32)), "simhash-keys")
    # keys of the lower half come first, so the rest to be compared is the upper half
    rest = F.when(F.col("key") < F.lit(33 << 32), F.shiftrightunsigned("print", 32)).otherwise(
        F.col("print").bitwiseAND(F.lit((1 << 32) - 1)))
    crowded = shared.filter(F.col("n") > CROWDED)
    groups = shared.filter(F.col("n") <= CROWDED).union(sharing(with_keys(crowded, rest, 16)))
    return groups.repartition("key").sortWithinPartitions("key").mapInPandas(
        links_of_keys, "a bigint, b bigint").distinct()


def simhash_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links, of every row of ``docs``.

    Null texts count as empty.  All texts without words have fingerprint zero and are linked
    like others.  Repeated rows stay; a null ``doc_id`` never names a class that has another.
    """
    marked = materialize(docs.select("doc_id", fingerprint(whole_text(text).cast("binary")).alias("print")), "simhash-prints")
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = materialize(fingerprint_links(firsts.select("print")), "simhash-links")
    labels = connected(links).withColumnRenamed("text_id", "print")
    labelled = firsts.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    components = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(labelled.join(components, "label").select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and class of every document."""
    return simhash_classes(read(spark, data_dir, "documents"))
