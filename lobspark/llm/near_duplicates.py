"""Near-duplicate texts: a similarity join on word shingles.

Texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.8.  MinHash bands propose pairs; MinHash values are then compared a few at a time
and a pair is dropped as soon as its posterior probability of reaching the threshold is
negligible.  The pairs left join texts to families.  Within a family all texts are compared
on their whole shingle sets, so each text's number of links is exact, and linked texts form
classes.

Identical texts are joined once, however many rows hold them.  In a band bucket of up to
``SMALL_BUCKET`` texts all pairs are proposed.  Members of a larger bucket are first
compared with one of its members, which joins most texts of one family.  Members that are
then still in different families are joined on their rare shingles: similar texts share at
least one, texts that merely fill the same template do not.

Counting all links of a family takes time in the square of its size.  Large families are cut
into blocks, and each task compares two blocks, so memory stays bounded, and no pair within a
family becomes a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from lobspark.llm.columns import read, whole_text
from lobspark.session import materialize

SHINGLE = 5
THRESHOLD = 0.8
# A pair of similarity 0.8 shares a band with probability 1 - (1 - 0.8**5)**25 > 0.9999.
BANDS, BAND_ROWS = 25, 5
HASHES = BANDS * BAND_ROWS
STEP = 25
TOLERANCE = 1e-5
SMALL_BUCKET = 12
HEADS = 8
# Most texts and shingles of one block of a family, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
CHUNK = 4096
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str = "text") -> Column:
    """Hash of every lower-cased word."""
    words = F.array_remove(F.split(F.lower(whole_text(text)), r"\s+", -1), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingles(words: np.ndarray | None) -> np.ndarray:
    """Distinct hashes of the windows of five words; a shorter text is one shingle, a text
    without words has none."""
    if words is None or not len(words):
        return np.empty(0, np.uint64)
    values = np.asarray(words).astype(np.int64).view(np.uint64)
    width = min(SHINGLE, len(values))
    mixed = np.zeros(len(values) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ values[i:len(values) - width + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def signature(words: np.ndarray | None) -> np.ndarray | None:
    """Smallest value of each hash function over the shingles; None without words."""
    values = shingles(words)
    if not len(values):
        return None
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint64)
    for at in range(0, len(values), CHUNK):
        hashed = (values[at:at + CHUNK, None] * MULTIPLIERS) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=0))
    return least.astype(np.uint32)


SKETCH = StructType([StructField("signature", BinaryType()), StructField("bands", ArrayType(LongType()))])


@F.pandas_udf(SKETCH)
def sketch(words: pd.Series) -> pd.DataFrame:
    """MinHash signature and one key per band; null for texts without words."""
    signatures, bands = [], []
    for item in words:
        least = signature(item)
        if least is None:
            signatures.append(None)
            bands.append(None)
            continue
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)
        for row in least.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
            keys = (keys ^ row) * MIX
            keys ^= keys >> np.uint64(29)
        signatures.append(least.tobytes())
        bands.append(keys.view(np.int64))
    return pd.DataFrame({"signature": signatures, "bands": bands})


def fewest_matches(compared: int) -> int:
    """Fewest equal MinHash values among ``compared`` that leave a pair a chance above
    ``TOLERANCE``.  With a uniform prior, the posterior probability of a similarity of at
    least t after m matches in n is P(Binomial(n + 1, t) <= m)."""
    tail = 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * THRESHOLD ** m * (1 - THRESHOLD) ** (compared + 1 - m)
        if tail >= TOLERANCE:
            return m
    return compared


NEEDED = [(n, fewest_matches(n)) for n in range(STEP, HASHES + 1, STEP)]


@F.pandas_udf(BooleanType())
def may_be_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Compare signatures step by step, going on only with pairs that may still qualify."""
    a, b = (np.frombuffer(b"".join(side), np.uint32).reshape(-1, HASHES) for side in (left, right))
    alive, matches = np.arange(len(left)), np.zeros(len(left), int)
    for compared, needed in NEEDED:
        part = slice(compared - STEP, compared)
        matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= needed]
    kept = np.zeros(len(left), bool)
    kept[alive] = True
    return pd.Series(kept)


def band_buckets(sketches: DataFrame) -> DataFrame:
    """Every text in each band it shares with others: the ``key`` of the bucket, its size
    ``n`` and one of its members as ``head``, different ones in different bands."""
    in_bands = sketches.select("text_id", F.posexplode("bands").alias("band", "key"))
    crowded = in_bands.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct(
            F.xxhash64("text_id", F.pmod("band", F.lit(HEADS))).alias("order"), "text_id")).alias("head")).filter("n > 1")
    return materialize(in_bands.join(
        crowded.select("key", "n", F.col("head.text_id").alias("head")), "key"), "near-buckets")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b``: all pairs of small buckets, and the members of larger
    ones with their head."""
    small = members.filter(F.col("n") <= SMALL_BUCKET).select("key", "text_id")
    within = small.select("key", F.col("text_id").alias("a")).join(
        small.select("key", F.col("text_id").alias("b")), "key").filter("a < b").select("a", "b")
    to_head = members.filter((F.col("n") > SMALL_BUCKET) & (F.col("text_id") != F.col("head"))).select(
        F.least("text_id", "head").alias("a"), F.greatest("text_id", "head").alias("b"))
    return within.union(to_head).distinct()


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row with ``text_id`` and ``text`` for each wanted ``text_id``."""
    # written out, so that the planner knows its size: a short list spares a shuffle of all texts
    involved = materialize(wanted.select("text_id").distinct(), "near-involved")
    return materialize(texts.join(involved, "text_id", "left_semi").groupBy("text_id").agg(
        F.first("text").alias("text")), "near-texts")


def likely_pairs(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` whose signatures leave them a chance to be similar."""
    signatures = sketches.select("text_id", "signature")
    return materialize(pairs
                       .join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
                       .filter(may_be_similar("signature_a", "signature_b")).select("a", "b"), "near-candidates")


@F.pandas_udf(ArrayType(LongType()))
def shingle_set(words: pd.Series) -> pd.Series:
    """Distinct shingles of each text, given as word hashes."""
    return pd.Series([shingles(item).view(np.int64) for item in words])


def size_class(size: Column) -> Column:
    """Number of a narrow range of set sizes: exact up to 50, then steps of two percent."""
    return F.when(size < 50, size).otherwise(F.floor(50 + F.log(size / 50) / math.log(1.02))).cast("int")


def rare_shingles(texts: DataFrame, mixed: DataFrame) -> DataFrame:
    """The shingles by which a text can meet similar texts of other families.

    Shingles are ranked from rare to common; those of a single family come first, since they
    match nothing outside it.  Two sets of sizes m and n that reach the threshold t share at
    least t / (1 + t) * (m + n) members.  So the first one they share has a rank that leaves
    room for as many, which bounds the size of the partner: each row is for one ``partner``
    class of sizes.
    """
    sets = texts_of(texts, mixed).select("text_id", shingle_set(word_hashes("text")).alias("shingles"))
    # the size is taken before the sets are listed, or each row would carry its whole set along
    sized = sets.join(mixed, "text_id").select("text_id", "label", F.size("shingles").alias("size"), "shingles")
    listed = materialize(sized.select("text_id", "label", "size", F.explode("shingles").alias("shingle")), "near-shingles")
    shared = listed.groupBy("shingle").agg(
        F.count("*").alias("times"), F.min("label").alias("low"), F.max("label").alias("high")
    ).filter("low < high").select("shingle", "times")
    of_text = Window.partitionBy("text_id")
    left = F.count("*").over(of_text) - F.row_number().over(of_text.orderBy("times", "shingle")) + 1
    largest = F.least(left * ((1 + THRESHOLD) / THRESHOLD) - F.col("size"), F.col("size") / THRESHOLD)
    ranked = listed.join(shared, "shingle").select(
        "text_id", "label", "shingle", "size", F.floor(largest + 1e-6).alias("largest"),
        F.ceil(F.col("size") * THRESHOLD - 1e-6).alias("smallest")).filter("largest >= smallest")
    return ranked.select("text_id", "label", "shingle", size_class(F.col("size")).alias("own"), F.explode(
        F.sequence(size_class(F.col("smallest")), size_class(F.col("largest")))).alias("partner"))


def pairs_between_families(texts: DataFrame, sketches: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Likely pairs that join different families within the larger buckets.

    Texts of buckets with several families are joined on their rare shingles.  On each
    shingle, the family with most texts is not paired with itself.
    """
    label_of = sketches.select("text_id").join(labels, "text_id", "left").select(
        "text_id", F.coalesce("label", "text_id").alias("label"))
    crowded = materialize(members.filter(F.col("n") > SMALL_BUCKET).select("key", "text_id").join(
        label_of, "text_id"), "near-crowded")
    several = crowded.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    mixed = materialize(crowded.join(several.select("key"), "key").select("text_id", "label").distinct(), "near-mixed")
    rare = materialize(rare_shingles(texts, mixed), "near-rare")
    meeting = F.array("shingle", F.least("own", "partner").cast("long"), F.greatest("own", "partner").cast("long"))
    # of two sizes, a text of one meets only texts of the other
    side = F.signum(F.col("own") - F.col("partner")).cast("int")
    at = rare.select(F.xxhash64(meeting).alias("at"), side.alias("side"), "text_id", "label")
    largest = at.groupBy("at", "label").agg(F.count("*").alias("n")).groupBy("at").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("classes")).filter("classes > 1")
    others = at.join(largest, "at").filter("label != main").select(
        "at", (-F.col("side")).alias("side"), F.col("text_id").alias("a"), F.col("label").alias("label_a"), "main")
    pairs = others.join(at.toDF("at", "side", "b", "label_b"), ["at", "side"]).filter(
        (F.col("label_a") != F.col("label_b")) & ((F.col("label_b") == F.col("main")) | (F.col("a") < F.col("b"))))
    return likely_pairs(sketches, pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """``text_id`` and the smallest ``text_id`` it is connected to, for every linked text.

    First each text joins its smallest neighbour, which leaves few links between the groups.
    Each round then takes the smallest label among a group's neighbours, then the label of
    that label, so long chains halve.  Every round is written out, which cuts the lineage.
    """
    neighbours = links.union(links.select("b", "a")).toDF("text_id", "other")
    groups = materialize(neighbours.groupBy("text_id").agg(
        F.least("text_id", F.min("other")).alias("group")), "near-groups")
    between = materialize(links.join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b").filter(
        "group_a != group_b").select("group_a", "group_b").distinct(), "near-between").toDF("a", "b")
    both = between.union(between.select("b", "a")).toDF("group", "other")
    labels = materialize(both.groupBy("group").agg(F.least("group", F.min("other")).alias("label")), "near-labels")
    moved = labels.head(1)
    while moved:
        heard = both.join(labels.toDF("other", "heard"), "other").groupBy("group").agg(F.min("heard").alias("heard"))
        lowest = labels.join(heard, "group").select("group", "label", F.least("label", "heard").alias("low"))
        jumped = lowest.join(labels.toDF("low", "lower"), "low").select(
            "group", F.least("low", "lower").alias("new"), (F.least("low", "lower") < F.col("label")).alias("moved"))
        written = materialize(jumped, "near-labels")
        labels = written.select("group", F.col("new").alias("label"))
        moved = written.filter("moved").head(1)
    return groups.join(labels, "group", "left").select("text_id", F.coalesce("label", "group").alias("label"))


def links_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Compare the texts of block ``row`` with those of block ``col`` that are of the same family.

    Returns each text's number of links, the smallest text it is linked to and the smallest
    one it is connected to, within the tile."""
    tile = tile.sort_values(["family", "text_id"])
    ids, family = tile["text_id"].to_numpy(), tile["family"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"]), np.uint32).reshape(-1, HASHES)
    sizes = tile["shingles"].map(len).to_numpy()
    distinct, places = np.unique(np.concatenate(tile["shingles"].to_list()), return_inverse=True)
    sets = np.split(places, np.cumsum(sizes)[:-1])
    row, col = tile["row"].iloc[0], tile["col"].iloc[0]
    columns = np.flatnonzero(tile["block"] == col)
    first, stop = (np.searchsorted(family[columns], family, side) for side in ("left", "right"))
    n_links, linked_to, label = np.zeros(len(ids), np.int64), np.full(len(ids), np.iinfo(np.int64).max), ids.copy()
    own = np.zeros(len(distinct), bool)
    for i in np.flatnonzero(tile["block"] == row):
        others = columns[first[i]:stop[i]]
        if row == col:
            others = others[others > i]
        others = others[np.minimum(sizes[others], sizes[i]) >= THRESHOLD * np.maximum(sizes[others], sizes[i]) - 1e-6]
        matches = np.zeros(len(others), np.int64)
        for compared, needed in NEEDED:
            part = slice(compared - STEP, compared)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, matches = others[matches >= needed], matches[matches >= needed]
        if not len(others):
            continue
        own[sets[i]] = True
        starts = np.cumsum(sizes[others]) - sizes[others]
        common = np.add.reduceat(own[np.concatenate([sets[j] for j in others])], starts, dtype=np.int64)
        own[sets[i]] = False
        others = others[common / (sizes[i] + sizes[others] - common) >= THRESHOLD]
        if not len(others):
            continue
        n_links[i] += len(others)
        n_links[others] += 1
        linked_to[i] = min(linked_to[i], ids[others].min())
        linked_to[others] = np.minimum(linked_to[others], ids[i])
        joined = np.unique(np.append(label[others], label[i]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    found = pd.DataFrame({"text_id": ids, "n_links": n_links, "linked_to": linked_to, "label": label})
    return found[n_links > 0]


def links_of_families(texts: DataFrame, sketches: DataFrame, families: DataFrame) -> DataFrame:
    """``links_in_tile`` over all pairs of each family's blocks.  Families of one block share
    tiles, so that there are not as many tiles as families."""
    sets = materialize(texts_of(texts, families).select(
        "text_id", shingle_set(word_hashes("text")).alias("shingles")), "near-sets")
    share = F.greatest(F.lit(1 / BLOCK_TEXTS), F.size("shingles") / BLOCK_SHINGLES)
    sizes = materialize(families.join(sets.select("text_id", share.alias("share")), "text_id").groupBy("label").agg(
        F.ceil(F.sum("share")).cast("int").alias("blocks"), F.sum("share").alias("share")), "near-families")
    bundles = math.ceil(2 * (sizes.filter("blocks = 1").agg(F.sum("share")).first()[0] or 0)) + 1
    placed = families.join(sizes, "label").select(
        "text_id", F.col("label").alias("family"), "blocks",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("label"), F.lit(bundles))).otherwise(F.col("label")).alias("bundle"),
        F.pmod(F.xxhash64("text_id"), "blocks").cast("int").alias("block"))
    tiles = placed.join(sets, "text_id").join(sketches.select("text_id", "signature"), "text_id").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bundle", F.least("block", "partner").alias("row"), F.greatest("block", "partner").alias("col"),
        "family", "block", "text_id", "signature", "shingles")
    return materialize(tiles.groupBy("bundle", "row", "col").applyInPandas(
        links_in_tile, "text_id long, n_links long, linked_to long, label long"), "near-links")


def near_duplicate_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per distinct text that has words: ``text_id``, ``label`` of its class (a text_id),
    ``n_links`` (the number of other texts similar to it), ``linked_to`` (the one of them with
    the smallest id, null if none), ``n_copies`` and the smallest ``doc_id`` that holds it.

    Null and empty texts are never joined; the result leaves them out.
    """
    texts = docs.select("doc_id", F.xxhash64(whole_text(text)).alias("text_id"), whole_text(text).alias("text"))
    sketched = texts.select("doc_id", "text_id", sketch(word_hashes("text")).alias("s"))
    sketches = materialize(sketched.filter("s.signature is not null").groupBy("text_id").agg(
        F.count("*").alias("n_copies"), F.min("doc_id").alias("first_doc"), F.first("s").alias("s")
    ).select("text_id", "n_copies", "first_doc", "s.*"), "near-sketches")
    texts = texts.select("text_id", "text")
    members = band_buckets(sketches)
    pairs = likely_pairs(sketches, candidate_pairs(members))
    families = connected(pairs)
    more = pairs_between_families(texts, sketches, members, families)
    if more.head(1):
        families = connected(pairs.union(more))
    found = links_of_families(texts, sketches, families)
    labels = connected(found.select(F.col("text_id").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("text_id").agg(F.sum("n_links").alias("n_links"), F.min("linked_to").alias("linked_to"))
    return sketches.select("text_id", "n_copies", "first_doc").join(labels, "text_id", "left").join(
        links, "text_id", "left").select(
        "text_id", F.coalesce("label", "text_id").alias("label"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "linked_to", "n_copies", "first_doc")


def keep_one_per_class(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of copies and near copies: a row of the class's
    first text with the smallest ``doc_id``.  Texts without words are all kept."""
    classes = near_duplicate_classes(docs, text)
    chosen = classes.groupBy("label").agg(F.min(F.struct("first_doc", "text_id")).alias("c")).select("c.*")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(whole_text(text)).alias("text_id"),
                       F.regexp_like(whole_text(text), F.lit(r"\S")).alias("has_words"))
    # all but the rows of one document are left out before rows of a text come together
    first = rows.filter("has_words").withColumn("doc", F.col("row.doc_id")).join(
        chosen.withColumnRenamed("text_id", "chosen"),
        (F.col("text_id") == F.col("chosen")) & F.col("doc").eqNullSafe(F.col("first_doc")), "left_semi")
    one = first.groupBy("text_id").agg(F.first("row").alias("row")).select("row.*")
    return one.unionByName(rows.filter("not has_words").select("row.*"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document, named by the smallest ``doc_id`` in it, with the number of
    distinct texts in the class, the number of other texts similar to its own, a document
    that holds one of them (null if none) and the number of copies of its own text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    classes = materialize(near_duplicate_classes(docs), "near-classes")
    named = classes.groupBy("label").agg(F.min("first_doc").alias("class_id"), F.count("*").alias("n_texts"))
    partners = classes.select(F.col("text_id").alias("linked_to"), F.col("first_doc").alias("similar_doc"))
    members = classes.join(named, "label").join(partners, "linked_to", "left").select(
        "text_id", "class_id", "n_texts", "n_links", "similar_doc", "n_copies")
    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_id"))
    return rows.join(members, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_texts", F.lit(1)).alias("n_texts"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "similar_doc", F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
