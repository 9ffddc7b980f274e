"""A Katz backoff language model of a corpus, and the log probability of every text.

Words and pairs of words are counted over all training texts, every pair included.  Counts
are discounted by Good-Turing, and what a context saves goes to its other words in proportion
to their own probability, so each context sums to 1.

Texts are kept in blocks, each with a list of its distinct words.  A block asks for the count
of each of its distinct words and pairs once, however many of its texts hold them: its sorted
keys go to buckets by key, where the counts of all blocks are added up, and the totals come
back in the order of the keys.  Backoff weights are found in the same way.  So the keys, by far
the largest part, are shuffled once, and no task holds more than one block or one bucket.

The tables name a word by its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lobspark.llm.columns import read, whole_text
from lobspark.session import materialize, materialize_by

# Good-Turing discounts apply to counts up to this; larger ones are reliable.
MAX_DISCOUNTED = 5
# Bytes of text in a block, and tokens of the corpus for each bucket of keys; results do not
# depend on them.
BLOCK_BYTES = 1 << 23
BUCKET_TOKENS = 1 << 20
WORDS, PAIRS, BACKOFFS = range(3)


def word_keys(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)


# Closes every text and stands before its first word; no word can equal it.
EDGE = int(word_keys(pa.array(["\n"]))[0])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the place of each token among them, and where each
    text starts in the tokens.  The last distinct word is ``EDGE``."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = split.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(real)][np.cumsum(pc.list_value_length(split).to_numpy())]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    distinct = np.r_[word_keys(coded.dictionary), EDGE]
    places = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(distinct) - 1)
    return distinct, places, np.r_[0, ends[:-1] + np.arange(1, len(ends))]


def pack(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed with their equal bytes side by side."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack(data: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    raw = pa.input_stream(data.as_buffer(), compression="zstd").read()
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(kind).ravel()


def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each few megabytes of texts; other columns become lists."""
    for whole in batches:
        part = np.cumsum(pc.binary_length(whole["text"]).to_numpy().astype(np.int64)) // BLOCK_BYTES
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(whole)]
        for batch in (whole.slice(a, b - a) for a, b in zip(cuts, cuts[1:])):
            distinct, places, starts = tokens(batch["text"])
            kept = [name for name in batch.schema.names if name not in ("text", "block")]
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch[name]) for name in kept),
                 batch["block"][:1], pa.array([len(places)]),
                 *(pa.array([pack(values)], pa.binary()) for values in (distinct, places, starts))],
                [*kept, "block", "n_tokens", "words", "places", "starts"])


class Block:
    """The tokens of a block with its distinct words and pairs, each in the order of its keys."""

    def __init__(self, row: pa.RecordBatch | pa.Table, at: int = 0):
        words, places, self.starts = (unpack(row[name][at]) for name in ("words", "places", "starts"))
        self.sizes = np.diff(np.r_[self.starts, len(places)])
        self.training = np.repeat(row["_training"][at].values.to_numpy(zero_copy_only=False), self.sizes)
        order = np.argsort(words.view(np.uint64))
        self.words = words.view(np.uint64)[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.word = rank[places]
        self.before = np.r_[rank[-1], self.word[:-1]]

        codes, pair = np.unique(self.before * len(order) + self.word, return_inverse=True)
        before, word = np.divmod(codes, len(order))
        keys = ((self.words[before] << np.uint64(1)) | (self.words[before] >> np.uint64(63))) ^ self.words[word]
        order = np.argsort(keys)
        self.pairs, self.pair_before, self.pair_word = keys[order], before[order], word[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.pair = rank[pair]


def ask(block: pa.Scalar, kind: int, keys: np.ndarray, buckets: int, *values: np.ndarray) -> pa.Table:
    """What a block sends to the buckets: a slice of its sorted keys and their values to each."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    cut = lambda column: pa.array([pack(column[edges[b]:edges[b + 1]]) for b in used], pa.binary())
    steps = lambda b: np.diff(keys[edges[b]:edges[b + 1]], prepend=np.uint64(0))
    return pa.table({
        "block": pa.array([block.as_py()] * len(used), pa.int64()), "kind": pa.array([kind] * len(used), pa.int32()),
        "bucket": pa.array(used, pa.int32()), "keys": pa.array([pack(steps(b)) for b in used], pa.binary()),
        **{f"value{i}": cut(column) for i, column in enumerate(values)}})


def ask_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            block = Block(batch, at)
            for kind, keys, places in ((WORDS, block.words, block.word), (PAIRS, block.pairs, block.pair)):
                n = np.bincount(places[block.training], minlength=len(keys))
                yield from ask(batch["block"][at], kind, keys, buckets, n).to_batches()


def gather(asked: pa.Table, *kinds: type) -> tuple[np.ndarray, ...]:
    """Of all keys sent to a bucket: where each block's begin, which of them are the first of
    their kind, the place of each among the distinct ones, and the sums of their values."""
    keys = [np.cumsum(unpack(data, np.uint64), dtype=np.uint64) for data in asked["keys"]]
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = [np.bincount(place, np.concatenate([unpack(data, kind) for data in asked[f"value{i}"]]))
            for i, kind in enumerate(kinds)]
    return np.cumsum([len(k) for k in keys])[:-1], first, place, *sums


def answer(asked: pa.Table, values: np.ndarray, cuts: np.ndarray) -> pa.Table:
    return asked.select(["block", "kind", "bucket"]).append_column(
        "answer", pa.array([pack(part) for part in np.split(values, cuts)], pa.binary()))


def answer_counts(asked: pa.Table) -> pa.Table:
    """The total of every key, doubled; one more for the block that is to list the key.  The
    first row also has how many keys there are, their sum, and how many have each low total."""
    cuts, first, place, total = gather(asked, np.int64)
    total = total.astype(np.int64)
    lists = np.zeros(len(place), np.int64)
    lists[first] = total > 0
    low = np.bincount(total[total <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2)
    facts = [[np.count_nonzero(total), total.sum(), *low[1:]], *[None] * (len(asked) - 1)]
    return answer(asked, 2 * total[place] + lists, cuts).append_column("facts", pa.array(facts, pa.list_(pa.int64())))


def answer_backoffs(asked: pa.Table) -> pa.Table:
    """What a context leaves to words that never followed it, over their own probability."""
    cuts, _, place, given, own = gather(asked, np.float64, np.float64)
    return answer(asked, ((1 - given) / np.maximum(1 - own, 1e-12))[place], cuts)


def discounts(having: list[int]) -> list[float]:
    """Good-Turing discount of each count from 0, given how many entries have each count from 1.
    Where the next count is too rare to give a ratio below 1, a hundredth is taken off."""
    ratio = [(n + 1) * having[n] / (n * having[n - 1]) if having[n - 1] else 0 for n in range(1, MAX_DISCOUNTED + 1)]
    return [1.0, *(r if 0.1 < r < 1 else 0.99 for r in ratio)]


def discounted(n: np.ndarray, discount: list[float]) -> np.ndarray:
    """Counts less their Good-Turing discounts."""
    return n * np.r_[discount, 1.0][np.minimum(n, MAX_DISCOUNTED + 1)]


@dataclass
class Facts:
    """Numbers of the whole model.  ``unseen`` is the probability of all words that training
    never saw."""

    n_tokens: int
    n_words: int
    unseen: float
    word_discounts: list[float]
    pair_discounts: list[float]


class Counted(Block):
    """A block with the totals of its words and pairs and, if known, the backoff weights."""

    def __init__(self, row: pa.Table, answers: pa.Table, facts: Facts):
        super().__init__(row)
        answers = answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        of_kind = lambda kind, number: np.concatenate([np.empty(0, number), *(
            unpack(data, number) for data in answers.filter(pc.field("kind") == kind)["answer"])])
        n, self.lists_word = np.divmod(of_kind(WORDS, np.int64), 2)
        self.n_pair, self.lists_pair = np.divmod(of_kind(PAIRS, np.int64), 2)
        self.n_word, self.known = n, n > 0
        self.p_word = np.where(self.known, discounted(n, facts.word_discounts) / max(facts.n_tokens, 1), facts.unseen)
        # one more occurrence of each context than was seen: its other words never get nothing
        self.p_pair = discounted(self.n_pair, facts.pair_discounts) / (n[self.pair_before] + 1)
        self.backoff = np.ones(len(n))
        weights = of_kind(BACKOFFS, np.float64)
        if len(weights):
            self.backoff[self.known] = weights


def ask_backoffs(row: pa.Table, answers: pa.Table, facts: Facts, buckets: int) -> pa.Table:
    block = Counted(row, answers, facts)
    listed = block.lists_pair == 1
    before, size = block.pair_before[listed], len(block.words)
    given = np.bincount(before, block.p_pair[listed], size)
    own = np.bincount(before, block.p_word[block.pair_word[listed]], size)
    return ask(row["block"][0], BACKOFFS, block.words[block.known], buckets, given[block.known], own[block.known])


def list_words(row: pa.Table, answers: pa.Table, facts: Facts) -> pa.Table:
    block = Counted(row, answers, facts)
    listed = block.lists_word == 1
    return pa.table({"word": block.words.view(np.int64)[listed], "n": block.n_word[listed], "p": block.p_word[listed],
                     "backoff": block.backoff[listed]})


def list_pairs(row: pa.Table, answers: pa.Table, facts: Facts) -> pa.Table:
    block = Counted(row, answers, facts)
    listed, words = block.lists_pair == 1, block.words.view(np.int64)
    before, word = block.pair_before[listed], block.pair_word[listed]
    return pa.table({"before": words[before], "word": words[word], "p_word": block.p_word[word], "p": block.p_pair[listed]})


def score_block(row: pa.Table, answers: pa.Table, facts: Facts, keep: tuple[str, ...]) -> pa.Table:
    """A pair that training saw counts with its own probability, any other with that of its
    word times the backoff weight of the word before."""
    block = Counted(row, answers, facts)
    base = np.log10((block.n_word + 0.5) / (facts.n_tokens + 0.5 * (facts.n_words + 1)))
    p = np.where(block.n_pair > 0, block.p_pair, block.p_word[block.pair_word] * block.backoff[block.pair_before])
    of_text = lambda values: np.add.reduceat(values, block.starts)
    return pa.table({
        **{name: row[name].combine_chunks().flatten() for name in keep}, "n_tokens": block.sizes,
        "n_known": of_text(block.known[block.word].astype(np.int64)), "base_score": of_text(base[block.word]),
        "score": of_text(np.log10(p)[block.pair])})


@dataclass
class Model:
    """The tables ``words`` (``word``, ``n``, ``p``), ``pairs`` (``before``, ``word``, ``p_word``,
    ``p``) and ``contexts`` (``before``, ``backoff``) of a model, listed when they are read, and
    the blocks that it was made of, with the ``answers`` they got."""

    blocks: DataFrame
    answers: DataFrame
    facts: Facts

    def per_block(self, work: Callable[..., pa.Table], schema: StructType | str, *more: object) -> DataFrame:
        """The rows that ``work`` makes of each block and its answers."""
        facts = self.facts
        return self.blocks.groupBy("block").cogroup(self.answers.groupBy("block")).applyInArrow(
            lambda row, answers: work(row, answers, facts, *more), schema)

    @property
    def unseen(self) -> float:
        return self.facts.unseen

    @cached_property
    def words(self) -> DataFrame:
        return self.per_block(list_words, "word long, n long, p double, backoff double")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.per_block(list_pairs, "before long, word long, p_word double, p double")

    @cached_property
    def contexts(self) -> DataFrame:
        return self.words.select(F.col("word").alias("before"), "backoff")


ASKED = "block long, kind int, bucket int, keys binary, value0 binary"
ANSWER = "block long, kind int, bucket int, answer binary"


def train(texts: DataFrame, is_training: Column | None = None, *keep: str) -> Model:
    """Fit the model on the column ``text`` of all rows, or of those where ``is_training``
    holds.  The blocks have all rows, with their columns ``keep``."""
    chosen = F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    rows = texts.select(*keep, chosen.alias("_training"), F.monotonically_increasing_id().alias("block"),
                        whole_text().alias("text"))
    lists = [StructField(f.name, ArrayType(f.dataType)) for f in rows.schema.fields[:-2]]
    blocks = materialize_by(rows.mapInArrow(make_blocks, StructType([*lists, *StructType.fromDDL(
        "block long, n_tokens long, words binary, places binary, starts binary").fields])), "block", "lm-blocks")
    buckets = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // BUCKET_TOKENS

    counts = materialize(blocks.mapInArrow(partial(ask_counts, buckets=buckets), ASKED).groupBy("kind", "bucket")
                         .applyInArrow(answer_counts, f"{ANSWER}, facts array<long>"), "lm-counts")
    found = {r["kind"]: [*r][1:] for r in counts.filter("facts is not null").groupBy("kind").agg(
        *(F.sum(F.get("facts", F.lit(i))) for i in range(MAX_DISCOUNTED + 3))).collect()}
    (n_words, n_tokens, *having), (_, _, *pairs_having) = (
        found.get(kind, [0] * (MAX_DISCOUNTED + 3)) for kind in (WORDS, PAIRS))
    discount = discounts(having)
    saved = sum((1 - d) * n * entries for n, (d, entries) in enumerate(zip(discount[1:], having), 1))
    n = max(n_tokens, 1)
    facts = Facts(n_tokens, n_words, max(saved / n if n_tokens else 1.0, 0.5 / n), discount, discounts(pairs_having))

    counts = counts.drop("facts")
    backoffs = materialize(Model(blocks, counts, facts).per_block(ask_backoffs, f"{ASKED}, value1 binary", buckets)
                           .groupBy("bucket").applyInArrow(answer_backoffs, ANSWER), "lm-backoffs")
    return Model(blocks, counts.union(backoffs), facts)


def score_texts(docs: DataFrame, is_training: Column, *keep: str) -> DataFrame:
    """Per row of ``docs``: ``keep``, token counts, the smoothed single-word score and the
    model's log10 probability of the whole text.

    A null or empty text is its closing token alone.  Repeated rows count as often as they
    occur and score alike.  Without training texts every token is unseen.
    """
    model = train(docs, is_training, *keep)
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double").fields])
    return model.per_block(score_block, schema, keep).withColumn(
        "train_tokens", F.lit(model.facts.n_tokens).cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model of four fifths of the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    return score_texts(docs, ~held_out, "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
