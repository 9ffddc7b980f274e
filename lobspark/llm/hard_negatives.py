"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor vector, its positives are the most similar vectors of its own label.  The hard
negatives of a positive are the most similar vectors of other labels whose score lies in a
window below the positive's: similar enough to teach something, not so similar that the
label may be wrong.  Scores are exact inner products of vectors in whole steps.

All vectors are dealt into blocks.  A block keeps one list of its vectors per dimension,
sorted by component.  An anchor reads all lists from the end that its own component's sign
favours, scores every vector it meets, and stops once no vector still unread can matter: the
threshold, its score with the last components read, is then strictly below the kth score
of each window, or below the window.  The best of the blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobspark.session import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
# Tuning only: components in a block, anchors that meet a block at once, first depth of reading.
BLOCK_VALUES, ANCHOR_ROWS, FIRST_DEPTH = 1 << 19, 1024, 16
LONG = np.iinfo(np.int64)
FOUND = "anchor_id bigint, window_id bigint, vec_id bigint, score bigint"


def whole_steps(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the vector in steps of 1 / ``scale``, rounded down.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    Of rows with one ``vec_id``, the one with the largest label, then vector, counts.
    Steps beyond a long are held at its ends."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.filter("vec_id is not null and label is not null").filter(finite)
    return usable.select("vec_id", F.struct("label", steps.alias("steps")).alias("row")).groupBy("vec_id").agg(
        F.max("row").alias("row")).select("vec_id", "row.*")


def as_matrices(*columns: pd.Series) -> list[np.ndarray]:
    """Vectors as rows, shorter ones filled up with zeros.  Where doubles could not hold every
    score exactly, the matrices hold Python integers."""
    width = max(map(len, pd.concat(columns)), default=0)
    matrices = [np.stack([np.pad(row, (0, width - len(row))) for row in column]) for column in columns]
    largest = [np.abs(matrix.astype(float)).max(initial=0) for matrix in matrices]
    return [matrix.astype(float if width * np.prod(largest) < 2 ** 53 else object) for matrix in matrices]


def product(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whole inner products; those beyond a long are held at its ends."""
    scores = rows @ anchor
    return scores if scores.dtype != object else np.clip(scores, LONG.min, LONG.max)


class SortedLists:
    """One block's vectors, and for each dimension their order by component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.order = np.argsort(values, axis=0, kind="stable").T

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, both ends included, the ``k`` best eligible vectors and
        their scores; the smaller id first among equals."""
        n, depth, step = len(self.ids), 0, FIRST_DEPTH
        forward, dimensions = anchor >= 0, np.arange(len(anchor))
        seen, scores = np.zeros(n, bool), np.zeros(n, self.values.dtype)
        while not seen.all():
            until = min(depth + step, n) if len(anchor) else n
            met = np.zeros(n, bool)
            met[self.order[forward, n - until:n - depth]] = True
            met[self.order[~forward, depth:until]] = True
            fresh = np.flatnonzero(met & ~seen if until < n else ~seen)
            scores[fresh] = product(self.values[fresh], anchor)
            seen[fresh] = True
            if until == n:
                break
            last = self.values[np.where(forward, self.order[:, n - until], self.order[:, until - 1]), dimensions]
            threshold = product(last[None, :], anchor)[0]
            known = scores[seen & eligible]
            if all(self.settled(known, low, high, k, threshold) for low, high in windows):
                break
            depth, step = until, 2 * step
        rows = np.flatnonzero(seen & eligible)
        return [self.first(rows, scores[rows], low, high, k) for low, high in windows]

    @staticmethod
    def settled(known: np.ndarray, low: float, high: float, k: int, threshold: float) -> bool:
        if threshold < low:
            return True
        inside = known[(known > threshold) & (known <= high)]
        return len(inside) >= k

    def first(self, rows: np.ndarray, scores: np.ndarray, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        inside = (scores >= low) & (scores <= high)
        rows, scores = rows[inside], scores[inside]
        if len(rows) > k:
            top = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[top], scores[top]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]


def search(k: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one block for the ``k`` best of every window of its anchors."""
    def of_block(block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(anchors):
            values, anchor_values = as_matrices(block["steps"], anchors["steps"])
            lists = SortedLists(block["vec_id"].to_numpy(), block["label"].to_numpy(), values)
            for anchor_id, label, windows, anchor in zip(anchors["vec_id"], anchors["label"], anchors["windows"], anchor_values):
                eligible = ((lists.labels == label) & (lists.ids != anchor_id)) if same_label else lists.labels != label
                limits = [(w["low"], w["high"]) for w in windows]
                for window, (ids, scores) in zip(windows, lists.best(anchor, eligible, limits, k)):
                    found.append(pd.DataFrame({"anchor_id": anchor_id, "window_id": window["id"], "vec_id": ids,
                                               "score": scores.astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "window_id", "vec_id", "score"])

    return of_block


def best_of_all(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors in each window of each anchor, with their ``rank``."""
    anchors = materialize(anchors, "negatives-anchors")
    size = vectors.agg(F.sum(F.size("steps") + 1)).first()[0] or 0
    n_blocks, n_groups = size // BLOCK_VALUES + 1, anchors.count() // ANCHOR_ROWS + 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    blocks = vectors.withColumns({"block": dealt(n_blocks), "part": each(n_groups)}).groupBy("block", "part")
    groups = anchors.withColumns({"block": each(n_blocks), "part": dealt(n_groups)}).groupBy("block", "part")
    found = blocks.cogroup(groups).applyInPandas(search(k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which
    ``is_anchor``, a condition on ``vec_id``, holds.

    Per anchor and each of its best ``positives`` of the same label, the best ``negatives``
    whose score is from ``low_percent`` to ``high_percent`` of the positive's, by ``rank``.
    Equal scores go by the smaller id.  An anchor without a positive, and a positive without a
    negative in its window, has no row.  See ``whole_steps`` for the rows left out.
    """
    usable = materialize(whole_steps(vectors, scale), "negatives-vectors")
    anchors = usable.filter(is_anchor)
    anything = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(LONG.min).alias("low"), F.lit(LONG.max).alias("high")))
    similar = materialize(best_of_all(usable, anchors.withColumn("windows", anything), positives, True), "negatives-positives")
    bound = lambda percent, rounded: rounded(F.col("score").cast("decimal(38,0)") * percent / 100).cast("bigint")
    windows = similar.filter("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("id"), bound(low_percent, F.ceil).alias("low"),
        bound(high_percent, F.floor).alias("high"))).alias("windows"))
    found = best_of_all(usable, anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), negatives, False)
    scores = similar.select("anchor_id", F.col("vec_id").alias("window_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "window_id"]).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
