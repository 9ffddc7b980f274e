"""Quality of texts by regularised quadratic discriminant analysis.

A text is reduced to a few transformed statistics.  Each class gets its own mean and
covariance, summed over all labelled texts; covariances shrink towards the pooled one and
its diagonal.  The score is the posterior from the two log densities, whose Mahalanobis
distances use Cholesky factors computed once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lobspark.llm.columns import read
from lobspark.session import materialize

FEATURES = 12
# Weight of the pooled covariance, and of its diagonal, in each class's own.
POOLED, DIAGONAL = 0.2, 0.1
RIDGE = 1e-3
THRESHOLD = 0.3
# Distances grow with the square of an odd value; the difference is tempered before it
# becomes a probability.
TEMPER = 0.25


def byte_class(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters)).astype(float)


CLASSES = np.stack([
    byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_class(b"0123456789"), byte_class(b"#*$%&<>"),
    byte_class(b"|"), byte_class(b"!"), byte_class(b".,;:?'\"()-"), byte_class(b"\n"),
], axis=1)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; a null text has those of an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES / size
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        np.log1p(len(words)), np.log(size / n), *np.log(shares + 0.003),
        np.log(len(set(words)) / n + 0.01), len(set(lines)) / max(len(lines), 1),
        np.log(sum(map(len, set(words))) / max(len(set(words)), 1) + 1),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(text) for text in texts], dtype=object)


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, mean and covariance of the statistics per class, summed by Spark."""
    x = [F.col("x")[i] for i in range(FEATURES)]
    pairs = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
    rows = labelled.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()
    moments = {}
    for row in rows:
        mean = np.array(row["sums"]) / row["n"]
        second = np.zeros((FEATURES, FEATURES))
        for (i, j), value in zip(pairs, row["products"]):
            second[i, j] = second[j, i] = value / row["n"]
        moments[row["label"]] = (row["n"], mean, second - np.outer(mean, mean))
    return moments


def fit(labelled: DataFrame) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For class 0 and class 1: log prior less half the log determinant, mean, and inverse
    Cholesky factor.  Empty if a class has no labelled text."""
    moments = class_moments(labelled)
    if not {0, 1} <= set(moments):
        return []
    total = sum(n for n, _, _ in moments.values())
    pooled = sum(n * covariance for n, _, covariance in moments.values()) / total
    fitted = []
    for label in (0, 1):
        n, mean, own = moments[label]
        shrunk = (1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * np.diag(np.diag(pooled))
        factor = np.linalg.cholesky(shrunk + RIDGE * np.eye(FEATURES))
        fitted.append((np.log(n / total) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor)))
    return fitted


def posterior(model: list[tuple[float, np.ndarray, np.ndarray]], x: Column) -> Column:
    """Probability of class 1 from the statistics ``x``; 0.5 without a model."""
    @F.pandas_udf(DoubleType())
    def score(x: pd.Series) -> pd.Series:
        if not model or not len(x):
            return pd.Series(np.full(len(x), 0.5))
        rows = np.stack(x.to_numpy())
        low, high = (c - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for c, mean, inverse in model)
        return pd.Series(1 / (1 + np.exp(np.clip(TEMPER * (low - high), -500, 500))))

    return score(x)


def labelled_statistics(narrow: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``narrow`` with their label.  Null labels and ids teach nothing; repeated
    rows count as often as they occur."""
    return narrow.join(labels.filter(F.col("label").isin(0, 1)), "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, text: str = "text") -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1); only rows where ``learn_from``, an
    expression of ``doc_id``, holds are learnt from.
    """
    narrow = materialize(docs.select("doc_id", text_statistics(text).alias("x")), "quality-statistics")
    model = fit(labelled_statistics(narrow.filter(learn_from), labels))
    return narrow.select("doc_id", posterior(model, F.col("x")).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that score below the threshold; all columns stay."""
    model = fit(labelled_statistics(docs.select("doc_id", text_statistics(text).alias("x")), labels))
    return docs.filter(posterior(model, text_statistics(text)) >= THRESHOLD)


def in_fold(fold: int) -> Column:
    """Whether a document's id falls into one of five folds."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == fold, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document, learnt from four of five folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels, ~in_fold(0)).select(
        "doc_id", in_fold(0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
