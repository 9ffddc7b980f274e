"""Quality rules for texts, and for the hosts that publish them.

Each text is measured and tested.  Failures are then summed per host; the failure rate of
a host with few texts is drawn towards the rate of all hosts by a beta prior fitted to
them, and a host whose rate stays high loses its remaining texts too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lobspark.llm.columns import read
from lobspark.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.7
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three found at least twice in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
    window = codes[:-2] * len(number) + codes[1:-1]
    if len(number) > 1_000_000:
        window = np.unique(window, return_inverse=True)[1]
    _, which, times = np.unique(window * len(number) + codes[2:], return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(REPEAT_WINDOW):
        inside[shift:shift + len(repeated)] |= repeated
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The measures of one text; null and empty texts measure 0 throughout."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=MEASURES)


def host_rates(tested: DataFrame, host: str) -> DataFrame:
    """Failure rate per host under a beta prior whose mean and spread are those of all
    hosts; a single host, or hosts that fail alike, are judged by the common rate."""
    hosts = tested.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    spread = hosts.agg(F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
                       F.var_samp(F.col("failed") / F.col("n")).alias("variance"),
                       F.avg(1 / F.col("n")).alias("noise")).first()
    mean = min(max((spread["failed"] or 0) / (spread["n"] or 1), 1e-6), 1 - 1e-6)
    # what is left of the variance between hosts after the chance within each
    between = max((spread["variance"] or 0.0) - mean * (1 - mean) * (spread["noise"] or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return hosts.select(host, ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """All columns but the text, with measures, ``base_failed``, ``host_rate`` and ``kept``.

    A null host is a host of its own.  Repeated rows are judged alike and each counts.
    Columns of ``docs`` with the name of a new one are replaced.
    """
    others = [c for c in docs.columns if c not in (text, *MEASURES, "base_failed", "host_rate", "kept")]
    measured = docs.select(F.struct(F.lit(0), *others).alias("row"), F.col(host).alias("host"), measures(text).alias("m"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    tested = materialize(measured.select("row", "host", "m.*").withColumn("base_failed", failed), "quality-measures")
    rates = host_rates(tested, "host").withColumnRenamed("host", "rated")
    kept = ~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)
    return tested.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").select(
        *(F.col("row")[c].alias(c) for c in others), *MEASURES, "base_failed", "host_rate", kept.alias("kept"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = apply_quality_rules(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
