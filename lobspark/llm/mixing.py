"""Mix a corpus to target token shares of its sources, languages and topics.

Iterative proportional fitting finds one factor per source, language and topic such that
the weighted tokens meet all three sets of targets.  Each document is then drawn with a
probability in proportion to the product of its factors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.llm.columns import read, whole_text
from lobspark.session import materialize

# Targets are the present shares raised to these powers and scaled to 1: below 1, small
# groups gain on large ones.
SOURCE_POWER = 0.7
LANGUAGE_POWER = 0.8
TOPIC_POWER = 0.9
# Share of the corpus' tokens to draw.
DRAW_SHARE = 0.5
ROUNDS = 30
TOLERANCE = 1e-4
SEED = 17


def topic_of(text: Column) -> Column:
    """A coarse topic from a text's form: tables, markup, shouting, notes or prose."""
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    return (F.when(F.length(text) < 200, "note").when(share(r"\|") > 0.02, "table")
            .when(share("[#*$%&]") > 0.05, "markup").when(share("!!") > 0.02, "shouting").otherwise("prose"))


def token_cells(docs: DataFrame) -> DataFrame:
    """Documents reduced to tokens per source, language and topic."""
    return docs.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").cast("double").alias("tokens"))


def targets(totals: dict[tuple, float], axis: int, power: float) -> dict[str, float]:
    """Target share per value of one of the two small dimensions."""
    present: dict[str, float] = {}
    for key, tokens in totals.items():
        present[key[axis]] = present.get(key[axis], 0.0) + tokens
    raised = {value: tokens ** power for value, tokens in present.items() if tokens > 0}
    return {value: x / sum(raised.values()) for value, x in raised.items()}


def fitted_factors(cells: DataFrame) -> DataFrame:
    """``cells`` with a ``weight``: target tokens over present tokens, 1 on average.

    Sources can be many, languages and topics are few.  Source factors are therefore
    computed where the cells are, one row per source, and only the sums per language and
    topic come back to set the other two factors.
    """
    per_source = materialize(cells.groupBy("source").agg(
        F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells"), F.sum("tokens").alias("tokens")
    ).filter("tokens > 0"), "mixing-sources")
    scale = per_source.agg(F.sum(F.pow("tokens", F.lit(SOURCE_POWER)))).first()[0]
    target = F.pow("tokens", F.lit(SOURCE_POWER)) / F.lit(scale or 1.0)
    totals = {(r["lang"], r["topic"]): r["tokens"]
              for r in cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()}
    by_lang, by_topic = targets(totals, 0, LANGUAGE_POWER), targets(totals, 1, TOPIC_POWER)
    lang, topic = dict.fromkeys(by_lang, 1.0), dict.fromkeys(by_topic, 1.0)

    def factor(of_lang: Column, of_topic: Column) -> Column:
        """Product of the two small factors, as a lookup of constants."""
        chosen = F.lit(0.0)
        for (a, b), tokens in totals.items():
            if tokens > 0:
                chosen = F.when((of_lang == a) & (of_topic == b), lang[a] * topic[b]).otherwise(chosen)
        return chosen

    def weighted() -> DataFrame:
        reached = F.aggregate("cells", F.lit(0.0), lambda n, c: n + c["tokens"] * factor(c["lang"], c["topic"]))
        return per_source.select("source", (target / reached).alias("of_source"), F.explode("cells").alias("c"))

    for _ in range(ROUNDS if totals else 0):
        sums = {(r["lang"], r["topic"]): r["n"] for r in weighted().groupBy("c.lang", "c.topic").agg(
            F.sum(F.col("of_source") * F.col("c.tokens")).alias("n")).collect()}
        before = dict(lang), dict(topic)
        for a, share in by_lang.items():
            lang[a] = share / sum(n * topic[t] for (l, t), n in sums.items() if l == a and n)
        for b, share in by_topic.items():
            topic[b] = share / sum(n * lang[l] for (l, t), n in sums.items() if t == b and n)
        if all(abs(now / was - 1) < TOLERANCE for new, old in zip((lang, topic), before)
               for now, was in zip(new.values(), old.values())):
            break
    every = sum(totals.values())
    return weighted().select("source", "c.lang", "c.topic", "c.tokens", (
        F.col("of_source") * factor(F.col("c.lang"), F.col("c.topic")) * every).alias("weight"))


def drawing_rate(cells: DataFrame) -> float:
    """The rate at which documents drawn with probability min(1, rate * weight) hold
    ``DRAW_SHARE`` of all tokens in expectation."""
    rate = DRAW_SHARE
    for _ in range(ROUNDS):
        full = F.col("weight") * rate >= 1
        row = cells.agg(F.sum("tokens").alias("all"), F.sum(F.when(full, F.col("tokens"))).alias("full"),
                        F.sum(F.when(~full, F.col("tokens") * F.col("weight"))).alias("rest")).first()
        if not row["rest"]:
            return rate
        wanted = (DRAW_SHARE * row["all"] - (row["full"] or 0.0)) / row["rest"]
        if abs(wanted / rate - 1) < TOLERANCE:
            return wanted
        rate = wanted
    return rate


def mixing_plan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``weight``, ``probability`` and ``drawn``.

    A null source or language is a group of its own.  A text without words has weight 0
    and is never drawn.  The draw depends on a document's id and text alone, so repeated
    rows share their fate and a rerun draws the same documents.  Columns of ``docs`` with
    the name of a new one are replaced.
    """
    docs = docs.drop("topic", "n_tokens", "weight", "probability", "drawn")
    text = whole_text("text")
    key = lambda c: F.coalesce(F.col(c), F.lit("")).alias(f"_{c}")
    counted = docs.select("*", key("source"), key("lang"), topic_of(text).alias("topic"),
                          F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n_tokens"))
    narrow = counted.select(F.col("_source").alias("source"), F.col("_lang").alias("lang"), "topic", "n_tokens")
    cells = materialize(fitted_factors(materialize(token_cells(narrow), "mixing-cells")), "mixing-weights")
    weights = cells.select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), "topic", "weight")
    weight = F.when(F.col("n_tokens") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0)
    chance = F.least(weight * drawing_rate(cells), F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", text), F.lit(1 << 40)) / float(1 << 40)
    return counted.join(weights, ["_source", "_lang", "topic"], "left").withColumns({
        "weight": weight, "probability": chance, "drawn": draw < chance}).drop("_source", "_lang")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and draw of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return mixing_plan(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "drawn")
