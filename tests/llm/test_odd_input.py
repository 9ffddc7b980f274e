"""Odd input: very long hosts and texts, and columns named like those that jobs add.

All texts are made up for these tests, the credentials too.
"""

from pyspark.sql import functions as F

from lobspark.llm import decontamination, near_duplicates, quality_rules, secrets, url_rules

CLASHING = ["text_id", "_text_id", "text_hash", "_text_hash", "live", "_live", "row", "has_words", "doc", "chosen",
            "first_doc", "changed", "host", "_host", "m", "rated", "failed", "n", "label"]


def crowded(spark, rows):
    """Documents with an extra column for each clashing name, which holds that name."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING))


def test_columns_with_clashing_names_come_back_unchanged(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = crowded(spark, [(1, words, "a"), (2, words, "b"), (3, "token = abcdef123456", "a"), (4, None, None)])
    benchmark = spark.createDataFrame([(1, words)], "item_id long, text string")
    for result, kept in [(near_duplicates.keep_one_per_class(docs), {1, 3, 4}),
                         (decontamination.remove_contaminated(docs, benchmark), {3, 4}),
                         (secrets.mask_live_secrets(docs), {1, 2, 3, 4})]:
        assert result.columns == docs.columns
        rows = result.collect()
        assert {r["doc_id"] for r in rows} == kept and len(rows) == len(kept)
        assert all(r[name] == name for r in rows for name in CLASHING)
    judged = quality_rules.apply_quality_rules(docs).collect()
    assert len(judged) == 4 and all(r[name] == name for r in judged for name in CLASHING)


def test_rows_of_one_document_without_id(spark):
    docs = spark.createDataFrame([(None, "same words here")] * 3 + [(None, "")] * 2, "doc_id long, text string")
    assert near_duplicates.keep_one_per_class(docs).count() == 3


def test_host_of_very_many_labels(spark):
    long_host = "a." * 20_000 + "example.org"
    pages = spark.createDataFrame([(f"http://{long_host}/es/x",), ("http://" + "." * 20_000 + "/",)], "url string")
    judged = url_rules.judge_urls(pages, url_rules.RULES).collect()
    assert [(r["rule"], r["rule_verdict"]) for r in judged] == [("example.org/es/", "block")]


def test_text_of_a_million_characters(spark):
    text = " ".join(f"words{i}" for i in range(100_000))
    assert len(text) > 1_000_000
    docs = spark.createDataFrame([(1, text, "a"), (2, text + " end", "b"), (3, text[:500], "b")],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"] for r in near_duplicates.keep_one_per_class(docs).collect()} == {1, 3}
    assert quality_rules.apply_quality_rules(docs).filter("n_words = 100000").count() == 1
