"""Allow and block rules for URLs, matched by host suffix and path prefix.

Every URL is expanded into the expressions that a rule could name: each suffix of its
host joined with each path prefix as long as some rule's path.  Expressions meet rules on
a short hash prefix, the full digest confirms, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.llm.columns import read

# (verdict, host, path): a rule fits its host and all subdomains where the path starts
# with the rule's path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DEFAULT_VERDICT = "allow"
HASH_PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to the path, query or fragment, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column, most: int) -> Column:
    """The last label of a host, its last two, and so on up to ``most`` labels."""
    return F.array_distinct(F.array(*(F.substring_index(host, ".", -n) for n in range(1, most + 1))))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per short hash prefix with the rules under it and their full digests.  Of
    rules with the same expression, block wins over allow."""
    table = spark.createDataFrame(rules, "rule_verdict string, rule_host string, rule_path string")
    return table.groupBy(F.concat("rule_host", "rule_path").alias("rule")).agg(
        F.max("rule_verdict").alias("rule_verdict")).withColumn("digest", F.sha2("rule", 256)).groupBy(
        short("digest").alias("short")).agg(F.collect_list(F.struct("digest", "rule", "rule_verdict")).alias("rules"))


def short(digest: str) -> Column:
    return F.substring(digest, 1, HASH_PREFIX)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """``url``, ``rule`` and ``rule_verdict`` for every distinct URL that a rule fits.

    Null URLs and those without ``://`` fit no rule.  Rules of equal length that fit the
    same URL are settled in favour of the one that sorts last.  A host is expanded into as
    many labels as the longest host of a rule has, however many it has itself.
    """
    path = path_of(F.col(url))
    path_lengths = sorted({len(rule_path) for _, _, rule_path in rules})
    host_labels = max((host.count(".") + 1 for _, host, _ in rules), default=1)
    lengths = F.filter(F.array(*map(F.lit, path_lengths)).cast("array<int>"), lambda n: n <= F.length(path))
    prefixes = F.transform(lengths, lambda n: F.substring(path, F.lit(1), n))
    expressions = F.flatten(F.transform(host_suffixes(host_of(F.col(url)), host_labels), lambda host: F.transform(
        prefixes, lambda prefix: F.sha2(F.concat(host, prefix), 256))))
    asked = pages.select(url).distinct().select(url, F.explode(F.array_distinct(expressions)).alias("asked"))
    met = asked.join(rule_table(pages.sparkSession, rules), short("asked") == F.col("short"))
    fits = met.select(url, F.explode(F.filter("rules", lambda r: r["digest"] == F.col("asked"))).alias("r"))
    best = F.max(F.struct(F.length("r.rule").alias("length"), "r.rule", "r.rule_verdict")).alias("best")
    return fits.groupBy(url).agg(best).select(url, "best.rule", "best.rule_verdict")


def url_verdicts(spark: SparkSession, data_dir: str, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, rules)
    return pages.join(judged, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("rule_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
