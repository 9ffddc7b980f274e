"""Secrets in texts, told apart by how widely each value is spread over the corpus.

A credential that many owners wrote into texts of their own is a published example; one
that a few use looks live.  Patterns propose candidates inside each text, the corpus is then
grouped by the hash of each value, and the count of distinct owners and repositories
decides.  Copies of one text count once, and so do copies of one repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.llm.columns import joined_spans, let, match_spans, read, whole_text
from lobspark.session import materialize

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# In the order in which spans with the same start are listed.  "format" holds well-known
# public token formats; such a span is reported only where its value looks live.
PATTERNS = {
    "assign": ASSIGNED + "[A-Za-z0-9+/_.=-]+",
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "(?<![0-9a-f])[0-9a-f]{24,}+",
    "format": "(?<![A-Za-z0-9_])(?:gh[opsur]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+|AIza[A-Za-z0-9_-]{35})",
}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 6
# A key shared by a few owners, such as partners or forks, still opens something.
MAX_LIVE_OWNERS = 4
# Fillers such as "xxxxxx" or "0a0a0a" are no credentials.
MIN_DISTINCT_CHARS = 3
MASK = "[SECRET]"
FOUND_TYPE = "array<struct<start:int,kind_no:int,kind:string,end:int,value:bigint,varied:boolean>>"


def value_of(kind: str, hit: Column) -> Column:
    """The credential inside a match: what stands after the assignment sign, or all."""
    return F.regexp_replace(hit, "^" + ASSIGNED, "") if kind == "assign" else hit


def spans_of_kind(text: Column, kind: str) -> Column:
    """Candidates of one kind with the hash of their value, in text order."""
    def described(span: Column) -> Column:
        value = value_of(kind, span["hit"])
        return F.struct(
            span["start"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("kind_no"),
            F.lit(kind).alias("kind"), span["end"].alias("end"), F.xxhash64(value).alias("value"),
            (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS).alias("varied"))

    spans = match_spans(text, PATTERNS[kind])
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.length(value_of(kind, s["hit"])) >= MIN_ASSIGNED)
    return F.transform(spans, described)


def find_candidates(docs: DataFrame, text: str, owner: str, repository: str, *keep: str) -> DataFrame:
    """The columns ``keep``, ``owner``, ``repository``, a ``text_hash`` and ``found``: all
    candidate spans by start, then kind."""
    found = F.array_sort(F.concat(*(spans_of_kind(whole_text(text), kind) for kind in PATTERNS)))
    return docs.select(*keep, F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                       F.xxhash64(whole_text(text)).alias("text_hash"), found.alias("found"))


def value_spread(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every candidate value, and whether it looks
    live.  A text found at several owners counts for one of them, picked by hash.  Values are
    then reduced to one row per owner and repository, so a value that fills a third of the
    corpus is counted in parts.  A null owner counts as one owner."""
    seen = candidates.select("text_hash", F.coalesce("owner", F.lit("")).alias("owner"),
                             F.coalesce("repository", F.lit("")).alias("repository"), F.explode("found").alias("s"))
    place = F.struct(F.xxhash64("text_hash", "owner", "repository").alias("order"), "owner", "repository")
    per_text = seen.groupBy(F.col("s.value").alias("value"), "text_hash").agg(
        F.min(place).alias("place"), F.max("s.varied").alias("varied"))
    places = per_text.groupBy("value", "place.owner", "place.repository").agg(F.max("varied").alias("varied"))
    return places.groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"),
        F.max("varied").alias("varied"),
    ).withColumn("live", F.col("varied") & (F.least("owners", "repositories") <= MAX_LIVE_OWNERS))


def live_values(candidates: DataFrame) -> DataFrame:
    """``text_hash`` and the set of live-looking values of each text that has any."""
    uses = candidates.select("text_hash", F.explode("found.value").alias("value")).distinct()
    live = value_spread(candidates).filter("live").select("value")
    return uses.join(live, "value").groupBy("text_hash").agg(F.collect_set("value").alias("live"))


def mask_kind(text: Column, kind: str, live: Column) -> Column:
    """``text`` with the live values of one kind replaced."""
    def masked(gap: Column, hit: Column) -> Column:
        value = value_of(kind, hit)
        kept = F.substring(hit, F.lit(1), F.length(hit) - F.length(value))
        hidden = F.array_contains(live, F.xxhash64(value))
        return F.concat(gap, F.when(hit.isNull(), "").when(hidden, F.concat(kept, F.lit(MASK))).otherwise(hit))

    return let(text, lambda t: F.array_join(F.zip_with(
        F.split(t, PATTERNS[kind], -1), F.regexp_extract_all(t, F.lit(PATTERNS[kind]), F.lit(0)), masked), ""))


def mask_values(text: Column, live: Column) -> Column:
    """``text`` with every live value replaced; the words before an assigned value stay."""
    for kind in PATTERNS:
        text = mask_kind(text, kind, live)
    return text


def mask_live_secrets(docs: DataFrame, text: str = "text", owner: str = "source",
                      repository: str = "source") -> DataFrame:
    """``docs`` with live-looking credentials masked in ``text``; all rows and columns stay.

    Texts without such a credential, null and empty texts are returned as they are, and
    repeated rows alike.  Published examples, seen at many owners, are left in place.
    """
    candidates = materialize(
        find_candidates(docs, text, owner, repository).filter(F.size("found") > 0), "secret-candidates")
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.xxhash64(whole_text(text)).alias("text_hash"))
    joined = rows.join(live_values(candidates), "text_hash", "left")
    changed = F.when(F.col("live").isNull(), F.col("text")).otherwise(mask_values(F.col("text"), F.col("live")))
    return joined.select(F.col("row"), changed.alias("changed")).select(
        *(F.col("changed").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document, and how many look live."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    candidates = materialize(find_candidates(docs, "text", "source", "source", "doc_id"), "secret-candidates")
    live = live_values(candidates.filter(F.size("found") > 0))
    base = F.filter("found", lambda s: s["kind"] != "format")
    is_live = lambda s: F.array_contains(F.coalesce("live", F.array().cast("array<bigint>")), s["value"])
    count = lambda spans: F.size(spans).cast("long")
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    return candidates.join(live, "text_hash", "left").select(
        "doc_id",
        *(count(of_kind(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.filter("found", lambda s: (s["kind"] != "format") | is_live(s))).alias("spans"),
        count(F.filter("found", is_live)).alias("n_live"),
        count(F.filter("found", lambda s: ~is_live(s))).alias("n_example"),
    )
