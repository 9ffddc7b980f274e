"""Personal data in texts: patterns propose spans, checksums confirm them, and the words
just before a span adjust its score.

Addresses, card numbers and phone numbers that pass their own rule are always reported.
Bank account numbers (IBAN) are reported only when their mod-97 checksum holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobspark.llm.columns import joined_spans, match_spans, read, whole_text

# A match may start at the beginning of a run of its characters or where the previous
# match ended; later starts in the run would fail in the same way.  Possessive repeats
# keep long runs linear and off the stack.
LOCAL_PART = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?={LOCAL_PART})(?:(?<!{LOCAL_PART})|\G){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# A text without these characters has no match of the kind.
NEEDS = {"email": "@", "phone": "+"}

OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Score before context, and the words that raise it when they stand before the span.
PRIOR = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": "ip|host|server|address",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.5
SCORED_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def iban_remainder(value: Column) -> Column:
    """Remainder mod 97 of an account number: the first four characters moved to the
    end, letters read as 10 to 35.  A valid number leaves 1."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c)))


def confirmed(kind: str, hit: Column) -> Column:
    """Whether a proposed span passes the validator of its kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.regexp_like(hit, F.lit(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"))
    if kind == "iban":
        return iban_remainder(hit) == 1
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15)


def spans_of_kind(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind with their scores, in text order."""
    def scored(span: Column) -> Column:
        near = F.lower(F.substring(span["gap"], -CONTEXT_CHARS, CONTEXT_CHARS))
        named = F.regexp_like(near, F.lit(rf"\b(?:{CONTEXT_WORDS[kind]})"))
        score = F.when(named, 1 - (1 - PRIOR[kind]) * CONTEXT_GAIN).otherwise(PRIOR[kind])
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        score.alias("score"))

    found = F.transform(F.filter(match_spans(text, PATTERNS[kind]), lambda s: confirmed(kind, s["hit"])), scored)
    if kind not in NEEDS:
        return found
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(F.array().cast(SCORED_TYPE))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``: one array of scored spans per kind.

    Null and empty texts have no spans; repeated rows are judged alike.  Any other
    columns pass through, except one already called ``personal_data``, which is replaced.
    """
    kinds = [spans_of_kind(whole_text(text), kind).alias(kind) for kind in PATTERNS]
    return docs.withColumn("personal_data", F.struct(*kinds))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and highest score of personal data in every document."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "personal_data.*")

    def digest(kinds: Column) -> Column:
        return F.sha2(joined_spans(kinds), 256)

    base = F.concat(*BASE_KINDS)
    every = F.concat(*PATTERNS)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        digest(base).alias("base_sha256"),
        joined_spans(every).alias("spans"),
        F.size("iban").cast("long").alias("n_iban"),
        F.array_max(F.transform(every, lambda s: s["score"])).alias("top_score"),
    )
