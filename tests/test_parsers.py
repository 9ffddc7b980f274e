"""Text parsers on long, oversized and malformed input, all made up for these tests."""

import pytest
from pyspark.sql import functions as F

from lobspark.functions.depth_text import parse_depth_levels
from lobspark.operators.harvest import payload_outcome


def parsed(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(parse_depth_levels("t").alias("v")).first()["v"]


def test_message_of_very_many_levels(spark):
    text = "[" + ", ".join(f"({i}, {i + 1})" for i in range(1, 50_001)) + ",]"
    levels = parsed(spark, text)
    assert len(levels) == 50_000 and tuple(levels[-1]) == (50_000.0, 50_001)
    assert parsed(spark, text[:-1] + "x]") == []


def test_quantity_beyond_64_bits_is_null(spark):
    assert [tuple(v) for v in parsed(spark, "[(5, 99999999999999999999), (4, 2)]")] == [(5.0, None), (4.0, 2)]


@pytest.mark.parametrize("payload, outcome", [
    ('{"d": {"S": {"ltp": 1}}}', "ok"), ('{"d": {"S": {"ltp": 1}}} trailing', "invalid"),
    ("{'d': {'S': {'ltp': 1}}}", "invalid"), ('{"d": {"S": {"ltp": NaN}}}', "invalid"), ('{"d": {"S"', "invalid"),
    ("", "invalid"), (None, "invalid"), ("[1, 2]", "empty"), ("null", "empty"), ('{"d": {}}', "empty"),
    ('{"d": {"T": {}}}', "missing_symbol"),
])
def test_payload_outcome(spark, payload, outcome):
    rows = spark.createDataFrame([(payload, "S")], "p string, s string")
    assert rows.select(payload_outcome(F.col("p"), F.col("s"))).first()[0] == outcome
