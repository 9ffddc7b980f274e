"""Hard negatives, compared with a full sort of all scores."""

import math
import random

from pyspark.sql import functions as F

from lobspark.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, steps string, block int"


def plain_negatives(rows, anchors, positives=5, negatives=10):
    usable = [(i, [math.floor(x * 256) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    held = lambda score: max(-(1 << 63), min((1 << 63) - 1, score))
    out = []
    for a, vector, label in usable:
        if a not in anchors:
            continue
        scored = sorted((-held(sum(x * y for x, y in zip(vector, v))), i, other) for i, v, other in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


def found(spark, rows, anchors):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id").isin(*anchors)).collect())


def test_equals_a_full_sort(spark):
    rng = random.Random(3)
    centre = [rng.gauss(0, 1) for _ in range(12)]
    vector = lambda: [round((c + rng.gauss(0, 0.7)) * 8) / 8 for c in centre]  # coarse, so that scores tie
    rows = [(i, vector(), rng.randrange(4), "x", i) for i in range(600)]
    rows += [(i, rows[0][1], i % 2, "x", i) for i in range(600, 900)]  # a third are copies of one vector
    anchors = [0, 5, 77, 601]
    expected = plain_negatives(rows, anchors)
    assert len(expected) > 100
    assert found(spark, rows, anchors) == expected


def test_odd_vectors(spark):
    rows = [(1, [1.0, 1.0], 0, None, None), (2, [1.0], 0, None, None), (3, [0.5], 1, None, None),
            (4, None, 0, None, None), (5, [1.0, None], 1, None, None), (6, [float("nan"), 1.0], 1, None, None),
            (7, [float("inf"), 1.0], 1, None, None), (8, [0.5, 0.25], None, None, None), (None, [0.5, 0.25], 1, None, None),
            (9, [], 1, None, None), (10, [0.0, 0.0], 0, None, None), (11, [3e7, -3e7], 1, None, None), (12, [1e8, 1e8], 0, None, None)]
    anchors = [1, 2, 9, 10, 12]
    assert found(spark, rows, anchors) == plain_negatives(rows, anchors)


def test_without_vectors_or_anchors(spark):
    assert found(spark, [], [1]) == []
    assert found(spark, [(1, [1.0], 0, None, None), (2, [1.0], 0, None, None)], [5]) == []
