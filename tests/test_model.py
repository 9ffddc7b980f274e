"""The direction model learns a move that the book announces, on held-out days."""

import random

from pyspark.sql import functions as F

from lobspark.functions.columns import level_columns
from lobspark.operators import model


def test_learns_imbalance_signal(spark):
    # made-up books: the mid rises after a bid-heavy book and falls after an ask-heavy one
    rng = random.Random(7)
    rows, files = [], []
    for f in range(6):
        name = f"sim_day_{f}_STANDARD.parquet"
        files.append((name, "STANDARD", "TRAIN" if f < 4 else "TEST"))
        mid = 1000.0
        for i in range(300):
            heavy_bid = rng.random() < 0.5
            bq, aq = (50, 5) if heavy_bid else (5, 50)
            lv = []
            for k in range(1, 6):
                lv += [mid - k, bq, mid + k, aq]
            rows.append((name, i, i, "S", *lv, mid))
            mid += 2.0 if heavy_bid else -2.0
    schema = ("source_file string, row_in_file long, timestamp long, symbol string, "
              + ", ".join(f"{c} {'double' if '_px_' in c else 'long'}" for c in level_columns())
              + ", mid_price double")
    snaps = spark.createDataFrame(rows, schema)
    assignment = spark.createDataFrame(files, "source_file string, regime string, split string")
    preds, ev = model.train_and_apply(model.labelled_features(snaps), assignment, ["STANDARD"])
    r = ev.collect()[0]
    assert r["test_rows"] == 2 * 299
    assert r["accuracy"] > 0.95
    assert r["accuracy"] > r["baseline_accuracy"] + 0.3
    assert preds.filter(F.col("prediction") != F.col("label")).count() < 30
