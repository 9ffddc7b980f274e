"""Mid-price direction model on five-level book snapshots.

Each snapshot with a positive mid is labelled by the direction of the mid on the next row
of its day file (``row_in_file`` order): 0 down, 1 unchanged, 2 up.  Features are
computed in Spark SQL from the book alone: spread in bps, level-1 and five-level
quantity imbalance, the micro-price's distance from the mid, the depth of each side in
bps, and the previous mid return.  A multinomial logistic regression (Spark ML) is
trained per regime on the TRAIN days of the stratified split and applied to the
held-out TEST days; the evaluation compares its accuracy with always predicting the
TRAIN days' most common label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobspark.functions.columns import LEVELS, positive
from lobspark.operators import scans
from lobspark.session import materialize

FEATURES = ["spread_bps", "imb_l1", "imb_l5", "micro_dev_bps", "bid_depth_bps", "ask_depth_bps", "prev_ret_bps"]
ROW_CHUNK = 65536


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def labelled_features(snapshots: DataFrame) -> DataFrame:
    """Features and next-move label of every snapshot with a positive mid whose file
    has a later snapshot with a positive mid."""
    s = snapshots.filter(positive("mid_price"))
    keys = ["source_file"]
    s = scans.lag_in_order(s, keys, ["row_in_file"], ["mid_price"],
                           F.floor(F.col("row_in_file") / F.lit(ROW_CHUNK)))
    s = s.withColumn("_rev", -F.col("row_in_file"))
    s = scans.lag_in_order(s, keys, ["_rev"], ["mid_price"], F.floor(F.col("_rev") / F.lit(ROW_CHUNK)),
                           prefix="next_")
    mid = F.col("mid_price")
    bq = sum(F.col(f"bid_qty_{i}") for i in range(1, LEVELS + 1))
    aq = sum(F.col(f"ask_qty_{i}") for i in range(1, LEVELS + 1))
    b1, a1, bq1, aq1 = F.col("bid_px_1"), F.col("ask_px_1"), F.col("bid_qty_1"), F.col("ask_qty_1")
    micro = F.when(bq1 + aq1 > 0, (a1 * bq1 + b1 * aq1) / (bq1 + aq1)).otherwise(mid)
    deep_bid = F.when(F.col("bid_px_5") > 0, (b1 - F.col("bid_px_5")) / mid * 1e4).otherwise(F.lit(0.0))
    deep_ask = F.when(F.col("ask_px_5") > 0, (F.col("ask_px_5") - a1) / mid * 1e4).otherwise(F.lit(0.0))
    nxt = F.col("next_mid_price")
    label = F.when(nxt > mid, F.lit(2.0)).when(nxt < mid, F.lit(0.0)).otherwise(F.lit(1.0))
    return s.filter(nxt.isNotNull()).select(
        "source_file", "row_in_file",
        ((a1 - b1) / mid * 1e4).alias("spread_bps"),
        _ratio(bq1 - aq1, bq1 + aq1).alias("imb_l1"),
        _ratio(bq - aq, bq + aq).alias("imb_l5"),
        ((micro - mid) / mid * 1e4).alias("micro_dev_bps"),
        deep_bid.alias("bid_depth_bps"), deep_ask.alias("ask_depth_bps"),
        F.coalesce(F.try_divide(mid - F.col("prev_mid_price"), F.col("prev_mid_price")) * 1e4, F.lit(0.0)).alias("prev_ret_bps"),
        label.alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=50, regParam=0.01),
    ])


def train_and_apply(data: DataFrame, assignment: DataFrame, regimes: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fit one model per regime on TRAIN files and score TEST files.

    ``data`` holds ``labelled_features`` rows, ``assignment`` the (source_file, regime,
    split) table of the stratified split (one row per day file).  Returns
    ``(predictions, evaluation)``; the evaluation has one row per regime.
    """
    # one row per day file; broadcast to the feature rows once its size is checked
    joined = materialize(data.join(assignment.select("source_file", "regime", "split"), "source_file"), "model-features")
    preds, evals = [], []
    spark = data.sparkSession
    for regime in regimes:
        part = joined.filter(F.col("regime") == regime)
        train = part.filter(F.col("split") == "TRAIN")
        test = part.filter(F.col("split") == "TEST")
        counts = {r["split"]: r["n"] for r in part.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_train, n_test = counts.get("TRAIN", 0), counts.get("TEST", 0)
        if not n_train or not n_test:
            evals.append((regime, n_train, n_test, None, None))
            continue
        majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
        model = _pipeline().fit(train)
        prob = vector_to_array(F.col("probability"))
        scored = model.transform(test).select(
            "source_file", "row_in_file", "regime", "label", "prediction",
            prob[0].alias("p_down"), prob[2].alias("p_up"))
        preds.append(scored)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"),
                         F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("b")).first()
        evals.append((regime, n_train, n_test, acc["a"], acc["b"]))
    evaluation = spark.createDataFrame(
        evals, "regime string, train_rows bigint, test_rows bigint, accuracy double, baseline_accuracy double")
    predictions = None
    for p in preds:
        predictions = p if predictions is None else predictions.unionByName(p)
    return predictions, evaluation
