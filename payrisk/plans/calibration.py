"""Turn model scores into fraud probabilities, by the frauds that earlier payments of each score turned out to be.

Class weights inflate the scores of the model.  For each model version, the calibration is the
non-decreasing function of the score closest to the labels of earlier payments
(isotonic regression).  Payments are first counted per distinct score, so what
MLlib sorts is one row per score.  The fitted functions are saved and reused for
later scores while the table stays the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import result_dir
from payrisk.sources import sinks
from payrisk.sources.tables import LABEL, load_scores

# Scores of payments before this time (UTC) are learned from.
LEARN_UNTIL = "2024-09-15 00:00:00"
CALIBRATED = "payment_id bigint, model_version string, fraud_probability double, calibrated_probability double"


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel | None:
    """The calibration of one model version's scores; None without rows."""
    points = scores.groupBy("fraud_probability").agg(F.avg(F.col(LABEL).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("payments"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="fraud_probability", labelCol="rate", weightCol="payments").fit(points)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Adds ``calibrated_probability``: straight between learned scores, level beyond them, null without a model."""
    if model is None:
        return scores.withColumn("calibrated_probability", F.lit(None).cast("double"))
    return model.setPredictionCol("calibrated_probability").transform(scores)


def calibrate_scores(spark: SparkSession, data_dir: str, learn_until: str = LEARN_UNTIL) -> DataFrame:
    """Fraud probabilities of the payments from ``learn_until`` on, for each model version.

    Also writes each version's mean probability beside its actual fraud rate.
    """
    folder = f"{result_dir(spark, 'calibrate_scores', data_dir, 'model_scores')}/until={learn_until[:10]}"
    book = f"{folder}/_ledger"
    scores = load_scores(spark, data_dir, require_decision=False).where(~F.isnan("fraud_probability"))
    until = F.to_timestamp(F.lit(learn_until))
    parts = []
    for version in sorted(r.model_version for r in scores.select("model_version").distinct().collect()):
        own, unit = scores.where(F.col("model_version") == version), f"calibration {version}"
        done = sinks.read_ledger(spark, book).get(unit)
        model = IsotonicRegressionModel.load(done) if done else fit_calibration(own.where(F.col("payment_date") < until))
        if model is not None and not done:
            path = sinks.new_attempt(f"{folder}/calibration")
            model.write().save(path)
            sinks.record(spark, book, unit, path)
        parts.append(calibrate(own.where(F.col("payment_date") >= until), model))
    if not parts:
        return spark.createDataFrame([], CALIBRATED)
    result = reduce(DataFrame.unionByName, parts)
    report = result.groupBy("model_version").agg(F.avg("calibrated_probability").alias("mean_probability"), F.avg(F.col(LABEL)).alias("fraud_rate"))
    sinks.write_unit(spark, report, folder, book, "report")
    return result.select("payment_id", "model_version", "fraud_probability", "calibrated_probability")
