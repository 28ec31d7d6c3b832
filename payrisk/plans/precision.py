"""Precision tuning: choose each model version's threshold and re-decide every scored payment.

The threshold is the curve point with the most recall among those reaching the
precision target (0.5 when none does).  Besides the tuned predictions (a
headed CSV), the job writes the reports a reviewer reads next to them: average
precision, the confusion matrix at the chosen threshold, precision / recall /
F1 before and after tuning, and the threshold sweep.  Selection and
application are separate steps, so a caller can choose the threshold on a
validation period and apply it to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import evaluation as ev
from payrisk.session import result_dir
from payrisk.sources import sinks
from payrisk.sources.tables import load_scores

TUNED_COLUMNS = ["payment_id", "model_version", "payment_date", "is_fraud_transaction", "fraud_probability",
                 "final_prediction", "optimized_threshold", "optimized_prediction"]


def tune(scores: DataFrame, target: float = ev.PRECISION_TARGET) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tuned rows, chosen thresholds, curve) for distinct scored rows."""
    curve = ev.pr_curve(scores)
    chosen = ev.precision_target_choice(curve, target)
    tuned = (scores.join(F.broadcast(chosen.select("model_version", F.col("threshold").alias("optimized_threshold"))),
                         "model_version")
             .withColumn("optimized_prediction",
                         (F.col("fraud_probability") >= F.col("optimized_threshold")).cast("long")))
    return tuned.select(*TUNED_COLUMNS), chosen, curve


def reports(tuned: DataFrame, chosen: DataFrame, curve: DataFrame) -> dict[str, DataFrame]:
    decided = tuned.filter(F.col("final_prediction").isNotNull())
    base = ev.decision_counts(decided, F.col("final_prediction"))
    after = ev.decision_counts(tuned, F.col("optimized_prediction"))
    before_m = ev.binary_metrics(base).select("model_version", *[F.col(c).alias(f"{c}_before")
                                                                 for c in ("precision", "recall", "f1")])
    after_m = ev.binary_metrics(after).select("model_version", *[F.col(c).alias(f"{c}_after")
                                                                 for c in ("precision", "recall", "f1")])
    return {
        "average_precision": ev.average_precision(curve),
        "confusion_at_threshold": after.join(chosen, "model_version"),
        "metrics_before_after": before_m.join(after_m, "model_version"),
        "threshold_sweep": ev.threshold_sweep(tuned, chosen),
    }


def optimize_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned predictions per scored payment and model version; reports written alongside."""
    folder = result_dir(spark, "optimize_precision", data_dir, "model_scores")
    ledger = f"{folder}/_ledger"
    scores = load_scores(spark, data_dir, require_decision=False)
    tuned, chosen, curve = tune(scores)
    path = sinks.write_unit(spark, tuned, folder, ledger, "tuned_predictions", fmt="csv", header=True)
    for name, df in reports(tuned, chosen, curve).items():
        sinks.write_unit(spark, df.coalesce(1), folder, ledger, name, fmt="csv", header=True)
    schema = ("payment_id bigint, model_version string, payment_date timestamp, is_fraud_transaction bigint, "
              "fraud_probability double, final_prediction bigint, optimized_threshold double, "
              "optimized_prediction bigint")
    return spark.read.schema(schema).option("header", True).csv(path)
