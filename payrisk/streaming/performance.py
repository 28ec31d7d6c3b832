"""Precision and recall of each model version by day, live, as fraud reports arrive for payments already scored.

Two streams are joined: scores wait in Spark's state for reports up to 120 days after the payment.  Scores and matches are appended to
tables, and each call adds them up for everything delivered so far, so late reports correct earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.stats import ratio_or_null
from payrisk.operators.evaluation import PRECISION_TARGET
from payrisk.session import job_dir
from payrisk.sources import sinks
from payrisk.streaming import feed

# Reports count from the payment until so long after it.
REPORTED_WITHIN = "120 days"


def streaming_performance_monitor(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                                  target: float = PRECISION_TARGET) -> DataFrame:
    """Payments, frauds, precision and recall per model version and payment day, with an alert below the precision target."""
    folder = job_dir(spark, "streaming_performance_monitor", data_dir)
    scores = (feed.score_stream(spark, data_dir, files_per_batch).where("fraud_probability IS NOT NULL AND final_prediction IS NOT NULL")
              .select("payment_id", "model_version", "payment_date", "final_prediction").withWatermark("payment_date", feed.REDELIVERY))
    reports = (feed.report_stream(spark, data_dir, files_per_batch).select(F.col("payment_id").alias("reported_id"), "reported_at")
               .withWatermark("reported_at", feed.REDELIVERY))
    in_time = F.expr(f"payment_id = reported_id AND reported_at BETWEEN payment_date AND payment_date + INTERVAL {REPORTED_WITHIN}")
    matches = scores.join(reports, in_time).select("payment_id", "model_version")
    for name, rows in (("scores", scores), ("frauds", matches)):
        feed.run_available(rows.writeStream.format("parquet").option("path", f"{folder}/{name}"), f"{folder}/_checkpoints/{name}")
    scored = spark.read.schema(scores.schema).parquet(f"{folder}/scores").dropDuplicates(["payment_id", "model_version"])
    frauds = spark.read.schema(matches.schema).parquet(f"{folder}/frauds").distinct().withColumn("fraud", F.lit(True))
    flagged = F.col("final_prediction") == 1
    days = scored.join(frauds, ["payment_id", "model_version"], "left").groupBy("model_version", F.to_date("payment_date").alias("payment_day")).agg(
        F.count(F.lit(1)).alias("payments"), F.count("fraud").alias("frauds"), F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & F.col("fraud").isNotNull()).alias("true_positives"))
    precision = ratio_or_null(F.col("true_positives"), F.col("flagged"))
    result = sinks.written(days.withColumns({"precision": precision, "recall": ratio_or_null(F.col("true_positives"), F.col("frauds")),
                                             "alert": F.coalesce(precision < target, F.lit(False))}), "daily-performance")
    result.where("alert").withColumn("raised_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/alerts")
    return result


PERFORMANCE_MONITOR_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE fraud_probability IS NOT NULL AND final_prediction IS NOT NULL),
j AS (SELECT *, EXISTS (SELECT 1 FROM fraud_reports r WHERE r.payment_id = s.payment_id AND r.reported_at >= s.payment_date
                        AND r.reported_at <= s.payment_date + INTERVAL 120 DAY) AS fraud FROM s),
c AS (SELECT model_version, CAST(payment_date AS DATE) AS payment_day, count(*) AS payments, count(*) FILTER (WHERE fraud) AS frauds,
        count(*) FILTER (WHERE final_prediction = 1) AS flagged, count(*) FILTER (WHERE final_prediction = 1 AND fraud) AS true_positives
      FROM j GROUP BY 1, 2)
SELECT *, true_positives / nullif(flagged, 0) AS precision, true_positives / nullif(frauds, 0) AS recall,
  coalesce(true_positives / nullif(flagged, 0) < 0.7, false) AS alert FROM c
"""
