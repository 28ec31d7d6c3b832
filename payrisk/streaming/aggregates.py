"""Live-feed ingest and windowed monitoring aggregates.

All four jobs use Spark's own streaming state: ``dropDuplicatesWithinWatermark``
for repeated deliveries and event-time windows for the counts, both evicted by
the watermark, so state stays bounded by the lateness horizon however long
the feed runs.  Results are stated once the delivered files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.plans.ingest import payment_rejection
from payrisk.session import job_dir
from payrisk.sources.tables import PAYMENT_COLUMNS, PAYMENT_TIME, parse_time
from payrisk.streaming import feed


def streaming_ingest_payments(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate, quarantine and deduplicate the live feed; append clean rows exactly once."""
    folder = job_dir(spark, "streaming_ingest_payments", data_dir)
    raw = feed.payment_stream(spark, data_dir, files_per_batch).withColumn(PAYMENT_TIME, parse_time("payment_date"))
    ruled = raw.withColumn("rule", payment_rejection(F.col(PAYMENT_TIME)))
    clean = (ruled.filter(F.col("rule").isNull())
             .withWatermark(PAYMENT_TIME, feed.REDELIVERY)
             .dropDuplicatesWithinWatermark(["payment_id"])
             .withColumn("payment_date", F.col(PAYMENT_TIME))
             .select(*PAYMENT_COLUMNS))
    quarantine = ruled.filter(F.col("rule").isNotNull()).select(*PAYMENT_COLUMNS, "rule")
    feed.run_available(quarantine.writeStream.format("parquet").option("path", f"{folder}/quarantine"),
                       f"{folder}/_checkpoints/quarantine")
    feed.run_available(clean.writeStream.format("parquet").option("path", f"{folder}/clean"),
                       f"{folder}/_checkpoints/clean")
    return spark.read.parquet(f"{folder}/clean")


def streaming_daily_fraud_summary(spark: SparkSession, data_dir: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Per-day payments and frauds on the live feed, late and repeated deliveries tolerated."""
    folder = job_dir(spark, "streaming_daily_fraud_summary", data_dir)
    rows = feed.valid_payments(feed.payment_stream(spark, data_dir, files_per_batch))
    agg = (rows.groupBy(F.window(PAYMENT_TIME, "1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"))
           .select(F.to_date(F.col("w.start")).alias("payment_day"), "rows", "frauds"))
    feed.run_available(agg.writeStream.outputMode("update").foreachBatch(feed.update_log(f"{folder}/updates")),
                       f"{folder}/_checkpoints/agg")
    final = feed.latest_rows(spark, f"{folder}/updates", ["payment_day"])
    return final.select("payment_day", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"))


def streaming_merchant_hourly(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments, frauds, amount and 3-D Secure share per merchant and hour on the live feed.

    The hot merchant's hour is one aggregation key with map-side partial
    counts, so its volume costs no more than any other key's.
    """
    folder = job_dir(spark, "streaming_merchant_hourly", data_dir)
    rows = feed.valid_payments(feed.payment_stream(spark, data_dir, files_per_batch))
    agg = (rows.groupBy("merchant_id", F.window(PAYMENT_TIME, "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"),
                F.sum("price").alias("amount"),
                F.count_if(F.col("is_threeds") == 1).cast("long").alias("_threeds"))
           .select("merchant_id", F.col("w.start").alias("window_start"), "rows", "frauds", "amount", "_threeds"))
    feed.run_available(agg.writeStream.outputMode("update").foreachBatch(feed.update_log(f"{folder}/updates")),
                       f"{folder}/_checkpoints/agg")
    final = feed.latest_rows(spark, f"{folder}/updates", ["merchant_id", "window_start"])
    return final.select("merchant_id", "window_start", "rows", "frauds", "amount",
                        (F.col("_threeds") / F.col("rows")).alias("threeds_share"))


def streaming_decision_bands(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Block / review / allow counts per model version and payment hour on the live scoring output."""
    folder = job_dir(spark, "streaming_decision_bands", data_dir)
    scores = (feed.score_stream(spark, data_dir, files_per_batch)
              .filter(F.col("fraud_probability").isNotNull())
              .withWatermark("payment_date", feed.SCORE_LATENESS)
              .dropDuplicatesWithinWatermark(["payment_id", "model_version"]))
    agg = (scores.groupBy("model_version", F.window("payment_date", "1 hour").alias("w"),
                          feed.band(F.col("fraud_probability")).alias("band"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"))
           .select("model_version", F.col("w.start").alias("window_start"), "band", "rows", "frauds"))
    feed.run_available(agg.writeStream.outputMode("update").foreachBatch(feed.update_log(f"{folder}/updates")),
                       f"{folder}/_checkpoints/agg")
    return feed.latest_rows(spark, f"{folder}/updates", ["model_version", "window_start", "band"])


__all__ = ["streaming_ingest_payments", "streaming_daily_fraud_summary",
           "streaming_merchant_hourly", "streaming_decision_bands"]
