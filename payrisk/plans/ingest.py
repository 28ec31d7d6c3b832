"""Batch ingest of the raw feed and the scoring output, and the out-of-time split tables.

Each job validates rows against explicit rules, sends rejected rows to a
quarantine table with the rule they broke, drops repeated deliveries and
writes the clean table once for each state of its input, so a rerun or a restart after
a failure leaves exactly one copy of every row, and a grown table is read anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import result_dir
from payrisk.sources import sinks
from payrisk.sources.tables import (
    MODEL_SCORES_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENT_TIME,
    clean_payments,
    cutoff_time,
    distinct_payments,
    parse_time,
    read_model_scores,
    read_payments,
    read_payments_csv,
)


def payment_rejection(time_col: Column) -> Column:
    """The first rule a raw payment row breaks, or null when it is accepted."""
    label = F.col("is_fraud_transaction")
    price = F.col("price")
    return (F.when(F.col("payment_date").isNull(), F.lit("null_payment_date"))
            .when(time_col.isNull(), F.lit("bad_payment_date"))
            .when(label.isNull() | ~label.isin(0, 1), F.lit("label_not_binary"))
            .when(price.isNull() | (price < 0), F.lit("bad_price")))


def split_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) distinct rows; accepted rows carry ``payment_date`` as a timestamp.

    Copies of a row break the same rule, so rows are judged first and each side drops its own repeats.
    """
    d = raw.withColumn(PAYMENT_TIME, parse_time("payment_date"))
    d = d.withColumn("_rule", payment_rejection(F.col(PAYMENT_TIME)))
    accepted = distinct_payments(d.filter(F.col("_rule").isNull()).withColumn("payment_date", F.col(PAYMENT_TIME)).select(*PAYMENT_COLUMNS))
    rejected = distinct_payments(d.filter(F.col("_rule").isNotNull()).select(*PAYMENT_COLUMNS, F.col("_rule").alias("rule")))
    return accepted.withColumn("payment_day", F.to_date("payment_date")), rejected


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine, deduplicate and write the clean feed partitioned by payment day."""
    folder = result_dir(spark, "ingest_payments", data_dir, "payments")
    ledger = f"{folder}/_ledger"
    accepted, rejected = split_payments(read_payments(spark, data_dir))
    sinks.write_unit(spark, rejected, folder, ledger, "quarantine")
    clean = sinks.write_unit(spark, accepted, folder, ledger, "clean", partition_by=["payment_day"])
    return spark.read.parquet(clean).select(*PAYMENT_COLUMNS)


def ingest_payments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same from ``payments.csv``, headed CSV files; rows with a field that does not fit its type are rejected too."""
    folder = result_dir(spark, "ingest_payments_csv", data_dir, "payments", ending=".csv")
    ledger = f"{folder}/_ledger"
    raw = read_payments_csv(spark, f"{data_dir.rstrip('/')}/payments.csv")
    accepted, rejected = split_payments(raw.where("misfit IS NULL").drop("misfit"))
    misfits = raw.where("misfit IS NOT NULL").distinct().select(*PAYMENT_COLUMNS, F.lit("bad_type").alias("rule"))
    sinks.write_unit(spark, rejected.unionByName(misfits), folder, ledger, "quarantine")
    clean = sinks.write_unit(spark, accepted, folder, ledger, "clean", partition_by=["payment_day"])
    return spark.read.parquet(clean).select(*PAYMENT_COLUMNS)


def score_rejection() -> Column:
    p, d = F.col("fraud_probability"), F.col("final_prediction")
    return (F.when(p.isNull(), F.lit("null_score"))
            .when((p < 0) | (p > 1), F.lit("score_out_of_range"))
            .when(d.isNull() | ~d.isin(0, 1), F.lit("decision_not_binary")))


def ingest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scoring rows; rows without a usable score or decision go to quarantine."""
    folder = result_dir(spark, "ingest_model_scores", data_dir, "model_scores")
    ledger = f"{folder}/_ledger"
    cols = [f.name for f in MODEL_SCORES_SCHEMA.fields]
    d = read_model_scores(spark, data_dir).dropDuplicates(["payment_id", "model_version"]) \
        .withColumn("_rule", score_rejection())
    sinks.write_unit(spark, d.filter(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule"),
                     folder, ledger, "quarantine")
    clean = sinks.write_unit(spark, d.filter(F.col("_rule").isNull()).select(*cols), folder, ledger, "clean")
    return spark.read.schema(MODEL_SCORES_SCHEMA).parquet(clean)


def write_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training (before the cutoff) and test sets, all payment columns, and list the split."""
    folder = result_dir(spark, "write_time_split", data_dir, "payments")
    ledger = f"{folder}/_ledger"
    valid = clean_payments(read_payments(spark, data_dir)).select(*PAYMENT_COLUMNS)
    train = sinks.write_unit(spark, valid.filter(F.col("payment_date") < cutoff_time()), folder, ledger, "train")
    test = sinks.write_unit(spark, valid.filter(F.col("payment_date") >= cutoff_time()), folder, ledger, "test")

    def listed(path: str, name: str) -> DataFrame:
        return spark.read.parquet(path).select("payment_id", F.col("payment_date").alias("payment_time"),
                                               "is_fraud_transaction", F.lit(name).alias("split"))

    return listed(train, "train").unionByName(listed(test, "test"))
