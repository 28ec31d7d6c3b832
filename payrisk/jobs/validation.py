"""Data-set profiles, split validation, data quality and merchant summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.stats import ratio_or_null
from payrisk.jobs.common import VALID_PAYMENTS_SQL, payments
from payrisk.operators import entity, history, validation as va, velocity
from payrisk.operators.skew import number_keys
from payrisk.sources.sinks import written
from payrisk.sources.tables import distinct_payments, parse_time, read_payments

# ---------------------------------------------------------------- data set profile


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, fraud count and rate, time range and width of the payment data set."""
    raw = read_payments(spark, data_dir)
    d = distinct_payments(raw)
    t = parse_time("payment_date")
    return d.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"),
                 F.min(t).alias("first_time"), F.max(t).alias("last_time")).select(
        "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"), "first_time", "last_time",
        F.lit(len(raw.columns)).cast("long").alias("columns"))


DATASET_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_fraud_transaction = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE is_fraud_transaction = 1) / count(*) AS fraud_rate,
  CAST(min(try_strptime(payment_date, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) AS first_time,
  CAST(max(try_strptime(payment_date, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) AS last_time,
  CAST(33 AS BIGINT) AS columns
FROM d
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and their share per label value (repeated deliveries once)."""
    d = distinct_payments(read_payments(spark, data_dir))
    counts = d.groupBy("is_fraud_transaction").agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value, so the whole-table window over them is tiny.
    return counts.select("is_fraud_transaction", "rows",
                         (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT is_fraud_transaction, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY 1
"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per payment day (UTC), with the day's side of the split."""
    p = payments(spark, data_dir)
    day = F.to_date("payment_time")
    return (p.groupBy(day.alias("payment_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"))
            .select("payment_day", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
                    F.when(F.col("payment_day") < F.to_date(F.lit("2024-09-01")), F.lit("train"))
                    .otherwise(F.lit("test")).alias("split")))


DAILY_FRAUD_TREND_SQL = VALID_PAYMENTS_SQL + """
SELECT CAST(payment_time AS DATE) AS payment_day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_fraud_transaction = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE is_fraud_transaction = 1) / count(*) AS fraud_rate,
  CASE WHEN CAST(payment_time AS DATE) < DATE '2024-09-01' THEN 'train' ELSE 'test' END AS split
FROM v GROUP BY 1, 5
"""

# ---------------------------------------------------------------- out-of-time split


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    p = payments(spark, data_dir).select("payment_time", "is_fraud_transaction")
    return va.with_checks(va.split_summary(p))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range, rows, frauds and fraud rate of the training and test periods."""
    return va.split_profile(payments(spark, data_dir))


SPLIT_PROFILE_SQL = VALID_PAYMENTS_SQL + """
SELECT CASE WHEN payment_time < TIMESTAMP '2024-09-01 00:00:00' THEN 'train' ELSE 'test' END AS split,
  min(payment_time) AS first_time, max(payment_time) AS last_time, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_fraud_transaction = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE is_fraud_transaction = 1) / count(*) AS fraud_rate
FROM v GROUP BY 1
"""

_SPLIT_SQL = VALID_PAYMENTS_SQL + """
, s AS (
  SELECT count(*) FILTER (WHERE payment_time < TIMESTAMP '2024-09-01') AS train_rows,
    count(*) FILTER (WHERE payment_time >= TIMESTAMP '2024-09-01') AS test_rows,
    count(*) FILTER (WHERE payment_time < TIMESTAMP '2024-09-01' AND is_fraud_transaction = 1) AS train_frauds,
    count(*) FILTER (WHERE payment_time >= TIMESTAMP '2024-09-01' AND is_fraud_transaction = 1) AS test_frauds,
    max(payment_time) FILTER (WHERE payment_time < TIMESTAMP '2024-09-01') AS last_train_time,
    min(payment_time) FILTER (WHERE payment_time >= TIMESTAMP '2024-09-01') AS first_test_time,
    max(payment_time) FILTER (WHERE payment_time >= TIMESTAMP '2024-09-01') AS last_test_time
  FROM v
), c AS (
  SELECT *, CASE WHEN train_rows > 0 THEN train_frauds / train_rows END AS train_fraud_rate,
    CASE WHEN test_rows > 0 THEN test_frauds / test_rows END AS test_fraud_rate,
    epoch_us(first_test_time - last_train_time) / 3600000000.0 AS gap_hours,
    CAST(floor(epoch_us(last_test_time - first_test_time) / 86400000000.0) AS BIGINT) AS test_days
  FROM s
), k AS (
  SELECT *, CASE WHEN train_fraud_rate > 0 THEN test_fraud_rate / train_fraud_rate - 1 END AS drift FROM c
)
"""


def temporal_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every training payment precedes every test payment, and the gap in hours."""
    return _checked(spark, data_dir).select("last_train_time", "first_test_time", "gap_hours", "passed")


TEMPORAL_SEPARATION_SQL = _SPLIT_SQL + """
SELECT last_train_time, first_test_time, gap_hours, coalesce(last_train_time < first_test_time, false) AS passed FROM k
"""


def test_period_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the test period in whole days and its payments and frauds per day."""
    c = _checked(spark, data_dir)
    return c.select("test_days", F.col("test_rows"), F.col("test_frauds"),
                    ratio_or_null(F.col("test_rows"), F.col("test_days")).alias("rows_per_day"),
                    ratio_or_null(F.col("test_frauds"), F.col("test_days")).alias("frauds_per_day"))


TEST_PERIOD_RATES_SQL = _SPLIT_SQL + """
SELECT test_days, CAST(test_rows AS BIGINT) AS test_rows, CAST(test_frauds AS BIGINT) AS test_frauds,
  CASE WHEN test_days > 0 THEN test_rows / test_days END AS rows_per_day,
  CASE WHEN test_days > 0 THEN test_frauds / test_days END AS frauds_per_day
FROM k
"""


def label_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of the fraud rate from training to test; stable below 30%."""
    return _checked(spark, data_dir).select("train_fraud_rate", "test_fraud_rate", "drift", "stable")


LABEL_RATE_DRIFT_SQL = _SPLIT_SQL + """
SELECT train_fraud_rate, test_fraud_rate, drift, coalesce(abs(drift) < 0.3, false) AS stable FROM k
"""


def validate_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split check as a (check, value, passed) row, with the overall verdict.

    Reads the raw feed, not a feature table.
    """
    return va.check_rows(_checked(spark, data_dir))


VALIDATE_OUT_OF_TIME_SQL = _SPLIT_SQL + """
, r AS (
  SELECT *, coalesce(gap_hours > 0, false) AS sep_ok, coalesce(abs(drift) < 0.3, false) AS drift_ok FROM k
)
SELECT 'train_rows' AS "check", CAST(train_rows AS DOUBLE) AS value, CAST(NULL AS BOOLEAN) AS passed FROM r
UNION ALL SELECT 'test_rows', test_rows, NULL FROM r
UNION ALL SELECT 'train_frauds', train_frauds, NULL FROM r
UNION ALL SELECT 'test_frauds', test_frauds, NULL FROM r
UNION ALL SELECT 'train_fraud_rate', train_fraud_rate, NULL FROM r
UNION ALL SELECT 'test_fraud_rate', test_fraud_rate, NULL FROM r
UNION ALL SELECT 'separation_hours', gap_hours, sep_ok FROM r
UNION ALL SELECT 'test_days', test_days, NULL FROM r
UNION ALL SELECT 'label_rate_drift', drift, drift_ok FROM r
UNION ALL SELECT 'verdict', CASE WHEN sep_ok AND drift_ok THEN 1.0 ELSE 0.0 END, sep_ok AND drift_ok FROM r
"""


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate over fraud payments in the training period."""
    s = _checked(spark, data_dir)
    return s.select(F.col("train_rows"), F.col("train_frauds"),
                    ratio_or_null(F.col("train_rows") - F.col("train_frauds"), F.col("train_frauds")).alias("weight"))


POSITIVE_CLASS_WEIGHT_SQL = _SPLIT_SQL + """
SELECT CAST(train_rows AS BIGINT) AS train_rows, CAST(train_frauds AS BIGINT) AS train_frauds,
  CASE WHEN train_frauds > 0 THEN (train_rows - train_frauds) / train_frauds END AS weight
FROM k
"""

# ---------------------------------------------------------------- data quality

QUALITY_RULES = ("rows_read", "repeated_rows", "null_payment_date", "bad_payment_date", "label_not_binary",
                 "bad_price", "zero_price", "null_email", "email_not_trimmed", "null_card", "foreign_card",
                 "null_city", "register_after_payment")


def payment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw feed breaking each data-quality rule (repeats counted each time)."""
    raw = read_payments(spark, data_dir)
    t = parse_time("payment_date")
    reg = parse_time("merchant_register_date")
    label = F.col("is_fraud_transaction")
    email = F.col("buyer_email")
    conds = {
        "null_payment_date": F.col("payment_date").isNull(),
        "bad_payment_date": F.col("payment_date").isNotNull() & t.isNull(),
        "label_not_binary": label.isNull() | ~label.isin(0, 1),
        "bad_price": F.col("price").isNull() | (F.col("price") < 0),
        "zero_price": F.col("price") == 0,
        "null_email": email.isNull(),
        "email_not_trimmed": email.rlike(r"^\s|\s$"),
        "null_card": F.col("bin_number").isNull() | F.col("last_four_digits").isNull(),
        "foreign_card": F.col("card_type").isNull(),
        "null_city": F.col("buyer_city").isNull(),
        "register_after_payment": reg.isNotNull() & t.isNotNull() & (reg > t),
    }
    wide = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                   (F.count(F.lit(1)) - F.count_distinct("payment_id")).alias("repeated_rows"),
                   *[F.count_if(F.coalesce(c, F.lit(False))).cast("long").alias(n) for n, c in conds.items()])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in QUALITY_RULES])
    return wide.select(F.inline(rows))


PAYMENT_QUALITY_REPORT_SQL = """
WITH p AS (SELECT *, try_strptime(payment_date, '%Y-%m-%d %H:%M:%S') AS t,
                  try_strptime(merchant_register_date, '%Y-%m-%d %H:%M:%S') AS reg FROM payments),
w AS (
  SELECT count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_rows,
    count(*) FILTER (WHERE payment_date IS NULL) AS null_payment_date,
    count(*) FILTER (WHERE payment_date IS NOT NULL AND t IS NULL) AS bad_payment_date,
    count(*) FILTER (WHERE is_fraud_transaction IS NULL OR is_fraud_transaction NOT IN (0, 1)) AS label_not_binary,
    count(*) FILTER (WHERE price IS NULL OR price < 0) AS bad_price,
    count(*) FILTER (WHERE price = 0) AS zero_price,
    count(*) FILTER (WHERE buyer_email IS NULL) AS null_email,
    count(*) FILTER (WHERE regexp_matches(buyer_email, '^\\s|\\s$')) AS email_not_trimmed,
    count(*) FILTER (WHERE bin_number IS NULL OR last_four_digits IS NULL) AS null_card,
    count(*) FILTER (WHERE card_type IS NULL) AS foreign_card,
    count(*) FILTER (WHERE buyer_city IS NULL) AS null_city,
    count(*) FILTER (WHERE reg IS NOT NULL AND t IS NOT NULL AND reg > t) AS register_after_payment
  FROM p
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM w UNPIVOT (rows FOR rule IN (
  rows_read, repeated_rows, null_payment_date, bad_payment_date, label_not_binary, bad_price, zero_price,
  null_email, email_not_trimmed, null_card, foreign_card, null_city, register_after_payment))
"""

# ---------------------------------------------------------------- merchants


def merchant_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, fraud, prices, distinct customers and active period per merchant."""
    p = payments(spark, data_dir).select("merchant_id", "payment_time", "price", "is_fraud_transaction",
                                         "buyer_email")
    stats = p.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"),
        F.avg("price").alias("avg_price"), F.min("payment_time").alias("first_time"),
        F.max("payment_time").alias("last_time"))
    customers = (p.select("merchant_id", "buyer_email").distinct()
                 .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("unique_customers")))
    return stats.join(customers, "merchant_id").select(
        "merchant_id", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"), "avg_price",
        "unique_customers", "first_time", "last_time")


MERCHANT_FRAUD_SUMMARY_SQL = VALID_PAYMENTS_SQL + """
SELECT merchant_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_fraud_transaction = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE is_fraud_transaction = 1) / count(*) AS fraud_rate, avg(price) AS avg_price,
  CAST(count(DISTINCT buyer_email) + max(CASE WHEN buyer_email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_customers,
  min(payment_time) AS first_time, max(payment_time) AS last_time
FROM v GROUP BY merchant_id
"""

# Relative standard deviation of the distinct-count sketch.
DISTINCT_SKETCH_RSD = 0.01


def approx_merchant_unique_customers(spark: SparkSession, data_dir: str,
                                     rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Sketch estimate of distinct buyer emails per merchant (null counts as one value).

    A HyperLogLog++ sketch per merchant: constant memory per group and
    mergeable partial aggregates, so the hot merchant costs the same as any other.
    """
    p = payments(spark, data_dir).select("merchant_id", "buyer_email")
    return p.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.approx_count_distinct("buyer_email", rsd)
         + F.max(F.col("buyer_email").isNull().cast("long"))).cast("double").alias("unique_customers_estimate"))

# ---------------------------------------------------------------- leakage

# Features whose future sensitivity is measured, by the job that defines them.
LEAKAGE_FEATURES = ("email_has_prior_fraud_count", "card_has_prior_fraud_count", "merchant_fraud_rate",
                    "email_txn_last_1h", "email_amount_last_24h", "email_total_txn_count", "email_avg_price",
                    "email_unique_merchants", "card_total_txn_count", "merchant_unique_customers",
                    "email_unique_cards")
AUDITED_COLUMNS = ("payment_id", "payment_time", "is_fraud_transaction", "price", "buyer_email", "card_identifier", "merchant_id")


def audited_features(p: DataFrame) -> DataFrame:
    """The audited features of each payment of ``p``, built from ``p`` alone."""
    base = p.select(*AUDITED_COLUMNS)
    parts = [
        history.prior_fraud_counts(base, {"email_has_prior_fraud_count": "buyer_email",
                                          "card_has_prior_fraud_count": "card_identifier"}),
        history.merchant_fraud_rate(base).select("payment_id", "merchant_fraud_rate"),
        velocity.email_velocity(base, advanced=False).select("payment_id", "email_txn_last_1h",
                                                             "email_amount_last_24h"),
        entity.email_profile(base, advanced=False).select("payment_id", "email_total_txn_count",
                                                          "email_avg_price", "email_unique_merchants"),
        entity.card_profile(base, advanced=False).select("payment_id", "card_total_txn_count"),
        entity.merchant_profile(base).select("payment_id", "merchant_unique_customers"),
        entity.link_degrees(base).select("payment_id", "email_unique_cards"),
    ]
    return history.join_on_id(parts).select("payment_id", *LEAKAGE_FEATURES)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training payments whose feature values change when test-period payments are removed.

    The columns that the features need are cleaned and written once, with numbers for emails and cards; both builds read them.
    """
    cleaned = written(payments(spark, data_dir).select(*AUDITED_COLUMNS), "cleaned-payments")
    p = written(number_keys(cleaned, ["buyer_email", "card_identifier"], "payment_id"), "audited-payments")
    train = p.filter(F.col("payment_time") < F.to_timestamp(F.lit("2024-09-01 00:00:00")))
    full = audited_features(p)
    only_train = audited_features(train)
    return va.changed_rows(only_train, full, list(LEAKAGE_FEATURES))

