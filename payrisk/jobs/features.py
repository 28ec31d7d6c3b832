"""Per-payment feature jobs: one feature family per job, keyed by payment_id.

Each job reads the payment feed, keeps distinct payments with a valid time and
returns one row per payment.  The ``*_SQL`` constants state the same result in
DuckDB SQL over a ``payments`` view; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.rowwise import (
    WEEKEND_FROM_ADVANCED,
    calendar_columns,
    card_columns,
    day_of_week,
    flag,
    merchant_geo_columns,
    price_columns,
)
from payrisk.jobs.common import VALID_PAYMENTS_SQL, payments
from payrisk.operators import entity, history, velocity
from payrisk.operators.identifiers import IDENTIFIER_COLUMNS, drop_identifiers as drop_ids
from payrisk.sources.sinks import written
from payrisk.sources.tables import read_fraud_reports

# ---------------------------------------------------------------- row features


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and time-of-day flags, with the v2 and advanced weekend rules."""
    p = payments(spark, data_dir)
    cols = calendar_columns("payment_time", advanced=True)
    cols["is_weekend_advanced"] = flag(day_of_week("payment_time") >= WEEKEND_FROM_ADVANCED)
    order = ["hour", "day_of_week", "day_of_month", "month", "is_weekend", "is_weekend_advanced",
             "is_night", "is_business_hours", "is_late_night"]
    return p.select("payment_id", "payment_time", *[cols[c].alias(c) for c in order])


CALENDAR_FEATURES_SQL = VALID_PAYMENTS_SQL + """
SELECT payment_id, payment_time,
  CAST(hour(payment_time) AS TINYINT) AS hour,
  CAST(isodow(payment_time) AS TINYINT) AS day_of_week,
  CAST(day(payment_time) AS TINYINT) AS day_of_month,
  CAST(month(payment_time) AS TINYINT) AS month,
  CAST(isodow(payment_time) >= 6 AS TINYINT) AS is_weekend,
  CAST(isodow(payment_time) >= 5 AS TINYINT) AS is_weekend_advanced,
  CAST(hour(payment_time) < 6 AS TINYINT) AS is_night,
  CAST(hour(payment_time) BETWEEN 9 AND 17 AS TINYINT) AS is_business_hours,
  CAST(hour(payment_time) >= 22 OR hour(payment_time) < 6 AS TINYINT) AS is_late_night
FROM v
"""


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price transforms and price / instalment flags."""
    p = payments(spark, data_dir)
    cols = price_columns(advanced=True)
    order = ["price_log", "price_sqrt", "txn_per_price", "is_round_price", "has_installment",
             "is_micro_txn", "is_large_txn", "price_band"]
    return p.select("payment_id", "price", *[cols[c].alias(c) for c in order])


PRICE_FEATURES_SQL = VALID_PAYMENTS_SQL + """
SELECT payment_id, price,
  CASE WHEN price > -1 THEN ln(1 + price) END AS price_log,
  CASE WHEN price >= 0 THEN sqrt(price) END AS price_sqrt,
  1.0 / (price + 1e-9) AS txn_per_price,
  CAST(price > 0 AND price % 100 = 0 AS TINYINT) AS is_round_price,
  CAST(installment > 1 AS TINYINT) AS has_installment,
  CAST(price < 50 AS TINYINT) AS is_micro_txn,
  CAST(price > 5000 AS TINYINT) AS is_large_txn,
  CAST(floor(price / 500) AS DOUBLE) AS price_band
FROM v
"""


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card key, BIN prefixes and the foreign-card flag."""
    p = payments(spark, data_dir)
    cols = card_columns()
    return p.select("payment_id", *[cols[c].alias(c) for c in
                                    ["card_identifier", "bin_first_2", "bin_first_4", "is_foreign_card"]])


CARD_FEATURES_SQL = VALID_PAYMENTS_SQL + """
SELECT payment_id, card_identifier, bin_first_2, bin_first_4,
  CAST(card_type IS NULL AS TINYINT) AS is_foreign_card
FROM v
"""


def merchant_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant age at payment time and cross-border / foreign-buyer flags."""
    p = payments(spark, data_dir)
    cols = merchant_geo_columns(advanced=True)
    return p.select("payment_id", *[cols[c].alias(c) for c in
                                    ["merchant_age_days", "is_new_merchant", "is_cross_border", "is_foreign_buyer"]])


MERCHANT_GEO_FEATURES_SQL = VALID_PAYMENTS_SQL + """
, g AS (
  SELECT *, CAST(trunc(epoch_us(payment_time - CAST(try_strptime(merchant_register_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))
                 / 86400000000.0) AS BIGINT) AS age FROM v
)
SELECT payment_id, age AS merchant_age_days,
  CAST(age < 30 AS TINYINT) AS is_new_merchant,
  CAST(buyer_city <> merchant_city AS TINYINT) AS is_cross_border,
  CAST(buyer_country <> 'Turkey' AS TINYINT) AS is_foreign_buyer
FROM g
"""


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without personal data or identifiers; payment_date as a timestamp."""
    p = payments(spark, data_dir).drop("payment_time", "card_identifier", "bin_first_2", "bin_first_4")
    return drop_ids(p, [*IDENTIFIER_COLUMNS])


DROP_IDENTIFIERS_SQL = VALID_PAYMENTS_SQL + """
SELECT payment_time AS payment_date, is_fraud_transaction, price, installment, is_threeds, payment_source_id,
  payment_channel, payment_group, payment_currency, payment_type, bin_number, card_type, card_family,
  card_association, buyer_city, buyer_country, merchant_id, merchant_register_date,
  merchant_work_beginning_date, merchant_type, merchant_company_type, merchant_source_name,
  merchant_segment, merchant_city, merchant_onboarding_source, blockage_day_count, settlement_period
FROM v
"""

# ---------------------------------------------------------------- history


def prior_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds on earlier payments of the same merchant, email, card, BIN prefix and city."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "is_fraud_transaction",
                                         *history.PRIOR_FRAUD_KEYS.values())
    out = history.ever_fraud_flags(history.prior_fraud_counts(p))
    return out.select("payment_id", *history.PRIOR_FRAUD_KEYS, "email_ever_fraud", "card_ever_fraud")


_PRIOR = "coalesce(sum(is_fraud_transaction) OVER (PARTITION BY {k} ORDER BY payment_time, payment_id " \
         "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

PRIOR_FRAUD_COUNTS_SQL = VALID_PAYMENTS_SQL + f"""
, h AS (
  SELECT payment_id,
    CAST({_PRIOR.format(k='merchant_id')} AS BIGINT) AS merchant_historic_fraud_count,
    CAST({_PRIOR.format(k='buyer_email')} AS BIGINT) AS email_has_prior_fraud_count,
    CAST({_PRIOR.format(k='card_identifier')} AS BIGINT) AS card_has_prior_fraud_count,
    CAST({_PRIOR.format(k='bin_first_4')} AS BIGINT) AS bin_historic_fraud_count,
    CAST({_PRIOR.format(k='buyer_city')} AS BIGINT) AS city_historic_fraud_count
  FROM v
)
SELECT *, CAST(email_has_prior_fraud_count > 0 AS TINYINT) AS email_ever_fraud,
  CAST(card_has_prior_fraud_count > 0 AS TINYINT) AS card_ever_fraud
FROM h
"""


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant's fraud rate so far: prior frauds over prior payments plus one."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "is_fraud_transaction", "merchant_id")
    out = history.merchant_fraud_rate(p)
    return out.select("payment_id", "merchant_id", "prior_txn_count", "prior_fraud_count", "merchant_fraud_rate")


MERCHANT_FRAUD_RATE_SQL = VALID_PAYMENTS_SQL + """
, h AS (
  SELECT payment_id, merchant_id,
    CAST(count(*) OVER (PARTITION BY merchant_id ORDER BY payment_time, payment_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS prior_txn_count,
    CAST(coalesce(sum(is_fraud_transaction) OVER (PARTITION BY merchant_id ORDER BY payment_time, payment_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prior_fraud_count
  FROM v
)
SELECT *, prior_fraud_count / (prior_txn_count + 1.0) AS merchant_fraud_rate FROM h
"""


def point_in_time_email_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free email statistics over the email's earlier payments only."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "price", "buyer_email",
                                         "merchant_id", "card_identifier")
    out = history.point_in_time_stats(p, "buyer_email", "email_prior")
    return out.select("payment_id", "email_prior_txn_count", "email_prior_avg_price",
                      "email_prior_unique_merchants", "email_prior_unique_cards")


POINT_IN_TIME_EMAIL_STATS_SQL = VALID_PAYMENTS_SQL + """
SELECT a.payment_id,
  CAST(count(b.payment_id) AS BIGINT) AS email_prior_txn_count,
  avg(b.price) AS email_prior_avg_price,
  CAST(count(DISTINCT b.merchant_id) AS BIGINT) AS email_prior_unique_merchants,
  CAST(count(DISTINCT CASE WHEN b.payment_id IS NOT NULL THEN coalesce(b.card_identifier, '<null>') END) AS BIGINT)
    AS email_prior_unique_cards
FROM v a LEFT JOIN v b
  ON a.buyer_email IS NOT DISTINCT FROM b.buyer_email
 AND (b.payment_time < a.payment_time OR (b.payment_time = a.payment_time AND b.payment_id < a.payment_id))
GROUP BY a.payment_id
"""

# ---------------------------------------------------------------- velocity


def email_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other payments and money of the same email in the last 1, 6 and 24 hours."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "price", "buyer_email")
    return velocity.email_velocity(p).select(
        "payment_id", "email_txn_last_1h", "email_txn_last_6h", "email_txn_last_24h",
        "email_amount_last_24h", "email_high_velocity_1h")


def _rolling_count(key: str, seconds: int) -> str:
    return (f"count(*) OVER (PARTITION BY {key} ORDER BY epoch_us(payment_time) "
            f"RANGE BETWEEN {seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW) - 1")


def _rolling_sum(key: str, seconds: int) -> str:
    return (f"coalesce(sum(price) OVER (PARTITION BY {key} ORDER BY epoch_us(payment_time) "
            f"RANGE BETWEEN {seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW), 0) - price")


EMAIL_VELOCITY_SQL = VALID_PAYMENTS_SQL + f"""
, r AS (
  SELECT payment_id,
    CAST({_rolling_count('buyer_email', 3600)} AS BIGINT) AS email_txn_last_1h,
    CAST({_rolling_count('buyer_email', 6 * 3600)} AS BIGINT) AS email_txn_last_6h,
    CAST({_rolling_count('buyer_email', 24 * 3600)} AS BIGINT) AS email_txn_last_24h,
    {_rolling_sum('buyer_email', 24 * 3600)} AS email_amount_last_24h
  FROM v
)
SELECT *, CAST(email_txn_last_1h > 5 AS TINYINT) AS email_high_velocity_1h FROM r
"""


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other payments and money of the same card in the last hour and day."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "price", "card_identifier")
    v = velocity.card_velocity(p)
    return (p.select("payment_id", "card_identifier").join(v, "payment_id")
            .select("payment_id", "card_identifier", "card_txn_last_1h", "card_txn_last_24h",
                    "card_amount_last_1h", "card_high_velocity_1h"))


CARD_VELOCITY_SQL = VALID_PAYMENTS_SQL + f"""
, r AS (
  SELECT payment_id, card_identifier,
    CAST({_rolling_count('card_identifier', 3600)} AS BIGINT) AS card_txn_last_1h,
    CAST({_rolling_count('card_identifier', 24 * 3600)} AS BIGINT) AS card_txn_last_24h,
    {_rolling_sum('card_identifier', 3600)} AS card_amount_last_1h
  FROM v
)
SELECT *, CAST(card_txn_last_1h > 3 AS TINYINT) AS card_high_velocity_1h FROM r
"""


def merchant_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other payments of the merchant in the last hour, also per unit of price."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "price", "merchant_id")
    v = velocity.merchant_velocity(p)
    return (p.select("payment_id", "merchant_id").join(v, "payment_id")
            .select("payment_id", "merchant_id", "merchant_txn_last_1h", "merchant_txn_per_price_1h"))


MERCHANT_VELOCITY_SQL = VALID_PAYMENTS_SQL + f"""
, r AS (
  SELECT payment_id, merchant_id, price,
    CAST({_rolling_count('merchant_id', 3600)} AS BIGINT) AS merchant_txn_last_1h
  FROM v
)
SELECT payment_id, merchant_id, merchant_txn_last_1h, merchant_txn_last_1h / (price + 1e-9) AS merchant_txn_per_price_1h
FROM r
"""

# ---------------------------------------------------------------- entity statistics


def email_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period statistics of each payment's email copied onto the payment."""
    p = payments(spark, data_dir).select("payment_id", "price", "buyer_email", "merchant_id")
    return entity.email_profile(p).select(
        "payment_id", "email_total_txn_count", "email_avg_price", "email_std_price",
        "email_unique_merchants", "is_new_email", "price_deviation_from_avg", "email_price_cv")


EMAIL_PROFILE_STATS_SQL = VALID_PAYMENTS_SQL + """
, e AS (
  SELECT buyer_email, count(payment_id) AS n, avg(price) AS m, stddev_samp(price) AS s,
         count(DISTINCT merchant_id) AS um
  FROM v GROUP BY buyer_email
)
SELECT v.payment_id, CAST(e.n AS BIGINT) AS email_total_txn_count, e.m AS email_avg_price,
  e.s AS email_std_price, CAST(e.um AS BIGINT) AS email_unique_merchants,
  CAST(e.n = 1 AS TINYINT) AS is_new_email,
  abs(v.price - e.m) / (e.m + 1e-9) AS price_deviation_from_avg,
  e.s / (e.m + 1e-9) AS email_price_cv
FROM v JOIN e ON v.buyer_email IS NOT DISTINCT FROM e.buyer_email
"""


def card_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period card and BIN-prefix counts copied onto the payment."""
    p = payments(spark, data_dir).select("payment_id", "card_identifier", "bin_first_4", "merchant_id")
    return entity.card_profile(p).select(
        "payment_id", "card_total_txn_count", "card_unique_merchants", "is_new_card", "bin_total_txn_count")


CARD_PROFILE_STATS_SQL = VALID_PAYMENTS_SQL + """
, c AS (SELECT card_identifier, count(*) AS n, count(DISTINCT merchant_id) AS um FROM v GROUP BY 1),
b AS (SELECT bin_first_4, count(*) AS n FROM v GROUP BY 1)
SELECT v.payment_id, CAST(c.n AS BIGINT) AS card_total_txn_count, CAST(c.um AS BIGINT) AS card_unique_merchants,
  CAST(c.n = 1 AS TINYINT) AS is_new_card, CAST(b.n AS BIGINT) AS bin_total_txn_count
FROM v JOIN c ON v.card_identifier IS NOT DISTINCT FROM c.card_identifier
JOIN b ON v.bin_first_4 = b.bin_first_4
"""


def merchant_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period merchant price mean and distinct customers copied onto the payment."""
    p = payments(spark, data_dir).select("payment_id", "price", "buyer_email", "merchant_id")
    return entity.merchant_profile(p).select(
        "payment_id", "merchant_id", "merchant_avg_price", "merchant_unique_customers",
        "price_deviation_from_merchant_avg")


MERCHANT_PROFILE_STATS_SQL = VALID_PAYMENTS_SQL + """
, m AS (
  SELECT merchant_id, avg(price) AS ap,
         count(DISTINCT buyer_email) + max(CASE WHEN buyer_email IS NULL THEN 1 ELSE 0 END) AS uc
  FROM v GROUP BY 1
)
SELECT v.payment_id, v.merchant_id, m.ap AS merchant_avg_price, CAST(m.uc AS BIGINT) AS merchant_unique_customers,
  abs(v.price - m.ap) / (m.ap + 1e-9) AS price_deviation_from_merchant_avg
FROM v JOIN m USING (merchant_id)
"""


def email_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cards per email and distinct emails per card, with sharing flags."""
    p = payments(spark, data_dir).select("payment_id", "buyer_email", "card_identifier")
    return entity.link_degrees(p).select(
        "payment_id", "email_unique_cards", "card_unique_emails", "email_many_cards", "card_shared_emails")


EMAIL_CARD_LINKS_SQL = VALID_PAYMENTS_SQL + """
, e AS (SELECT buyer_email, count(DISTINCT coalesce(card_identifier, '<null>')) AS n FROM v GROUP BY 1),
c AS (SELECT card_identifier, count(DISTINCT coalesce(buyer_email, '<null>')) AS n FROM v GROUP BY 1)
SELECT v.payment_id, CAST(e.n AS BIGINT) AS email_unique_cards, CAST(c.n AS BIGINT) AS card_unique_emails,
  CAST(e.n > 3 AS TINYINT) AS email_many_cards, CAST(c.n > 2 AS TINYINT) AS card_shared_emails
FROM v JOIN e ON v.buyer_email IS NOT DISTINCT FROM e.buyer_email
JOIN c ON v.card_identifier IS NOT DISTINCT FROM c.card_identifier
"""


def interaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pairwise risk-flag products of the advanced profile."""
    p = payments(spark, data_dir).select(
        "payment_id", "payment_time", "is_fraud_transaction", "price", "buyer_email", "card_identifier",
        "card_type", "buyer_country", "buyer_city", "merchant_city")
    new_email = entity.key_count(p, "buyer_email", "_n").select("payment_id", flag(F.col("_n") == 1).alias("_ne"))
    new_card = entity.key_count(p, "card_identifier", "_n").select("payment_id", flag(F.col("_n") == 1).alias("_nc"))
    vel = velocity.one_hour_counts(p, "buyer_email", "_v1h")
    prior = history.prior_label_count(p.select("payment_id", "payment_time", "is_fraud_transaction", "buyer_email"),
                                      "buyer_email", "_pf").select("payment_id", "_pf")
    row = p.select(
        "payment_id",
        (F.hour("payment_time") < 6).cast("tinyint").alias("_night"),
        (day_of_week("payment_time") >= WEEKEND_FROM_ADVANCED).cast("tinyint").alias("_weekend"),
        F.col("card_type").isNull().cast("tinyint").alias("_fcard"),
        (F.col("buyer_country") != F.lit("Turkey")).cast("tinyint").alias("_fbuyer"),
        (F.col("buyer_city") != F.col("merchant_city")).cast("tinyint").alias("_xb"),
        (F.col("price") > 5000).cast("tinyint").alias("_large"))
    out = row.join(new_email, "payment_id").join(new_card, "payment_id").join(vel, "payment_id").join(prior, "payment_id")
    return out.select(
        "payment_id",
        (F.col("_ne") * F.col("_nc")).cast("tinyint").alias("new_email_and_card"),
        (F.col("_night") * F.col("_weekend")).cast("tinyint").alias("night_weekend"),
        (F.col("_fcard") * F.col("_fbuyer")).cast("tinyint").alias("foreign_buyer_and_card"),
        (flag(F.col("_v1h") > velocity.EMAIL_HIGH_VELOCITY) * flag(F.col("_pf") > 0)).cast("tinyint")
        .alias("high_vel_with_fraud_history"),
        (F.col("_xb") * F.col("_large")).cast("tinyint").alias("cross_border_large_txn"))


INTERACTION_FLAGS_SQL = VALID_PAYMENTS_SQL + f"""
, f AS (
  SELECT payment_id,
    CAST(count(*) OVER (PARTITION BY buyer_email) = 1 AS TINYINT) AS ne,
    CAST(count(*) OVER (PARTITION BY card_identifier) = 1 AS TINYINT) AS nc,
    CAST(hour(payment_time) < 6 AS TINYINT) AS night,
    CAST(isodow(payment_time) >= 5 AS TINYINT) AS weekend,
    CAST(card_type IS NULL AS TINYINT) AS fcard,
    CAST(buyer_country <> 'Turkey' AS TINYINT) AS fbuyer,
    CAST(({_rolling_count('buyer_email', 3600)}) > 5 AS TINYINT) AS hv,
    CAST({_PRIOR.format(k='buyer_email')} > 0 AS TINYINT) AS ef,
    CAST(buyer_city <> merchant_city AS TINYINT) AS xb,
    CAST(price > 5000 AS TINYINT) AS lg
  FROM v
)
SELECT payment_id, CAST(ne * nc AS TINYINT) AS new_email_and_card, CAST(night * weekend AS TINYINT) AS night_weekend,
  CAST(fcard * fbuyer AS TINYINT) AS foreign_buyer_and_card, CAST(hv * ef AS TINYINT) AS high_vel_with_fraud_history,
  CAST(xb * lg AS TINYINT) AS cross_border_large_txn
FROM f
"""


def label_delayed_prior_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier frauds of each payment's merchant, email, card, BIN prefix and city that were known at its time."""
    needed = dict.fromkeys(["payment_id", "payment_time", "is_fraud_transaction", *history.KNOWN_FRAUD_KEYS.values()])
    return history.known_fraud_counts(written(payments(spark, data_dir).select(*needed), "payment-keys"), read_fraud_reports(spark, data_dir))


_KNOWN = "(SELECT count(*) FROM f WHERE f.{k} IS NOT DISTINCT FROM v.{k} AND f.known_at <= v.payment_time " \
         "AND (f.payment_time, f.payment_id) < (v.payment_time, v.payment_id))"

LABEL_DELAYED_PRIOR_FRAUD_COUNTS_SQL = VALID_PAYMENTS_SQL + """
, r AS (SELECT payment_id, min(reported_at) AS known_at FROM fraud_reports GROUP BY 1),
f AS (SELECT v.*, r.known_at FROM v JOIN r USING (payment_id) WHERE is_fraud_transaction = 1)
SELECT payment_id, """ + ", ".join(f"{_KNOWN.format(k=key)} AS {name}" for name, key in history.KNOWN_FRAUD_KEYS.items()) + " FROM v"


def point_in_time_card_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free card statistics over earlier payments only."""
    return history.point_in_time_card_stats(payments(spark, data_dir))


POINT_IN_TIME_CARD_STATS_SQL = VALID_PAYMENTS_SQL + """
, f AS (SELECT *, row_number() OVER (PARTITION BY card_identifier, merchant_id ORDER BY payment_time, payment_id) = 1 AS first FROM v),
c AS (
  SELECT payment_id, count(*) OVER card AS card_prior_txn_count, count(*) FILTER (WHERE first) OVER card AS card_prior_unique_merchants,
    count(*) OVER (PARTITION BY bin_first_4 ORDER BY payment_time, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bin_prior_txn_count
  FROM f WINDOW card AS (PARTITION BY card_identifier ORDER BY payment_time, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CAST(card_prior_txn_count = 0 AS TINYINT) AS is_first_card_payment FROM c
"""

# ---------------------------------------------------------------- alerts and samples

# More than this many other payments of one email within an hour raise an alert.
VELOCITY_ALERT_LIMIT = 10


def velocity_alerts(spark: SparkSession, data_dir: str, limit: int = VELOCITY_ALERT_LIMIT) -> DataFrame:
    """Emails with payments that had more than ``limit`` other payments within the hour."""
    p = payments(spark, data_dir).select("payment_id", "payment_time", "buyer_email") \
        .filter(F.col("buyer_email").isNotNull())
    counts = velocity.one_hour_counts(p, "buyer_email", "count_1h")
    rows = p.join(counts, "payment_id")
    alerting = F.col("count_1h") > F.lit(limit)
    return (rows.groupBy("buyer_email")
            .agg(F.count_if(alerting).cast("long").alias("alert_payments"),
                 F.max("count_1h").alias("max_count_1h"),
                 F.min(F.when(alerting, F.col("payment_time"))).alias("first_alert_time"))
            .filter(F.col("alert_payments") > 0))


VELOCITY_ALERTS_SQL = VALID_PAYMENTS_SQL + f"""
, c AS (
  SELECT buyer_email, payment_time, {_rolling_count('buyer_email', 3600)} AS count_1h
  FROM v WHERE buyer_email IS NOT NULL
)
SELECT buyer_email, CAST(count(*) FILTER (WHERE count_1h > 10) AS BIGINT) AS alert_payments,
  CAST(max(count_1h) AS BIGINT) AS max_count_1h, min(payment_time) FILTER (WHERE count_1h > 10) AS first_alert_time
FROM c GROUP BY buyer_email HAVING count(*) FILTER (WHERE count_1h > 10) > 0
"""

# Size of the uniform sample for plots and quick analysis.
SAMPLE_SIZE = 100_000
# Places are 64-bit hashes; those equal but for this many low bits form one of 65,536 ranges.
PLACE_BITS = 48


def feature_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly min(N, n) distinct payments.

    Each payment gets a pseudo-random place from a hash of (seed, payment_id) and the n first places win.  A
    count per range of places shows where the n-th lies, so only about n rows in all are gathered, not n from every task.
    """
    p = written(payments(spark, data_dir).select("payment_id", "payment_time", "is_fraud_transaction", "price", F.xxhash64(F.lit(seed), "payment_id").alias("_r")), "places")
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)      # a row per range
    counts = p.groupBy(F.shiftright("_r", PLACE_BITS).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    last = counts.withColumn("_before", F.coalesce(F.sum("_n").over(upto), F.lit(0))).where(F.col("_before") < n).agg(F.max("_range")).first()[0]
    return p.where(F.shiftright("_r", PLACE_BITS) <= (last or 0)).orderBy("_r", "payment_id").limit(n).drop("_r")
