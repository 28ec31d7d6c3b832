"""The feature tables: the ``v2`` profile (64 columns), the ``advanced`` profile (92) and ``point_in_time``.

All are one builder.  ``point_in_time`` has the columns of ``v2``, but its email and card statistics
cover only payments up to and including the row, so later payments never change it.  Row features are projections of
the payment row; each history, velocity and entity family is computed on a
narrow projection and joined back on ``payment_id`` (the base is already
hash-partitioned on it by the deduplication), so the plan has one exchange
per key family plus the joins, never a global sort.  Identifiers are dropped
on output unless ``keep_id`` is set (training keeps the id so predictions stay
on their row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.rowwise import (
    WEEKEND_FROM_ADVANCED,
    WEEKEND_FROM_V2,
    calendar_columns,
    card_columns,
    merchant_geo_columns,
    price_columns,
)
from payrisk.operators import entity, history, velocity
from payrisk.operators.identifiers import IDENTIFIER_COLUMNS, drop_identifiers
from payrisk.session import result_dir
from payrisk.sources import sinks
from payrisk.sources.tables import PAYMENT_COLUMNS, load_payments

POINT_IN_TIME = "point_in_time"
PROFILES = ("v2", "advanced", POINT_IN_TIME)
INTERACTIONS = ("new_email_and_card", "night_weekend", "foreign_buyer_and_card", "high_vel_with_fraud_history",
                "cross_border_large_txn")


def build_features(payments: DataFrame, profile: str = "v2", keep_id: bool = False, reports: DataFrame | None = None) -> DataFrame:
    """Feature table of valid distinct payments (``payment_date`` a timestamp).

    With fraud ``reports``, the fraud history counts only frauds reported by the payment's time.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    adv = profile == "advanced"
    p = payments.select(*PAYMENT_COLUMNS).withColumn("payment_time", F.col("payment_date"))
    row = {}
    row.update(calendar_columns("payment_time", WEEKEND_FROM_ADVANCED if adv else WEEKEND_FROM_V2, adv))
    row.update(price_columns(advanced=adv))
    row.update(card_columns())
    row.update(merchant_geo_columns(advanced=adv))
    base = p.withColumns(row)

    keys = dict(history.PRIOR_FRAUD_KEYS) if adv else {
        k: v for k, v in history.PRIOR_FRAUD_KEYS.items() if k in (
            "merchant_historic_fraud_count", "email_has_prior_fraud_count", "card_has_prior_fraud_count")}
    # Every family reads these columns, so they are cleaned and written once.
    narrow = sinks.written(base.select("payment_id", "payment_time", "is_fraud_transaction", "price", "merchant_id",
                                       "buyer_email", "card_identifier", "bin_first_4", "buyer_city"), "feature-keys")
    if reports is None:
        prior, rate = history.prior_fraud_counts(narrow, keys), history.merchant_fraud_rate(narrow)
    else:
        prior = history.known_fraud_counts(narrow, reports, keys)
        rate = history.known_fraud_rate(narrow, prior.select("payment_id", "merchant_historic_fraud_count"))
    if adv:
        prior = history.ever_fraud_flags(prior)
    parts = [
        prior,
        rate.select("payment_id", "merchant_fraud_rate"),
        velocity.email_velocity(narrow, advanced=adv),
        velocity.card_velocity(narrow, advanced=adv),
        velocity.merchant_velocity(narrow),
    ]
    if profile == POINT_IN_TIME:
        parts += [history.email_so_far(narrow), history.card_so_far(narrow)]
    else:
        parts += [entity.email_profile(narrow, advanced=adv).drop("buyer_email"),
                  entity.card_profile(narrow, advanced=adv).drop("card_identifier", "bin_first_4")]
    if adv:
        parts += [entity.merchant_profile(narrow).drop("merchant_id"), entity.link_degrees(narrow)]
    # The narrow families meet first, so the wide payment rows move only for their deduplication.
    out = base.join(history.join_on_id(parts), "payment_id")
    if adv:
        out = out.withColumns({
            "new_email_and_card": (F.col("is_new_email") * F.col("is_new_card")).cast("tinyint"),
            "night_weekend": (F.col("is_night") * F.col("is_weekend")).cast("tinyint"),
            "foreign_buyer_and_card": (F.col("is_foreign_card") * F.col("is_foreign_buyer")).cast("tinyint"),
            "high_vel_with_fraud_history": (F.col("email_high_velocity_1h") * F.col("email_ever_fraud"))
            .cast("tinyint"),
            "cross_border_large_txn": (F.col("is_cross_border") * F.col("is_large_txn")).cast("tinyint"),
        })
    out = out.drop("payment_time")
    drop = [c for c in IDENTIFIER_COLUMNS if not (keep_id and c == "payment_id")]
    return drop_identifiers(out, drop)


def write_features(spark: SparkSession, payments: DataFrame, data_dir: str, profile: str = "v2",
                   keep_id: bool = False) -> str:
    """Write the feature table once as Snappy Parquet under the job folder; returns its path."""
    folder = result_dir(spark, f"features_{profile}", data_dir, "payments")
    unit = "with_id" if keep_id else "table"
    return sinks.write_unit(spark, build_features(payments, profile, keep_id), folder, f"{folder}/_ledger",
                            unit, compression="snappy")


def features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-column v2 feature table, written and read back."""
    return spark.read.parquet(write_features(spark, load_payments(spark, data_dir), data_dir, "v2"))


def features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 92-column advanced feature table, written and read back."""
    return spark.read.parquet(write_features(spark, load_payments(spark, data_dir), data_dir, "advanced"))


__all__ = ["build_features", "write_features", "features_v2", "features_advanced"]
