"""Velocity: other payments (and money) of the same key in the last hours.

A payment at time t counts the other payments of its key with time s in
(t - span, t]: payments in the same second count, one exactly a span older
does not.  Amount sums run in ``decimal(38,6)`` so the difference of two
running sums is exact.  Null keys form one group of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.rowwise import EPS, flag
from payrisk.operators.prefix import HOUR_SECONDS, trailing_totals

HOUR = 3600
# Velocity limits of the advanced profile: more than 5 email payments or more
# than 3 card payments in one hour.
EMAIL_HIGH_VELOCITY = 5
CARD_HIGH_VELOCITY = 3


def _amount():
    return F.col("price").cast("decimal(38,6)")


def email_velocity(df: DataFrame, key: str = "buyer_email", advanced: bool = True,
                   bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """email_txn_last_1h/6h/24h, email_amount_last_24h (and the 1-hour flag)."""
    spans = {"email_txn_last_1h": HOUR, "email_txn_last_24h": 24 * HOUR}
    if advanced:
        spans["email_txn_last_6h"] = 6 * HOUR
    t = trailing_totals(df, key, spans, {"amount": _amount()}, bucket_seconds=bucket_seconds)
    cols = {name: F.col(f"{name}_count") for name in spans}
    cols["email_amount_last_24h"] = F.col("email_txn_last_24h_amount").cast("double")
    out = t.select("payment_id", *[c.alias(n) for n, c in cols.items()])
    if advanced:
        out = out.withColumn("email_high_velocity_1h", flag(F.col("email_txn_last_1h") > EMAIL_HIGH_VELOCITY))
    return out


def card_velocity(df: DataFrame, key: str = "card_identifier", advanced: bool = True,
                  bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """card_txn_last_1h/24h, card_amount_last_1h (and the 1-hour flag)."""
    spans = {"card_txn_last_1h": HOUR, "card_txn_last_24h": 24 * HOUR}
    t = trailing_totals(df, key, spans, {"amount": _amount()} if advanced else None,
                        bucket_seconds=bucket_seconds)
    cols = [F.col(f"{name}_count").alias(name) for name in spans]
    if advanced:
        cols.append(F.col("card_txn_last_1h_amount").cast("double").alias("card_amount_last_1h"))
    out = t.select("payment_id", *cols)
    if advanced:
        out = out.withColumn("card_high_velocity_1h", flag(F.col("card_txn_last_1h") > CARD_HIGH_VELOCITY))
    return out


def merchant_velocity(df: DataFrame, key: str = "merchant_id",
                      bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """merchant_txn_last_1h and merchant_txn_per_price_1h, per payment."""
    t = trailing_totals(df, key, {"merchant_txn_last_1h": HOUR}, bucket_seconds=bucket_seconds)
    return (t.select("payment_id", F.col("merchant_txn_last_1h_count").alias("merchant_txn_last_1h"))
            .join(df.select("payment_id", "price"), "payment_id")
            .withColumn("merchant_txn_per_price_1h",
                        F.try_divide(F.col("merchant_txn_last_1h").cast("double"), F.col("price") + F.lit(EPS)))
            .drop("price"))


def one_hour_counts(df: DataFrame, key: str, out: str, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Other payments of the key in the last hour, one row per payment."""
    t = trailing_totals(df, key, {out: HOUR}, bucket_seconds=bucket_seconds)
    return t.select("payment_id", F.col(f"{out}_count").alias(out))
