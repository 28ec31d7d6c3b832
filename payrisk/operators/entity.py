"""Whole-period statistics per entity, copied back onto each payment.

Statistics are aggregated with ``groupBy`` (map-side combined, so a hot key
costs one partial row per task) and joined back on a null-safe key pair.  The
join is shuffled, never broadcast: the per-key table grows with the number of
buyers and cards.  The rows of a hot key are spread over several tasks
(:func:`payrisk.operators.skew.join_per_key`).

Every function returns a narrow frame -- the row id and its statistics -- so
callers combine families with joins on ``payment_id`` and the plan stays
linear in the number of families.

These statistics span the training and test periods alike, so they see the
future; :mod:`payrisk.operators.validation` measures by how much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.rowwise import EPS, flag
from payrisk.operators.prefix import null_safe_key
from payrisk.operators.skew import join_per_key

ID = "payment_id"
# Sharing limits: an email with more than 3 cards, a card with more than 2 emails.
MANY_CARDS = 3
SHARED_EMAILS = 2


def key_stats(df: DataFrame, key: str, aggs: dict[str, Column],
              distinct: dict[str, str] | None = None) -> DataFrame:
    """One row per key (null is one key): the key pair, its rows (``_rows``), aggregates and distinct counts.

    A distinct count treats a null value as one value: distinct (key, value)
    pairs first, then a count per key -- both map-side combined.
    """
    tmp, names = null_safe_key(df, [key], "_es")
    stats = tmp.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"), *[c.alias(n) for n, c in aggs.items()])
    for out, other in (distinct or {}).items():
        t2, n2 = null_safe_key(df, [key, other], "_es")
        d = (t2.select(*n2).distinct().groupBy(n2[0], n2[1]).agg(F.count(F.lit(1)).alias(out)))
        stats = stats.join(d, on=names, how="inner")
    return stats


def per_row(df: DataFrame, key: str, stats: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, kept columns, statistics of the row's key) for every row of ``df``."""
    tmp, names = null_safe_key(df.select(ID, key, *keep), [key], "_es")
    return join_per_key(tmp, stats, names, ID, size="_rows").drop(*names, "_rows")


def email_profile(df: DataFrame, key: str = "buyer_email", advanced: bool = True) -> DataFrame:
    """Whole-period email count, price mean and spread, distinct merchants and flags."""
    aggs = {"email_total_txn_count": F.count(F.col(ID)), "email_avg_price": F.avg("price")}
    if advanced:
        aggs["email_std_price"] = F.stddev_samp("price")
    stats = key_stats(df.select(ID, key, "price", "merchant_id"), key, aggs,
                      {"email_unique_merchants": "merchant_id"})
    out = per_row(df, key, stats, ("price",))
    cols = {
        "is_new_email": flag(F.col("email_total_txn_count") == 1),
        "price_deviation_from_avg": F.try_divide(F.abs(F.col("price") - F.col("email_avg_price")),
                                                 F.col("email_avg_price") + F.lit(EPS)),
    }
    if advanced:
        cols["email_price_cv"] = F.try_divide(F.col("email_std_price"), F.col("email_avg_price") + F.lit(EPS))
    return out.withColumns(cols).drop("price")


def card_profile(df: DataFrame, key: str = "card_identifier", advanced: bool = True) -> DataFrame:
    """Whole-period card count and distinct merchants, the one-off flag and the BIN-prefix count."""
    stats = key_stats(df.select(ID, key, "merchant_id"), key, {"card_total_txn_count": F.count(F.col(ID))},
                      {"card_unique_merchants": "merchant_id"})
    out = per_row(df, key, stats).withColumn("is_new_card", flag(F.col("card_total_txn_count") == 1))
    if advanced:
        bins = key_stats(df.select(ID, "bin_first_4"), "bin_first_4", {"bin_total_txn_count": F.count(F.col(ID))})
        out = out.join(per_row(df, "bin_first_4", bins), ID)
    return out


def merchant_profile(df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Whole-period merchant price mean, distinct customers and price deviation."""
    stats = key_stats(df.select(ID, key, "price", "buyer_email"), key, {"merchant_avg_price": F.avg("price")},
                      {"merchant_unique_customers": "buyer_email"})
    out = per_row(df, key, stats, ("price",))
    return out.withColumn("price_deviation_from_merchant_avg",
                          F.try_divide(F.abs(F.col("price") - F.col("merchant_avg_price")),
                                       F.col("merchant_avg_price") + F.lit(EPS))).drop("price")


def link_degrees(df: DataFrame, email: str = "buyer_email", card: str = "card_identifier") -> DataFrame:
    """Degrees in the email-card graph and the sharing flags, per row.

    One distinct edge table feeds both degree counts.
    """
    tmp, names = null_safe_key(df.select(ID, email, card), [email, card], "_lk")
    edges = tmp.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    email_deg = edges.groupBy(names[0], names[1]).agg(F.count(F.lit(1)).alias("email_unique_cards"), F.sum("_n").alias("_email_rows"))
    card_deg = edges.groupBy(names[2], names[3]).agg(F.count(F.lit(1)).alias("card_unique_emails"), F.sum("_n").alias("_card_rows"))
    out = join_per_key(join_per_key(tmp, email_deg, names[:2], ID, size="_email_rows"), card_deg, names[2:], ID, size="_card_rows").select(
        ID, "email_unique_cards", "card_unique_emails")
    return out.withColumns({
        "email_many_cards": flag(F.col("email_unique_cards") > MANY_CARDS),
        "card_shared_emails": flag(F.col("card_unique_emails") > SHARED_EMAILS),
    })


def key_count(df: DataFrame, key: str, out: str) -> DataFrame:
    """(id, number of rows sharing the row's key) -- null keys are one group."""
    stats = key_stats(df.select(ID, key), key, {out: F.count(F.lit(1))})
    return per_row(df, key, stats)
