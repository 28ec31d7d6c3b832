"""Pairs of payment traits and how their fraud changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.stats import ratio_or_null

TRAITS = ("bin_first_4", "buyer_city", "buyer_country", "card_association", "card_family", "card_type", "is_threeds",
          "merchant_city", "merchant_company_type", "merchant_onboarding_source", "merchant_segment", "merchant_source_name",
          "merchant_type", "payment_channel", "payment_currency", "payment_group", "payment_type")


def growing_patterns(df: DataFrame, recent: Column, traits: tuple[str, ...] = TRAITS, label: str = "is_fraud_transaction") -> DataFrame:
    """Payments and frauds, earlier and recent, of every pair of levels that a recent fraud has; null is a level.

    Each payment counts once for every pair of traits.  Counts are combined before
    they are shuffled, and there are as many as there are pairs of levels, not payments.
    """
    levels = F.array(*[F.struct(F.lit(t).alias("feature"), F.col(t).cast("string").alias("level")) for t in sorted(traits)])
    first = df.select(recent.alias("recent"), (F.col(label) == 1).alias("fraud"), levels.alias("levels")).select(
        "recent", "fraud", "levels", F.posexplode("levels").alias("place", "a"))
    pairs = first.select("recent", "fraud", "a", F.explode(F.slice("levels", F.col("place") + 2, F.lit(len(traits)))).alias("b"))
    counts = pairs.groupBy(F.col("a.feature").alias("feature_a"), F.col("a.level").alias("level_a"),
                           F.col("b.feature").alias("feature_b"), F.col("b.level").alias("level_b")).agg(
        F.count_if(~F.col("recent")).alias("earlier_payments"), F.count_if(~F.col("recent") & F.col("fraud")).alias("earlier_frauds"),
        F.count_if("recent").alias("recent_payments"), F.count_if(F.col("recent") & F.col("fraud")).alias("recent_frauds"))
    return counts.where("recent_frauds > 0").withColumn(
        "expected_frauds", ratio_or_null(F.col("recent_payments") * F.col("earlier_frauds"), F.col("earlier_payments")))
