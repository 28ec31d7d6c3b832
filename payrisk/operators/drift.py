"""How far payment columns have moved from a reference period, day by day.

Every distance comes from counts per value, so a day is compared only at its own values.  Between two of a day's values its
cumulative share stands still while the reference's grows, so their largest gap lies at a value of the day, just before it or on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.prefix import running_totals
from payrisk.sources.sinks import written

NUMERIC = ("price", "installment", "is_threeds", "blockage_day_count", "settlement_period")
CATEGORICAL = ("payment_channel", "payment_group", "payment_currency", "payment_type", "card_type", "card_family", "card_association",
               "buyer_city", "buyer_country", "merchant_type", "merchant_company_type", "merchant_source_name", "merchant_segment",
               "merchant_city", "merchant_onboarding_source")
#: Width of the value ranges that running totals are split into; NaN lies in the last.
RANGE, LAST_RANGE = 10, 1 << 60


def _value_range(value: str) -> Column:
    return F.when(F.isnan(value), F.lit(LAST_RANGE)).otherwise(F.floor(F.greatest(F.least(F.col(value), F.lit(1e15)), F.lit(-1e15)) / RANGE))


def _counts(df: DataFrame, features: tuple[str, ...], kind: str, day: Column) -> DataFrame:
    """Payments per feature, value and day; the reference period has a null day."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features])
    return written(df.select(day.alias("day"), F.inline(cells)).groupBy("feature", "value", "day").agg(F.count(F.lit(1)).alias("n")), "value-counts")


def numeric_drift(df: DataFrame, day: Column, features: tuple[str, ...] = NUMERIC) -> DataFrame:
    """Largest gap between the cumulative shares of each day and of the reference period; null values only count as payments."""
    counts = _counts(df, features, "double", day)
    sizes = F.broadcast(counts.groupBy("feature", "day").agg(F.sum("n").alias("size")))        # a row per feature and day
    valued = counts.where("value IS NOT NULL")
    reference = valued.groupBy("feature", "value").agg(F.sum(F.when(F.col("day").isNull(), F.col("n")).otherwise(0)).alias("at"))
    reference = running_totals(reference, ["feature"], {"below": F.col("at")}, _value_range("value"), [F.col("value")])
    daily = running_totals(valued.where("day IS NOT NULL").withColumn("one", F.concat_ws(" ", "day", "feature")), ["one"],
                           {"day_below": F.col("n")}, _value_range("value"), [F.col("value")])
    whole = sizes.where("day IS NULL").select("feature", F.col("size").alias("whole"))
    shares = daily.join(reference, ["feature", "value"]).join(sizes.where("day IS NOT NULL"), ["feature", "day"]).join(whole, "feature", "left")
    before = F.abs(F.col("day_below") / F.col("size") - F.col("below") / F.col("whole"))
    after = F.abs((F.col("day_below") + F.col("n")) / F.col("size") - (F.col("below") + F.col("at")) / F.col("whole"))
    found = shares.groupBy("day", "feature").agg(F.max(F.greatest(before, after)).alias("distance"))
    # Beyond a day's last value only its null payments keep the shares apart at the reference's largest value.
    ends = valued.groupBy("feature", "day").agg(F.sum("n").alias("valued"))
    last = sizes.where("day IS NOT NULL").join(ends, ["feature", "day"], "left").join(whole, "feature", "left").join(
        ends.where("day IS NULL").select("feature", F.col("valued").alias("whole_valued")), "feature", "left")
    end = F.abs(F.coalesce("valued", F.lit(0)) / F.col("size") - F.coalesce("whole_valued", F.lit(0)) / F.col("whole"))
    return last.select("day", "feature", end.alias("end"), "whole").join(found, ["day", "feature"], "left").select(
        "day", "feature", F.when(F.col("whole").isNotNull(), F.greatest("end", F.coalesce("distance", F.lit(0.0)))).alias("distance"))


def categorical_drift(df: DataFrame, day: Column, features: tuple[str, ...] = CATEGORICAL) -> DataFrame:
    """Half the summed differences between the levels' shares; null is a level."""
    counts = _counts(df, features, "string", day)
    sizes = F.broadcast(counts.groupBy("feature", "day").agg(F.sum("n").alias("size")))
    level = F.struct(F.col("value").isNull().alias("none"), F.coalesce("value", F.lit("")).alias("text"))
    whole = sizes.where("day IS NULL").select("feature", F.col("size").alias("whole"))
    reference = counts.where("day IS NULL").join(whole, "feature").select("feature", level.alias("level"), (F.col("n") / F.col("whole")).alias("usual"))
    daily = counts.where("day IS NOT NULL").join(sizes.where("day IS NOT NULL"), ["feature", "day"]).select("feature", "day", level.alias("level"), (F.col("n") / F.col("size")).alias("share"))
    usual = F.coalesce("usual", F.lit(0.0))
    found = daily.join(reference, ["feature", "level"], "left").groupBy("day", "feature").agg(
        ((F.sum(F.abs(F.col("share") - usual)) + 1 - F.sum(usual)) / 2).alias("distance"))     # levels that a day lacks differ by their usual share
    return found.join(whole, "feature", "left").select("day", "feature", F.when(F.col("whole").isNotNull(), F.col("distance")).alias("distance"))
