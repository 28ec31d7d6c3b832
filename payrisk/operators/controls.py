"""Simple controls beside the model: what they catch that it misses, and their false alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.history import known_fraud_counts
from payrisk.operators.velocity import one_hour_counts
from payrisk.sources.tables import LABEL

CONTROLS = ("velocity", "email_history", "card_history", "no_3ds", "any")
# More than this many other payments of one email within an hour.
BUSY_EMAIL = 10


def control_flags(df: DataFrame, reports: DataFrame, since: Column, busy_email: int = BUSY_EMAIL) -> DataFrame:
    """Whether each control flags each payment from ``since`` on; a null email or card has no history."""
    recent = df.where((F.col("payment_time") > since - F.expr("INTERVAL 1 HOUR")) & F.col("buyer_email").isNotNull())
    counts = one_hour_counts(recent, "buyer_email", "_others")
    known = known_fraud_counts(df, reports, {"_email_frauds": "buyer_email", "_card_frauds": "card_identifier"})
    judged = df.where(F.col("payment_time") >= since).select("payment_id", LABEL, "buyer_email", "card_identifier", "is_threeds")
    flags = {
        "velocity": F.col("_others") > busy_email,
        "email_history": F.col("buyer_email").isNotNull() & (F.col("_email_frauds") > 0),
        "card_history": F.col("card_identifier").isNotNull() & (F.col("_card_frauds") > 0),
        "no_3ds": F.col("is_threeds") == 0,
    }
    rows = judged.join(counts, "payment_id", "left").join(known, "payment_id", "left")
    rows = rows.select("payment_id", (F.col(LABEL) == 1).alias("fraud"), *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    return rows.withColumn("any", F.greatest(*flags))


def _count(flags: DataFrame, *by: str) -> DataFrame:
    """Payments and frauds of each control, with all frauds beside them."""
    wide = flags.groupBy(*by).agg(F.count_if("fraud").alias("all_frauds"), *[F.count_if(c).alias(f"n_{c}") for c in CONTROLS],
                                  *[F.count_if(F.col(c) & F.col("fraud")).alias(f"f_{c}") for c in CONTROLS])
    return wide.select(*by, "all_frauds", F.inline(F.array(*[F.struct(F.lit(c).alias("control"), F.col(f"n_{c}").alias("flagged"), F.col(f"f_{c}").alias("frauds"))
                                                             for c in CONTROLS])))


def beside_model(flags: DataFrame, scores: DataFrame) -> DataFrame:
    """What each control adds to each model version's decisions, one row per version and control.

    Only payments that a version flags are joined with its decisions; what a control adds is its total less those.
    """
    versions = scores.select("model_version").distinct().withColumn("control", F.explode(F.array(*[F.lit(c) for c in CONTROLS])))
    decided = scores.where("final_prediction = 1").select("payment_id", "model_version").distinct()
    both = _count(flags.join(decided, "payment_id"), "model_version").select(
        "model_version", "control", F.col("flagged").alias("_n"), F.col("frauds").alias("_f"), F.col("all_frauds").alias("_caught"))
    rows = versions.join(_count(flags), "control").join(both, ["model_version", "control"], "left").fillna(0, ["_n", "_f", "_caught"])
    return rows.select("model_version", "control", "flagged", "frauds", (F.col("flagged") - F.col("_n")).alias("added_flagged"),
                       (F.col("frauds") - F.col("_f")).alias("added_frauds"), (F.col("all_frauds") - F.col("_caught")).alias("missed_frauds"))
