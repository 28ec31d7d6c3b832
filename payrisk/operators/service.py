"""Checks of a scoring service: what it scored, what it left out and how fast it answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.stats import ratio_or_null
from payrisk.operators.prefix import event_micros, running_totals

#: Latency, in milliseconds, that the service has to stay below, and the percentages reported.
LATENCY_LIMIT_MS = 100
PERCENTILES = (50, 95, 99)


def score_states(due: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per due payment and model version: ``state`` (scored, failed, missing), ``mismatched`` and ``latency_ms``.

    Only the names of the versions reach the driver.
    """
    rows = scores.dropDuplicates(["payment_id", "model_version"]).select(
        "payment_id", "model_version", "scored_at", "fraud_probability", F.col("payment_date").alias("_time"),
        F.col("is_fraud_transaction").alias("_label"), F.lit(True).alias("_there"))
    versions = [r.model_version for r in scores.select("model_version").distinct().collect()]
    asked = due.select("payment_id", "payment_time", "is_fraud_transaction",
                       F.explode(F.array(*map(F.lit, versions)).cast("array<string>")).alias("model_version"))
    scored = F.col("fraud_probability").isNotNull()
    same = F.col("_time").eqNullSafe(F.col("payment_time")) & F.col("_label").eqNullSafe(F.col("is_fraud_transaction"))
    return asked.join(rows, ["payment_id", "model_version"], "left").select(
        "payment_id", "model_version", F.to_date("payment_time").alias("payment_day"),
        F.when(scored, "scored").when(F.col("_there"), "failed").otherwise("missing").alias("state"),
        (F.coalesce("_there", F.lit(False)) & ~same).alias("mismatched"),
        F.when(scored, (event_micros("scored_at") - event_micros("payment_time")) / 1000).alias("latency_ms"))


def latency_percentiles(states: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the smallest latencies that 50, 95 and 99% don't exceed, from counts per value in running totals."""
    counts = states.where("latency_ms IS NOT NULL").groupBy(*keys, "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("size"))
    wait_range = F.floor(F.log2(F.greatest("latency_ms", F.lit(0)) + 1) * 50)
    ranked = running_totals(counts, keys, {"below": F.col("n")}, wait_range, [F.col("latency_ms")]).join(sizes, keys)

    def smallest(percent: int) -> Column:
        return F.min(F.when((F.col("below") + F.col("n")) * 100 >= F.col("size") * percent, F.col("latency_ms")))

    return ranked.groupBy(*keys).agg(*[smallest(p).alias(f"p{p}_ms") for p in PERCENTILES])


def audit(states: DataFrame) -> DataFrame:
    """Counts of each state and latencies per model version and day."""
    keys = ["model_version", "payment_day"]
    of = {state: F.count_if(F.col("state") == state) for state in ("scored", "failed", "missing")}
    counts = states.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("due"), *[n.alias(state) for state, n in of.items()], F.count_if("mismatched").alias("mismatched"),
        ratio_or_null(F.count_if(F.col("latency_ms") < LATENCY_LIMIT_MS), of["scored"]).alias("within_100ms"))
    return counts.join(latency_percentiles(states, keys), keys, "left").select(
        *keys, "due", *of, "mismatched", *[f"p{p}_ms" for p in PERCENTILES], "within_100ms")
