"""Prior-fraud and one-hour velocity features advanced one step of whole days at a time.

The batch operators in :mod:`payrisk.operators.history` and
:mod:`payrisk.operators.velocity` look at the whole table.  A job that runs
day by day sees the payments of one or more new days at a time and carries
the state of the day before instead.  Each day leaves its own state:

* ``fraud totals``: per key kind and key, the frauds up to the day's end.
  Only keys with at least one fraud are kept (fraud is rare), so the state is
  a small fraction of the key space and joins back without a large shuffle.
* ``tail``: the payments of the day's last hour, the only
  earlier rows a later one-hour frame can reach.

Within a step the features come from the same bucketed running totals as the
batch path, so a hot key is never gathered in one task.  Because every payment
of an earlier step is earlier in (time, id) order, adding the carried totals
gives exactly the batch values.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.prefix import MICROS, event_micros, running_totals, time_bucket, trailing_totals
from payrisk.operators.velocity import HOUR
from payrisk.sources.tables import LABEL

# Output column -> key column of the features a step computes by default.
STEP_FRAUD_KEYS = {
    "email_has_prior_fraud_count": "buyer_email",
    "card_has_prior_fraud_count": "card_identifier",
}
STEP_VELOCITY_KEYS = {
    "email_txn_last_1h": "buyer_email",
    "card_txn_last_1h": "card_identifier",
}

TOTALS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key_value", T.StringType()),
    T.StructField("key_is_null", T.BooleanType()),
    T.StructField("frauds", T.LongType()),
])


def empty_totals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TOTALS_SCHEMA)


def empty_tail(spark: SparkSession, key_columns: list[str]) -> DataFrame:
    fields = [T.StructField("payment_id", T.LongType()), T.StructField("payment_time", T.TimestampType()),
              T.StructField("payment_day", T.DateType())]
    fields += [T.StructField(k, T.StringType()) for k in key_columns]
    return spark.createDataFrame([], T.StructType(fields))


def _keyed(df: DataFrame, key: str) -> tuple:
    return (F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key_value"),
            F.col(key).isNull().alias("key_is_null"))


def _stacked(df: DataFrame, keys: dict[str, str], *cols: str) -> DataFrame:
    """One row per input row and output name: ``kind`` names the output, the key goes to text."""
    parts = [df.select(*cols, F.lit(out).alias("kind"), *_keyed(df, key)) for out, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)


def daily_fraud_totals(rows: DataFrame, fraud_keys: dict[str, str], label: str = LABEL) -> DataFrame:
    """Frauds per day, key kind and key among ``rows``; keys without fraud are left out."""
    return (_stacked(rows.filter(F.col(label) == 1), fraud_keys, "payment_day")
            .groupBy("payment_day", "kind", "key_value", "key_is_null").agg(F.count(F.lit(1)).alias("frauds")))


def advance(rows: DataFrame, totals: DataFrame, tail: DataFrame, days: list[date],
            fraud_keys: dict[str, str] | None = None, velocity_keys: dict[str, str] | None = None,
            label: str = LABEL, span_seconds: int = HOUR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features of the payments of ``days`` and the state that each of these days leaves.

    ``rows`` are all payments of ``days`` (``payment_id``, ``payment_time``,
    ``payment_day``, the label and the key columns, keys as text); ``totals``
    and ``tail`` are the state left by the day before.  Returns
    ``(features, totals, tail)``: one feature row per payment of ``rows``,
    then the state at the end of each ``payment_day``.  A day's tail keeps the
    payments of the last ``span_seconds`` before its end.

    All keys of a family are stacked into one table with a ``kind`` column,
    so each family is a single running total, and one aggregation
    by payment turns the stacked results back into columns.
    """
    fraud_keys = STEP_FRAUD_KEYS if fraud_keys is None else fraud_keys
    velocity_keys = STEP_VELOCITY_KEYS if velocity_keys is None else velocity_keys
    group = ["kind", "key_value", "key_is_null"]
    all_days = F.array(*[F.lit(d) for d in days])
    long_parts = []
    if fraud_keys:
        stacked = _stacked(rows, fraud_keys, "payment_id", "payment_time", "payment_day", label)
        us = event_micros("payment_time")
        within = running_totals(stacked, group, {"_prior": F.col(label).cast("long")}, time_bucket(us),
                                [us, F.col("payment_id")], mode="before")
        carried = totals.select(*group, F.col("frauds").alias("_carried"))
        long_parts.append(within.join(carried, group, "left").select(
            "payment_id", "payment_day", "kind", (F.col("_prior") + F.coalesce(F.col("_carried"), F.lit(0))).alias("value")))
    key_columns = sorted(set(velocity_keys.values()))
    reach = (rows.select("payment_id", "payment_time", "payment_day", *key_columns, F.lit(True).alias("_in_step"))
             .unionByName(tail.select("payment_id", "payment_time", "payment_day", *key_columns, F.lit(False).alias("_in_step"))))
    if velocity_keys:
        stacked = _stacked(reach, velocity_keys, "payment_id", "payment_time", "payment_day", "_in_step").withColumns({
            "_row": F.struct("payment_id", "payment_day", "kind", "_in_step"),
            "_vkey": F.concat_ws("\u0001", "kind", F.col("key_is_null").cast("string"), "key_value")})
        counts = trailing_totals(stacked, "_vkey", {"_c": span_seconds}, id_col="_row")
        long_parts.append(counts.filter(F.col("_row._in_step")).select("_row.payment_id", "_row.payment_day", "_row.kind", F.col("_c_count").alias("value")))
    outs = [*fraud_keys, *velocity_keys]
    long = reduce(DataFrame.unionByName, long_parts)
    features = long.groupBy("payment_id", "payment_day").agg(
        *[F.max(F.when(F.col("kind") == out, F.col("value"))).cast("long").alias(out) for out in outs])

    changes = totals.select(F.lit(days[0]).alias("payment_day"), *group, "frauds")
    if fraud_keys:
        changes = changes.unionByName(daily_fraud_totals(rows, fraud_keys, label))
    later = F.explode(F.filter(all_days, lambda day: day >= F.col("payment_day")))
    new_totals = changes.withColumn("payment_day", later).groupBy("payment_day", *group).agg(F.sum("frauds").cast("long").alias("frauds"))

    def in_tail(day: Column) -> Column:
        before_end = event_micros(F.date_add(day, 1)) - event_micros("payment_time")
        return (before_end > 0) & (before_end < span_seconds * MICROS)

    new_tail = reach.withColumn("payment_day", F.explode(F.filter(all_days, in_tail))).drop("_in_step")
    return features, new_totals, new_tail
