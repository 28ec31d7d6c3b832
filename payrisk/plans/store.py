"""A payment store keyed by ``payment_id``, kept current by merging payment days.

The store is one Parquet table.  A merge joins it with the rows of the days that
are new or have changed, keeps for each ``payment_id`` the row of the latest
day merged, and writes the result as a new table.  A day is recognised by the number and a
hash of its payments, so a repeated merge changes nothing, while late payments
of a day that was merged before bring that day in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import job_dir
from payrisk.sources import sinks
from payrisk.sources.tables import CUTOFF, PAYMENT_COLUMNS, clean_payments, read_payments

DAY = "_day"
FIRST_LOAD = "first load"


def merge(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The store after taking in ``incoming``, whose ``_day`` tells which of several rows of one id is the latest."""
    rows = incoming.select(DAY, *PAYMENT_COLUMNS)
    if stored is not None:
        rows = rows.unionByName(stored.select(F.lit("").alias(DAY), *PAYMENT_COLUMNS))
    others = [c for c in PAYMENT_COLUMNS if c != "payment_id"]
    latest = rows.groupBy("payment_id").agg(F.max_by(F.struct(*others), DAY).alias("row"))
    return latest.select("payment_id", "row.*").select(*PAYMENT_COLUMNS)


def upsert_payment_store(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Load the payments before ``cutoff``, merge each later day that is new or has changed, and return the store."""
    folder = job_dir(spark, "upsert_payment_store", data_dir)
    ledger = f"{folder}/_ledger"
    day = F.when(F.col("payment_date") < F.to_timestamp(F.lit(cutoff)), F.lit(FIRST_LOAD)).otherwise(
        F.date_format("payment_date", "yyyy-MM-dd"))
    payments = clean_payments(read_payments(spark, data_dir)).select(F.when(day == FIRST_LOAD, F.lit(" ")).otherwise(day).alias(DAY), *PAYMENT_COLUMNS)
    content = F.sum(F.xxhash64(*PAYMENT_COLUMNS).cast("decimal(38,0)"))
    days = {r[DAY]: f"day={r[DAY].strip() or FIRST_LOAD} {r.n} {r.content}"
            for r in payments.groupBy(DAY).agg(F.count(F.lit(1)).alias("n"), content.alias("content")).collect()}
    merged = sinks.read_ledger(spark, ledger)
    due = sorted(d for d, unit in days.items() if unit not in merged)
    if due:
        path = sinks.new_attempt(f"{folder}/store")
        stored = spark.read.parquet(max(merged.values())) if merged else None
        merge(stored, payments.where(F.col(DAY).isin(due))).write.parquet(path)
        sinks.record_all(spark, ledger, [days[d] for d in due], path)
        merged = {"": path}
    return spark.read.parquet(max(merged.values())) if merged else payments.drop(DAY)
