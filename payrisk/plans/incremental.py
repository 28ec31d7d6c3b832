"""Prior-fraud and one-hour velocity features maintained by payment day.

Each run takes the unfinished payment days in order, up to a month of them at once.  It reads
only their payments (the range reaches the Parquet scan as a filter on the raw time text) and the
state that the day before left: fraud totals per email and card, and its last hour of
payments.  It writes each day's feature rows and the state at its end into one attempt
folder and then records the days in the job's ledger, so a day is either finished
completely or not at all.  A restart resumes at the first unfinished day, and
rerunning a finished day is a no-op: its rows are written once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.rowwise import card_identifier
from payrisk.operators import stepwise
from payrisk.session import job_dir
from payrisk.sources import sinks
from payrisk.sources.tables import LABEL, PAYMENT_TIME, clean_payments, payment_days, read_payments

FEATURE_COLUMNS = ["payment_id", "payment_day", "email_has_prior_fraud_count", "card_has_prior_fraud_count",
                   "email_txn_last_1h", "card_txn_last_1h"]
VELOCITY_KEY_COLUMNS = sorted(set(stepwise.STEP_VELOCITY_KEYS.values()))
# Unfinished days that are worked off together.
DAYS_AT_ONCE = 31


def rows_of_days(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct valid payments from one UTC day to another, with the card key."""
    sliced = raw.filter((F.col("payment_date") >= F.lit(first.isoformat()))
                        & (F.col("payment_date") < F.lit((last + dt.timedelta(days=1)).isoformat())))
    return clean_payments(sliced, keep_string_date=True).select(
        "payment_id", PAYMENT_TIME, F.to_date(PAYMENT_TIME).alias("payment_day"), LABEL, "buyer_email", card_identifier().alias("card_identifier"))


def _write_by_day(df: DataFrame, path: str) -> None:
    by_day = df.withColumn("day", F.col("payment_day").cast("string")).hint("rebalance", F.col("day"))
    by_day.write.mode("errorifexists").partitionBy("day").parquet(path)


def run_days(spark: SparkSession, folder: str, ledger: str, raw: DataFrame, days: list[dt.date],
             previous: tuple[dt.date, str] | None) -> str:
    """Compute days from the state of the ``previous`` day (and its attempt folder); returns the recorded attempt folder."""
    totals, tail = stepwise.empty_totals(spark), stepwise.empty_tail(spark, VELOCITY_KEY_COLUMNS)
    if previous is not None:
        day, attempt = previous
        totals, tail = [spark.read.schema(empty.schema.add("day", "string")).parquet(f"{attempt}/{name}").where(F.col("day") == day.isoformat()).drop("day")
                        for name, empty in (("totals", totals), ("tail", tail))]
    rows = sinks.written(rows_of_days(raw, days[0], days[-1]), "new-days")
    features, new_totals, new_tail = stepwise.advance(rows, totals, tail, days)
    attempt = sinks.new_attempt(f"{folder}/days={days[0].isoformat()}")
    _write_by_day(features.select(*FEATURE_COLUMNS), f"{attempt}/features")
    _write_by_day(new_totals, f"{attempt}/totals")
    _write_by_day(new_tail, f"{attempt}/tail")
    sinks.record_all(spark, ledger, [f"day={day.isoformat()}" for day in days], attempt)
    return attempt


def incremental_history_features(spark: SparkSession, data_dir: str, days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Run every unfinished payment day in order; return the rows of all days."""
    folder = job_dir(spark, "incremental_history_features", data_dir)
    ledger = f"{folder}/_days"
    raw = read_payments(spark, data_dir)
    done = {dt.date.fromisoformat(unit.removeprefix("day=")): path for unit, path in sinks.read_ledger(spark, ledger).items()}
    todo = [day for day in payment_days(raw) if day not in done]
    while todo:
        # Days before a finished one are not worked off together with those after it.
        previous = max((day for day in done if day < todo[0]), default=None)
        following = min((day for day in done if day > todo[0]), default=dt.date.max)
        days = [day for day in todo[:days_at_once] if day < following]
        attempt = run_days(spark, folder, ledger, raw, days, previous and (previous, done[previous]))
        done.update(dict.fromkeys(days, attempt))
        todo = todo[len(days):]
    paths = [f"{path}/features/day={day.isoformat()}" for day, path in sorted(done.items())]
    return spark.read.parquet(*paths).select(*FEATURE_COLUMNS)
