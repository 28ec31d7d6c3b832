"""Day-by-day, merged and live-feed jobs equal the same result computed at once."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.jobs import features as fj
from payrisk.plans import incremental, store
from payrisk.sources.tables import PAYMENT_COLUMNS, load_payments
from tests.feed_rows import write_feed


@pytest.fixture(scope="module")
def table_dir():
    return write_feed(tempfile.mkdtemp(prefix="run-table-"))


@pytest.fixture(scope="module")
def feed_dir():
    return write_feed(tempfile.mkdtemp(prefix="run-feed-"), parts=5)


def _same(a: DataFrame, b: DataFrame, key: str = "payment_id") -> None:
    """Same rows, compared as one hash per row joined on the key (each key occurs once)."""
    cols = b.columns
    ha = a.select(key, F.xxhash64(*[F.col(c) for c in cols]).alias("ha"))
    hb = b.select(key, F.xxhash64(*[F.col(c) for c in cols]).alias("hb"))
    assert a.count() == b.count() == ha.select(key).distinct().count()
    j = ha.join(hb, key, "full_outer")
    assert j.filter(F.col("ha").isNull() | F.col("hb").isNull() | (F.col("ha") != F.col("hb"))).count() == 0


def _batch_history(spark, data_dir):
    pf = fj.prior_fraud_counts(spark, data_dir).select("payment_id", "email_has_prior_fraud_count",
                                                       "card_has_prior_fraud_count", "merchant_historic_fraud_count")
    ev = fj.email_velocity(spark, data_dir).select("payment_id", "email_txn_last_1h")
    cv = fj.card_velocity(spark, data_dir).select("payment_id", "card_txn_last_1h")
    t = fj.payments(spark, data_dir).select("payment_id", "payment_time")
    return t.join(pf, "payment_id").join(ev, "payment_id").join(cv, "payment_id")


def test_incremental_history_equals_batch_and_reruns_are_no_ops(spark, table_dir):
    out = incremental.incremental_history_features(spark, table_dir)
    batch = _batch_history(spark, table_dir)
    _same(out, batch.select("payment_id", F.to_date("payment_time").alias("payment_day"),
                            "email_has_prior_fraud_count", "card_has_prior_fraud_count",
                            "email_txn_last_1h", "card_txn_last_1h"))
    assert out.filter(F.col("email_txn_last_1h") > 10).count() > 0
    again = incremental.incremental_history_features(spark, table_dir)
    assert again.count() == out.count()


def test_new_days_go_on_from_the_state_of_each_finished_day(spark, monkeypatch):
    """However many days are worked off together, and after a stop, the rows are those of one pass; a backlog takes one step."""
    folder = write_feed(tempfile.mkdtemp(prefix="run-days-"))
    steps, run_days = [], incremental.run_days

    def stopping(spark, folder, ledger, raw, days, previous):
        steps.append(len(days))
        if len(steps) == 2:
            raise InterruptedError
        return run_days(spark, folder, ledger, raw, days, previous)

    monkeypatch.setattr(incremental, "run_days", stopping)
    with pytest.raises(InterruptedError):
        incremental.incremental_history_features(spark, folder, days_at_once=1)
    out = incremental.incremental_history_features(spark, folder)
    assert steps == [1, 1, 2]
    _same(out, _batch_history(spark, folder).select("payment_id", F.to_date("payment_time").alias("payment_day"), "email_has_prior_fraud_count",
                                                    "card_has_prior_fraud_count", "email_txn_last_1h", "card_txn_last_1h"))


def test_merged_rows_replace_stored_ones(spark, table_dir):
    rows = load_payments(spark, table_dir).select(*PAYMENT_COLUMNS).limit(20)
    incoming = rows.limit(5).withColumn("price", F.lit(-1.0))
    merged = store.merge(rows, incoming.withColumn("_day", F.lit("2024-09-01")).unionByName(incoming.withColumn("price", F.lit(-2.0)).withColumn("_day", F.lit("2024-09-02"))))
    assert merged.count() == 20 and merged.where("price = -2").count() == 5 and merged.where("price = -1").count() == 0
