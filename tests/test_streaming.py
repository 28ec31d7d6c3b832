"""Streaming jobs equal their batch counterparts, across many micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payrisk.jobs import validation as vj
from payrisk.plans import ingest
from payrisk.streaming import aggregates as sa
from payrisk.streaming import performance
from tests.oracle import assert_matches


def _chunked(src_dir: str, table: str, parts: int) -> str:
    """Copy a table into ``parts`` files in its file order, as a feed would deliver it."""
    out = tempfile.mkdtemp(prefix="run-feed-")
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"{table}-{i:04d}.parquet"))
    return out


@pytest.fixture(scope="module")
def feed_dir(sf_mid):
    return _chunked(sf_mid, "payments", 12)


@pytest.fixture(scope="module")
def score_dir(sf_mid):
    return _chunked(sf_mid, "model_scores", 8)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_ingest_equals_batch(spark, feed_dir, sf_mid):
    out = sa.streaming_ingest_payments(spark, feed_dir, files_per_batch=1)
    batch = ingest.ingest_payments(spark, sf_mid)
    _same(out, batch)
    again = sa.streaming_ingest_payments(spark, feed_dir, files_per_batch=1)
    assert again.count() == out.count()


def test_streaming_daily_summary_equals_batch(spark, feed_dir, sf_mid):
    out = sa.streaming_daily_fraud_summary(spark, feed_dir, files_per_batch=2)
    batch = vj.daily_fraud_trend(spark, sf_mid).drop("split")
    _same(out.select(*batch.columns), batch)


def test_streaming_merchant_hourly_equals_batch(spark, feed_dir, sf_mid):
    out = sa.streaming_merchant_hourly(spark, feed_dir, files_per_batch=3)
    p = vj.payments(spark, sf_mid)
    batch = (p.groupBy("merchant_id", F.date_trunc("hour", "payment_time").alias("window_start"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud_transaction") == 1).alias("frauds"),
                  F.sum("price").alias("amount"), F.avg((F.col("is_threeds") == 1).cast("double")).alias("threeds_share")))
    j = out.join(batch, ["merchant_id", "window_start"], "full_outer")
    assert j.count() == out.count() == batch.count()
    assert j.filter((out.rows != batch.rows) | (out.frauds != batch.frauds)
                    | (F.abs(out.amount - batch.amount) > 1e-6)).count() == 0


def test_streaming_decision_bands_equals_batch(spark, score_dir, sf_mid):
    from payrisk.operators.evaluation import band
    from payrisk.sources.tables import load_scores
    out = sa.streaming_decision_bands(spark, score_dir, files_per_batch=1)
    s = load_scores(spark, sf_mid, require_decision=False)
    batch = (s.groupBy("model_version", F.date_trunc("hour", "payment_date").alias("window_start"),
                       band(F.col("fraud_probability")).alias("band"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud_transaction") == 1).alias("frauds")))
    _same(out.select(*batch.columns), batch.select(*batch.columns))


@pytest.mark.parametrize("job, table", [
    (sa.streaming_daily_fraud_summary, "payments"),
    (sa.streaming_decision_bands, "model_scores"),
    (sa.streaming_ingest_payments, "payments"),
    (sa.streaming_merchant_hourly, "payments"),
])
def test_a_table_may_be_a_folder_of_files(spark, sf_small, job, table):
    folder = tempfile.mkdtemp(prefix="run-folder-")
    rows = pq.read_table(os.path.join(sf_small, f"{table}.parquet"))
    os.makedirs(f"{folder}/{table}.parquet")
    for part in range(2):
        half = -(-rows.num_rows // 2)
        pq.write_table(rows.slice(part * half, half), f"{folder}/{table}.parquet/part-{part}.parquet")
    found = job(spark, folder)
    assert found.count() > 0
    _same(found, job(spark, sf_small))


def test_performance_monitor_equals_batch_after_each_delivery(spark, sf_mid):
    live, whole = tempfile.mkdtemp(prefix="run-live-"), tempfile.mkdtemp(prefix="run-whole-")
    tables = {t: pq.read_table(os.path.join(sf_mid, f"{t}.parquet")) for t in ("model_scores", "fraud_reports")}
    for part in (1, 2, 3):
        for name, rows in tables.items():
            step = -(-rows.num_rows // 3)
            pq.write_table(rows.slice((part - 1) * step, step), f"{live}/{name}-{part}.parquet")
            pq.write_table(rows.slice(0, part * step), f"{whole}/{name}.parquet")
        assert_matches(performance.streaming_performance_monitor(spark, live), performance.PERFORMANCE_MONITOR_SQL, whole,
                       key=["model_version", "payment_day"])
