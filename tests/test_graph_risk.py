"""Spreading risk and joins on busy keys against plain computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import rings as rj
from payrisk.jobs.common import payments
from payrisk.operators import entity
from payrisk.operators.graph_risk import payment_risk, spread_risk
from payrisk.operators.skew import join_per_key


def plain_risk(rows, rounds=20):
    ends = {}
    for email, card, fraud in rows:
        if email is not None and card is not None:
            ends.setdefault(("email", email), []).append((("card", card), fraud))
            ends.setdefault(("card", card), []).append((("email", email), fraud))
    own = {k: sum(f for _, f in v) / len(v) for k, v in ends.items()}
    risk = dict(own)
    for _ in range(rounds):
        risk = {k: own[k] / 2 + sum(risk[o] for o, _ in v) / len(v) / 2 for k, v in ends.items()}
    return risk


@pytest.mark.parametrize("rows_a_part", [3, 1_000_000])
def test_risk_equals_a_plain_computation(spark, rows_a_part):
    """Made-up links with a busy email, repeated pairs, null keys and a part of the graph without frauds."""
    rng = random.Random(4)
    rows = [(rng.choice([None, "busy", "busy", *(f"e{k}" for k in range(12))]), rng.choice([None, *(f"c{k}" for k in range(12))]), int(rng.random() < 0.2)) for _ in range(150)]
    rows += [("clean", "clean", 0)] * 2
    df = spark.createDataFrame(rows, "buyer_email string, card_identifier string, is_fraud_transaction long")
    found = {(r.kind, r.entity): r.risk for r in spread_risk(df, rows_a_part=rows_a_part).collect()}
    assert found == pytest.approx(plain_risk(rows)) and found["email", "clean"] == 0


def test_job_scores_every_later_payment(spark, sf_small):
    p = payments(spark, sf_small).select("payment_id", "payment_time", "buyer_email", "card_identifier", "is_fraud_transaction").collect()
    cutoff = min(r.payment_time for r in p).replace(month=9, day=1, hour=0, minute=0, second=0)
    risk = plain_risk([r[2:] for r in p if r.payment_time < cutoff])
    found = {r.payment_id: (r.email_risk, r.card_risk) for r in rj.graph_risk_scores(spark, sf_small).collect()}
    expected = {r.payment_id: (risk.get(("email", r.buyer_email)), risk.get(("card", r.card_identifier))) for r in p if r.payment_time >= cutoff}
    assert found.keys() == expected.keys()
    for k, pair in expected.items():
        assert found[k] == pytest.approx(pair)


def test_risk_without_links(spark):
    df = spark.createDataFrame([(1, None, "c", 1)], "payment_id long, buyer_email string, card_identifier string, is_fraud_transaction long")
    assert [tuple(r) for r in payment_risk(df, spread_risk(df)).collect()] == [(1, None, None)]


def test_busy_key_is_joined_by_several_tasks(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 1).when(F.col("id") < 990, F.col("id")).alias("k"))
    table = rows.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how, size, total in (("inner", "n", 990), ("left", None, 1000)):
            joined = join_per_key(rows, table, ["k"], "id", how, size, rows_a_part=50)
            assert joined.count() == total and joined.where("k IS NOT NULL AND n <> IF(k = 1, 900, 1)").count() == 0
            assert joined.where("k = 1").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_profiles_do_not_depend_on_the_size_of_a_part(spark, sf_small, monkeypatch):
    p = payments(spark, sf_small)
    usual = sorted(map(tuple, entity.link_degrees(p).collect()), key=str)
    monkeypatch.setattr(entity, "join_per_key", lambda *a, **k: join_per_key(*a, **k, rows_a_part=10))
    assert sorted(map(tuple, entity.link_degrees(p).collect()), key=str) == usual
