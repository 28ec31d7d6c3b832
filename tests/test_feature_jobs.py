"""Per-payment feature jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import features as fj
from payrisk.operators import history
from payrisk.operators.prefix import busy_keys, prior_totals, trailing_totals
from tests.oracle import assert_matches

KEYED = [
    ("calendar_features", fj.calendar_features, fj.CALENDAR_FEATURES_SQL),
    ("price_features", fj.price_features, fj.PRICE_FEATURES_SQL),
    ("card_features", fj.card_features, fj.CARD_FEATURES_SQL),
    ("merchant_geo_features", fj.merchant_geo_features, fj.MERCHANT_GEO_FEATURES_SQL),
    ("prior_fraud_counts", fj.prior_fraud_counts, fj.PRIOR_FRAUD_COUNTS_SQL),
    ("merchant_fraud_rate", fj.merchant_fraud_rate, fj.MERCHANT_FRAUD_RATE_SQL),
    ("point_in_time_email_stats", fj.point_in_time_email_stats, fj.POINT_IN_TIME_EMAIL_STATS_SQL),
    ("email_velocity", fj.email_velocity, fj.EMAIL_VELOCITY_SQL),
    ("card_velocity", fj.card_velocity, fj.CARD_VELOCITY_SQL),
    ("merchant_velocity", fj.merchant_velocity, fj.MERCHANT_VELOCITY_SQL),
    ("email_profile_stats", fj.email_profile_stats, fj.EMAIL_PROFILE_STATS_SQL),
    ("card_profile_stats", fj.card_profile_stats, fj.CARD_PROFILE_STATS_SQL),
    ("merchant_profile_stats", fj.merchant_profile_stats, fj.MERCHANT_PROFILE_STATS_SQL),
    ("email_card_links", fj.email_card_links, fj.EMAIL_CARD_LINKS_SQL),
    ("label_delayed_prior_fraud_counts", fj.label_delayed_prior_fraud_counts, fj.LABEL_DELAYED_PRIOR_FRAUD_COUNTS_SQL),
    ("point_in_time_card_stats", fj.point_in_time_card_stats, fj.POINT_IN_TIME_CARD_STATS_SQL),
    ("interaction_flags", fj.interaction_flags, fj.INTERACTION_FLAGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", KEYED, ids=[k[0] for k in KEYED])
def test_keyed_feature_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches(job(spark, sf_mid), sql, sf_mid, key=["payment_id"])


def test_drop_identifiers_is_a_multiset_match(spark, sf_small):
    out = fj.drop_identifiers(spark, sf_small)
    assert not {"buyer_email", "payment_id", "last_four_digits"} & set(out.columns)
    assert_matches(out, fj.DROP_IDENTIFIERS_SQL, sf_small)


def test_velocity_alerts_match_sql(spark, sf_mid):
    assert_matches(fj.velocity_alerts(spark, sf_mid), fj.VELOCITY_ALERTS_SQL, sf_mid, key=["buyer_email"])


def test_feature_sample_is_seeded_and_whole(spark, sf_small):
    a = fj.feature_sample(spark, sf_small, n=100, seed=7)
    b = fj.feature_sample(spark, sf_small, n=100, seed=7)
    ids_a = sorted(r.payment_id for r in a.collect())
    assert len(ids_a) == 100 and len(set(ids_a)) == 100
    assert ids_a == sorted(r.payment_id for r in b.collect())
    everything = fj.feature_sample(spark, sf_small, n=10_000_000)
    assert everything.count() == fj.payments(spark, sf_small).count()


def test_frauds_count_from_their_first_report(spark):
    """Made-up payments of one merchant, with ties between payments and reports."""
    rows = [(1, 10, 1), (2, 20, 1), (3, 20, 0), (4, 30, 1), (5, 30, 0), (6, 40, 0), (7, 50, 0)]
    reports = [(1, 20), (1, 45), (2, 20), (4, 50), (4, 60), (99, 1)]
    p = spark.createDataFrame(rows, "payment_id long, t long, is_fraud_transaction long").withColumn("payment_time", F.timestamp_seconds("t"))
    r = spark.createDataFrame(reports, "payment_id long, t long").select("payment_id", F.timestamp_seconds("t").alias("reported_at"))
    known = {i: min((t for j, t in reports if j == i), default=1000) for i, _, y in rows if y}
    expected = {i: sum(known[j] <= t and (u, j) < (t, i) for j, u, y in rows if y) for i, t, _ in rows}
    for merchant in ("1", "CAST(NULL AS int)"):
        out = history.known_fraud_counts(p.withColumn("merchant_id", F.expr(merchant)), r, {"n": "merchant_id"})
        assert {x.payment_id: x.n for x in out.collect()} == expected


def test_rolling_windows_deal_their_rows_out_once(spark):
    rows = spark.range(100).selectExpr("id AS payment_id", "id % 3 AS k", "timestamp_seconds(id * 900) AS payment_time")
    counts = trailing_totals(rows, "k", {"hour": 3600, "day": 86400})
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # Every third row has the same key, so a key has one other row within the hour and 31 within the day.
    found = {r.payment_id: (r.hour_count, r.day_count) for r in counts.collect()}
    assert found == {i: (min(i // 3, 1), min(i // 3, 31)) for i in range(100)}


def test_only_busy_keys_are_cut_into_buckets(spark):
    rows = spark.range(2000).selectExpr("id AS payment_id", "IF(id % 4 = 0, NULL, id % 4) AS k", "timestamp_seconds(id * 60) AS payment_time", "id % 5 AS v")
    assert busy_keys(rows, ["k"]).count() == 0 and busy_keys(rows, ["k"], rows=1).count() == 4
    expected = {i: sum(j % 5 for j in range(i % 4, i, 4)) for i in range(2000)}
    for busy in (None, busy_keys(rows.where("k IS NULL OR k = 1"), ["k"], rows=1)):
        assert {r.payment_id: r.total for r in prior_totals(rows, "k", {"total": F.col("v")}, busy=busy).collect()} == expected


def test_payments_of_keys_without_known_frauds_stay_where_they_are(spark):
    p = spark.createDataFrame([(i, i, int(i == 1), i % 3) for i in range(9)], "payment_id long, t long, is_fraud_transaction long, merchant_id long")
    p = p.withColumn("payment_time", F.timestamp_seconds("t"))
    reports = p.where("payment_id = 1").select("payment_id", F.timestamp_seconds(F.lit(5)).alias("reported_at"))
    out = history.known_fraud_counts(p, reports, {"n": "merchant_id"})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan and "SortMergeJoin [coalesce(merchant_id" not in plan
    assert {r.payment_id: r.n for r in out.collect()} == {i: int(i == 7) for i in range(9)}
