"""Profiles, split checks, quality and merchant summaries against DuckDB; leakage laws."""

from __future__ import annotations

import duckdb
import pytest

from payrisk.jobs import validation as vj
from payrisk.operators.skew import number_keys
from tests.oracle import assert_matches

KEYED = [
    ("dataset_summary", vj.dataset_summary, vj.DATASET_SUMMARY_SQL, None),
    ("class_balance", vj.class_balance, vj.CLASS_BALANCE_SQL, ["is_fraud_transaction"]),
    ("daily_fraud_trend", vj.daily_fraud_trend, vj.DAILY_FRAUD_TREND_SQL, ["payment_day"]),
    ("split_profile", vj.split_profile, vj.SPLIT_PROFILE_SQL, ["split"]),
    ("temporal_separation", vj.temporal_separation, vj.TEMPORAL_SEPARATION_SQL, None),
    ("test_period_rates", vj.test_period_rates, vj.TEST_PERIOD_RATES_SQL, None),
    ("label_rate_drift", vj.label_rate_drift, vj.LABEL_RATE_DRIFT_SQL, None),
    ("validate_out_of_time", vj.validate_out_of_time, vj.VALIDATE_OUT_OF_TIME_SQL, ["check"]),
    ("positive_class_weight", vj.positive_class_weight, vj.POSITIVE_CLASS_WEIGHT_SQL, None),
    ("payment_quality_report", vj.payment_quality_report, vj.PAYMENT_QUALITY_REPORT_SQL, ["rule"]),
    ("merchant_fraud_summary", vj.merchant_fraud_summary, vj.MERCHANT_FRAUD_SUMMARY_SQL, ["merchant_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", KEYED, ids=[k[0] for k in KEYED])
def test_validation_job_matches_sql(spark, sf_mid, name, job, sql, key):
    assert_matches(job(spark, sf_mid), sql, sf_mid, key=key)


def test_odd_rows_profile(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches(vj.payment_quality_report(spark, odd), vj.PAYMENT_QUALITY_REPORT_SQL, odd, key=["rule"])
    assert_matches(vj.validate_out_of_time(spark, odd), vj.VALIDATE_OUT_OF_TIME_SQL, odd, key=["check"])


def test_approx_unique_customers_within_five_percent(spark, sf_mid):
    got = {r.merchant_id: (r.rows, r.unique_customers_estimate)
           for r in vj.approx_merchant_unique_customers(spark, sf_mid).collect()}
    exact = {r.merchant_id: (r.rows, r.unique_customers) for r in vj.merchant_fraud_summary(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for m, (rows, est) in got.items():
        assert rows == exact[m][0]
        assert abs(est - exact[m][1]) <= 0.05 * exact[m][1]


def test_leakage_audit_flags_whole_period_statistics_only(spark, sf_mid):
    out = {r.feature: r for r in vj.leakage_audit(spark, sf_mid).collect()}
    con = duckdb.connect()
    train = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{sf_mid}/payments.parquet') "
        "WHERE try_strptime(payment_date, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2024-09-01'").fetchone()[0]
    assert set(out) == set(vj.LEAKAGE_FEATURES)
    for name in ("email_has_prior_fraud_count", "card_has_prior_fraud_count", "merchant_fraud_rate",
                 "email_txn_last_1h", "email_amount_last_24h"):
        assert out[name].changed_rows == 0 and not out[name].leaks
    for name in ("email_total_txn_count", "card_total_txn_count", "merchant_unique_customers"):
        assert out[name].leaks
    assert all(r.checked_rows == train for r in out.values())


def test_numbered_keys_part_rows_as_their_texts_do(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, "a", "y"), (4, None, "x"), (5, "", "x")], "payment_id long, k string, other string")
    found = {r.payment_id: r for r in number_keys(rows, ["k", "other"], "payment_id").collect()}
    assert dict(number_keys(rows, ["k"], "payment_id").dtypes)["k"] == "bigint" and len(found) == 5
    assert found[1].k == found[3].k and len({found[i].k for i in (1, 2, 4, 5)}) == 4 and found[4].k is None
    assert found[1].other == found[4].other == found[5].other != found[3].other and found[2].other is None
