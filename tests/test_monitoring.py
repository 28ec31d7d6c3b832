"""Monitoring jobs against their DuckDB statements and plain computations."""

from __future__ import annotations

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import monitoring as mj
from payrisk.operators import drift
from payrisk.operators import evaluation as ev
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql,key", [
    (mj.shadow_mode_report, mj.SHADOW_MODE_REPORT_SQL, ["serving_decision", "challenger_decision"]),
    (mj.daily_threshold_recalibration, mj.DAILY_THRESHOLD_RECALIBRATION_SQL, ["model_version", "payment_day"]),
    (mj.daily_feature_drift, mj.DAILY_FEATURE_DRIFT_SQL, ["payment_day", "feature"]),
    (mj.scoring_service_audit, mj.SCORING_SERVICE_AUDIT_SQL, ["model_version", "payment_day"]),
    (mj.emerging_fraud_patterns, mj.EMERGING_FRAUD_PATTERNS_SQL, ["feature_a", "level_a", "feature_b", "level_b"]),
], ids=["shadow", "thresholds", "drift", "service", "patterns"])
def test_job_matches_sql(spark, sf_mid, job, sql, key):
    assert_matches(job(spark, sf_mid), sql, sf_mid, key=key)


def test_drift_with_nulls_and_nan(spark):
    """Made-up values on a training period (day null) and two days, one of them without any value."""
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, -3.0, 0.5, 11.0, 12.0, 400.0, math.nan]), rng.choice([None, "", "a", "b"])) for _ in range(150)]
    rows += [(3, None, "new"), (3, None, "new")]
    df = spark.createDataFrame(rows, "day int, x double, c string")

    def below(day, value):
        own = [x for d, x, _ in rows if d == day]
        return sum(x is not None and (math.isnan(value) or x <= value) for x in own) / len(own)

    def share(day, level):
        own = [c for d, _, c in rows if d == day]
        return own.count(level) / len(own)

    values, levels = [-3.0, 0.5, 11.0, 12.0, 400.0, math.nan], {c for *_, c in rows}
    numeric = {r.day: r.distance for r in drift.numeric_drift(df, F.col("day"), ("x",)).collect()}
    assert numeric == {d: pytest.approx(max(abs(below(d, v) - below(None, v)) for v in values)) for d in (1, 2, 3)}
    found = {r.day: r.distance for r in drift.categorical_drift(df, F.col("day"), ("c",)).collect()}
    assert found == {d: pytest.approx(sum(abs(share(d, v) - share(None, v)) for v in levels) / 2) for d in (1, 2, 3)}
    later = df.where("day IS NOT NULL")
    assert all(r.distance is None for r in drift.numeric_drift(later, F.col("day"), ("x",)).unionByName(drift.categorical_drift(later, F.col("day"), ("c",))).collect())


def test_shadow_mode_counts_every_payment_once(spark):
    rows = [(1, "a", 1, 0.9, 1), (1, "b", 0, 0.4, 1), (1, "b", 0, 0.4, 1), (2, "a", None, None, 0), (3, "b", 1, 0.8, 0), (4, "z", 1, 0.8, 0)]
    df = spark.createDataFrame(rows, "payment_id long, model_version string, final_prediction long, fraud_probability double, is_fraud_transaction long")
    assert {tuple(r)[:4] for r in ev.compare_decisions(df, "a", "b").collect()} == {(1, 0, 1, 1), (None, None, 1, 0), (None, 1, 1, 0)}


def test_payments_to_rescore_and_scores_not_due(spark, sf_small):
    left = mj.payments_to_rescore(spark, sf_small)
    counts = mj.scoring_service_audit(spark, sf_small).agg(F.sum("failed"), F.sum("missing"), F.sum("due"), F.sum("scored")).first()
    assert left.where("state = 'failed'").count() == counts[0] and left.where("state = 'missing'").count() == counts[1]
    assert counts[2] == counts[0] + counts[1] + counts[3]
    assert mj.scores_not_due(spark, sf_small).count() == 0


def test_ab_test_against_a_plain_count(spark, sf_mid):
    emails = {r.payment_id: r.buyer_email or "" for r in mj.read_payments(spark, sf_mid).select("payment_id", "buyer_email").collect()}
    rows = mj.scores(spark, sf_mid).collect()
    found = {(r.model_version, r.metric): r for r in mj.threshold_ab_test(spark, sf_mid).collect()}
    assert len(found) == 3 * len({r.model_version for r in rows})
    for (version, metric), r in found.items():
        arms = {0: [], 1: []}
        for s in rows:
            if s.model_version == version:
                arm = zlib.crc32(emails.get(s.payment_id, "").encode()) % 2
                flagged, fraud = (s.fraud_probability >= 0.5 if arm else s.final_prediction == 1), s.is_fraud_transaction == 1
                among, hit = {"precision": (flagged, fraud), "recall": (fraud, flagged), "false_positive_rate": (not fraud, flagged)}[metric]
                arms[arm] += [hit] * among
        (a, n_a), (b, n_b) = ((sum(x), len(x)) for x in arms.values())
        q = (a + b) / (n_a + n_b)
        z = (b / n_b - a / n_a) / math.sqrt(q * (1 - q) * (1 / n_a + 1 / n_b))
        assert (r.n_a, r.n_b, r.significant) == (n_a, n_b, abs(z) > 1.96)
        assert (r.value_a, r.value_b, r.z) == pytest.approx((a / n_a, b / n_b, z))


def test_ab_test_without_frauds_or_a_second_arm(spark):
    df = spark.createDataFrame([("m", 0, 1), ("m", 0, 0)], "model_version string, is_fraud_transaction long, final_prediction long")
    found = {r.metric: tuple(r)[2:] for r in ev.compare_arms(df, F.lit(False), F.col("final_prediction") == 1).collect()}
    assert found == {"precision": (1, 0, 0.0, None, None, None), "recall": (0, 0, None, None, None, None),
                     "false_positive_rate": (2, 0, 0.5, None, None, None)}
