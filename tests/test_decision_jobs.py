"""Decision-quality jobs against their DuckDB statements, and small goldens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import decisions as dj
from payrisk.operators import evaluation as ev
from tests.oracle import assert_matches

KEYED = [
    ("pr_curve", dj.pr_curve, dj.PR_CURVE_SQL, ["model_version", "threshold"]),
    ("average_precision", dj.average_precision, dj.AVERAGE_PRECISION_SQL, ["model_version"]),
    ("best_f1_threshold", dj.best_f1_threshold, dj.BEST_F1_THRESHOLD_SQL, ["model_version"]),
    ("max_precision_threshold", dj.max_precision_threshold, dj.MAX_PRECISION_THRESHOLD_SQL, ["model_version"]),
    ("precision_target_threshold", dj.precision_target_threshold, dj.PRECISION_TARGET_THRESHOLD_SQL,
     ["model_version"]),
    ("confusion_matrix", dj.confusion_matrix, dj.CONFUSION_MATRIX_SQL, ["model_version"]),
    ("binary_metrics", dj.binary_metrics, dj.BINARY_METRICS_SQL, ["model_version"]),
    ("classification_report", dj.classification_report, dj.CLASSIFICATION_REPORT_SQL, ["model_version", "entry"]),
    ("financial_impact", dj.financial_impact, dj.FINANCIAL_IMPACT_SQL, ["model_version"]),
    ("operational_impact", dj.operational_impact, dj.OPERATIONAL_IMPACT_SQL, ["model_version"]),
    ("decision_bands", dj.decision_bands, dj.DECISION_BANDS_SQL, ["model_version", "band"]),
    ("threshold_sweep", dj.threshold_sweep, dj.THRESHOLD_SWEEP_SQL, ["model_version", "threshold"]),
    ("compare_metrics", dj.compare_metrics, dj.COMPARE_METRICS_SQL, ["model_version", "metric"]),
    ("compare_confusion", dj.compare_confusion, dj.COMPARE_CONFUSION_SQL, ["model_version"]),
]


@pytest.mark.parametrize("name,job,sql,key", KEYED, ids=[k[0] for k in KEYED])
def test_decision_job_matches_sql(spark, sf_mid, name, job, sql, key):
    assert_matches(job(spark, sf_mid), sql, sf_mid, key=key)


def _scores(spark, rows):
    return spark.createDataFrame([("v", y, s) for y, s in rows],
                                 "model_version string, is_fraud_transaction long, fraud_probability double")


def test_curve_golden(spark):
    s = _scores(spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])
    curve = ev.pr_curve(s)
    got = {r.threshold: (r.precision, r.recall) for r in curve.collect()}
    assert got == {0.1: (0.5, 1.0), 0.35: (pytest.approx(2 / 3), 1.0), 0.4: (0.5, 0.5), 0.8: (1.0, 0.5)}
    assert ev.average_precision(curve).first().average_precision == pytest.approx(5 / 6)
    assert ev.best_f1_threshold(curve).first().threshold == 0.35
    assert ev.precision_target_choice(curve).first().threshold == 0.8


def test_unreachable_target_falls_back(spark):
    s = _scores(spark, [(0, 0.9), (1, 0.2)])
    assert ev.precision_target_choice(ev.pr_curve(s)).first().threshold == 0.5


def test_curve_ignores_partitioning(spark, sf_mid):
    a = dj.pr_curve(spark, sf_mid)
    b = ev.pr_curve(dj.scores(spark, sf_mid).repartition(7, "payment_id"))
    b = b.select("model_version", "threshold", "tp", "fp", "precision", "recall")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_money_vector(spark):
    counts = spark.createDataFrame([("v", 0, 671, 1601, 1566)], "model_version string, tn long, fp long, fn long, tp long")
    r = ev.financial_impact(counts).first()
    assert (r.prevented, r.missed, r.review_cost, r.net) == (2_349_000, 2_401_500, 11_185, -63_685)
    m = ev.binary_metrics(counts.withColumn("tp", F.lit(1787)).withColumn("fp", F.lit(1063))
                          .withColumn("fn", F.lit(1380))).first()
    assert (round(m.precision, 4), round(m.recall, 4), round(m.f1, 4)) == (0.6270, 0.5643, 0.5940)
