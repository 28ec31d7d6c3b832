"""Controls, calibration, replayed decisions and feature importance against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from payrisk.jobs import monitoring as mj
from payrisk.plans import calibration
from payrisk.sources.tables import load_scores
from tests.oracle import assert_matches

ROUNDS = 2


def test_controls_match_sql(spark, sf_small):
    assert_matches(mj.complementary_controls(spark, sf_small), mj.COMPLEMENTARY_CONTROLS_SQL, sf_small, key=["model_version", "control"])


def test_calibration_pools_labels_that_fall(spark):
    """Made-up scores; the labels of 0.2 and 0.3 fall, so both get their mean."""
    learned = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "fraud_probability double, is_fraud_transaction long")
    later = spark.createDataFrame([(s,) for s in (0.0, 0.15, 0.25, 0.35, 0.9)], "fraud_probability double")
    found = {r.fraud_probability: r.calibrated_probability for r in calibration.calibrate(later, calibration.fit_calibration(learned)).collect()}
    assert found == pytest.approx({0.0: 0.0, 0.15: 0.25, 0.25: 0.5, 0.35: 0.75, 0.9: 1.0})
    assert calibration.fit_calibration(learned.limit(0)) is None
    assert {r.calibrated_probability for r in calibration.calibrate(later, None).collect()} == {None}


def test_calibrated_scores_keep_their_order(spark, sf_mid):
    result = calibration.calibrate_scores(spark, sf_mid)
    due = load_scores(spark, sf_mid, require_decision=False).where("payment_date >= '2024-09-15'")
    assert result.count() == due.count()
    for version in ("gbt-2024-08-31-a", "gbt-2024-08-31-b"):
        values = [r[0] for r in result.where(F.col("model_version") == version).orderBy("fraud_probability").select("calibrated_probability").collect()]
        assert all(0 <= v <= 1 for v in values) and all(b >= a - 1e-12 for a, b in zip(values, values[1:]))
    assert sorted(map(tuple, calibration.calibrate_scores(spark, sf_mid).collect())) == sorted(map(tuple, result.collect()))


def plain_threshold(known):
    best = (0, 0.5)
    for t in sorted({s for s, _ in known}, reverse=True):
        flagged = [y for s, y in known if s >= t]
        if sum(flagged) / len(flagged) >= 0.7 and sum(flagged) >= best[0]:
            best = (sum(flagged), t)
    return best[1]
