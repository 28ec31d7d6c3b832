"""Screening jobs against DuckDB statements, published p-values and exact checks."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from payrisk.functions.stats import chi2_upper_tail, f_upper_tail
from payrisk.jobs import screening as sj
from payrisk.operators import screening as sc
from tests.oracle import assert_matches

KEYED = [
    ("class_means", sj.class_means, sj.CLASS_MEANS_SQL, ["feature"]),
    ("top_features", sj.top_features, sj.TOP_FEATURES_SQL, ["rank"]),
    ("class_mean_ratio", sj.class_mean_ratio, sj.CLASS_MEAN_RATIO_SQL, ["feature"]),
    ("contingency_table", sj.contingency_table, sj.CONTINGENCY_TABLE_SQL, ["feature", "level"]),
    ("class_box_stats", sj.class_box_stats, sj.CLASS_BOX_STATS_SQL, ["feature", "is_fraud_transaction"]),
]


@pytest.mark.parametrize("name,job,sql,key", KEYED, ids=[k[0] for k in KEYED])
def test_screening_job_matches_sql(spark, sf_mid, name, job, sql, key):
    assert_matches(job(spark, sf_mid), sql, sf_mid, key=key)


def test_anova_statistic_matches_sql(spark, sf_mid):
    assert_matches(sj.anova_ranking(spark, sf_mid).drop("p_value"), sj.ANOVA_STATISTIC_SQL, sf_mid,
                   key=["feature"])


def test_chi_square_statistic_matches_sql(spark, sf_mid):
    assert_matches(sj.chi_square_ranking(spark, sf_mid).drop("p_value"), sj.CHI_SQUARE_STATISTIC_SQL, sf_mid,
                   key=["feature"])


def test_published_p_values(spark):
    df = spark.createDataFrame([(1.7159170603069598, 3_120_010.0, 6.466983213477672, 3),
                                (960.8426093794791, 3_120_010.0, 441.96181986163754, 5)],
                               "f double, n double, x double, k long")
    rows = df.select(f_upper_tail(F.col("f"), 1.0, F.col("n") - 2).alias("p"),
                     chi2_upper_tail(F.col("x"), F.col("k")).alias("q")).collect()
    assert rows[0].p == pytest.approx(0.19021955485783093, rel=1e-8)
    assert rows[1].p == pytest.approx(6.2810022275565045e-211, rel=1e-8)
    assert rows[0].q == pytest.approx(0.09097373835337866, rel=1e-8)
    assert rows[1].q == pytest.approx(2.661036015190718e-93, rel=1e-8)


def test_yates_corrected_two_by_two(spark):
    # Counts [[10, 20], [30, 40]]: level a has 10 frauds and 20 legit, level b 30 and 40.
    counts = spark.createDataFrame([("f", "a", 10, 20), ("f", "b", 30, 40)],
                                   "feature string, level string, frauds long, legit long")
    r = sc.chi_square(counts).first()
    assert r.Chi2_statistic == pytest.approx(0.446429, rel=1e-5)
    assert r.p_value == pytest.approx(0.504036, rel=1e-5)


def test_anova_published_binary_feature(spark):
    # A 0/1 feature that is 1 in 2 of 9,829 frauds and 1,849,326 of 3,110,181 others.
    rows = ([(1, 1.0)] * 2 + [(1, 0.0)] * 9827)
    df = spark.createDataFrame(rows, "is_fraud_transaction long, x double")
    legit = spark.range(3_110_181).select(F.lit(0).cast("long").alias("is_fraud_transaction"),
                                          F.when(F.col("id") < 1_849_326, 1.0).otherwise(0.0).alias("x"))
    a = sc.anova(sc.class_moments(df.unionByName(legit), ("x",))).first()
    assert a.F_statistic == pytest.approx(14406.515077, rel=1e-8)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    out = sj.approx_class_quantiles(spark, sf_mid).collect()
    con = duckdb.connect()
    path = f"{sf_mid}/payments.parquet"
    for r in out:
        if r.n == 0:
            assert r.median is None
            continue
        vals = [x[0] for x in con.execute(
            f"SELECT CAST({r.feature} AS DOUBLE) FROM (SELECT DISTINCT * FROM '{path}') "
            f"WHERE try_strptime(payment_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL "
            f"AND is_fraud_transaction = {r.is_fraud_transaction} AND {r.feature} IS NOT NULL ORDER BY 1").fetchall()]
        assert len(vals) == r.n
        for q, got in [(0.01, r.p01), (0.25, r.q1), (0.5, r.median), (0.75, r.q3), (0.99, r.p99)]:
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            target = q * r.n
            assert got in vals
            assert lo - 0.01 * r.n <= target <= hi + 0.01 * r.n
