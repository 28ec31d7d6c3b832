"""Screening jobs: how well each payment column separates fraud from legitimate payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.common import VALID_PAYMENTS_SQL, payments
from payrisk.operators import screening as sc

# Number of columns in the top-features report.
TOP_K = 5


def _rank_order_sql(stat: str, digits: int = sc.RANK_DIGITS) -> str:
    """DuckDB ORDER BY terms ranking a statistic to ``digits`` significant digits, nulls last."""
    e = f"floor(log10({stat}))"
    return (f"CASE WHEN {stat} > 0 THEN {e} WHEN {stat} IS NOT NULL THEN -400 END DESC NULLS LAST, "
            f"CASE WHEN {stat} > 0 THEN round({stat} / pow(10.0, {e} - {digits - 1})) ELSE 0 END DESC")


def _numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments(spark, data_dir).select("is_fraud_transaction", *sc.NUMERIC_FEATURES)


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric payment column for fraud and legitimate payments."""
    return sc.class_means(sc.class_moments(_numeric(spark, data_dir)))


_FEATURE_ROWS_SQL = VALID_PAYMENTS_SQL + ", u AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, is_fraud_transaction AS y, CAST({f} AS DOUBLE) AS x FROM v"
    for f in sc.NUMERIC_FEATURES) + """),
m AS (
  SELECT feature,
    avg(x) FILTER (WHERE y = 1) AS mean_fraud, avg(x) FILTER (WHERE y = 0) AS mean_legit,
    count(x) FILTER (WHERE y = 1) AS n1, count(x) FILTER (WHERE y = 0) AS n0,
    var_pop(x) FILTER (WHERE y = 1) AS v1, var_pop(x) FILTER (WHERE y = 0) AS v0,
    count(*) FILTER (WHERE x IS NULL) AS nulls
  FROM u GROUP BY feature
), a AS (
  SELECT *, CASE WHEN nulls = 0 AND coalesce(v1 * n1, 0) + coalesce(v0 * n0, 0) > 0 THEN
      (n1 * n0 / (n1 + n0)) * (mean_fraud - mean_legit) ^ 2
      / ((coalesce(v1 * n1, 0) + coalesce(v0 * n0, 0)) / (n1 + n0 - 2)) END AS F_statistic
  FROM m
)
"""

CLASS_MEANS_SQL = _FEATURE_ROWS_SQL + """
SELECT feature, mean_fraud, mean_legit, abs(mean_fraud - mean_legit) AS diff_abs FROM m
"""


def anova_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by two-group ANOVA F, with p-values and class means."""
    return sc.anova_ranking(_numeric(spark, data_dir))


# The statistic part of the ANOVA ranking (DuckDB has no F distribution; the
# p-values are checked against published values in the tests instead).
ANOVA_STATISTIC_SQL = _FEATURE_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY """ + _rank_order_sql("F_statistic") + """, feature) AS BIGINT) AS rank,
  feature, F_statistic, mean_fraud, mean_legit, abs(mean_fraud - mean_legit) AS diff_abs
FROM a
"""


def top_features(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` numeric columns with the greatest ANOVA F."""
    ranking = sc.anova_ranking(_numeric(spark, data_dir))
    return ranking.filter(F.col("rank") <= k).select("rank", "feature", "F_statistic")


TOP_FEATURES_SQL = _FEATURE_ROWS_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY """ + _rank_order_sql("F_statistic") + """, feature) AS BIGINT) AS rank, feature, F_statistic
  FROM a) WHERE rank <= 5
"""


def class_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'N times' difference between the class means of each numeric column."""
    return sc.class_mean_ratio(sc.class_moments(_numeric(spark, data_dir)))


CLASS_MEAN_RATIO_SQL = _FEATURE_ROWS_SQL + """
SELECT feature, mean_fraud, mean_legit,
  CASE WHEN least(mean_fraud, mean_legit) > 0 THEN greatest(mean_fraud, mean_legit) / least(mean_fraud, mean_legit) END
    AS ratio,
  CASE WHEN mean_fraud >= mean_legit THEN 'fraud' WHEN mean_fraud < mean_legit THEN 'legit' END AS larger_class
FROM m
"""


def _categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments(spark, data_dir).select("is_fraud_transaction", *sc.CATEGORICAL_FEATURES)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and legitimate payments per non-null level of every categorical column."""
    return sc.contingency_table(sc.level_counts(_categorical(spark, data_dir)))


_LEVEL_ROWS_SQL = VALID_PAYMENTS_SQL + ", u AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, is_fraud_transaction AS y FROM v"
    for f in sc.CATEGORICAL_FEATURES) + """),
c AS (
  SELECT feature, level, count(*) FILTER (WHERE y = 1) AS frauds, count(*) FILTER (WHERE y = 0) AS legit
  FROM u GROUP BY feature, level
)
"""

CONTINGENCY_TABLE_SQL = _LEVEL_ROWS_SQL + """
SELECT feature, level, CAST(frauds AS BIGINT) AS frauds, CAST(legit AS BIGINT) AS legit
FROM c WHERE level IS NOT NULL
"""


def chi_square_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns ranked by Pearson chi-square, with p-values and level counts."""
    return sc.chi_square_ranking(_categorical(spark, data_dir))


# The statistic part of the chi-square ranking (p-values are checked in the tests).
CHI_SQUARE_STATISTIC_SQL = _LEVEL_ROWS_SQL + """
, t AS (SELECT * FROM c WHERE level IS NOT NULL),
g AS (
  SELECT feature, count(*) AS levels, sum(frauds) AS ft, sum(legit) AS lt,
         (count(*) - 1) * (CAST(sum(frauds) > 0 AS INT) + CAST(sum(legit) > 0 AS INT) - 1) AS dof
  FROM t GROUP BY feature
), e AS (
  SELECT t.feature, g.dof, t.frauds AS o1, (t.frauds + t.legit) * g.ft / (g.ft + g.lt) AS e1,
         t.legit AS o0, (t.frauds + t.legit) * g.lt / (g.ft + g.lt) AS e0
  FROM t JOIN g USING (feature)
), d AS (
  SELECT feature, dof, e1, e0,
    CASE WHEN dof = 1 THEN abs(o1 - e1) - least(0.5, abs(o1 - e1)) ELSE abs(o1 - e1) END AS d1,
    CASE WHEN dof = 1 THEN abs(o0 - e0) - least(0.5, abs(o0 - e0)) ELSE abs(o0 - e0) END AS d0
  FROM e
), s AS (
  SELECT feature, max(dof) AS dof,
    sum(CASE WHEN e1 > 0 THEN d1 * d1 / e1 ELSE 0 END + CASE WHEN e0 > 0 THEN d0 * d0 / e0 ELSE 0 END) AS chi2
  FROM d GROUP BY feature
), l AS (SELECT feature, count(*) AS unique_levels FROM c GROUP BY feature),
r AS (
  SELECT l.feature, CASE WHEN s.dof > 0 THEN s.chi2 WHEN s.dof IS NOT NULL THEN 0.0 END AS Chi2_statistic,
    CAST(l.unique_levels AS BIGINT) AS unique_levels
  FROM l LEFT JOIN s USING (feature)
)
SELECT CAST(row_number() OVER (ORDER BY """ + _rank_order_sql("Chi2_statistic") + """, feature) AS BIGINT) AS rank, * FROM r
"""


def _box(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments(spark, data_dir).select("is_fraud_transaction", *sc.BOX_FEATURES)


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of numeric columns per class (exact quartiles)."""
    return sc.class_box_stats(_box(spark, data_dir))


_BOX_ROWS_SQL = VALID_PAYMENTS_SQL + ", u AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, is_fraud_transaction, CAST({f} AS DOUBLE) AS x FROM v"
    for f in sc.BOX_FEATURES) + ")"

CLASS_BOX_STATS_SQL = _BOX_ROWS_SQL + """
, q AS (
  SELECT feature, is_fraud_transaction,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
  FROM u GROUP BY 1, 2
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.is_fraud_transaction, q1, median, q3, iqr,
  min(x) FILTER (WHERE x >= lo) AS lower_whisker, max(x) FILTER (WHERE x <= hi) AS upper_whisker,
  CAST(count(x) FILTER (WHERE x < lo OR x > hi) AS BIGINT) AS outliers, max_value, max_value > 1000 AS log_scale
FROM f JOIN u USING (feature, is_fraud_transaction)
GROUP BY f.feature, f.is_fraud_transaction, q1, median, q3, iqr, max_value
"""


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles per feature and class, the scalable form of the box-plot numbers."""
    return sc.approx_class_quantiles(_box(spark, data_dir))
