"""Decision-quality jobs over the scoring-service output, per model version.

Each job reads ``model_scores``, keeps distinct rows with a score and a
decision, and evaluates every model version on its own.  ``final_prediction``
is the serving decision; the tuned decision is ``score >= t`` at the
precision-target threshold.  ``*_SQL`` constants state the results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.common import SCORED_ROWS_SQL, scores
from payrisk.operators import evaluation as ev

# ---------------------------------------------------------------- shared SQL pieces

_CURVE_SQL = SCORED_ROWS_SQL + """
, pts AS (
  SELECT model_version, fraud_probability AS threshold,
         count(*) FILTER (WHERE is_fraud_transaction = 1) AS tp_at,
         count(*) FILTER (WHERE is_fraud_transaction <> 1) AS fp_at
  FROM s GROUP BY 1, 2
), cum AS (
  SELECT model_version, threshold, tp_at,
    sum(tp_at) OVER (PARTITION BY model_version ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(fp_at) OVER (PARTITION BY model_version ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
    sum(tp_at) OVER (PARTITION BY model_version) AS positives
  FROM pts
), curve AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN positives > 0 THEN tp / positives ELSE 0 END AS recall
  FROM cum
), chosen AS (
  SELECT v.model_version, coalesce(c.threshold, 0.5) AS threshold
  FROM (SELECT DISTINCT model_version FROM s) v
  LEFT JOIN (SELECT model_version, threshold FROM (
               SELECT model_version, threshold,
                      row_number() OVER (PARTITION BY model_version ORDER BY tp DESC, threshold ASC) AS rn
               FROM curve WHERE precision >= 0.7) WHERE rn = 1) c USING (model_version)
)
"""

_COUNTS_SQL = """
  count(*) FILTER (WHERE is_fraud_transaction <> 1 AND {d} <> 1) AS tn,
  count(*) FILTER (WHERE is_fraud_transaction <> 1 AND {d} = 1) AS fp,
  count(*) FILTER (WHERE is_fraud_transaction = 1 AND {d} <> 1) AS fn,
  count(*) FILTER (WHERE is_fraud_transaction = 1 AND {d} = 1) AS tp
"""


def _curve(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = scores(spark, data_dir)
    return s, ev.pr_curve(s)


# ---------------------------------------------------------------- curve and thresholds


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve of each version's scores, one point per distinct score."""
    _, curve = _curve(spark, data_dir)
    return curve.select("model_version", "threshold", "tp", "fp", "precision", "recall")


PR_CURVE_SQL = _CURVE_SQL + """
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall FROM curve
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision ('PR-AUC') per version, as the step sum over the exact curve."""
    s, curve = _curve(spark, data_dir)
    sizes = s.groupBy("model_version").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"))
    return sizes.join(ev.average_precision(curve), "model_version").select(
        "model_version", "rows", "frauds", "average_precision")


AVERAGE_PRECISION_SQL = _CURVE_SQL + """
SELECT a.model_version, CAST(b.rows AS BIGINT) AS rows, CAST(b.frauds AS BIGINT) AS frauds, a.ap AS average_precision
FROM (SELECT model_version, coalesce(sum(CASE WHEN positives > 0 THEN tp_at / positives * precision END), 0) AS ap
      FROM curve GROUP BY 1) a
JOIN (SELECT model_version, count(*) AS rows, count(*) FILTER (WHERE is_fraud_transaction = 1) AS frauds
      FROM s GROUP BY 1) b USING (model_version)
"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the threshold of greatest F1 on the exact curve (lowest on ties)."""
    _, curve = _curve(spark, data_dir)
    return ev.best_f1_threshold(curve)


BEST_F1_THRESHOLD_SQL = _CURVE_SQL + """
, f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM curve),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold ASC) AS rn FROM f)
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall, f1
FROM r WHERE rn = 1
"""


def max_precision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the curve point of highest precision (lowest threshold on ties)."""
    _, curve = _curve(spark, data_dir)
    return ev.max_precision_threshold(curve)


MAX_PRECISION_THRESHOLD_SQL = _CURVE_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY precision DESC, threshold ASC) AS rn FROM curve)
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall
FROM r WHERE rn = 1
"""


def precision_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the most-recall threshold reaching precision 0.70, else 0.5."""
    s, curve = _curve(spark, data_dir)
    chosen = ev.precision_target_choice(curve)
    counts = ev.decision_counts(ev.at_threshold(s, chosen), F.col("_decision"))
    m = ev.metric_columns(F.col("tp"), F.col("fp"), F.col("fn"))
    return (chosen.join(counts, "model_version")
            .select("model_version", "threshold", "tp", "fp", m["precision"].alias("precision"),
                    m["recall"].alias("recall"))
            .withColumn("target_met", F.col("precision") >= F.lit(ev.PRECISION_TARGET)))


PRECISION_TARGET_THRESHOLD_SQL = _CURVE_SQL + """
, k AS (
  SELECT c.model_version, c.threshold,
    count(*) FILTER (WHERE s.is_fraud_transaction = 1 AND s.fraud_probability >= c.threshold) AS tp,
    count(*) FILTER (WHERE s.is_fraud_transaction <> 1 AND s.fraud_probability >= c.threshold) AS fp,
    count(*) FILTER (WHERE s.is_fraud_transaction = 1 AND s.fraud_probability < c.threshold) AS fn
  FROM chosen c JOIN s USING (model_version) GROUP BY 1, 2
)
SELECT model_version, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) >= 0.7 AS target_met
FROM k
"""

# ---------------------------------------------------------------- serving decision reports


def _serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decision_counts(scores(spark, data_dir), F.col("final_prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the serving decision per version."""
    return _serving_counts(spark, data_dir).select("model_version", "tn", "fp", "fn", "tp")


CONFUSION_MATRIX_SQL = SCORED_ROWS_SQL + f"""
, k AS (SELECT model_version, {_COUNTS_SQL.format(d='final_prediction')} FROM s GROUP BY 1)
SELECT model_version, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CAST(tp AS BIGINT) AS tp
FROM k
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the serving decision; whether precision meets 0.70."""
    return ev.binary_metrics(_serving_counts(spark, data_dir))


_SERVING_COUNTS_SQL = SCORED_ROWS_SQL + f"""
, k AS (SELECT model_version, {_COUNTS_SQL.format(d='final_prediction')} FROM s GROUP BY 1)
"""

BINARY_METRICS_SQL = _SERVING_COUNTS_SQL + """
SELECT model_version,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) >= 0.7 AS target_met
FROM k
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the serving decision with accuracy and averages."""
    return ev.classification_report(_serving_counts(spark, data_dir))


CLASSIFICATION_REPORT_SQL = _SERVING_COUNTS_SQL + """
, m AS (
  SELECT model_version, tp, fp, fn, tn, tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM k
), g AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m
)
SELECT model_version, '0' AS entry, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM g
UNION ALL SELECT model_version, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM g
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, (tp + tn) / n, CAST(n AS BIGINT) FROM g
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM g
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f1_0 * s0 + f1_1 * s1) / n, CAST(n AS BIGINT) FROM g
"""


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevented and missed fraud at 1,500 each, reviews at 5 each, net and annual."""
    return ev.financial_impact(_serving_counts(spark, data_dir))


FINANCIAL_IMPACT_SQL = _SERVING_COUNTS_SQL + """
SELECT model_version, CAST(tp * 1500 AS BIGINT) AS prevented, CAST(fn * 1500 AS BIGINT) AS missed,
  CAST((tp + fp) * 5 AS BIGINT) AS review_cost, CAST(tp * 1500 - fn * 1500 - (tp + fp) * 5 AS BIGINT) AS net,
  CAST(tp * 1500 - (tp + fp) * 5 AS BIGINT) AS net_excluding_missed,
  CAST((tp * 1500 - fn * 1500 - (tp + fp) * 5) * 12 AS BIGINT) AS annual
FROM k
"""


def operational_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review workload and detection shares of the serving decision."""
    return ev.operational_impact(_serving_counts(spark, data_dir))


OPERATIONAL_IMPACT_SQL = _SERVING_COUNTS_SQL + """
SELECT model_version, CAST(tp + fp AS BIGINT) AS review_queue, CAST(tp + fn AS BIGINT) AS total_frauds,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS detected_share,
  CASE WHEN tp + fn > 0 THEN fn / (tp + fn) END AS missed_share,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS false_positive_rate
FROM k
"""


def decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and frauds per rollout band (block / review / allow) and version."""
    s = scores(spark, data_dir)
    return (s.groupBy("model_version", ev.band(F.col("fraud_probability")).alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("is_fraud_transaction") == 1).cast("long").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("rows")))


DECISION_BANDS_SQL = SCORED_ROWS_SQL + """
SELECT model_version,
  CASE WHEN fraud_probability > 0.98 THEN 'block' WHEN fraud_probability >= 0.5 THEN 'review' ELSE 'allow' END AS band,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_fraud_transaction = 1) AS BIGINT) AS frauds,
  count(*) FILTER (WHERE is_fraud_transaction = 1) / count(*) AS fraud_rate
FROM s GROUP BY 1, 2
"""

# ---------------------------------------------------------------- tuned against serving


def _tuned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s, curve = _curve(spark, data_dir)
    return s, ev.precision_target_choice(curve)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.2 to 0.8, marking the one next to the tuned threshold."""
    s, chosen = _tuned(spark, data_dir)
    return ev.threshold_sweep(s, chosen)


THRESHOLD_SWEEP_SQL = _CURVE_SQL + """
, grid AS (SELECT unnest([0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]) AS t),
k AS (
  SELECT s.model_version, CAST(g.t AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE is_fraud_transaction = 1 AND fraud_probability >= g.t) AS tp,
    count(*) FILTER (WHERE is_fraud_transaction <> 1 AND fraud_probability >= g.t) AS fp,
    count(*) FILTER (WHERE is_fraud_transaction = 1 AND fraud_probability < g.t) AS fn
  FROM s, grid g GROUP BY 1, 2
)
SELECT k.model_version, k.threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  abs(k.threshold - c.threshold) < 0.05 AS near_chosen
FROM k JOIN chosen c USING (model_version)
"""


def _baseline_and_tuned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s, chosen = _tuned(spark, data_dir)
    d = ev.at_threshold(s, chosen)
    pos = F.col("is_fraud_transaction") == 1
    base, tuned = F.col("final_prediction") == 1, F.col("_decision") == 1
    return d.groupBy("model_version").agg(
        F.count_if(pos & base).cast("long").alias("tp_baseline"),
        F.count_if(~pos & base).cast("long").alias("fp_baseline"),
        F.count_if(pos & ~base).cast("long").alias("fn_baseline"),
        F.count_if(pos & tuned).cast("long").alias("tp_tuned"),
        F.count_if(~pos & tuned).cast("long").alias("fp_tuned"),
        F.count_if(pos & ~tuned).cast("long").alias("fn_tuned"))


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the serving decision against the tuned one."""
    k = _baseline_and_tuned_counts(spark, data_dir)
    b = ev.metric_columns(F.col("tp_baseline"), F.col("fp_baseline"), F.col("fn_baseline"))
    t = ev.metric_columns(F.col("tp_tuned"), F.col("fp_tuned"), F.col("fn_tuned"))
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), b[m].alias("baseline"), t[m].alias("tuned"))
                     for m in ("precision", "recall", "f1")])
    return (k.select("model_version", F.inline(rows))
            .withColumn("change", F.col("tuned") - F.col("baseline")))


COMPARE_METRICS_SQL = _CURVE_SQL + """
, d AS (SELECT s.*, CAST(s.fraud_probability >= c.threshold AS INT) AS tuned FROM s JOIN chosen c USING (model_version)),
k AS (
  SELECT model_version, {b}, {t} FROM d GROUP BY 1
), m AS (
  SELECT model_version,
    CASE WHEN tp_b + fp_b > 0 THEN tp_b / (tp_b + fp_b) ELSE 0 END AS pb,
    CASE WHEN tp_b + fn_b > 0 THEN tp_b / (tp_b + fn_b) ELSE 0 END AS rb,
    CASE WHEN 2 * tp_b + fp_b + fn_b > 0 THEN 2 * tp_b / (2 * tp_b + fp_b + fn_b) ELSE 0 END AS fb,
    CASE WHEN tp_t + fp_t > 0 THEN tp_t / (tp_t + fp_t) ELSE 0 END AS pt,
    CASE WHEN tp_t + fn_t > 0 THEN tp_t / (tp_t + fn_t) ELSE 0 END AS rt,
    CASE WHEN 2 * tp_t + fp_t + fn_t > 0 THEN 2 * tp_t / (2 * tp_t + fp_t + fn_t) ELSE 0 END AS ft
  FROM k
)
SELECT model_version, 'precision' AS metric, pb AS baseline, pt AS tuned, pt - pb AS change FROM m
UNION ALL SELECT model_version, 'recall', rb, rt, rt - rb FROM m
UNION ALL SELECT model_version, 'f1', fb, ft, ft - fb FROM m
""".format(
    b="count(*) FILTER (WHERE is_fraud_transaction = 1 AND final_prediction = 1) AS tp_b, "
      "count(*) FILTER (WHERE is_fraud_transaction <> 1 AND final_prediction = 1) AS fp_b, "
      "count(*) FILTER (WHERE is_fraud_transaction = 1 AND final_prediction <> 1) AS fn_b",
    t="count(*) FILTER (WHERE is_fraud_transaction = 1 AND tuned = 1) AS tp_t, "
      "count(*) FILTER (WHERE is_fraud_transaction <> 1 AND tuned = 1) AS fp_t, "
      "count(*) FILTER (WHERE is_fraud_transaction = 1 AND tuned <> 1) AS fn_t")


def compare_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of false and true positives from the serving to the tuned decision."""
    k = _baseline_and_tuned_counts(spark, data_dir)

    def pct(new: str, old: str):
        return F.try_divide((F.col(new) - F.col(old)).cast("double"), F.col(old).cast("double")) * 100

    return k.select("model_version", "fp_baseline", "fp_tuned", "tp_baseline", "tp_tuned",
                    pct("fp_tuned", "fp_baseline").alias("fp_change_pct"),
                    pct("tp_tuned", "tp_baseline").alias("tp_change_pct"))


COMPARE_CONFUSION_SQL = _CURVE_SQL + """
, d AS (SELECT s.*, CAST(s.fraud_probability >= c.threshold AS INT) AS tuned FROM s JOIN chosen c USING (model_version)),
k AS (
  SELECT model_version,
    count(*) FILTER (WHERE is_fraud_transaction <> 1 AND final_prediction = 1) AS fp_baseline,
    count(*) FILTER (WHERE is_fraud_transaction <> 1 AND tuned = 1) AS fp_tuned,
    count(*) FILTER (WHERE is_fraud_transaction = 1 AND final_prediction = 1) AS tp_baseline,
    count(*) FILTER (WHERE is_fraud_transaction = 1 AND tuned = 1) AS tp_tuned
  FROM d GROUP BY 1
)
SELECT model_version, CAST(fp_baseline AS BIGINT) AS fp_baseline, CAST(fp_tuned AS BIGINT) AS fp_tuned,
  CAST(tp_baseline AS BIGINT) AS tp_baseline, CAST(tp_tuned AS BIGINT) AS tp_tuned,
  CASE WHEN fp_baseline > 0 THEN (fp_tuned - fp_baseline) / fp_baseline * 100 END AS fp_change_pct,
  CASE WHEN tp_baseline > 0 THEN (tp_tuned - tp_baseline) / tp_baseline * 100 END AS tp_change_pct
FROM k
"""
