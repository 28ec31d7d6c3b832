"""Monitoring of a model in service: drift, new fraud patterns, daily thresholds, the scoring service and tests against a challenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.common import SCORED_ROWS_SQL, VALID_PAYMENTS_SQL, payments, scores
from payrisk.operators import controls, drift, patterns, service
from payrisk.operators import evaluation as ev
from payrisk.session import result_dir
from payrisk.sources import sinks
from payrisk.sources.sinks import written
from payrisk.sources.tables import cutoff_time, distinct_payments, read_fraud_reports, read_model_scores, read_payments

SERVING, CHALLENGER = "gbt-2024-08-31-a", "gbt-2024-08-31-b"


def shadow_mode_report(spark: SparkSession, data_dir: str, serving: str = SERVING, challenger: str = CHALLENGER) -> DataFrame:
    """How often the challenger decides as the serving model does, on the same payments; missing decisions are null."""
    return ev.compare_decisions(read_model_scores(spark, data_dir), serving, challenger)


SHADOW_MODE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM model_scores),
a AS (SELECT * FROM d WHERE model_version = '{SERVING}'), b AS (SELECT * FROM d WHERE model_version = '{CHALLENGER}')
SELECT a.final_prediction AS serving_decision, b.final_prediction AS challenger_decision, count(*) AS payments,
  count(*) FILTER (WHERE greatest(a.is_fraud_transaction, b.is_fraud_transaction) = 1) AS frauds,
  avg(b.fraud_probability - a.fraud_probability) AS mean_score_change
FROM a FULL JOIN b USING (payment_id) GROUP BY 1, 2
"""


def daily_threshold_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's threshold chosen on earlier days only, and its precision and recall on the day."""
    return ev.recalibrate_daily(scores(spark, data_dir), F.to_date("payment_date"))


DAILY_THRESHOLD_RECALIBRATION_SQL = SCORED_ROWS_SQL + """
, d AS (SELECT DISTINCT model_version, CAST(payment_date AS DATE) AS payment_day FROM s),
pts AS (
  SELECT d.model_version, d.payment_day, fraud_probability AS t, sum(is_fraud_transaction) AS tp, count(*) AS n
  FROM d JOIN s ON s.model_version = d.model_version AND CAST(s.payment_date AS DATE) < d.payment_day GROUP BY 1, 2, 3),
c AS (SELECT model_version, payment_day, t, sum(tp) OVER w AS tp, sum(n) OVER w AS n FROM pts
      WINDOW w AS (PARTITION BY model_version, payment_day ORDER BY t DESC)),
b AS (SELECT model_version, payment_day, coalesce((max((tp, -t)) FILTER (WHERE tp / n >= 0.7))[2] * -1, 0.5) AS threshold FROM c GROUP BY 1, 2),
r AS (
  SELECT b.model_version, b.payment_day, threshold,
    count(*) FILTER (WHERE fraud_probability >= threshold AND is_fraud_transaction = 1) AS tp,
    count(*) FILTER (WHERE fraud_probability >= threshold AND is_fraud_transaction <> 1) AS fp,
    count(*) FILTER (WHERE fraud_probability < threshold AND is_fraud_transaction = 1) AS fn
  FROM b JOIN s ON s.model_version = b.model_version AND CAST(s.payment_date AS DATE) = b.payment_day GROUP BY ALL)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM r
"""


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each payment column from the training period, for each day since."""
    p = payments(spark, data_dir)
    day = F.when(F.col("payment_time") >= cutoff_time(), F.to_date("payment_time"))
    return drift.numeric_drift(p, day).unionByName(drift.categorical_drift(p, day)).withColumnRenamed("day", "payment_day")


_LONG = " UNION ALL ".join(
    [f"SELECT d, '{f}' AS feature, NULL AS level, CAST({f} AS DOUBLE) AS x FROM p" for f in drift.NUMERIC]
    + [f"SELECT d, '{f}', coalesce('=' || {f}, 'none'), NULL FROM p" for f in drift.CATEGORICAL])

DAILY_FEATURE_DRIFT_SQL = VALID_PAYMENTS_SQL + f"""
, p AS (SELECT *, CASE WHEN payment_time >= TIMESTAMP '2024-09-01' THEN CAST(payment_time AS DATE) END AS d FROM v),
l AS ({_LONG}),
sizes AS (SELECT d, count(*) AS size FROM p GROUP BY 1),
counts AS (SELECT feature, level, x, d, count(*) AS n FROM l GROUP BY ALL),
grid AS (SELECT feature, level, x, s.d, s.size FROM (SELECT DISTINCT feature, level, x FROM l), sizes s),
shares AS (
  SELECT g.feature, g.level, g.x, g.d, coalesce(n, 0) / size AS share,
    sum(coalesce(n, 0) / size) OVER (PARTITION BY g.feature, g.d ORDER BY g.x) AS below
  FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.level IS NOT DISTINCT FROM g.level AND c.x IS NOT DISTINCT FROM g.x AND c.d IS NOT DISTINCT FROM g.d)
SELECT a.d AS payment_day, a.feature,
  CASE WHEN max(a.level) IS NULL THEN max(abs(a.below - b.below)) ELSE sum(abs(a.share - b.share)) / 2 END AS distance
FROM shares a JOIN shares b ON b.d IS NULL AND a.feature = b.feature AND a.level IS NOT DISTINCT FROM b.level AND a.x IS NOT DISTINCT FROM b.x
WHERE a.d IS NOT NULL GROUP BY 1, 2
"""


def scoring_service_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every due payment was scored, how often scoring failed, and its latency, per model version and day.

    Every due payment's state is written once for each state of the tables; ``payments_to_rescore`` reads it.
    """
    return service.audit(_score_states(spark, data_dir))


def _score_states(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = result_dir(spark, "scoring_service_audit", data_dir, "payments", "model_scores")
    due = payments(spark, data_dir).where(F.col("payment_time") >= cutoff_time())
    states = service.score_states(due, read_model_scores(spark, data_dir))
    return spark.read.parquet(sinks.write_unit(spark, states, folder, f"{folder}/_ledger", "states"))


def payments_to_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due payments that a model version failed to score or never saw."""
    return _score_states(spark, data_dir).where("state <> 'scored'").select("payment_id", "model_version", "payment_day", "state")


def scores_not_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of payments that are unknown, have no valid time or lie before the cutoff."""
    due = payments(spark, data_dir).where(F.col("payment_time") >= cutoff_time())
    return read_model_scores(spark, data_dir).dropDuplicates(["payment_id", "model_version"]).join(due, "payment_id", "left_anti")


SCORING_SERVICE_AUDIT_SQL = VALID_PAYMENTS_SQL + """
, s AS (SELECT DISTINCT * FROM model_scores),
d AS (SELECT m.model_version, v.payment_id, v.payment_time, v.is_fraud_transaction AS label
      FROM v, (SELECT DISTINCT model_version FROM s) m WHERE payment_time >= TIMESTAMP '2024-09-01'),
j AS (
  SELECT d.*, s.payment_id IS NOT NULL AS there, fraud_probability AS p, s.payment_date <> payment_time OR s.is_fraud_transaction <> label AS differs,
    CASE WHEN p IS NOT NULL THEN (epoch_us(scored_at) - epoch_us(payment_time)) / 1000 END AS ms
  FROM d LEFT JOIN s USING (model_version, payment_id)),
r AS (SELECT *, CAST(payment_time AS DATE) AS payment_day, count(ms) OVER (PARTITION BY model_version, CAST(payment_time AS DATE) ORDER BY ms) AS upto,
        count(ms) OVER (PARTITION BY model_version, CAST(payment_time AS DATE)) AS size FROM j)
SELECT model_version, payment_day, count(*) AS due, count(p) AS scored, count(*) FILTER (WHERE there AND p IS NULL) AS failed,
  count(*) FILTER (WHERE NOT there) AS missing, count(*) FILTER (WHERE differs) AS mismatched,
  min(ms) FILTER (WHERE upto * 100 >= size * 50) AS p50_ms, min(ms) FILTER (WHERE upto * 100 >= size * 95) AS p95_ms,
  min(ms) FILTER (WHERE upto * 100 >= size * 99) AS p99_ms, count(*) FILTER (WHERE ms < 100) / nullif(count(p), 0) AS within_100ms
FROM r GROUP BY 1, 2
"""


def threshold_ab_test(spark: SparkSession, data_dir: str, threshold_b: float = ev.REVIEW_FROM) -> DataFrame:
    """Results of the serving threshold (arm a) and another (arm b), with buyers split by their email's checksum."""
    emails = distinct_payments(read_payments(spark, data_dir)).select("payment_id", "buyer_email")
    arms = scores(spark, data_dir).join(emails, "payment_id", "left")
    in_b = F.crc32(F.coalesce("buyer_email", F.lit(""))) % 2 == 1
    return ev.compare_arms(arms, in_b, F.when(in_b, F.col("fraud_probability") >= threshold_b).otherwise(F.col("final_prediction") == 1))


def emerging_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of payment traits in recent frauds, with the frauds that their earlier rate would give."""
    return patterns.growing_patterns(payments(spark, data_dir), F.col("payment_time") >= cutoff_time())


_TRAITS = " UNION ALL ".join(f"SELECT payment_id, payment_time >= TIMESTAMP '2024-09-01' AS recent, is_fraud_transaction = 1 AS fraud, "
                             f"'{t}' AS feature, CAST({t} AS VARCHAR) AS level FROM v" for t in patterns.TRAITS)

EMERGING_FRAUD_PATTERNS_SQL = VALID_PAYMENTS_SQL + f"""
, t AS ({_TRAITS})
SELECT a.feature AS feature_a, a.level AS level_a, b.feature AS feature_b, b.level AS level_b,
  count(*) FILTER (WHERE NOT a.recent) AS earlier_payments, count(*) FILTER (WHERE NOT a.recent AND a.fraud) AS earlier_frauds,
  count(*) FILTER (WHERE a.recent) AS recent_payments, count(*) FILTER (WHERE a.recent AND a.fraud) AS recent_frauds,
  recent_payments * earlier_frauds / nullif(earlier_payments, 0) AS expected_frauds
FROM t a JOIN t b ON a.payment_id = b.payment_id AND a.feature < b.feature
GROUP BY 1, 2, 3, 4 HAVING recent_frauds > 0
"""


def complementary_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds that simple controls catch and each model version misses, and the payments they flag for it."""
    columns = ("payment_id", "payment_time", "is_fraud_transaction", "buyer_email", "card_identifier", "is_threeds")
    p = written(payments(spark, data_dir).select(*columns), "controlled-payments")
    flags = written(controls.control_flags(p, read_fraud_reports(spark, data_dir), cutoff_time()), "control-flags")
    return controls.beside_model(flags, read_model_scores(spark, data_dir))


COMPLEMENTARY_CONTROLS_SQL = VALID_PAYMENTS_SQL + """
, r AS (SELECT payment_id, min(reported_at) AS known_at FROM fraud_reports GROUP BY 1),
f AS (SELECT v.*, known_at FROM v JOIN r USING (payment_id) WHERE is_fraud_transaction = 1),
j AS (
  SELECT payment_id, is_fraud_transaction = 1 AS fraud, is_threeds = 0 AS no_3ds,
    (SELECT count(*) FROM v o WHERE o.buyer_email = t.buyer_email AND o.payment_time > t.payment_time - INTERVAL 1 HOUR AND o.payment_time <= t.payment_time) > 11 AS velocity,
    EXISTS (FROM f WHERE f.buyer_email = t.buyer_email AND known_at <= t.payment_time AND (f.payment_time, f.payment_id) < (t.payment_time, t.payment_id)) AS email_history,
    EXISTS (FROM f WHERE f.card_identifier = t.card_identifier AND known_at <= t.payment_time AND (f.payment_time, f.payment_id) < (t.payment_time, t.payment_id)) AS card_history
  FROM v t WHERE payment_time >= TIMESTAMP '2024-09-01'),
a AS (SELECT *, no_3ds OR velocity OR email_history OR card_history AS "any" FROM j),
l AS (UNPIVOT a ON velocity, email_history, card_history, no_3ds, "any" INTO NAME control VALUE hit),
d AS (SELECT DISTINCT payment_id, model_version FROM model_scores WHERE final_prediction = 1)
SELECT m.model_version, control, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND fraud) AS frauds,
  count(*) FILTER (WHERE hit AND d.payment_id IS NULL) AS added_flagged, count(*) FILTER (WHERE hit AND fraud AND d.payment_id IS NULL) AS added_frauds,
  count(*) FILTER (WHERE fraud AND d.payment_id IS NULL) AS missed_frauds
FROM l CROSS JOIN (SELECT DISTINCT model_version FROM model_scores) m LEFT JOIN d ON d.payment_id = l.payment_id AND d.model_version = m.model_version
GROUP BY 1, 2
"""
