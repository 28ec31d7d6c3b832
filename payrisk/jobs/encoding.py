"""Category dictionary jobs: fit on training payments, apply with -1 for unseen, check coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.common import VALID_PAYMENTS_SQL, payments
from payrisk.operators import encoding as enc
from payrisk.plans.model_store import model_dir, save_dictionaries
from payrisk.sources.tables import cutoff_time, read_category_codes


def fit_label_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes per categorical model column, fitted on payments before the cutoff.

    The dictionaries are saved as a table in the model folder and read back.
    """
    train = payments(spark, data_dir).filter(F.col("payment_time") < cutoff_time())
    return save_dictionaries(spark, model_dir(spark, data_dir), enc.fit_codes(train))


_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce(CAST({f} AS VARCHAR), 'None') AS level FROM t" for f in enc.FIT_FEATURES)

FIT_LABEL_ENCODERS_SQL = VALID_PAYMENTS_SQL + f"""
, t AS (SELECT * FROM v WHERE payment_time < TIMESTAMP '2024-09-01'),
l AS (SELECT DISTINCT feature, level FROM ({_LEVELS_SQL}))
SELECT feature, level,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY encode(level)) - 1 AS BIGINT) AS code
FROM l
"""


def apply_label_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's categorical levels replaced by the saved dictionary codes (-1 if unknown)."""
    p = payments(spark, data_dir)
    coded = enc.apply_codes(p.select("payment_id", "bin_number", *[f for f in enc.DICTIONARY_FEATURES
                                                                     if not f.startswith("bin_first")]),
                            read_category_codes(spark, data_dir))
    return coded.select("payment_id", *enc.DICTIONARY_FEATURES)


APPLY_LABEL_ENCODERS_SQL = VALID_PAYMENTS_SQL + ", x AS (SELECT payment_id" + "".join(
    f", coalesce((SELECT code FROM category_codes c WHERE c.feature = '{f}' AND "
    f"c.level = coalesce(CAST(v.{f} AS VARCHAR), 'None')), -1) AS {f}" for f in enc.DICTIONARY_FEATURES
) + " FROM v) SELECT payment_id" + "".join(f", CAST({f} AS BIGINT) AS {f}" for f in enc.DICTIONARY_FEATURES) \
    + " FROM x"


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payments and levels each saved dictionary does not know, and unused stored levels."""
    p = payments(spark, data_dir)
    return enc.coverage(p, read_category_codes(spark, data_dir)).select(
        "feature", "payments", "unseen_payments", "unseen_levels", "unused_levels")


_PAY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, coalesce(CAST({f} AS VARCHAR), 'None') AS level FROM v"
    for f in enc.DICTIONARY_FEATURES)

DICTIONARY_COVERAGE_SQL = VALID_PAYMENTS_SQL + f"""
, s AS (SELECT feature, level, count(*) AS cnt FROM ({_PAY_LEVELS_SQL}) GROUP BY 1, 2),
b AS (SELECT s.feature AS sf, s.level AS sl, s.cnt, c.feature AS cf, c.level AS cl
      FROM s FULL OUTER JOIN category_codes c ON s.feature = c.feature AND s.level = c.level)
SELECT coalesce(sf, cf) AS feature, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS payments,
  CAST(coalesce(sum(cnt) FILTER (WHERE cl IS NULL), 0) AS BIGINT) AS unseen_payments,
  CAST(count(*) FILTER (WHERE cl IS NULL AND cnt IS NOT NULL) AS BIGINT) AS unseen_levels,
  CAST(count(*) FILTER (WHERE cl IS NOT NULL AND cnt IS NULL) AS BIGINT) AS unused_levels
FROM b GROUP BY 1 HAVING coalesce(sf, cf) IN (SELECT DISTINCT feature FROM category_codes)
"""
