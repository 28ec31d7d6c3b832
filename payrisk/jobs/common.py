"""Shared inputs of the ready-made jobs.

Every job takes the Spark session and the folder holding the tables
(``payments.parquet``, ``model_scores.parquet``, ``category_codes.parquet``)
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.rowwise import bin_prefix, card_identifier
from payrisk.sources.tables import load_payments, load_scores

# DuckDB form of the analysis set, shared by the DuckDB statements of the jobs:
# distinct rows with a payment_date that is a real 'yyyy-MM-dd HH:mm:ss' time.
VALID_PAYMENTS_SQL = """
WITH distinct_payments AS (SELECT DISTINCT * FROM payments),
v AS (
  SELECT *, CAST(try_strptime(payment_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS payment_time,
         CAST(bin_number AS VARCHAR) || '_' || CAST(last_four_digits AS VARCHAR) AS card_identifier,
         substr(CAST(bin_number AS VARCHAR), 1, 2) AS bin_first_2,
         substr(CAST(bin_number AS VARCHAR), 1, 4) AS bin_first_4
  FROM distinct_payments
  WHERE try_strptime(payment_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""

# DuckDB form of the scored rows: distinct rows with a score and a decision.
SCORED_ROWS_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM model_scores
  WHERE fraud_probability IS NOT NULL AND final_prediction IS NOT NULL
)
"""


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments with a valid time, with the card key and BIN prefixes."""
    return load_payments(spark, data_dir).withColumns({
        "card_identifier": card_identifier(),
        "bin_first_2": bin_prefix(2),
        "bin_first_4": bin_prefix(4),
    })


def scores(spark: SparkSession, data_dir: str, require_decision: bool = True) -> DataFrame:
    return load_scores(spark, data_dir, require_decision)


def label_col() -> F.Column:
    return F.col("is_fraud_transaction")
