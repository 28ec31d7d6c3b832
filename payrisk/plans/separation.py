"""Separation analysis of the feature table: ANOVA for numeric, chi-square for text columns.

Columns are chosen by type, as in the original screening: doubles and 64-bit
integers are numeric, strings are categorical; 0/1 ``tinyint`` flags, the
label, the event time and the merchant id are left out.  Both rankings are
written as headed CSV next to the feature table and returned as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators import screening as sc
from payrisk.plans.features import features_v2
from payrisk.session import result_dir
from payrisk.sources import sinks
from payrisk.sources.results import read_results

IGNORED = ("is_fraud_transaction", "payment_date", "merchant_id", "payment_id")


def columns_by_type(df: DataFrame, ignore: tuple[str, ...] = IGNORED) -> tuple[list[str], list[str]]:
    """(numeric, categorical) column names of a feature table."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in ignore:
            continue
        if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType, T.FloatType)):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
    return numeric, categorical


def both_rankings(anova: DataFrame, chi: DataFrame) -> DataFrame:
    """Both rankings as (test, rank, feature, statistic, p_value)."""
    return anova.select(F.lit("anova").alias("test"), "rank", "feature", F.col("F_statistic").alias("statistic"), "p_value").unionByName(
        chi.select(F.lit("chi_square").alias("test"), "rank", "feature", F.col("Chi2_statistic").alias("statistic"), "p_value"))


def separation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every numeric and categorical feature of the v2 table against the fraud label."""
    feats = features_v2(spark, data_dir)
    numeric, categorical = columns_by_type(feats)
    folder = result_dir(spark, "separation_analysis", data_dir, "payments")
    book = f"{folder}/_ledger"
    anova = sinks.write_unit(spark, sc.anova_ranking(feats, tuple(numeric)).coalesce(1), folder, book, "anova_feature_ranking", fmt="csv", header=True)
    chi = sinks.write_unit(spark, sc.chi_square_ranking(feats, tuple(categorical)).coalesce(1), folder, book, "chi_square_ranking", fmt="csv", header=True)
    return both_rankings(read_results(spark, anova, "anova_ranking"), read_results(spark, chi, "chi_square_ranking"))
