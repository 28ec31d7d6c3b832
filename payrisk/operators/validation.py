"""Out-of-time split checks: profile, separation, test length, label-rate drift, leakage.

The split is at a fixed cutoff: training payments before it, test payments
from it on.  Every check is a single aggregation with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.stats import ratio_or_null
from payrisk.operators.prefix import MICROS
from payrisk.sources.tables import LABEL, PAYMENT_TIME, cutoff_time, split_label

# Largest relative change of the fraud rate that still counts as stable.
DRIFT_LIMIT = 0.3
DAY_MICROS = 86_400 * MICROS


def _is_train(time_col: str = PAYMENT_TIME) -> Column:
    return F.col(time_col) < cutoff_time()


def split_profile(df: DataFrame, time_col: str = PAYMENT_TIME, label: str = LABEL) -> DataFrame:
    """Per split: first and last time, rows, frauds and fraud rate."""
    return (df.groupBy(split_label(time_col).alias("split"))
            .agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"),
                 F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).cast("long").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("rows")))


def split_summary(df: DataFrame, time_col: str = PAYMENT_TIME, label: str = LABEL) -> DataFrame:
    """One row with every split statistic the checks need."""
    train, pos = _is_train(time_col), F.col(label) == 1
    t = F.col(time_col)
    return df.agg(
        F.count_if(train).cast("long").alias("train_rows"),
        F.count_if(~train).cast("long").alias("test_rows"),
        F.count_if(train & pos).cast("long").alias("train_frauds"),
        F.count_if(~train & pos).cast("long").alias("test_frauds"),
        F.max(F.when(train, t)).alias("last_train_time"),
        F.min(F.when(~train, t)).alias("first_test_time"),
        F.max(F.when(~train, t)).alias("last_test_time"))


def with_checks(summary: DataFrame) -> DataFrame:
    """Derived rates, separation, test length and drift on the summary row."""
    gap_us = F.unix_micros(F.col("first_test_time")) - F.unix_micros(F.col("last_train_time"))
    test_us = F.unix_micros(F.col("last_test_time")) - F.unix_micros(F.col("first_test_time"))
    out = summary.withColumns({
        "train_fraud_rate": ratio_or_null(F.col("train_frauds"), F.col("train_rows")),
        "test_fraud_rate": ratio_or_null(F.col("test_frauds"), F.col("test_rows")),
        "gap_hours": gap_us / F.lit(3600.0 * MICROS),
        "test_days": F.floor(test_us / F.lit(DAY_MICROS)).cast("long"),
    })
    out = out.withColumn("drift", F.when(F.col("train_fraud_rate") > 0,
                                         F.col("test_fraud_rate") / F.col("train_fraud_rate") - 1))
    return out.withColumns({
        "stable": F.coalesce(F.abs(F.col("drift")) < F.lit(DRIFT_LIMIT), F.lit(False)),
        "passed": F.coalesce(F.col("last_train_time") < F.col("first_test_time"), F.lit(False)),
    })


def check_rows(checked: DataFrame) -> DataFrame:
    """The checks as (check, value, passed) rows, ending with the overall verdict."""
    verdict = F.col("passed") & F.col("stable")
    null_bool = F.lit(None).cast("boolean")

    def row(name: str, value: Column, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"), passed.alias("passed"))

    rows = F.array(
        row("train_rows", F.col("train_rows"), null_bool),
        row("test_rows", F.col("test_rows"), null_bool),
        row("train_frauds", F.col("train_frauds"), null_bool),
        row("test_frauds", F.col("test_frauds"), null_bool),
        row("train_fraud_rate", F.col("train_fraud_rate"), null_bool),
        row("test_fraud_rate", F.col("test_fraud_rate"), null_bool),
        row("separation_hours", F.col("gap_hours"), F.coalesce(F.col("gap_hours") > 0, F.lit(False))),
        row("test_days", F.col("test_days"), null_bool),
        row("label_rate_drift", F.col("drift"), F.col("stable")),
        row("verdict", F.when(verdict, F.lit(1.0)).otherwise(F.lit(0.0)), verdict),
    )
    return checked.select(F.inline(rows))


def changed_rows(left: DataFrame, right: DataFrame, features: list[str], id_col: str = "payment_id",
                 rel: float = 1e-9) -> DataFrame:
    """Per feature: rows compared and rows whose value differs between two builds.

    A null against a value differs; doubles differ beyond ``rel`` relative.
    """
    a = left.select(id_col, *[F.col(f).alias(f"a_{f}") for f in features])
    b = right.select(id_col, *[F.col(f).alias(f"b_{f}") for f in features])
    j = a.join(b, id_col)

    def differs(f: str) -> Column:
        x, y = F.col(f"a_{f}").cast("double"), F.col(f"b_{f}").cast("double")
        both = x.isNotNull() & y.isNotNull()
        close = F.abs(x - y) <= F.lit(rel) * F.greatest(F.abs(x), F.abs(y))
        return F.when(both, ~close).otherwise(x.isNull() != y.isNull())

    wide = j.agg(F.count(F.lit(1)).alias("checked_rows"),
                 *[F.count_if(differs(f)).cast("long").alias(f"c_{i}") for i, f in enumerate(features)])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"c_{i}").alias("changed_rows"))
                     for i, f in enumerate(features)])
    return (wide.select("checked_rows", F.inline(rows))
            .select("feature", "checked_rows", "changed_rows", (F.col("changed_rows") > 0).alias("leaks")))
