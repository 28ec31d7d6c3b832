"""Feature screening against the fraud label: class means, ANOVA, chi-square, box plots.

Numeric screening is one aggregation over the table: per feature and class the
count, mean and population variance, all features in the same ``agg`` (each
task keeps one partial row), then the per-feature rows come out of ``inline``.
Categorical screening unpivots the columns into (feature, level, label) and
counts with a map-side combined ``groupBy``.  Exact quantiles work on the
distinct-value histogram with distributed running counts, so no group's values
are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.stats import chi2_upper_tail, f_upper_tail
from payrisk.operators.prefix import running_totals

LABEL = "is_fraud_transaction"

# Numeric columns ranked by ANOVA and compared by class means.
NUMERIC_FEATURES = ("price", "installment", "is_threeds", "payment_source_id", "bin_number",
                    "blockage_day_count", "settlement_period")
# Numeric columns of the box-plot and quantile reports.
BOX_FEATURES = ("price", "installment", "blockage_day_count", "settlement_period", "payment_source_id",
                "bin_number")
# Text columns ranked by chi-square (the payments text columns other than the
# time and the buyer's personal data), plus the two BIN prefixes.
CATEGORICAL_FEATURES = ("payment_channel", "payment_group", "payment_currency", "payment_type", "card_type",
                        "card_family", "card_association", "buyer_city", "buyer_country",
                        "merchant_register_date", "merchant_work_beginning_date", "merchant_type",
                        "merchant_company_type", "merchant_source_name", "merchant_segment", "merchant_city",
                        "merchant_onboarding_source", "bin_first_2", "bin_first_4")
# Box-plot whisker reach in interquartile ranges; maximum above which a log scale is advised.
WHISKER_IQR = 1.5
LOG_SCALE_ABOVE = 1000


def class_moments(df: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES, label: str = LABEL) -> DataFrame:
    """Per feature: n, mean and population variance per class, and whether it has nulls."""
    aggs: list[Column] = []
    for i, f in enumerate(features):
        v = F.col(f).cast("double")
        for c in (1, 0):
            x = F.when(F.col(label) == c, v)
            aggs += [F.count(x).alias(f"n{c}_{i}"), F.avg(x).alias(f"m{c}_{i}"), F.var_pop(x).alias(f"v{c}_{i}")]
        aggs.append(F.count_if(v.isNull()).alias(f"nulls_{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"),
                              F.col(f"n1_{i}").alias("n1"), F.col(f"n0_{i}").alias("n0"),
                              F.col(f"m1_{i}").alias("mean_fraud"), F.col(f"m0_{i}").alias("mean_legit"),
                              F.col(f"v1_{i}").alias("var1"), F.col(f"v0_{i}").alias("var0"),
                              F.col(f"nulls_{i}").alias("nulls"))
                     for i, f in enumerate(features)])
    return wide.select(F.inline(rows))


def class_means(moments: DataFrame) -> DataFrame:
    return moments.select("feature", "mean_fraud", "mean_legit",
                          F.abs(F.col("mean_fraud") - F.col("mean_legit")).alias("diff_abs"))


def anova(moments: DataFrame) -> DataFrame:
    """Two-group one-way ANOVA F and its F(1, N - 2) upper-tail p-value.

    F = (n1 n0 / N)(m1 - m0)^2 / ((SS1 + SS0) / (N - 2)) with SS = n x var_pop.
    Null when the feature has a null or the within-class sum of squares is 0.
    """
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    n = n1 + n0
    ss = F.col("var1") * n1 + F.col("var0") * n0
    f_stat = F.when((F.col("nulls") == 0) & (ss > 0) & (n > 2),
                    (n1 * n0 / n) * F.pow(F.col("mean_fraud") - F.col("mean_legit"), 2) / (ss / (n - 2)))
    return moments.withColumn("F_statistic", f_stat).withColumn(
        "p_value", f_upper_tail(F.col("F_statistic"), 1.0, n - 2))


# Significant digits at which two statistics count as tied when ranking.  Sums
# of many cells come out of a distributed aggregation in no fixed order, so two
# features with the same crosstab can differ in the last bits.
RANK_DIGITS = 10


def rank_key(stat: Column, digits: int = RANK_DIGITS) -> Column:
    """Order key of a non-negative statistic rounded to ``digits`` significant digits."""
    exponent = F.floor(F.log10(stat))
    mantissa = F.round(stat / F.pow(F.lit(10.0), exponent - (digits - 1)))
    return (F.when(stat > 0, F.struct(exponent.alias("e"), mantissa.alias("m")))
            .when(stat.isNotNull(), F.struct(F.lit(-400).cast("long").alias("e"), F.lit(0.0).alias("m"))))


def ranked(df: DataFrame, stat: str) -> DataFrame:
    """Number rows from 1 by ``stat`` descending, nulls last, ties by feature.

    Statistics equal to ``RANK_DIGITS`` significant digits tie.  One row per
    feature, so the single ordered window stays tiny.
    """
    w = Window.orderBy(rank_key(F.col(stat)).desc_nulls_last(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("long"))


def anova_ranking(df: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES, label: str = LABEL) -> DataFrame:
    a = anova(class_moments(df, features, label))
    return ranked(a, "F_statistic").select(
        "rank", "feature", "F_statistic", "p_value", "mean_fraud", "mean_legit",
        F.abs(F.col("mean_fraud") - F.col("mean_legit")).alias("diff_abs"))


def class_mean_ratio(moments: DataFrame) -> DataFrame:
    """How many times larger one class mean is than the other."""
    mf, ml = F.col("mean_fraud"), F.col("mean_legit")
    big, small = F.greatest(mf, ml), F.least(mf, ml)
    return moments.select(
        "feature", "mean_fraud", "mean_legit",
        F.when(mf.isNotNull() & ml.isNotNull() & (small > 0), big / small).alias("ratio"),
        F.when(mf >= ml, F.lit("fraud")).when(mf < ml, F.lit("legit")).alias("larger_class"))


def unpivot_levels(df: DataFrame, features: tuple[str, ...] = CATEGORICAL_FEATURES,
                   label: str = LABEL, extra: tuple[str, ...] = ()) -> DataFrame:
    """(feature, level, label) rows, one per payment and feature."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
                      for f in features])
    return df.select(*extra, F.col(label), F.inline(cells))


def level_counts(df: DataFrame, features: tuple[str, ...] = CATEGORICAL_FEATURES, label: str = LABEL) -> DataFrame:
    """Fraud and legitimate counts per feature and level, the null level included."""
    return (unpivot_levels(df, features, label)
            .groupBy("feature", "level")
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("frauds"),
                 F.count_if(F.col(label) == 0).cast("long").alias("legit")))


def contingency_table(counts: DataFrame) -> DataFrame:
    """The crosstab behind the chi-square test: non-null levels only."""
    return counts.filter(F.col("level").isNotNull()).select("feature", "level", "frauds", "legit")


def chi_square(counts: DataFrame) -> DataFrame:
    """Pearson chi-square per feature over its non-null levels.

    Degrees = (levels - 1)(labels present - 1); at one degree each abs(O - E)
    first shrinks by min(0.5, abs(O - E)) (Yates); at zero degrees the
    statistic is 0 and p is 1.  Empty cells count.
    """
    table = contingency_table(counts)
    margins = table.groupBy("feature").agg(
        F.count(F.lit(1)).alias("levels"), F.sum("frauds").alias("fraud_total"),
        F.sum("legit").alias("legit_total"))
    margins = margins.withColumns({
        "n": F.col("fraud_total") + F.col("legit_total"),
        "dof": (F.col("levels") - 1) * ((F.col("fraud_total") > 0).cast("long")
                                        + (F.col("legit_total") > 0).cast("long") - 1),
    })
    cells = table.join(margins, "feature")
    row_total = (F.col("frauds") + F.col("legit")).cast("double")

    def term(observed: str, col_total: str) -> Column:
        expected = row_total * F.col(col_total).cast("double") / F.col("n").cast("double")
        diff = F.abs(F.col(observed).cast("double") - expected)
        diff = F.when(F.col("dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
        return F.when(expected > 0, diff * diff / expected).otherwise(F.lit(0.0))

    stat = cells.groupBy("feature", "dof").agg(F.sum(term("frauds", "fraud_total") + term("legit", "legit_total"))
                                               .alias("_chi2"))
    levels = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("unique_levels"))
    out = levels.join(stat, "feature", "left")
    return out.select(
        "feature",
        F.when(F.col("dof") > 0, F.col("_chi2")).when(F.col("dof").isNotNull(), F.lit(0.0)).alias("Chi2_statistic"),
        F.when(F.col("dof") > 0, chi2_upper_tail(F.col("_chi2"), F.col("dof")))
         .when(F.col("dof").isNotNull(), F.lit(1.0)).alias("p_value"),
        "unique_levels")


def chi_square_ranking(df: DataFrame, features: tuple[str, ...] = CATEGORICAL_FEATURES,
                       label: str = LABEL) -> DataFrame:
    chi = chi_square(level_counts(df, features, label))
    return ranked(chi, "Chi2_statistic").select("rank", "feature", "Chi2_statistic", "p_value", "unique_levels")


def unpivot_values(df: DataFrame, features: tuple[str, ...] = BOX_FEATURES, label: str = LABEL) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return df.select(F.col(label), F.inline(cells))


def _value_bucket(v: Column) -> Column:
    """Order-preserving coarse bucket of a double: 16 slices per power of two, by sign."""
    mag = F.floor(F.log2(F.abs(v)) * 16) + 20000
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def value_histogram(values: DataFrame, label: str = LABEL) -> DataFrame:
    """(feature, label, value, cnt, below): distinct values with the count of smaller values."""
    hist = (values.filter(F.col("value").isNotNull())
            .groupBy("feature", label, "value").agg(F.count(F.lit(1)).alias("cnt")))
    return running_totals(hist, ["feature", label], {"below": F.col("cnt")}, _value_bucket(F.col("value")),
                          [F.col("value")], mode="before")


def exact_quantiles(hist: DataFrame, sizes: DataFrame, qs: dict[str, float], label: str = LABEL) -> DataFrame:
    """Linear-interpolation quantiles (position q(n - 1)) from the histogram.

    The value at 0-based rank k is the least value whose count of values at or
    below it exceeds k, a conditional ``min`` per group.
    """
    ranks = {}
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        ranks[f"{name}_lo"] = F.floor(pos)
        ranks[f"{name}_hi"] = F.ceil(pos)
        ranks[f"{name}_frac"] = pos - F.floor(pos)
    targets = sizes.filter(F.col("n") > 0).select("feature", label, "n", *[c.alias(k) for k, c in ranks.items()])
    joined = hist.join(targets, ["feature", label])
    reach = F.col("below") + F.col("cnt")
    aggs = []
    for name in qs:
        aggs += [F.min(F.when(reach > F.col(f"{name}_lo"), F.col("value"))).alias(f"{name}_vlo"),
                 F.min(F.when(reach > F.col(f"{name}_hi"), F.col("value"))).alias(f"{name}_vhi"),
                 F.first(f"{name}_frac").alias(f"{name}_frac")]
    picked = joined.groupBy("feature", label).agg(*aggs)
    return picked.select("feature", label, *[
        (F.col(f"{n}_vlo") + F.col(f"{n}_frac") * (F.col(f"{n}_vhi") - F.col(f"{n}_vlo"))).alias(n) for n in qs])


def class_box_stats(df: DataFrame, features: tuple[str, ...] = BOX_FEATURES, label: str = LABEL) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier counts and a log-scale hint per feature and class."""
    values = unpivot_values(df, features, label)
    sizes = values.groupBy("feature", label).agg(F.count("value").alias("n"))
    hist = value_histogram(values, label)
    quart = exact_quantiles(hist, sizes, {"q1": 0.25, "median": 0.5, "q3": 0.75}, label)
    fences = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - F.lit(WHISKER_IQR) * F.col("iqr"),
        "_hi": F.col("q3") + F.lit(WHISKER_IQR) * F.col("iqr")})
    tails = (hist.join(fences.select("feature", label, "_lo", "_hi"), ["feature", label])
             .groupBy("feature", label)
             .agg(F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
                  F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
                  F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")), F.col("cnt"))
                        .otherwise(0)).cast("long").alias("outliers"),
                  F.max("value").alias("max_value")))
    out = (sizes.join(fences, ["feature", label], "left").join(tails, ["feature", label], "left"))
    return out.select("feature", label, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      F.coalesce(F.col("outliers"), F.lit(0).cast("long")).alias("outliers"), "max_value",
                      (F.col("max_value") > F.lit(LOG_SCALE_ABOVE)).alias("log_scale"))


# Quantiles of the approximate report and the rank accuracy of its sketch
# (relative rank error 1 / accuracy).
APPROX_QUANTILES = {"p01": 0.01, "q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
APPROX_ACCURACY = 10_000


def approx_class_quantiles(df: DataFrame, features: tuple[str, ...] = BOX_FEATURES, label: str = LABEL,
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per feature and class: n and sketch quantiles (each a real value of the class)."""
    values = unpivot_values(df, features, label)
    qs = list(APPROX_QUANTILES.values())
    agg = values.groupBy("feature", label).agg(
        F.count("value").alias("n"), F.percentile_approx("value", qs, accuracy).alias("_q"))
    return agg.select("feature", label, "n", *[F.col("_q")[i].alias(name)
                                               for i, name in enumerate(APPROX_QUANTILES)])
