"""Distribution tails and safe ratios as Spark column expressions.

The F and chi-square upper tails are regularised incomplete beta and gamma
functions.  Spark ships Apache Commons Math, so ``java_method`` evaluates them
inside the JVM on the (one row per feature) result rows; no Python runs.

* F(1, d) upper tail at f:  I_{d/(d+f)}(d/2, 1/2)
* chi-square(k) upper tail at x:  Q(k/2, x/2)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def f_upper_tail(f_stat: Column, d1: Column | float, d2: Column) -> Column:
    """P(F > f) for an F(d1, d2) distribution; null when f is null."""
    d1c = d1 if isinstance(d1, Column) else F.lit(float(d1))
    d2c = d2.cast("double")
    x = d2c / (d2c + d1c * f_stat)
    value = F.call_function("java_method", F.lit(_BETA), F.lit("regularizedBeta"),
                            x.cast("double"), (d2c / 2).cast("double"), (d1c / 2).cast("double"))
    return F.when(f_stat.isNotNull() & (d2c > 0), value.cast("double"))


def chi2_upper_tail(x: Column, dof: Column) -> Column:
    """P(X > x) for a chi-square distribution with ``dof`` degrees of freedom."""
    value = F.call_function("java_method", F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                            (dof.cast("double") / 2), (x.cast("double") / 2))
    return F.when(x.isNotNull() & (dof > 0), value.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
