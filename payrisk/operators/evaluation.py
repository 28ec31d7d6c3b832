"""Decision quality: exact precision-recall curve, thresholds and confusion reports.

Inputs are a 0/1 label and a score (or a 0/1 decision), evaluated per group
(``model_version``).  A precision, recall or F1 with a zero denominator is 0.

The curve has one point per distinct score t, with tp/fp counting rows scored
at or above t.  It is built distributed: a ``groupBy(version, score)`` makes the
points, and the descending running sums come from
:func:`payrisk.operators.prefix.running_totals` with score-range buckets, so
no version's scores are ever ordered in a single task.  Threshold choices are
``max_by`` aggregates over the points, also map-side combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.stats import ratio_or_null, ratio_or_zero
from payrisk.operators.prefix import running_totals
from payrisk.sources.sinks import written

GROUP = "model_version"
LABEL = "is_fraud_transaction"
SCORE = "fraud_probability"
DECISION = "final_prediction"
# Precision the tuned threshold must reach, the fallback threshold when no
# curve point reaches it, and the F1 epsilon.
PRECISION_TARGET = 0.70
FALLBACK_THRESHOLD = 0.5
F1_EPS = 1e-9
# Threshold grid of the sweep report, and the distance that marks a grid point
# as next to the chosen threshold.
SWEEP_GRID = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
NEAR_CHOSEN = 0.05
# Rollout rule: block above 0.98, review from 0.50 to 0.98, otherwise allow.
BLOCK_ABOVE = 0.98
REVIEW_FROM = 0.50
# Money per decision: loss per fraud, cost per manual review.
LOSS_PER_FRAUD = 1500
REVIEW_COST = 5
MONTHS_PER_YEAR = 12
# Two shares differ at the 5% level beyond this z statistic.
SIGNIFICANT_Z = 1.96
# Score-range buckets for the running sums of the curve (scores in [0, 1]).
SCORE_BUCKETS = 1000


def _is_pos(label: str) -> Column:
    return F.col(label) == 1


def pr_curve(scores: DataFrame, group: str = GROUP, label: str = LABEL, score: str = SCORE,
             buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per group and distinct score: threshold, tp, fp, precision, recall.

    Also carries ``tp_at`` (frauds scored exactly at the threshold) and
    ``positives`` (all frauds of the group) for the step-sum metrics.
    """
    return curve_of_points(score_points(scores, [group], label, score), group, buckets)


def score_points(scores: DataFrame, groups: list[str], label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Frauds and other payments scored exactly at each distinct score; counts of separate rows add up."""
    return (scores.groupBy(*groups, F.col(score).alias("threshold"))
            .agg(F.count_if(_is_pos(label)).cast("long").alias("tp_at"),
                 F.count_if(~_is_pos(label)).cast("long").alias("fp_at")))


def curve_of_points(points: DataFrame, group: str = GROUP, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """The curve of :func:`pr_curve` from its points."""
    ranked = running_totals(points, [group], {"tp_above": F.col("tp_at"), "fp_above": F.col("fp_at")},
                            bucket=F.floor(-F.col("threshold") * F.lit(buckets)),
                            order=[F.col("threshold").desc()], mode="before")
    totals = F.broadcast(points.groupBy(group).agg(F.sum("tp_at").alias("positives")))     # a row per group: a model version, a day
    curve = ranked.join(totals, group).select(
        group, "threshold",
        (F.col("tp_above") + F.col("tp_at")).alias("tp"),
        (F.col("fp_above") + F.col("fp_at")).alias("fp"),
        "tp_at", "positives")
    return curve.withColumns({
        "precision": ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": ratio_or_zero(F.col("tp"), F.col("positives")),
    })


def average_precision(curve: DataFrame, group: str = GROUP) -> DataFrame:
    """Step sum of (frauds at t / all frauds) x precision at t; 0 without frauds."""
    return curve.groupBy(group).agg(
        F.coalesce(F.sum(ratio_or_null(F.col("tp_at"), F.col("positives")) * F.col("precision")),
                   F.lit(0.0)).alias("average_precision"))


def with_f1(curve: DataFrame) -> DataFrame:
    p, r = F.col("precision"), F.col("recall")
    return curve.withColumn("f1", 2 * p * r / (p + r + F.lit(F1_EPS)))


def _best(curve: DataFrame, group: str, order: Column, cols: list[str]) -> DataFrame:
    best = curve.groupBy(group).agg(F.max_by(F.struct(*cols), order).alias("_b"))
    return best.select(group, *[F.col(f"_b.{c}").alias(c) for c in cols])


def best_f1_threshold(curve: DataFrame, group: str = GROUP) -> DataFrame:
    """The curve point of greatest F1; the lowest threshold wins ties."""
    c = with_f1(curve)
    return _best(c, group, F.struct(F.col("f1"), -F.col("threshold")),
                 ["threshold", "tp", "fp", "precision", "recall", "f1"])


def max_precision_threshold(curve: DataFrame, group: str = GROUP) -> DataFrame:
    """The curve point of greatest precision; the lowest threshold wins ties."""
    return _best(curve, group, F.struct(F.col("precision"), -F.col("threshold")),
                 ["threshold", "tp", "fp", "precision", "recall"])


def precision_target_choice(curve: DataFrame, target: float = PRECISION_TARGET, group: str = GROUP,
                            fallback: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Per group: the threshold with the most recall among points with precision >= target.

    The lowest threshold wins among equal recall; ``fallback`` when no point
    qualifies.  One row per group that has scores.
    """
    groups = curve.select(group).distinct()
    ok = curve.filter(F.col("precision") >= F.lit(target))
    chosen = ok.groupBy(group).agg(
        F.max_by(F.col("threshold"), F.struct(F.col("tp"), -F.col("threshold"))).alias("threshold"))
    return (groups.join(chosen, group, "left")
            .select(group, F.coalesce(F.col("threshold"), F.lit(fallback)).alias("threshold")))


def daily_thresholds(points: DataFrame, days: DataFrame, target: float = PRECISION_TARGET) -> DataFrame:
    """``model_version``, ``judged_day`` and ``threshold`` by :func:`precision_target_choice` on what each day in ``days`` could know.

    ``points`` has changes of ``tp_at`` and ``fp_at`` per distinct score, each counted from its ``from_day`` on, so a payment can
    turn into a fraud later.  A day that knows no payment has no row.
    """
    dated = F.struct(GROUP, "judged_day")
    known = points.join(F.broadcast(days), GROUP).where("from_day <= judged_day").groupBy(      # a row per version and day
        F.to_json(dated).alias("judged"), "threshold").agg(F.sum("tp_at").alias("tp_at"), F.sum("fp_at").alias("fp_at"))
    chosen = precision_target_choice(curve_of_points(known, "judged"), target, "judged")
    return days.withColumn("judged", F.to_json(dated)).join(F.broadcast(chosen), "judged").select(GROUP, "judged_day", "threshold")


def recalibrate_daily(scores: DataFrame, day: Column, target: float = PRECISION_TARGET) -> DataFrame:
    """Each day's threshold, chosen as by :func:`precision_target_choice` on all earlier days, and its result on the day.

    Scores are read once: counts per day and distinct score are copied to every later day and
    added up there, so the work grows with distinct scores and days, not with payments.  A version's first day has no row.
    """
    points = written(score_points(scores.withColumn("payment_day", day), [GROUP, "payment_day"]), "daily-score-points")
    days = points.select(GROUP, F.col("payment_day").alias("judged_day")).distinct()
    chosen = daily_thresholds(points.withColumn("from_day", F.date_add("payment_day", 1)), days, target).select(
        F.concat_ws(" ", "judged_day", GROUP).alias("judged"), F.col("threshold").alias("chosen"))
    judged = points.withColumn("judged", F.concat_ws(" ", "payment_day", GROUP)).join(F.broadcast(chosen), "judged")
    flagged = F.col("threshold") >= F.col("chosen")
    counts = judged.groupBy(GROUP, "payment_day", F.col("chosen").alias("threshold")).agg(
        F.sum(F.when(flagged, F.col("tp_at")).otherwise(0)).alias("tp"), F.sum(F.when(flagged, F.col("fp_at")).otherwise(0)).alias("fp"),
        F.sum(F.when(flagged, 0).otherwise(F.col("tp_at"))).alias("fn"))
    return counts.withColumns({"precision": ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")), "recall": ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))})


def compare_decisions(scores: DataFrame, serving: str, challenger: str) -> DataFrame:
    """Payments, frauds and mean score change for each pair of decisions of two versions on the same payments."""
    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col(GROUP) == version, F.col(column)))

    pairs = scores.where(F.col(GROUP).isin(serving, challenger)).groupBy("payment_id").agg(
        of(serving, DECISION).alias("serving_decision"), of(challenger, DECISION).alias("challenger_decision"),
        F.max(LABEL).alias("fraud"), (of(challenger, SCORE) - of(serving, SCORE)).alias("change"))
    return pairs.groupBy("serving_decision", "challenger_decision").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("fraud") == 1).alias("frauds"), F.avg("change").alias("mean_score_change"))


def decision_counts(scores: DataFrame, decision: Column, group: str = GROUP, label: str = LABEL) -> DataFrame:
    """tn, fp, fn, tp of a 0/1 decision per group."""
    pos, flagged = _is_pos(label), decision == 1
    return scores.groupBy(group).agg(
        F.count_if(~pos & ~flagged).cast("long").alias("tn"),
        F.count_if(~pos & flagged).cast("long").alias("fp"),
        F.count_if(pos & ~flagged).cast("long").alias("fn"),
        F.count_if(pos & flagged).cast("long").alias("tp"))


def metric_columns(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(counts: DataFrame, target: float = PRECISION_TARGET) -> DataFrame:
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select(GROUP, *[c.alias(n) for n, c in m.items()]).withColumn(
        "target_met", F.col("precision") >= F.lit(target))


def classification_report(counts: DataFrame, group: str = GROUP) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    f1_1 = ratio_or_zero(2 * p1 * r1, p1 + r1)
    f1_0 = ratio_or_zero(2 * p0 * r0, p0 + r0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = s1 + s0
    w1, w0 = ratio_or_zero(s1, n), ratio_or_zero(s0, n)

    def entry(name: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("entry"), p.cast("double").alias("precision") if p is not None
                        else F.lit(None).cast("double").alias("precision"),
                        r.cast("double").alias("recall") if r is not None
                        else F.lit(None).cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("long").alias("support"))

    entries = F.array(
        entry("0", p0, r0, f1_0, s0),
        entry("1", p1, r1, f1_1, s1),
        entry("accuracy", None, None, ratio_or_zero(tp + tn, n), n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        entry("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    )
    return counts.select(group, F.inline(entries))


def at_threshold(scores: DataFrame, thresholds: DataFrame, group: str = GROUP, score: str = SCORE,
                 name: str = "threshold") -> DataFrame:
    """Scores with their group's threshold and the decision ``score >= threshold``; there is one threshold per group."""
    return (scores.join(F.broadcast(thresholds.select(group, F.col(name).alias("_thr"))), group)
            .withColumn("_decision", (F.col(score) >= F.col("_thr")).cast("long")))


def threshold_sweep(scores: DataFrame, chosen: DataFrame, grid: tuple[float, ...] = SWEEP_GRID,
                    group: str = GROUP, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Metrics of ``score >= t`` for each grid point, in one pass over the scores."""
    pos = _is_pos(label)
    aggs = []
    for i, t in enumerate(grid):
        hit = F.col(score) >= F.lit(t)
        aggs += [F.count_if(pos & hit).cast("long").alias(f"tp{i}"),
                 F.count_if(~pos & hit).cast("long").alias(f"fp{i}"),
                 F.count_if(pos & ~hit).cast("long").alias(f"fn{i}")]
    wide = scores.groupBy(group).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
                     for i, t in enumerate(grid)])
    long = wide.select(group, F.inline(rows))
    m = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"))
    return (long.join(chosen.select(group, F.col("threshold").alias("_chosen")), group)
            .select(group, "threshold", "tp", "fp", "fn", *[c.alias(n) for n, c in m.items()],
                    (F.abs(F.col("threshold") - F.col("_chosen")) < F.lit(NEAR_CHOSEN)).alias("near_chosen")))


def band(score: Column, block_above: float = BLOCK_ABOVE, review_from: float = REVIEW_FROM) -> Column:
    """'block' above ``block_above``, 'review' from ``review_from`` up to it, else 'allow'."""
    return (F.when(score > F.lit(block_above), F.lit("block"))
            .when(score >= F.lit(review_from), F.lit("review"))
            .otherwise(F.lit("allow")))


def financial_impact(counts: DataFrame, loss: int = LOSS_PER_FRAUD, review: int = REVIEW_COST) -> DataFrame:
    """Money on a decision: prevented and missed fraud, review cost, net and annual."""
    prevented = F.col("tp") * F.lit(loss)
    missed = F.col("fn") * F.lit(loss)
    cost = (F.col("tp") + F.col("fp")) * F.lit(review)
    net = prevented - missed - cost
    return counts.select(GROUP, prevented.cast("long").alias("prevented"), missed.cast("long").alias("missed"),
                         cost.cast("long").alias("review_cost"), net.cast("long").alias("net"),
                         (prevented - cost).cast("long").alias("net_excluding_missed"),
                         (net * F.lit(MONTHS_PER_YEAR)).cast("long").alias("annual"))


def operational_impact(counts: DataFrame) -> DataFrame:
    """Review queue, detected and missed shares and false-positive rate."""
    frauds = F.col("tp") + F.col("fn")
    return counts.select(GROUP, (F.col("tp") + F.col("fp")).alias("review_queue"),
                         frauds.alias("total_frauds"),
                         ratio_or_null(F.col("tp"), frauds).alias("detected_share"),
                         ratio_or_null(F.col("fn"), frauds).alias("missed_share"),
                         ratio_or_null(F.col("fp"), F.col("fp") + F.col("tn")).alias("false_positive_rate"))


def compare_arms(scores: DataFrame, in_b: Column, flagged: Column) -> DataFrame:
    """Precision, recall and false-positive rate of two arms of a test, with the z statistic of their difference.

    A share without a denominator is null, and so is a statistic that is undefined.
    """
    fraud, arms = _is_pos(LABEL), {"a": ~F.col("_in_b"), "b": F.col("_in_b")}
    shares = {"precision": (F.col("_flagged"), fraud), "recall": (fraud, F.col("_flagged")), "false_positive_rate": (~fraud, F.col("_flagged"))}
    counts = scores.withColumns({"_in_b": in_b, "_flagged": flagged}).groupBy(GROUP).agg(*[
        F.count_if(arm & condition).alias(f"{part}_{metric}_{name}")
        for metric, (among, hit) in shares.items() for name, arm in arms.items() for part, condition in (("n", among), ("hits", among & hit))])
    rows = counts.select(GROUP, F.inline(F.array(*[F.struct(
        F.lit(metric).alias("metric"), *[F.col(f"{part}_{metric}_{name}").alias(f"{part}_{name}") for part in ("n", "hits") for name in arms])
        for metric in shares])))
    joint = ratio_or_null(F.col("hits_a") + F.col("hits_b"), F.col("n_a") + F.col("n_b"))
    spread = F.sqrt(joint * (1 - joint) * (ratio_or_null(F.lit(1), F.col("n_a")) + ratio_or_null(F.lit(1), F.col("n_b"))))
    tested = rows.withColumns({"value_a": ratio_or_null(F.col("hits_a"), F.col("n_a")), "value_b": ratio_or_null(F.col("hits_b"), F.col("n_b"))})
    return tested.select(GROUP, "metric", "n_a", "n_b", "value_a", "value_b", F.try_divide(F.col("value_b") - F.col("value_a"), spread).alias("z")).withColumn(
        "significant", F.abs("z") > SIGNIFICANT_Z)
