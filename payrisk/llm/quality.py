"""Document quality from the text and from the company it keeps.

A logistic classifier over simple measures of a text (signs, capitals, repeated
lines and words) gives each document a first probability of being good.  These
are summed by host and by section of the host.  Sections and hosts with few
documents say little: a section's mean is drawn towards its host's and a host's
towards the mean of all, by as much as the differences between groups are small
beside those inside them (empirical Bayes).  The site's odds, without the
document itself, then move the document's own.

Defined cases: a null or empty text is measured as one without words.  A null
host or section is a group of its own.  Documents without a label take no part
in fitting; if no label or only one class is there, the text says nothing and
every document has even odds before its site is looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import body, join_stats, labelled_texts, written

#: Labelled documents that the classifier is fitted on at most, chosen by a hash of their id.
FITTED_ROWS = 50_000
CAPITALS, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
PLAIN, SIGNS = b".,;:'\"!?-()", b"*#$%&|@^~<>{}[]\\/=+_`"
MARKED_END = re.compile(r"[^\w\s]{2,}(?:\s|$)")


def measures(text: str) -> list[float]:
    """Shares between 0 and 1 and logarithms of sizes, all cheap to count."""
    raw, words, lines = text.encode("utf-8", "surrogatepass"), text.split(), text.split("\n")
    size, count = max(1, len(raw)), max(1, len(words))
    return [np.log1p(len(words)) / 10,
            *[(len(raw) - len(raw.translate(None, kind))) / size for kind in (CAPITALS, DIGITS, PLAIN, SIGNS)],
            words.count("|") / count, len(MARKED_END.findall(text)) / count, sum(map(str.isupper, words)) / count,
            1 - len(set(words)) / count, 1 - len(set(lines)) / len(lines), min(1.0, size / count / 50)]


def text_measures(text: Column) -> Column:
    """The measures of each text; texts leave Arrow one at a time, so a task never holds a batch of them twice."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return of(text)


def fit_text_classifier(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights and offset from rows of ``text`` and ``label`` (0 or 1)."""
    rows = written(labelled.where("label IS NOT NULL").select(
        array_to_vector(text_measures(body("text"))).alias("features"), F.col("label").cast("double").alias("label")), "quality-fit")
    if rows.select("label").distinct().count() < 2:
        return [0.0] * len(measures("")), 0.0
    model = LogisticRegression(regParam=1e-4, maxIter=60).fit(rows)
    return model.coefficients.tolist(), float(model.intercept)


def text_probability(text: Column, weights: list[float], offset: float) -> Column:
    @F.arrow_udf(T.DoubleType())
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            odds = np.array([measures(t.as_py()) for t in texts]).reshape(-1, len(weights)) @ np.array(weights) + offset
            yield pa.array(np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4))

    return of(text)


def _pull(groups: DataFrame) -> tuple[float, float]:
    """Mean of all documents, and how many documents of its own outweigh a group's prior.

    ``groups`` has size ``n``, sum ``s``, sum of squares ``q`` and the mean that
    the group is drawn to, ``prior`` (null: the mean of all).  The ratio of the
    variance inside groups to that between them, by the usual moments.
    """
    n, s, q, count, squares = groups.agg(F.sum("n"), F.sum("s"), F.sum("q"), F.count(F.lit(1)), F.sum(F.col("n") * F.col("n"))).first()
    if not n:
        return 0.5, 1.0
    mean = s / n
    apart = F.col("s") / F.col("n") - F.coalesce("prior", F.lit(mean))
    inside = groups.agg(F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n"))).first()[0] / max(1, n - count)
    between = (groups.agg(F.sum(F.col("n") * apart * apart)).first()[0] - (count - 1) * inside) / max(1e-9, n - squares / n)
    return mean, float(min(1e6, max(1.0, inside / max(between, 1e-9))))


def site_statistics(scored: DataFrame) -> DataFrame:
    """Size, sum and prior of every ``host`` and ``section`` from rows with a probability ``p``."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")]
    sections = written(scored.groupBy("host", "section").agg(*sums), "sections")
    hosts = sections.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "s", "q")]).withColumn("prior", F.lit(None).cast("double"))
    mean, host_pull = _pull(hosts)
    host_means = hosts.select(F.col("host"), ((F.col("s") + host_pull * mean) / (F.col("n") + host_pull)).alias("prior"))
    known = written(sections.join(host_means, "host"), "site-statistics")
    _, section_pull = _pull(known)
    return written(known.select("host", "section", "n", "s", "prior", F.lit(section_pull).alias("pull"), F.lit(mean).alias("mean")), "site-priors")


def score_quality(docs: DataFrame, labelled: DataFrame, host: Column, section: Column, text_col: str = "text") -> DataFrame:
    """``row`` (the document's columns), ``text_score`` and ``quality``, both probabilities of a good document."""
    weights, offset = fit_text_classifier(labelled)
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(section.cast("string"), F.lit("")).alias("section"),
                         text_probability(body(text_col), weights, offset).alias("p"))
    joined = join_stats(scored, site_statistics(scored), ["host", "section"], "n")

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    site = (F.col("s") - F.col("p") + F.col("pull") * F.col("prior")) / (F.col("n") - 1 + F.col("pull"))
    site = F.least(F.greatest(site, F.lit(1e-4)), F.lit(1 - 1e-4))
    total = odds(F.col("p")) + odds(site) - odds(F.least(F.greatest("mean", F.lit(1e-4)), F.lit(1 - 1e-4)))
    return joined.select("row", F.col("p").alias("text_score"), (1 / (1 + F.exp(-total))).alias("quality"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """``text`` and ``label`` of about ``FITTED_ROWS`` labelled documents at most."""
    return labelled_texts(docs, labels, label_col, FITTED_ROWS)
