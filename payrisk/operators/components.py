"""Connected components of a graph given by its links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.sources.sinks import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) of every node in ``links`` (columns ``a``, ``b``).

    Each step hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour; the number of links never grows and the steps are
    logarithmic in the size of a component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = written(links, "links")
    state = _state(links)
    while state[0]:
        links = written(_small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("low").alias("node")).distinct().join(links.select(F.col("high").alias("node")), "node", "left_anti")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    centre = F.least("high", "least")
    # both.low are the neighbours of both.high; the larger ones move to the smallest
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), centre.alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
