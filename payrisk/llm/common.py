"""Helpers shared by the text operators: reading, written intermediates, safe joins."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.sinks import written

__all__ = ["BROADCAST_ROWS", "body", "frequent", "join_stats", "labelled_texts", "shuffle_partitions", "table", "tokenizer_file", "written"]

#: A side of a join is broadcast only when it was counted and has no more rows than this.
BROADCAST_ROWS = 500_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def body(text_col: str) -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_stats(rows: DataFrame, stats: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join of many rows with one statistics row per key, whatever the share of the busiest key.

    ``stats`` must be a written table whose column ``size`` counts the rows of
    each key.  Up to ``BROADCAST_ROWS`` keys it is broadcast.  Beyond that only
    keys with more rows than half a task's share are, at most twice as many as
    there are tasks; the rows of all other keys are joined by a shuffle.
    """
    keys_there, total = stats.agg(F.count(F.lit(1)), F.sum(size)).first()
    if keys_there <= BROADCAST_ROWS:
        return rows.join(F.broadcast(stats), keys, "left")
    busy = F.col(size) > total / (2 * shuffle_partitions(rows.sparkSession))
    hot = F.broadcast(stats.where(busy))
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(stats.where(~busy), keys, "left"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents at most, chosen by a hash of their id.

    With fewer labels than that, all are taken.  Documents that repeat an id are all taken with it.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col("doc_id").alias("labelled_id"), F.col(label_col).alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("labelled_id"), body(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")


def frequent(rows: DataFrame, count_col: str, most: int, steps: int = 1) -> Column:
    """Condition that at most ``most`` of ``rows`` meet: ``count_col`` reaches the least bound that lets so few through.

    Bounds are powers of two with ``steps`` equal ratios between each and the next; only a row for each is collected.
    """
    size = F.floor(F.log2(count_col) * steps)
    total, least = 0, 64 * steps
    for r in rows.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("size")).collect():
        total += r.rows
        if total > most:
            break
        least = r.size
    return size >= least
