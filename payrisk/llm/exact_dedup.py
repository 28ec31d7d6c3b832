"""Exact deduplication by content sort.

Texts are dealt to tasks by sampled splitters over their first characters and
a hash, and sorted there, so equal texts end up side by side whatever their
number; neighbours are compared in full.  A text with so many copies that it
would fill a task is summed up where it is read instead (one row per text and
task leaves the scan), and its copies look their group up.

Defined cases: a null text counts as empty; empty texts are copies of each
other.  Null ids come last when choosing the row that stays.  Of rows that
repeat both id and text exactly one stays.  An empty table gives an empty
result.  Other columns, whatever their names, are carried along.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.common import body, shuffle_partitions, written

#: Characters of a text that take part in the splitters; the hash tells longer equal beginnings apart.
HEAD_CHARS = 16


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per input row: ``row`` (its columns), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``normalise`` maps the text column to the form in which texts are compared.
    ``keep`` names the id that stays in each group: ``smallest`` or ``largest``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = body(text_col)
    content = normalise(text) if normalise else text
    # The compared text travels once: it stands in for the text column unless it was changed.
    others = [c for c in docs.columns if normalise or c != text_col]
    rows = docs.select(
        F.col(id_col).alias("id"), content.alias("content"), F.col(text_col).isNull().alias("was_null"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"),
    ).withColumn("digest", F.xxhash64("content"))

    crowded = _crowded(rows)
    marked = _sorted_groups(rows.join(F.broadcast(crowded), "digest", "left_anti"), keep).unionByName(
        _summed_groups(rows.join(F.broadcast(crowded), "digest", "left_semi"), keep))
    original = F.when(~F.col("was_null"), F.col("content"))
    return marked.select(
        F.struct(*[(F.col(f"others.`{c}`") if c in others else original).alias(c) for c in docs.columns]).alias("row"),
        "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """The documents with one row left of each group of equal texts, in their own columns."""
    return mark_copies(docs, **options).where("kept").select("row.*")


def _crowded(rows: DataFrame) -> DataFrame:
    """Digests whose rows exceed half a task's share; there are at most twice as many as tasks."""
    counts = written(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")), "copies")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > total / (2 * shuffle_partitions(rows.sparkSession))).select("digest")


def _best_first(keep: str) -> Column:
    return F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()


def _sorted_groups(rows: DataFrame, keep: str) -> DataFrame:
    """Content sort; the window finds its rows already dealt by range and adds no exchange."""
    rows = rows.withColumn("head", F.substring("content", 1, HEAD_CHARS)).repartitionByRange("head", "digest")
    equal = Window.partitionBy("head", "digest", "content")
    ranked = equal.orderBy(_best_first(keep))
    return rows.select(
        "id", "content", "was_null", "others",
        F.first("id").over(ranked).alias("keep_id"),
        F.count(F.lit(1)).over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("group_size"),
        (F.row_number().over(ranked) == 1).alias("kept"),
    ).withColumn("text_sha256", F.sha2("content", 256))


def _summed_groups(rows: DataFrame, keep: str) -> DataFrame:
    """The few texts with very many copies: counted before any exchange, then looked up by their copies."""
    best = F.min("id") if keep == "smallest" else F.max("id")
    groups = rows.groupBy("content").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    found = rows.withColumn("text_sha256", F.sha2("content", 256)).join(F.broadcast(groups), "text_sha256")
    repeats = Window.partitionBy("text_sha256", "id").orderBy(F.lit(1))
    return found.select(
        "id", "content", "was_null", "others", "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"), "text_sha256")
