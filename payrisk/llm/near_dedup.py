"""Near-duplicate documents by SimHash, found through fuzzy keys of the binary Golay code.

The perfect (23,12) Golay code puts every 23-bit word within three bits of
exactly one codeword.  A fingerprint is cut into four segments of 16 bits.  If
two fingerprints differ in three bits or fewer, some segment is equal in both
while the next one (the first follows the last) differs in one bit at most.
So each fingerprint is filed under four keys, each an exact segment with the
nearest codeword of the next, and looked up under the codewords within four
bits of that segment: one more than the radius allows for the differing bit.
Every pair that shares a key is then compared in full.

Equal fingerprints are one entry throughout, so copies never multiply, and
entries that agree with the first one of their key are merged before the rest
are compared: a dense group leaves a few links per member, not all its pairs.

Defined cases: a null or empty text has fingerprint 0 and links like any
other.  Null ids come last when choosing the document that stays.  Rows that
repeat an id are separate documents.  An empty table gives an empty result.
Other columns, whatever their names, are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import body, join_stats, written
from payrisk.llm.components import connected_components
from payrisk.llm.simhash import fingerprint_column

#: Largest number of differing bits that the keys are certain to find.
MOST_BITS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


@lru_cache(maxsize=1)
def codes_near() -> tuple[np.ndarray, list[np.ndarray]]:
    """For each 16-bit segment: the number of its nearest codeword, and of all codewords within four bits."""
    messages = np.arange(4096, dtype=np.uint32)
    codewords = np.zeros(4096, dtype=np.uint32)
    for bit in range(12):
        codewords ^= np.where(GENERATOR >> bit & 1, messages << np.uint32(bit), 0).astype(np.uint32)
    nearest, within = np.empty(65536, dtype=np.int64), []
    for start in range(0, 65536, 1024):
        segments = np.arange(start, start + 1024, dtype=np.uint32)
        distance = np.bitwise_count(segments[:, None] ^ codewords[None, :])
        nearest[start:start + 1024] = distance.argmin(axis=1)
        within += [np.flatnonzero(row).astype(np.int64) for row in distance <= 4]
    return nearest, within


def _keys(fingerprints: np.ndarray, looked_up: bool) -> list[np.ndarray]:
    nearest, within = codes_near()
    segments = (fingerprints.view("<u8")[:, None] >> np.arange(0, 64, 16, dtype=np.uint64)) & np.uint64(0xFFFF)
    segments = segments.astype(np.int64)
    exact = (np.arange(4) << 28) | (segments << 12)
    following = np.roll(segments, -1, axis=1)
    if not looked_up:
        return list(exact | nearest[following])
    return [np.concatenate([e | within[f] for e, f in zip(row, near)]) for row, near in zip(exact, following)]


@F.pandas_udf(T.ArrayType(T.LongType()))
def filed_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(_keys(fingerprints.to_numpy("int64"), looked_up=False), dtype="object")


@F.pandas_udf(T.ArrayType(T.LongType()))
def lookup_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(_keys(fingerprints.to_numpy("int64"), looked_up=True), dtype="object")


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """``node`` and ``root`` of every distinct ``fingerprint`` within ``max_bits`` of another one."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}, not {max_bits}")
    filed = written(fingerprints.select("fingerprint", F.explode(filed_keys("fingerprint")).alias("key")), "filed")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits

    first = filed.groupBy("key").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near_first = filed.withColumnRenamed("fingerprint", "b").join(first, "key").where(close & F.expr("a <> b"))
    merged = written(connected_components(near_first.select("a", "b")), "merged")

    def with_root(side: DataFrame, name: str) -> DataFrame:
        return side.join(merged.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "key", F.col("fingerprint").alias(name), F.coalesce("root", "fingerprint").alias(f"{name}_root"))

    asked = fingerprints.select("fingerprint", F.explode(lookup_keys("fingerprint")).alias("key"))
    found = with_root(filed, "a").join(with_root(asked, "b"), "key").where(F.expr("a < b AND a_root <> b_root") & close)
    return connected_components(merged.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        found.select("a_root", "b_root").toDF("a", "b")).unionByName(
        found.select("a", "a_root").toDF("a", "b")).unionByName(found.select("b", "b_root").toDF("a", "b")))


def label_groups(rows: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Adds ``first`` (``id`` and ``row_no`` of the group's first row) to rows of ``id``, ``row_no``, ``fingerprint``."""
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")
    distinct = written(rows.groupBy("fingerprint").agg(F.min(order).alias("own"), F.count(F.lit(1)).alias("n")), "fingerprints")
    linked = written(link_fingerprints(distinct.select("fingerprint"), max_bits), "groups")
    labelled = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    firsts = labelled.groupBy("root").agg(F.min("own").alias("first"))
    stats = labelled.join(firsts, "root").select("fingerprint", "first", "n")
    return join_stats(rows, written(stats, "firsts"), ["fingerprint"], "n").drop("n")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = MOST_BITS) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component_id`` (smallest id reachable over links) of every document."""
    rows = written(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row_no"),
                               fingerprint_column(body(text_col), shingle_words).alias("fingerprint")), "simhash")
    return label_groups(rows, max_bits).select("id", "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = MOST_BITS) -> DataFrame:
    """The documents with the one of smallest id left of each group, in their own columns."""
    rows = written(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                               F.monotonically_increasing_id().alias("row_no"),
                               fingerprint_column(body(text_col), shingle_words).alias("fingerprint")), "simhash")
    labelled = label_groups(rows.select(F.col(f"row.`{id_col}`").alias("id"), "row_no", "fingerprint"), max_bits)
    dropped = labelled.where("row_no <> first.row_no").select("row_no")
    return rows.join(dropped, "row_no", "left_anti").select("row.*")
