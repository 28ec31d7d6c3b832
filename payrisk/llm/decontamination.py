"""Finds documents that hold benchmark passages, also with their sentences in another order.

Greedy string tiling: a passage and a document share tiles, runs of equal words
that don't overlap, and the longest is always taken first.  The share of a
passage's words that lie in tiles tells whether the document gives it away.

Every tile of at least ``min_words`` words consists of seeds, windows of
exactly that many words.  Documents and passages are joined by their seeds, so
only pairs that share words are ever compared.  A running Karp-Rabin hash over
a document's words picks the windows worth joining by a filter of fixed size;
the join itself compares the words.

Defined cases: words are runs of letters, digits and underscores in lower case.
Null and empty texts hold nothing.  A passage shorter than ``min_words`` has no
seed and is never found.  Rows that repeat an id are documents of their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import body, written

WORD = re.compile(r"\w+")
#: The filter has 2 ** 22 places, whatever the size of the benchmark.
PLACE_BITS = 22
#: Odd multiplier of the running hash, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


def window_places(words: list[str], size: int) -> np.ndarray:
    """Place in the filter of each window of ``size`` words, by a running hash of the words' hashes."""
    if len(words) < size:
        return np.empty(0, dtype=np.int64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count, rolling = len(words) - size + 1, np.zeros(len(words) - size + 1, dtype=np.uint64)
    for at in range(size):
        rolling = rolling * np.uint64(BASE) + values[at:at + count]
    return (rolling >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def seeds(rows: DataFrame, size: int, wanted=None) -> DataFrame:
    """Windows of ``size`` words in the rows' ``text``: ``row_no``, ``id``, ``at``, ``n_words``, ``seed`` and ``place``.

    ``wanted`` is a broadcast filter; only windows it may hold are returned.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row_no, id_, text in zip(batch["row_no"], batch["id"], batch["text"]):
                words = WORD.findall(text.lower())
                places = window_places(words, size)
                for at in range(len(places)) if wanted is None else np.flatnonzero(wanted.value[places]).tolist():
                    found.append((row_no, id_, at, len(words), " ".join(words[at:at + size]), int(places[at])))
            if found:
                yield pd.DataFrame(found, columns=["row_no", "id", "at", "n_words", "seed", "place"])

    numbers = [T.StructField(name, T.LongType()) for name in ("row_no", "at", "n_words", "place")]
    return rows.select("row_no", "id", "text").mapInPandas(cut, T.StructType(
        [numbers[0], rows.schema["id"], *numbers[1:3], T.StructField("seed", T.StringType()), numbers[3]]))


def tiles(shared: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds (place in the document, place in the passage): begin, begin and words of each tile."""
    found: list[tuple[int, int, int]] = []
    left = set(shared)
    while left:
        best = (0, 0, 0)
        by_offset = defaultdict(list)
        for at, item_at in left:
            by_offset[at - item_at].append(at)
        for offset, places in by_offset.items():
            places.sort()
            start = 0
            for k in range(1, len(places) + 1):
                if k == len(places) or places[k] != places[k - 1] + 1:
                    best = max(best, (k - start + size - 1, -places[start], offset - places[start]))
                    start = k
        length, at, item_at = best[0], -best[1], -best[2]
        found.append((at, item_at, length))
        left = {(a, i) for a, i in left if (a + size <= at or a >= at + length) and (i + size <= item_at or i >= item_at + length)}
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """Pairs of a document (``row_no``, ``id``) and a passage (``item_id``) with ``coverage`` and ``n_tiles``.

    ``docs`` has ``row_no``, ``id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    passages = written(seeds(benchmark.select(F.monotonically_increasing_id().alias("row_no"), F.col("item_id").alias("id"),
                                              body("text").alias("text")), min_words), "benchmark-seeds")
    places = passages.select("place").distinct().toPandas()["place"].to_numpy(dtype=np.int64)
    wanted = np.zeros(1 << PLACE_BITS, dtype=bool)
    wanted[places] = True
    shared = seeds(docs, min_words, spark.sparkContext.broadcast(wanted)).drop("n_words").join(
        passages.select(F.col("row_no").alias("item_no"), F.col("id").alias("item_id"), F.col("at").alias("item_at"), "n_words", "seed"), "seed")

    def tiled(pair: pd.DataFrame) -> pd.DataFrame:
        found = tiles(list(zip(pair["at"].tolist(), pair["item_at"].tolist())), min_words)
        first = pair.iloc[:1]
        return first[["row_no", "id", "item_id"]].assign(
            coverage=sum(length for _, _, length in found) / float(first["n_words"].iloc[0]), n_tiles=len(found))

    schema = T.StructType([T.StructField("row_no", T.LongType()), docs.schema["id"], shared.schema["item_id"],
                           T.StructField("coverage", T.DoubleType()), T.StructField("n_tiles", T.LongType())])
    return shared.groupBy("row_no", "item_no").applyInPandas(tiled, schema).where(F.col("coverage") >= min_coverage)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``id``, ``item_id``, ``coverage`` and ``n_tiles`` of every document that holds a passage."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("id"), body(text_col).alias("text"))
    return find_leaks(rows, benchmark, **options).drop("row_no")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark passage, in their own columns."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), "to-clean")
    texts = rows.select("row_no", F.col("row_no").alias("id"), F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")).alias("text"))
    leaks = written(find_leaks(texts, benchmark, **options).select("row_no").distinct(), "leaks")
    return rows.join(leaks, "row_no", "left_anti").select("row.*")
