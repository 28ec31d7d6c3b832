"""Removes passages that an earlier document holds word for word, by fixed-block anchors.

A passage counts as repeated from ``window`` words on (13 by default).  Documents are dealt to shards, and every
word has a place in its shard.  The index holds the blocks of ``(window + 1) // 2`` words that begin at
every such multiple of places: they don't overlap, and any window holds exactly one of them.  Three steps over the shards follow.

1. Every rolling block of a shard probes the index.  Both are dealt to parts by hash, where equal ones meet.
2. A hit is extended to the windows around it.  Their hashes are dealt to parts
   again, and each learns the smallest document that holds it.
3. Windows that a smaller document holds join into maximal exact repeats, which are cut out.

A shard sends a block or window once, however often it holds it, so a text in a third
of all documents is one entry for each shard.  Shards and parts grow in number with the square root of very large
inputs and in proportion below; entries travel in packed arrays of 4 to 8 bytes a hash.

Defined cases: words are runs of characters other than space, tab and line ends, compared byte for byte.  A null
text has no words.  Rows of one id don't take words from each other, and a null id comes before all others.
An empty table gives an empty result; columns other than id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import body

WINDOW = 13
#: Text in a shard at least, and the text behind what a shard and a part exchange, which sets the size beyond about 30 GB.
SHARD_BYTES, EXCHANGED_BYTES = 4 << 20, 512
#: Odd multipliers of two rolling hashes, modulo 2 ** 64: one for values, one for the part they meet in.
VALUE_BASE, PART_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
NULL_ID = -(1 << 63)
PACKED = "part int, shard int, hashes binary, ids binary, low binary, high binary"


class Shard:
    """The documents of a shard in order of id, with the hashes of their words one after another."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values(["id", "text"], ignore_index=True)
        hashes = [self._hashes(text) for text in self.rows["text"]]
        self.counts = np.array([len(h) for h in hashes], dtype=np.int64)
        self.hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
        self.ids = np.repeat(self.rows["id"].to_numpy(np.int64), self.counts)
        #: words from a place to the end of its document
        self.left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.hashes))

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def rolling(self, size: int, base: int = VALUE_BASE) -> np.ndarray:
        """Hash of the ``size`` words from each place on; those that leave the document mean nothing."""
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = np.zeros(len(self.hashes), np.uint64)
        for at in range(size):
            total = total * np.uint64(base) + padded[at:at + len(total)]
        return total ^ (total >> np.uint64(31))


def split_words(text: str) -> list[bytes]:
    """Words in UTF-8; white space is space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.encode("utf-8", "surrogatepass").split()


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def pack(shard: int, part: np.ndarray, hashes: np.ndarray, places: np.ndarray, ids: np.ndarray | None = None) -> pd.DataFrame:
    """One row for each part: hashes with their places, ascending, in two bytes and a count for each 65,536 places."""
    order = np.argsort(part, kind="stable")
    part, hashes, places = part[order], hashes[order], places[order]
    ids = None if ids is None else ids[order]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
    rows = [(int(part[a]), shard, hashes[a:b].tobytes(), b"" if ids is None else ids[a:b].tobytes(),
             places[a:b].astype(np.uint16).tobytes(), np.bincount(places[a:b] >> 16).astype(np.uint32).tobytes())
            for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame(rows, columns=["part", "shard", "hashes", "ids", "low", "high"])


def unpack(rows: pd.DataFrame, dtype: type) -> tuple[np.ndarray, ...]:
    """Shard, hash, place and id of every entry of packed rows."""
    highs = [np.frombuffer(high, np.uint32) for high in rows["high"]]
    place = np.concatenate([np.repeat(np.arange(len(high), dtype=np.int64) << 16, high) for high in highs])
    place |= np.frombuffer(b"".join(rows["low"]), np.uint16)
    shard = np.repeat(rows["shard"].to_numpy(), [high.sum() for high in highs])
    return shard, np.frombuffer(b"".join(rows["hashes"]), dtype), place, np.frombuffer(b"".join(rows["ids"]), np.int64)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of equal values."""
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return begins, np.diff(np.append(begins, len(values)))


def replies(shard: np.ndarray, places: np.ndarray, ids: np.ndarray | None = None) -> Iterator[tuple]:
    """Answers of a part by shard."""
    order = np.argsort(shard, kind="stable")
    for begin, length in zip(*runs(shard[order])):
        chosen = order[begin:begin + length]
        yield int(shard[chosen[0]]), places[chosen].tobytes(), b"" if ids is None else ids[chosen].tobytes()


def probe_blocks(rows: pd.DataFrame, block: int, parts: int) -> pd.DataFrame:
    """A shard's rolling blocks, each once, at an index place if it has one; the lowest bit tells whether it recurs."""
    shard = Shard(rows)
    places = np.flatnonzero(shard.left >= block)
    places = np.concatenate([places[places % block == 0], places[places % block > 0]])
    values = shard.rolling(block)[places]
    order = np.argsort(values, kind="stable")
    begins, lengths = runs(values[order])
    chosen = order[begins]
    by_place = np.argsort(places[chosen])
    chosen, recurs = chosen[by_place], lengths[by_place] > 1
    keys = (values[chosen].astype(np.uint32) & ~np.uint32(1)) | recurs.astype(np.uint32)
    return pack(int(rows["shard"].iloc[0]), part_of(values[chosen], parts), keys, places[chosen])


def meet_blocks(rows: pd.DataFrame, block: int) -> pd.DataFrame:
    """Places whose block equals an index block elsewhere."""
    shard, keys, places, _ = unpack(rows, np.uint32)
    order = np.argsort(keys, kind="stable")
    begins, lengths = runs(keys[order] >> 1)
    indexed = np.logical_or.reduceat((places % block == 0)[order], begins)
    recurs = np.logical_or.reduceat((keys & 1).astype(bool)[order], begins)
    hits = order[np.repeat(indexed & (recurs | (lengths > 1)), lengths)]
    return pd.DataFrame(replies(shard[hits], places[hits]), columns=["shard", "places", "ids"])


def extend_hits(rows: pd.DataFrame, hits: pd.DataFrame, block: int, window: int, parts: int) -> pd.DataFrame:
    """The windows around a shard's hits, each once at its smallest id; the lowest bit tells whether a larger id holds it too."""
    if rows.empty or hits.empty:
        return pack(0, *[np.empty(0, np.int64)] * 3)
    shard = Shard(rows)
    blocks = shard.rolling(block)
    hit = np.isin(blocks, blocks[np.frombuffer(b"".join(hits["places"]), np.int64)])
    before = np.concatenate([[0], np.cumsum(hit), np.full(window, hit.sum())])
    near = before[window - block + 1:][:len(hit)] > before[:len(hit)]
    places = np.flatnonzero(near & (shard.left >= window))
    values = shard.rolling(window)[places] & ~np.uint64(1)
    order = np.argsort(values, kind="stable")
    begins, lengths = runs(values[order])
    first, last = places[order[begins]], places[order[begins + lengths - 1]]
    keys = values[order[begins]] | (shard.ids[first] != shard.ids[last]).astype(np.uint64)
    by_place = np.argsort(first)
    first = first[by_place]
    return pack(int(rows["shard"].iloc[0]), part_of(shard.rolling(window, PART_BASE)[first], parts), keys[by_place], first, shard.ids[first])


def meet_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Places whose window has a smaller id than the largest of their shard, with that id."""
    shard, keys, places, ids = unpack(rows, np.uint64)
    order = np.argsort(keys, kind="stable")
    begins, lengths = runs(keys[order] >> np.uint64(1))
    least = np.empty(len(ids), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], begins), lengths)
    found = (ids > least) | (keys & np.uint64(1)).astype(bool)
    return pd.DataFrame(replies(shard[found], places[found], least[found]), columns=["shard", "places", "ids"])


def cut_repeats(rows: pd.DataFrame, found: pd.DataFrame, window: int) -> pd.DataFrame:
    """The documents of a shard with their repeats (begin and end, in words) and the text that is left."""
    shard = Shard(rows)
    marks = np.zeros(len(shard.hashes) + 1, np.int64)
    if len(found):
        windows = shard.rolling(window) & ~np.uint64(1)
        known = windows[np.frombuffer(b"".join(found["places"]), np.int64)]
        order = np.argsort(known)
        known, least = known[order], np.frombuffer(b"".join(found["ids"]), np.int64)[order]
        at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
        begins = np.flatnonzero((known[at] == windows) & (shard.left >= window) & (shard.ids > least[at]))
        np.add.at(marks, begins, 1)
        np.add.at(marks, begins + window, -1)
    covered, done, cut = np.cumsum(marks[:-1]) > 0, 0, []
    for text, count in zip(shard.rows["text"], shard.counts.tolist()):
        gone = covered[done:done + count]
        done += count
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        words = split_words(text)
        kept = words if not len(edges) else [words[k] for k in np.flatnonzero(~gone).tolist()]
        cut.append((count, int(gone.sum()), edges[::2].tolist(), edges[1::2].tolist(), b" ".join(kept).decode("utf-8", "replace")))
    result = pd.DataFrame(cut, columns=["n_words", "n_removed", "begins", "ends", "kept"])
    result.insert(0, "id", shard.rows["id"])
    return result


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``id``, ``n_words``, ``n_removed``, the repeats' ``begins`` and ``ends`` in words, and the ``kept`` text of every document."""
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length(body(text_col)))).first()[0] or 1
    parts = ceil(size / max(SHARD_BYTES, sqrt(size * EXCHANGED_BYTES)))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("id"), body(text_col).alias("text"))
    texts = texts.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("shard"), "id", "text")
    answer = "shard int, places binary, ids binary"

    hits = (texts.groupBy("shard").applyInPandas(lambda rows: probe_blocks(rows, block, parts), PACKED)
            .groupBy("part").applyInPandas(lambda rows: meet_blocks(rows, block), answer))
    found = (texts.groupBy("shard").cogroup(hits.groupBy("shard"))
             .applyInPandas(lambda rows, hits: extend_hits(rows, hits, block, window, parts), PACKED)
             .groupBy("part").applyInPandas(meet_windows, answer))
    cut = texts.groupBy("shard").cogroup(found.groupBy("shard")).applyInPandas(
        lambda rows, found: cut_repeats(rows, found, window),
        "id long, n_words long, n_removed long, begins array<long>, ends array<long>, kept string")
    return cut.withColumn("id", F.nullif("id", F.lit(NULL_ID)))
