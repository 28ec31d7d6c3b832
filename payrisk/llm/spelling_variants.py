"""Groups spelling variants: words one edit apart, led by the form that is far more frequent.

Every vocabulary word's edits (one letter left out or replaced) are generated and probed in a Bloom
filter of the vocabulary that all tasks hold.  The filter has a shard for each word length and sets all bits of a
word in one 64-bit block, so a probe costs one look-up.  Only positives become rows, and a join with
the vocabulary removes those that are no words.  An added letter needs no probe: it is a letter left out, seen from the other word.

The filter's size is bounded by ``MAX_BLOCKS``; a vocabulary too large for it lets more false positives through to the join.
An edit is a rolling hash changed in one place, computed for all words of a length at once.

Defined cases: null words are left out.  Words compare exactly; equally frequent forms go by code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import body, written

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Blocks of 64 bits for each word and at most (64 MB); bits set for a word; lengths from the last shard on share it.
BLOCKS_A_WORD, MAX_BLOCKS, BITS_SET, LAST_SHARD = 0.5, 1 << 23, 5, 64
#: Rolling hash modulo 2 ** 64: an odd base and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Words edited at once.
WORDS_AT_ONCE = 20_000


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` of each maximal run of Latin letters; A to Z in lower case."""
    text = F.translate(body(text_col), CAPITALS, CAPITALS.lower())
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))


class WordFilter:
    """Blocked Bloom filter with a shard for each word length; hashes are those of :meth:`hashes`."""

    def __init__(self, words_by_length: dict[int, int], letters: str):
        self.points = np.array(sorted(map(ord, letters)), np.uint32)
        self.values = np.array([xxhash.xxh3_64_intdigest(chr(p)) for p in self.points.tolist()], np.uint64)
        rng = np.random.default_rng(1)
        self.masks = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4096, BITS_SET), np.uint64), axis=1)
        share = min(1.0, MAX_BLOCKS / (BLOCKS_A_WORD * max(sum(words_by_length.values()), 1) + LAST_SHARD))
        self.sizes = np.zeros(LAST_SHARD + 1, np.uint64)
        for length, words in words_by_length.items():
            self.sizes[min(length, LAST_SHARD)] += np.uint64(1 + words * BLOCKS_A_WORD * share)
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.blocks = np.zeros(int(self.sizes.sum()), np.uint64)

    def letters_of(self, words: list[str], length: int) -> np.ndarray:
        """Number of each letter, one row for each word of ``length`` letters."""
        return np.searchsorted(self.points, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)).reshape(-1, length)

    def hashes(self, letters: np.ndarray) -> np.ndarray:
        total = np.zeros(len(letters), np.uint64)
        for at in range(letters.shape[1] - 1, -1, -1):
            total = total * np.uint64(BASE) + self.values[letters[:, at]]
        return total

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one length."""
        mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(BASE)
        shard = min(length, LAST_SHARD)
        return self.begins[shard] + ((mixed >> np.uint64(32)) * self.sizes[shard] >> np.uint64(32)), self.masks[mixed >> np.uint64(20) & np.uint64(4095)]

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if not self.sizes[min(length, LAST_SHARD)]:
            return np.zeros(hashes.shape, bool)
        block, bits = self.place(hashes, length)
        return self.blocks[block] & bits == bits

    def edits(self, words: list[str], length: int) -> Iterator[tuple[int, str]]:
        """Number of a word and an edit of it that may be a word; a replaced letter only by a later one."""
        letters = self.letters_of(words, length)
        values, whole = self.values[letters], self.hashes(letters)
        before = np.zeros(len(words), np.uint64)
        for at in range(length):
            power = np.uint64(pow(BASE, at, 1 << 64))
            own = values[:, at] * power
            replaced = whole[:, None] + (self.values[None, :] * power - own[:, None])
            later = np.arange(len(self.values))[None, :] > letters[:, at, None]
            rows, letter = np.nonzero(later)
            held = self.may_hold(replaced[rows, letter], length)
            for row, point in zip(rows[held].tolist(), self.points[letter[held]].tolist()):
                yield row, words[row][:at] + chr(point) + words[row][at + 1:]
            shorter = before + (whole - before - own) * np.uint64(INVERSE)
            new = letters[:, at] != letters[:, at - 1] if at else np.ones(len(words), bool)
            for row in np.flatnonzero(new & self.may_hold(shorter, length - 1)).tolist():
                yield row, words[row][:at] + words[row][at + 1:]
            before = before + own


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number ``n`` among all rows of ``words``."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def build_filter(known: DataFrame) -> WordFilter:
    """A filter that holds every ``word`` of a vocabulary; its bits are set by tasks and joined."""
    lengths = {r.length: r.words for r in known.groupBy(F.least(F.length("word"), F.lit(LAST_SHARD)).alias("length")).agg(F.count(F.lit(1)).alias("words")).collect()}
    letters = known.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    words = WordFilter(lengths, "".join(r.letter for r in letters))

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch["word"].groupby(batch["word"].str.len()):
                block, mask = words.place(words.hashes(words.letters_of(same.tolist(), length)), length)
                yield pd.DataFrame({"block": block.astype(np.int64), "bits": mask.view(np.int64)})

    joined = known.select("word").mapInPandas(bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    words.blocks[joined["block"].to_numpy(np.int64)] = joined["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def near_words(known: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for every two words of a written vocabulary that are one edit apart, both ways."""
    held = known.sparkSession.sparkContext.broadcast(build_filter(known))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["word"].str.len()):
                for begin in range(0, len(same), WORDS_AT_ONCE):
                    few = same.iloc[begin:begin + WORDS_AT_ONCE]
                    found = pd.DataFrame(held.value.edits(few["word"].tolist(), length), columns=["row", "other"])
                    yield few.iloc[found["row"].to_numpy(np.int64)].assign(other=found["other"].to_numpy())

    pairs = written(known.mapInPandas(probe, "word string, n long, other string").join(
        known.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n"), "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every row of ``forms`` (``word``, ``form``)."""
    roots, moving = written(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moving:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moving = not roots.where("moved").isEmpty()
    return roots.select("word", "root")


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of the vocabulary of ``words``, one row for each occurrence.

    A word's form is its most frequent near word if that is at least ``ratio`` times as frequent, and its root the last of its forms.
    """
    known = written(vocabulary(words, min_length, min_count), "vocabulary")
    most = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(known).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    leads = -F.col("most.n") >= ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(leads, F.col("most.word")).alias("form"), F.when(leads, -F.col("most.n")).alias("form_n")), "forms")
    roots = follow(near.where(F.col("form").isNotNull()).select("word", "form"))
    return known.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
