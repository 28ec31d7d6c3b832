"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut by the vocabulary's split pattern and each match is encoded
alone.  Inside a match, bytes stand as Latin-1 characters for an Aho-Corasick
automaton that finds the longest token from a place on.  The encoder takes the
longest token that merging would leave beside the one before it, and steps
back where none fits.  A row of tokens is what merging by
rank gives exactly if every two neighbours alone stay unmerged, so only
neighbours are tested; the tests are remembered, and each place is given up at
most once, which keeps the work linear in the length of the match.

Defined cases: a null text counts as empty and has no tokens.  Ids that are
null or unknown are an error when decoding.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import body

#: Unicode white space, spelt out because libraries differ on control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the rank files: contractions, words, numbers, other signs, white space.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Encoded words that a worker remembers, and the longest word it remembers.
REMEMBERED, LONGEST = 300_000, 64
#: Texts whose tokens are held at once.
ROWS_AT_ONCE = 256


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class BytePairEncoder:
    """Encodes and decodes with one vocabulary; ``ranks`` maps each token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(split)
        self.words = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.double_space = re.compile(rf"[{SPACE}][{SPACE}]")
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"))
        self.widest = max(map(len, ranks))
        self.neighbours: dict[int, bool] = {}
        self.halves = lru_cache(maxsize=None)(self._halves)
        self.shorter = lru_cache(maxsize=1 << 17)(self._shorter)
        self.remembered: dict[str, bytes] = {}

    def merge(self, piece: bytes, parts_left: int = 1) -> list[bytes]:
        """Plain merging by rank until ``parts_left`` parts are left or nothing merges; only for short pieces."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > parts_left:
            pairs = [(self.ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                break
            _, at = min(pairs)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[int, bytes, bytes]:
        """When the token's last merge happens (its rank; -1 for a single byte) and what it joins."""
        return (self.ranks[token], *self.merge(token, 2)) if len(token) > 1 else (-1, token, token)

    def compatible(self, left: bytes, right: bytes) -> bool:
        """``stays_apart``, remembered by the two ids."""
        key = self.ranks[left] << 32 | self.ranks[right]
        known = self.neighbours.get(key)
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[key] = self.stays_apart(left, right)
        return known

    def stays_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the two tokens apart.

        Goes back in time over the merges inside both: a pair across the border
        would have merged if it came before the merge that took its part away.
        Equal ranks merge from the left, so the border wins over the right token.
        """
        before = len(self.ranks)
        while True:
            if self.ranks.get(left + right, before) < before:
                return False
            (left_time, _, left_end), (right_time, right_start, _) = self.halves(left), self.halves(right)
            if left_time > right_time:
                before, left = left_time, left_end
            elif right_time >= 0:
                before, right = right_time + 1, right_start
            else:
                return True

    def _shorter(self, token: bytes) -> bytes | None:
        return next((token[:k] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ranks), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        end, characters = len(piece), piece.decode("latin-1")
        follow, width = self.automaton.longest_prefix, self.widest

        def longest(at: int) -> bytes | None:
            """The longest token that starts at a place; the automaton follows any beginning of a token."""
            token = piece[at:at + follow(characters[at:at + width])]
            return token if token in self.ranks else self.shorter(token)

        taken: list[bytes] = []
        given_up: set[int] = set()
        at, token = 0, longest(0)
        while at < end:
            while token is not None and (at + len(token) in given_up or taken and not self.compatible(taken[-1], token)):
                token = self.shorter(token)
            if token is not None:
                taken.append(token)
                at += len(token)
                token = longest(at)
            elif taken:
                given_up.add(at)
                last = taken.pop()
                at -= len(last)
                token = self.shorter(last)
            else:
                raise ValueError("the vocabulary lacks single bytes of this text")
        return [self.ranks[token] for token in taken]

    def _recalled(self, word: str) -> bytes:
        """Ids of a word with the white space before it, as 32-bit numbers."""
        ids = self.remembered.get(word)
        if ids is None:
            if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
                ids = array("i", self.encode_piece(word.encode("utf-8"))).tobytes()
            else:
                pieces = self.pieces.findall(word)
                ids = b"".join(map(self._recalled, pieces)) if len(pieces) > 1 else array(
                    "i", [i for piece in pieces for i in self.encode_piece(piece.encode("utf-8", "surrogatepass"))]).tobytes()
            if len(word) <= LONGEST:
                if len(self.remembered) >= REMEMBERED:
                    self.remembered.clear()
                self.remembered[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text.

        No match of the pattern reaches from a word into the white space after
        it, so words are encoded with the space before them and remembered.
        """
        text = text or ""
        if self.double_space.search(text):
            words = self.words.findall(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        recalled = self.remembered.get
        return np.frombuffer(b"".join([recalled(word) or self._recalled(word) for word in words]), dtype="i4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> BytePairEncoder:
    """One encoder for each vocabulary in a worker process."""
    return BytePairEncoder(parse_ranks(content))


def round_trip(spark: SparkSession, docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``row`` (the document's other columns), the token ``ids`` of its text and the bytes ``decoded`` from them.

    The rank file is read here and sent to the tasks, which need no copy of it.
    """
    with open(ranks_path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = [encoder.encode(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([encoder.decode(i) for i in ids], pa.binary())], names=["row", "ids", "decoded"])

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(others.alias("row"), body(text_col).alias("text"))
    return rows.mapInArrow(coded, T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                                                T.StructField("decoded", T.BinaryType())]))
