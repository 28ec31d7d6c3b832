"""Aligns the tokens of two tokenizers over the same texts and finds which tokens usually cover each other.

Both tokenizers start a new token at a single space between two characters that aren't white space.  A byte range
of a text is therefore a fragment with an open prefix up to its first such cut, groups that are closed whatever stands
beside it, and an open suffix after its last cut.  Two neighbouring fragments make one: the left suffix and the right
prefix join and are closed.  This is associative, so ranges of a very long document
are aligned by different tasks and composed in a tree; a short document is one range.

Tokens cut a text into groups where both tokenizers end one.  Tokens whose bytes overlap are linked.  A link's count is
the number of documents that hold its pair of ids.

Defined cases: null and empty texts have no tokens, nor have texts that either tokenizer changes (joined tokens
that differ from a space and the text).  Rows that repeat an id are documents of their own.  Columns other than id and text are not read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, fields
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from payrisk.llm.byte_bpe import SPLIT, parse_ranks
from payrisk.llm.common import body, frequent, written

FIRST_CUT, LAST_CUT = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"(?s).*(?<=\S)( )(?=\S)")
#: Bytes in a range of a long text, and fragments composed at once.
RANGE_BYTES, COMPOSED = 1 << 15, 16
#: Texts aligned and texts whose links are unpacked at once.
TEXTS_AT_ONCE, ROWS_UNPACKED = 128, 500
#: Pairs of ids whose counts are sent to all tasks, the most frequent ones; all others are joined.
SENT_PAIRS = 2_000_000
FRAGMENT = ("closed boolean, head string, tail string, n_a long, n_b long, n_groups long, n_links long, "
            "groups string, links binary, changed boolean")


@dataclass
class Fragment:
    """Part of a text.  Without a cut all of it is in ``head``; with one, ``closed``, the rest describes what lies between."""

    closed: bool = False
    head: str = ""
    tail: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    links: bytes = b""
    changed: bool = False


class Aligner:
    """Two vocabularies, from the contents of a rank file (A) and of a SentencePiece model (B)."""

    def __init__(self, ranks: bytes, model: bytes):
        a = parse_ranks(ranks)
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=a, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.n_a, self.n_b = max(a.values()) + 1, len(pieces)
        if any("▁" in piece.lstrip("▁") for piece in pieces) or self.n_a * self.n_b >= 1 << 32:
            raise ValueError("this model has tokens that go on after a space, or too many tokens")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(self.n_a, np.int64)
        self.a_sizes[list(a.values())] = [len(token) for token in a]
        self.b_sizes = np.array([len(token) for token in self.b_bytes], np.int64)
        #: each id before a further token of its side and at the end of its side of a group
        self.names = [*(f"{i}{sign}" for i in range(self.n_a) for sign in ",|"), *(f"{i}{sign}" for i in range(self.n_b) for sign in ",;")]

    def align(self, text: str) -> Fragment:
        """A closed fragment for a text that follows a cut and ends at one; the space before it is added."""
        a = np.array(self.a.encode_ordinary(" " + text), np.int64)
        b = np.array(self.b.encode(text), np.int64)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != (" " + text).encode():
            return Fragment(closed=True, changed=True)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_at = np.searchsorted(a_ends, b_ends)              # the A token that holds the last byte of each B token
        b_closes = a_ends[a_at] == b_ends
        a_closes = np.zeros(len(a), bool)
        a_closes[a_at[b_closes]] = True
        # Both sides' tokens, group by group: a token stands after those of its side and the other side's of earlier groups.
        a_starts, b_starts = (np.concatenate([[0], np.flatnonzero(closes) + 1]) for closes in (a_closes, b_closes))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_starts[np.cumsum(a_closes) - a_closes]] = 2 * a + a_closes
        order[np.arange(len(b)) + a_starts[np.cumsum(b_closes) - b_closes + 1]] = 2 * (self.n_a + b) + b_closes
        # Between two neighbouring ends of either side lies the overlap of exactly one pair.
        b_after = np.searchsorted(b_ends, a_ends[~a_closes])
        links = np.concatenate([a[a_at] * self.n_b + b, a[~a_closes] * self.n_b + b[b_after]]).astype(np.uint32)
        return Fragment(True, "", "", len(a), len(b), int(b_closes.sum()), len(links),
                        "".join(map(self.names.__getitem__, order.tolist())), links.tobytes())

    def fragment(self, text: str) -> Fragment:
        """A byte range of a text."""
        first = FIRST_CUT.search(text)
        if not first:
            return Fragment(head=text)
        last = LAST_CUT.match(text).start(1)
        middle = self.align(text[first.end():last]) if last > first.start() else Fragment(closed=True)
        middle.head, middle.tail = text[:first.start()], text[last + 1:]
        return middle

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ones."""
        if not left.closed:
            right.head = left.head + right.head
            return right
        if not right.closed:
            left.tail += right.head
            return left
        return joined([left, self.align(left.tail + right.head), right])

    def complete(self, whole: Fragment) -> Fragment:
        """The fragment of a whole text, closed at both ends."""
        if not whole.closed:
            return self.align(whole.head) if whole.head else Fragment(closed=True)
        return joined([self.align(whole.head), whole, self.align(whole.tail)])


def joined(parts: list[Fragment]) -> Fragment:
    """Closed fragments one after another, with the open ends of the outer ones."""
    sums = [sum(getattr(p, name) for p in parts) for name in ("n_a", "n_b", "n_groups", "n_links")]
    return Fragment(True, parts[0].head, parts[-1].tail, *sums, "".join(p.groups for p in parts),
                    b"".join(p.links for p in parts), any(p.changed for p in parts))


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def vocabulary_size(model_path: str) -> int:
    """Number of tokens in a SentencePiece model."""
    return SentencePieceProcessor(model_file=model_path).get_piece_size()


def byte_ranges(text: str, size: int) -> list[str]:
    """The text in ranges of about ``size`` bytes that don't cut a character."""
    data, begins = text.encode(), [0]
    while begins[-1] + size < len(data):
        at = begins[-1] + size
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        begins.append(at)
    return [data[a:b].decode() for a, b in zip(begins, [*begins[1:], len(data)])]


def align_texts(spark: SparkSession, docs: DataFrame, ranks_path: str, model_path: str,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2``) and packed ``links`` of every text."""
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = spark.sparkContext.broadcast((ranks.read(), model.read()))
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("id"), body(text_col).alias("text"))
    names = [f.name for f in fields(Fragment)]
    range_bytes, composed = RANGE_BYTES, COMPOSED

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                parts = byte_ranges(batch["text"][row].as_py(), range_bytes)
                same = [pa.array([value.as_py()] * len(parts), value.type) for value in (batch["row_no"][row], batch["id"][row])]
                yield pa.RecordBatch.from_arrays([*same, pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["row_no", "id", "no", "part"])

    def align(text_name: str, kept: list[str], whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(*files.value)
            for few in (batch.slice(begin, TEXTS_AT_ONCE) for batch in batches for begin in range(0, len(batch), TEXTS_AT_ONCE)):
                texts = few[text_name].to_pylist()
                done = [astuple(aligner.complete(Fragment(head=text)) if whole else aligner.fragment(text)) for text in texts]
                yield pa.RecordBatch.from_arrays([*(few[name] for name in kept), *map(pa.array, zip(*done))], [*kept, *names])
        return of

    def compose(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def of(parts: pd.DataFrame) -> pd.DataFrame:
            aligner, ordered = _aligner(*files.value), parts.sort_values("no")
            whole = reduce(aligner.compose, (Fragment(*values) for values in ordered[names].itertuples(index=False, name=None)))
            result = pd.DataFrame([astuple(aligner.complete(whole) if last else whole)], columns=names)
            return result.assign(row_no=parts["row_no"].iloc[0], id=parts["id"].iloc[0], no=ordered["no"].iloc[0] // composed)
        return of

    long, id_type = F.octet_length("text") > range_bytes, rows.schema["id"].dataType.simpleString()
    part = f"row_no long, id {id_type}, no int, "
    done = rows.where(~long).select("id", "text").mapInArrow(align("text", ["id"], True), f"id {id_type}, {FRAGMENT}")
    fragments = (rows.where(long).mapInArrow(cut, part + "part string").repartition(F.col("row_no"), F.col("no"))
                 .mapInArrow(align("part", ["row_no", "id", "no"], False), part + FRAGMENT))
    longest = rows.agg(F.max(F.octet_length("text"))).first()[0] or 0
    left = -(-longest // range_bytes)
    while left > 1:
        left = -(-left // composed)
        fragments = fragments.groupBy("row_no", F.floor(F.col("no") / composed).alias("at")).applyInPandas(compose(left == 1), part + FRAGMENT)
    done = done.unionByName(fragments.drop("row_no", "no"))
    kept = ~F.col("changed")
    return done.select("id", *[F.when(kept, F.col(name)).otherwise(0).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links")],
                       F.when(kept, F.rtrim("groups", F.lit(";"))).otherwise("").alias("groups"),
                       F.when(kept, F.col("links")).otherwise(F.lit(b"")).alias("links"))


def _links(packed: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of each distinct link of each row, from packed links."""
    each = [np.unique(np.frombuffer(links, np.uint32), return_counts=True) for links in packed]
    row = np.repeat(np.arange(len(each)), [len(pairs) for pairs, _ in each])
    return row, *(np.concatenate([part[k] for part in each]) if each else np.empty(0, np.int64) for k in (0, 1))


def _slices(rows: pd.DataFrame | pd.Series) -> Iterator[pd.DataFrame | pd.Series]:
    """Rows of an Arrow batch a few at a time; their links take far more memory unpacked."""
    for begin in range(0, len(rows), ROWS_UNPACKED):
        yield rows.iloc[begin:begin + ROWS_UNPACKED]


def count_support(aligned: DataFrame, n_b: int) -> DataFrame:
    """``aligned``, a written table of aligned texts, with ``n_best`` and ``count_sum`` in place of the links.

    ``n_b`` is the size of the second vocabulary.  ``n_best`` counts links whose pair no other pair of the same A id exceeds;
    ``count_sum`` adds up all links' counts.
    """
    spark = aligned.sparkSession

    def pairs_held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for few in _slices(batch):
                pairs, documents = np.unique(_links(few["links"])[1], return_counts=True)
                yield pd.DataFrame({"pair": pairs.astype(np.int64), "documents": documents.astype(np.int64)})

    counts = aligned.select("links").mapInPandas(pairs_held, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = written(counts.withColumn("a", F.expr(f"pair div {n_b}")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))      # at most one row for each A id
    counts = counts.join(F.broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    often = frequent(counts, "documents", SENT_PAIRS)
    sent = counts.where(often).orderBy("pair").toPandas()
    sent = spark.sparkContext.broadcast((sent["pair"].to_numpy(np.uint32), sent["documents"].to_numpy(np.int64), sent["best"].to_numpy(bool)))

    def look_up(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = sent.value[0]
        at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
        return at, (pairs[at] == found if len(pairs) else np.zeros(len(found), bool))

    def support(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        _, documents, best = sent.value
        for packed in batches:
            result = [np.zeros((2, 0), np.int64)]
            for few in _slices(packed):
                row, found, times = _links(few)
                at, known = look_up(found)
                row, at, times = row[known], at[known], times[known]
                result.append(np.zeros((2, len(few)), np.int64))
                np.add.at(result[-1][0], row, times * best[at])
                np.add.at(result[-1][1], row, times * documents[at])
            yield pd.DataFrame(np.concatenate(result, axis=1).T, columns=["n_best", "count_sum"])

    def rare_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for few in (few for batch in batches for few in _slices(batch)):
            row, found, times = _links(few["links"])
            rare = ~look_up(found)[1]
            yield pd.DataFrame({"row_no": few["row_no"].to_numpy()[row[rare]], "pair": found[rare].astype(np.int64), "times": times[rare]})

    numbered = aligned.withColumn("row_no", F.monotonically_increasing_id())
    scored = numbered.withColumn("support", F.pandas_udf(support, "n_best long, count_sum long")(F.col("links")))
    rare = (numbered.select("row_no", "links").mapInPandas(rare_links, "row_no long, pair long, times long").join(counts.where(~often), "pair")
            .groupBy("row_no").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more")))
    return scored.join(rare, "row_no", "left").select(
        *[c for c in aligned.columns if c != "links"],
        (F.col("support.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("support.count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))
