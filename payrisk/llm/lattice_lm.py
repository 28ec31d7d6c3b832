"""Likelihood of texts under a subword lattice.

A word can be cut into pieces of an existing vocabulary in many ways.  Its
subword probability adds up all of them, each the product of its pieces'
scores, by a forward recursion over the word's characters in log space.  The
vocabulary stays as it is; the scores of its pieces are the counts expected
over every cut of every distinct training word, since the lattice mainly has to
judge words that are rare or new.

Words seen in training also have their own count.  With N training tokens of V
kinds, a word w seen c times has probability (c + V * subword(w)) / (N + V):
the share V / (N + V) of the mass goes to the lattice, which knows every
possible word.  The end of a text is a token of its own; of the lattice's share
it gets the part that ends have among the training tokens, and words the rest.

The vocabulary's piece for a word start (with the mark ``▁``) opens a word and
no other piece has the mark, so the lattice's probabilities of all words add up
to one at most.

Defined cases: a null or empty text is one end token.  Rows that repeat an id
are scored on their own.  Without any training text, tokens have the lattice's
probability and the end has probability one half.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import body, frequent, written
from payrisk.llm.simhash import LOWER_ASCII

START = "▁"
#: Stands for the end of a text; no word contains white space.
END = "\n"
#: The most frequent words, whose scores every task holds; all others are looked up by a join.
FREQUENT_WORDS = 100_000
#: Weight, in pieces, of the vocabulary's own scores beside the counts.
PRIOR_PIECES = 1000.0


def read_scores(path: str) -> dict[str, float]:
    """Natural-log scores of a vocabulary's pieces.

    A unigram vocabulary has log probabilities.  A merge vocabulary numbers its
    pieces by falling frequency instead, and gets scores by Zipf's law; its
    single bytes have no place in that order and count as its rarest pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    real = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    rarest = min(map(model.get_score, real))
    pieces = [(model.id_to_piece(i), rarest if model.is_byte(i) else model.get_score(i)) for i in real]
    if any(score != round(score) for _, score in pieces):
        weights = {piece: math.exp(score) for piece, score in pieces}
    else:
        weights = {piece: 1.0 / (10.0 - score) for piece, score in pieces}
    return normalised(weights)


def normalised(weights: dict[str, float]) -> dict[str, float]:
    total = sum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


class Lattice:
    """All cuts of a word into scored pieces; characters without a piece are cut into their bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.widest = max(map(len, scores))
        self.floor = min(scores.values())

    def _spelt(self, character: str) -> float:
        """Score of a character that no piece covers alone, by its bytes."""
        return sum(self.scores.get(f"<0x{byte:02X}>", self.floor) for byte in character.encode("utf-8", "surrogatepass"))

    def arcs(self, word: str) -> list[list[tuple[int, str | None, float]]]:
        """For each place, the pieces that end there: where they begin, the piece and its score."""
        marked, get = START + word, self.scores.get
        found = []
        for end in range(1, len(marked) + 1):
            here = [(start, marked[start:end], score) for start in range(max(0, end - self.widest), end)
                    if (score := get(marked[start:end])) is not None]
            if not here or here[-1][0] != end - 1:
                here.append((end - 1, None, self._spelt(marked[end - 1])))
            found.append(here)
        return found

    @staticmethod
    def forward(arcs: list[list[tuple[int, str | None, float]]]) -> list[float]:
        """Log probability of every beginning of the word over all its cuts."""
        reached = [0.0]
        for here in arcs:
            terms = [reached[start] + score for start, _, score in here]
            most = max(terms)
            reached.append(most + math.log(sum([math.exp(t - most) for t in terms])) if len(terms) > 1 else most)
        return reached

    def log_probability(self, word: str) -> float:
        return self.forward(self.arcs(word))[-1]

    def add_expected(self, word: str, counts: dict[str, float]) -> None:
        """Adds how often each piece is expected in a cut of the word drawn by its probability."""
        arcs = self.arcs(word)
        reached = self.forward(arcs)
        share = [0.0] * len(reached)
        share[-1] = 1.0
        for end in range(len(arcs), 0, -1):
            for start, piece, score in arcs[end - 1]:
                part = share[end] * math.exp(reached[start] + score - reached[end])
                share[start] += part
                if piece is not None:
                    counts[piece] = counts.get(piece, 0.0) + part


def words(text_col: str) -> Column:
    """Lower-cased (A-Z) words parted by ASCII white space, then the end."""
    lower = F.translate(body(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_append(F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), ""), F.lit(END))


def fit_pieces(spark: SparkSession, counts: DataFrame, scores: dict[str, float]) -> dict[str, float]:
    """Piece scores from the counts expected over all distinct training words; a row for each piece reaches the driver."""
    start = spark.sparkContext.broadcast(scores)

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, found = Lattice(start.value), {}
        for batch in batches:
            for word in batch["word"]:
                lattice.add_expected(word, found)
        if found:
            yield pd.DataFrame({"piece": list(found), "n": np.fromiter(found.values(), float, len(found))})

    known = counts.where((F.col("c") > 0) & (F.col("word") != END)).select("word")
    weights = Counter({piece: PRIOR_PIECES * math.exp(score) for piece, score in scores.items()})
    for row in known.mapInPandas(expected, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        weights[row.piece] += row.n
    return normalised(weights)


def score_texts(spark: SparkSession, docs: DataFrame, vocabulary_path: str, is_training: Column,
                id_col: str = "doc_id", text_col: str = "text", smoothing: float = 0.1) -> DataFrame:
    """Per document: ``id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability under the lattice model, ``base_score``
    that of word counts with additive ``smoothing``; both learn from the rows
    where ``is_training`` holds.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(is_training, F.lit(False)).alias("training"), body(text_col).alias("text"))
    counts = written(texts.select("training", F.explode(words("text")).alias("word")).groupBy("word").agg(
        F.sum(F.col("training").cast("long")).alias("c"), F.count(F.lit(1)).alias("n")), "words")
    tokens, kinds, ends = counts.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1)),
                                                    F.coalesce(F.sum(F.when(F.col("word") == END, F.col("c"))), F.lit(0))).first()
    end_share = ends / tokens if tokens else 0.5
    word_part, end_part = (math.log(share) if share else -math.inf for share in (1 - end_share, end_share))
    lattice = spark.sparkContext.broadcast(fit_pieces(spark, counts, read_scores(vocabulary_path)))

    @F.pandas_udf(T.DoubleType())
    def subword_log10(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Lattice(lattice.value)
        for batch in batches:
            yield pd.Series([(model.log_probability(w) + word_part if w != END else end_part) / math.log(10) for w in batch], dtype="float64")

    # log10((c + V * s) / (N + V)) with s as a logarithm, which very long words need
    mass, backoff = math.log10(tokens + kinds or 1), math.log10(kinds or 1)
    spread = F.col("s") + F.lit(backoff)
    own = F.when(F.col("c") > 0, F.log10("c"))
    most = F.greatest(own, spread)
    scored = written(counts.withColumn("s", subword_log10("word")).select(
        "word", "n", F.col("c"),
        (F.when(own.isNull(), spread).otherwise(most + F.log10(F.pow(10.0, own - most) + F.pow(10.0, spread - most))) - mass).alias("score"),
        F.log10((F.col("c") + smoothing) / (tokens + smoothing * (kinds + 1))).alias("base")), "word-scores")
    return _by_document(spark, texts, scored).withColumn("train_tokens", F.lit(tokens).cast("long"))


def _by_document(spark: SparkSession, texts: DataFrame, scored: DataFrame) -> DataFrame:
    """Sums of the words' scores: frequent words in the task that reads the text, all others by a join."""
    common = {r.word.encode("utf-8", "surrogatepass"): (r.score, r.base, int(r.c > 0)) for r in
                scored.where(frequent(scored, "n", FREQUENT_WORDS, steps=16)).select("word", "score", "base", "c").collect()}
    held = spark.sparkContext.broadcast(common)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = held.value.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = [*text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split(), END.encode()]
                found = list(map(find, tokens))
                score, base, known = map(sum, zip((0.0, 0.0, 0), *filter(None, found)))
                rest = [t.decode("utf-8", "surrogatepass") for t, f in zip(tokens, found) if f is None]
                rows.append((len(tokens), score, base, known, rest))
            out = pd.DataFrame(rows, columns=["n_tokens", "score", "base_score", "n_known", "rest"])
            yield pd.concat([batch[["id", "training"]].reset_index(drop=True), out], axis=1)

    fields = [f for f in texts.schema.fields if f.name != "text"]
    schema = T.StructType([*fields, T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("n_known", T.LongType()),
                           T.StructField("rest", T.ArrayType(T.StringType()))])
    parts = written(texts.mapInPandas(sums, schema).withColumn("row_no", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row_no", F.explode("rest").alias("word")).join(scored, "word").groupBy("row_no").agg(
        F.sum("score").alias("rare_score"), F.sum("base").alias("rare_base"), F.sum((F.col("c") > 0).cast("long")).alias("rare_known"))

    def total(a: str, b: str) -> Column:
        return (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)

    return parts.join(rare, "row_no", "left").select(
        "id", "training", "n_tokens", total("n_known", "rare_known"), total("base_score", "rare_base"), total("score", "rare_score"))
