"""Finds secrets in texts: strings that look like keys, less those that a random forest takes for something else.

A candidate is a run of at least 16 letters, digits and ``+/_-`` that holds a digit or changes case inside.
The forest judges it by its length, by how its characters follow each other, by how much of it dictionary words
cover, and by what labelled findings say of its path and of the words beside it.

Defined cases: null and empty texts hold no candidate.  Unknown words and paths, null too, speak neither way.  Rows that
repeat an id are searched one by one.  If findings are missing or all alike, nothing is taken for a secret.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import body, frequent, written

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
WORD = re.compile(r"[^\W\d_]+")
#: Characters before and after a candidate, and words on each side, that are looked at.
BESIDE, WORDS_BESIDE = 60, 3
#: Words of the dictionary, at most; fewest letters of a word in it.
DICTIONARY_WORDS, WORD_LETTERS = 30_000, 4


def candidates_in(text: str) -> Iterator[tuple[int, str, str, str]]:
    """Place, string, and the text before and after each candidate."""
    for found in CANDIDATE.finditer(text):
        begin, end = found.span()
        if MIXED.search(found.group()):
            yield begin, found.group(), text[max(0, begin - BESIDE):begin], text[end:end + BESIDE]


def words_beside(before: str, after: str) -> set[str]:
    return {w.lower() for w in WORD.findall(before)[-WORDS_BESIDE:] + WORD.findall(after)[:WORDS_BESIDE]}


def words_of_path(path: str | None) -> set[str]:
    return {w.lower() for w in WORD.findall(path or "")}


def kind(sign: str) -> str:
    return "a" if sign.islower() else "A" if sign.isupper() else "0" if sign.isdigit() else "-"


@dataclass
class Evidence:
    """What is known of ordinary words, and of the words beside and in the paths of labelled findings."""

    dictionary: frozenset[str]
    beside: dict[str, float]
    paths: dict[str, float]
    follows: dict[str, float] = field(init=False, repr=False)

    def __post_init__(self):
        pairs = Counter(a + b for word in self.dictionary for a, b in zip(word, word[1:]))
        self.follows = {pair: log(1 + n) for pair, n in pairs.items()}

    def covered(self, text: str) -> float:
        """Share of a string in dictionary words, longest first from each place."""
        at, total, lower = 0, 0, text.lower()
        while at < len(lower):
            length = next((n for n in range(min(20, len(lower) - at), WORD_LETTERS - 1, -1) if lower[at:at + n] in self.dictionary), 0)
            total, at = total + length, at + max(1, length)
        return total / max(1, len(text))

    def measures(self, text: str, before: str, after: str, path: str | None) -> list[float]:
        """Length, changes of kind, usual letter pairs, dictionary coverage, path and neighbouring words."""
        pairs = list(zip(text, text[1:]))
        return [log(len(text)), sum(kind(a) != kind(b) for a, b in pairs) / len(pairs), len(set(text)) / len(text),
                sum(self.follows.get((a + b).lower(), 0.0) for a, b in pairs) / len(pairs), self.covered(text),
                sum(self.paths.get(w, 0.0) for w in words_of_path(path)), sum(self.beside.get(w, 0.0) for w in words_beside(before, after))]


@dataclass
class SecretFilter:
    evidence: Evidence
    forest: RandomForestClassificationModel | None


def odds(groups: Iterable[tuple[set[str], bool]]) -> dict[str, float]:
    """Logarithm of how much likelier each word makes a secret."""
    true, false, words = 1, 1, {}
    for held, secret in groups:
        true, false = true + secret, false + (not secret)
        for word in held:
            words.setdefault(word, [0, 0])[secret] += 1
    return {w: log((yes + 1) / (true + 2)) - log((no + 1) / (false + 2)) for w, (no, yes) in words.items() if yes + no > 2}


def dictionary(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """The most frequent words of all documents."""
    words = F.explode(F.regexp_extract_all(F.lower(body(text_col)), F.lit(rf"\p{{L}}{{{WORD_LETTERS},20}}"), F.lit(0)))
    counts = written(docs.select(words.alias("word")).groupBy("word").count(), "dictionary")
    return frozenset(r.word for r in counts.where(frequent(counts, "count", DICTIONARY_WORDS)).collect())


def measured(found: DataFrame, evidence: Evidence) -> DataFrame:
    """``found`` with a vector ``features`` made from its ``candidate``, ``before``, ``after`` and ``path``."""
    @F.pandas_udf("array<double>")
    def of(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([evidence.measures(*values) for values in zip(*columns)], dtype="object")

    return found.withColumn("features", array_to_vector(of("candidate", "before", "after", "path")))


def fit_filter(findings: DataFrame, words: frozenset[str], trees: int = 60, depth: int = 8, seed: int = 7) -> SecretFilter:
    """A filter from a bounded number of findings: ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``."""
    # Half of the findings tell what words mean, the other half how far to trust them.
    first = F.xxhash64("candidate", "before") % 2 == 0
    rows = findings.where(first).toPandas()
    secret = rows["is_secret"].astype(bool).tolist()
    evidence = Evidence(words, odds(zip(map(words_beside, rows["before"], rows["after"]), secret)), odds(zip(map(words_of_path, rows["path"]), secret)))
    known = written(measured(findings.where(~first), evidence).select("features", F.col("is_secret").cast("double").alias("label")), "findings")
    if known.select("label").distinct().count() < 2:
        return SecretFilter(evidence, None)
    return SecretFilter(evidence, RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(known))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``id``, ``begin``, ``candidate``, ``before``, ``after`` and ``path`` of every candidate in whole texts."""
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), body(text_col).alias("text"), path.alias("path"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, *candidate, path) for i, text, path in batch.itertuples(index=False, name=None) for candidate in candidates_in(text)]
            yield pd.DataFrame(found, columns=["id", "begin", "candidate", "before", "after", "path"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(search, f"id {id_type}, begin long, candidate string, before string, after string, path string")


def find_secrets(docs: DataFrame, chosen: SecretFilter, **columns: str) -> DataFrame:
    """``id``, ``begin`` (in characters), ``length`` and ``probability`` of every secret; the secret itself is not repeated."""
    found = find_candidates(docs, **columns)
    if chosen.forest is None:
        probability, judged = F.lit(0.0), found
    else:
        judged = chosen.forest.transform(measured(found, chosen.evidence))
        probability = vector_to_array("probability")[1]
    return judged.select("id", "begin", F.length("candidate").cast("long").alias("length"), probability.alias("probability")).where("probability >= 0.5")
