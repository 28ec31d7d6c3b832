"""Toxicity of texts from a lexicon learned from labelled ones, also when its terms are misspelt.

The lexicon is a trie.  Its terms are words and stems that are far more common in toxic
than in clean texts, each with the logarithm of that ratio as its weight.  A Levenshtein automaton runs over the trie: its state
holds every place that the letters read so far may have led to, with the edits needed.  States are
built when first met and kept, so a word costs one look-up per letter, and most leave the automaton after a few.

A word that begins with a term has its weight; a word one edit away from a long enough term has half of it,
unless clean texts know the word.  Inside quotation marks a term counts a quarter, since who reports abuse
doesn't utter it.  The largest sum of weights in any window of words and their share of the whole
text give the score, by a logistic step that is fitted on the same labelled texts.

Defined cases: words are runs of letters, digits and underscores in lower case.  Null and empty texts are scored as texts without
a term.  If labels are missing or all alike, every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.common import body, written

WORD = re.compile(r"\w+")
QUOTATION = re.compile(r'"[^"\n]*"|“[^”\n]*”|„[^“\n]*“|«[^»\n]*»')
#: A term is in at least so many toxic texts, and so many times as common there as in clean ones; most frequent terms at most.
TOXIC_TEXTS, RATIO, MAX_TERMS = 5, 10, 5000
#: Letters from which a stem is a term and from which a term may be misspelt.
SHORTEST, LONG_ENOUGH = 4, 5
#: What misspelt and quoted terms count, and words in a window.
INEXACT, QUOTED, WINDOW = 0.5, 0.25, 50


class State:
    """Places in the trie with the fewest edits that lead there, the terms that end there, and the states that follow."""

    def __init__(self, places: dict[int, int], exact: str | None, near: str | None):
        self.places, self.exact, self.near, self.after = places, exact, near, {}


class LexiconAutomaton:
    """Finds the longest term that a word begins with, or else a term that is one edit away from the word."""

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted(terms):
            place = 0
            for letter in term:
                if letter not in self.children[place]:
                    self.children[place][letter] = len(self.children)
                    self.children.append({})
                place = self.children[place][letter]
            self.ends[place] = term
        self.letters = {letter for places in self.children for letter in places}
        self.states: dict[frozenset, State] = {}
        self.start = self._state([(0, 0)])

    def _state(self, reached: Iterable[tuple[int, int]]) -> State | None:
        places: dict[int, int] = {}
        for place, edits in reached:
            places[place] = min(edits, places.get(place, edits))
        for place in [p for p, edits in places.items() if edits == 0]:
            for skipped in self.children[place].values():
                places.setdefault(skipped, 1)
        if not places:
            return None
        key = frozenset(places.items())
        if key not in self.states:
            ends = [(edits, self.ends[p]) for p, edits in places.items() if p in self.ends]
            self.states[key] = State(places, min((t for e, t in ends if e == 0), default=None),
                                     min((t for e, t in ends if e == 1 and len(t) >= LONG_ENOUGH), default=None))
        return self.states[key]

    def _next(self, state: State, letter: str) -> State | None:
        reached = []
        for place, edits in state.places.items():
            if edits == 0:
                reached += [(place, 1), *((child, int(other != letter)) for other, child in self.children[place].items())]
            elif letter in self.children[place]:
                reached.append((self.children[place][letter], edits))
        return self._state(reached)

    def find(self, word: str) -> tuple[str, int] | None:
        """The term and its edits, 0 or 1."""
        state, found = self.start, None
        for letter in word:
            if letter not in self.letters:
                letter = ""
            if letter not in state.after:
                state.after[letter] = self._next(state, letter)
            state = state.after[letter]
            if state is None:
                return found
            if state.exact:
                found = state.exact, 0
        return found or (state.near and (state.near, 1))


def window_score(matches: list[tuple[int, float]], window: int = WINDOW) -> float:
    """Largest sum of weights in a window, from (place, weight) in order of place."""
    best = total = 0.0
    first = 0
    for place, weight in matches:
        total += weight
        while matches[first][0] <= place - window:
            total -= matches[first][1]
            first += 1
        best = max(best, total)
    return best


@dataclass
class ToxicityModel:
    """Terms and their weights, words that are no misspellings, and the logistic step."""

    terms: dict[str, float]
    innocent: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (0.0, 0.0)
    offset: float = -float("inf")
    automaton: LexiconAutomaton = field(init=False, repr=False)

    def __post_init__(self):
        self.automaton = LexiconAutomaton(self.terms)

    def matches(self, text: str) -> list[tuple[int, float]]:
        """Place among the words and weight of each term in a text."""
        words = WORD.findall(text.lower())
        near = {word: found for word in set(words) if (found := self.automaton.find(word)) and not (found[1] and word in self.innocent)}
        if not near:
            return []
        spoken = QUOTATION.sub(lambda quoted: "\0".join(["", *WORD.findall(quoted.group()), ""]), text.lower())
        quoted = [spoken[m.start() - 1:m.start()] == "\0" for m in WORD.finditer(spoken)]
        return [(at, self.terms[near[word][0]] * (INEXACT if near[word][1] else 1) * (QUOTED if quoted[at] else 1))
                for at, word in enumerate(words) if word in near]

    def measures(self, text: str) -> tuple[int, list[float]]:
        """Number of terms, and what the score is made from."""
        matches = self.matches(text)
        share = 100 * sum(weight for _, weight in matches) / (text.count(" ") + WINDOW) if matches else 0.0
        return len(matches), [log(1 + window_score(matches)), log(1 + share)]


def _measured(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``n_matches`` and ``measures``."""
    terms, innocent = model.terms, model.innocent

    @F.pandas_udf(T.StructType([T.StructField("n_matches", T.LongType()), T.StructField("measures", T.ArrayType(T.DoubleType()))]))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(terms, innocent)
        for texts in batches:
            yield pd.DataFrame([own.measures(text) for text in texts], columns=["n_matches", "measures"])

    return of(text)


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms and weights from written rows of ``words`` (distinct words of a text) and ``label``."""
    clean, toxic = labelled.agg(F.sum(1 - F.col("label")), F.sum("label")).first()
    if not clean or not toxic:
        return {}
    stems = F.transform("words", lambda w: F.transform(F.sequence(F.least(F.lit(SHORTEST), F.length(w)), F.length(w)), lambda n: F.substring(w, F.lit(1), n)))
    ratio = (F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean)
    held = (labelled.select("label", F.explode(F.array_distinct(F.flatten(stems))).alias("term")).groupBy("term")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .where((F.col("toxic") >= TOXIC_TEXTS) & (ratio >= RATIO)).select("term", "toxic", F.log(ratio).alias("weight"))
            .orderBy(F.desc("toxic"), "term").limit(MAX_TERMS).collect())
    # A stem that only one longer term bears out is no term of its own: "idio" where every such word is "idiot".
    borne_out = {(r.term[:n], r.toxic) for r in held for n in range(SHORTEST, len(r.term))}
    return {r.term: r.weight for r in held if (r.term, r.toxic) not in borne_out}


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from a bounded number of rows of ``text`` and ``label`` (1: toxic)."""
    rows = written(labelled.where("label IS NOT NULL").select(body("text").alias("text"), F.col("label").cast("long").alias("label"),
                   F.array_distinct(F.regexp_extract_all(F.lower(body("text")), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))).alias("words")), "toxicity-fit")
    model = ToxicityModel(learn_terms(rows))
    if not model.terms:
        return model
    terms = model.terms

    @F.pandas_udf(T.BooleanType())
    def misspelt(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = LexiconAutomaton(terms)
        for words in batches:
            yield words.map(lambda word: bool((found := automaton.find(word)) and found[1]))

    clean = rows.where("label = 0").select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1")
    model = replace(model, innocent=frozenset(r.word for r in clean.where(misspelt("word")).select("word").collect()))
    measured = rows.select(array_to_vector(_measured(F.col("text"), model)["measures"]).alias("features"), F.col("label").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=1e-4, maxIter=60).fit(written(measured, "toxicity-measures"))
    return replace(model, weights=tuple(fitted.coefficients.tolist()), offset=float(fitted.intercept))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``n_matches``, the terms in a text, and ``score``, the probability that it is toxic."""
    weights, offset = np.array(model.weights), model.offset
    terms, innocent = model.terms, model.innocent

    @F.pandas_udf(T.StructType([T.StructField("n_matches", T.LongType()), T.StructField("score", T.DoubleType())]))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(terms, innocent)
        for texts in batches:
            found = [own.measures(text or "") for text in texts]
            odds = np.array([measures for _, measures in found]).reshape(-1, len(weights)) @ weights + offset
            with np.errstate(over="ignore"):
                yield pd.DataFrame({"n_matches": [n for n, _ in found], "score": 1 / (1 + np.exp(-odds))})

    return of(text)
