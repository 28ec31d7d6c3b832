"""The lattice against adding up every cut, and document scores against a plain count."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from payrisk.llm import lattice_lm
from payrisk.llm.common import tokenizer_file
from payrisk.llm.lattice_lm import Lattice, normalised, read_scores
from payrisk.llm.queries import text_likelihood

SCORES = normalised({"▁": 2, "▁a": 5, "▁ab": 1, "a": 3, "b": 4, "ab": 2, "ba": 1, "c": 1, "<0xC3>": 0.1, "<0xA9>": 0.2})


def every_cut(rest):
    if not rest:
        return [[]]
    return [[rest[:k], *cut] for k in range(1, len(rest) + 1) if rest[:k] in SCORES for cut in every_cut(rest[k:])]


@pytest.mark.parametrize("word", ["a", "ab", "abab", "bacab", "abcabba"])
def test_probability_and_expected_pieces_equal_the_sum_over_every_cut(word):
    cuts = [(math.exp(sum(SCORES[p] for p in cut)), cut) for cut in every_cut("▁" + word)]
    total = sum(p for p, _ in cuts)
    assert Lattice(SCORES).log_probability(word) == pytest.approx(math.log(total))
    expected, found = Counter(), {}
    for p, cut in cuts:
        for piece in cut:
            expected[piece] += p / total
    Lattice(SCORES).add_expected(word, found)
    assert found == pytest.approx(dict(expected))


def test_characters_outside_the_vocabulary_are_spelt_in_bytes():
    assert Lattice(SCORES).log_probability("é") == pytest.approx(SCORES["▁"] + SCORES["<0xC3>"] + SCORES["<0xA9>"])
    assert math.isfinite(Lattice(SCORES).log_probability("文" * 20_000))


def test_vocabulary_scores_are_probabilities():
    scores = read_scores(tokenizer_file("piece_bpe_32k.model"))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert scores["<0x41>"] == min(scores.values())


TEXTS = ["The cat sat on the mat", "the DOG sat\ton the log", "a cat and a dog", None, "", "é x unseen words here", "the the the", "mat " * 50] * 6


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_documents_against_a_plain_count(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in text_likelihood(spark, str(tmp_path)).collect()}
    tokens = [[*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").encode().split(), b"\n"] for t in TEXTS]
    held = [zlib.crc32(str(k).encode()) % 10 == 0 for k in range(len(TEXTS))]
    counts = Counter(t for k, ts in enumerate(tokens) if not held[k] for t in ts)
    total = sum(counts.values())
    assert len(rows) == len(TEXTS) and any(held)
    for k, ts in enumerate(tokens):
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[k], len(ts), sum(t in counts for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in ts))
        known = sum(math.log10(counts[t] / (total + len(counts))) for t in ts if t in counts)
        assert known <= r.score < 0 or r.n_known < r.n_tokens and r.score < 0


def test_probabilities_of_the_next_token_add_up_to_one_at_most(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "PRIOR_PIECES", 1.0)
    seen = ["the", "cat", "sat", "on", "mat", "dog", "log", "and"]
    tried = seen + ["catsat", "thecat", "onmat", "dogs", "a", "s", "thethe", "onon"]
    rows = [(-1, " ".join(seen), True), (-2, "the cat", True), (-3, "", False), *((k, word, False) for k, word in enumerate(tried))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    scores = {r.id: r.score for r in lattice_lm.score_texts(
        spark, docs, tokenizer_file("piece_bpe_32k.model"), is_training=lattice_lm.F.col("known")).collect()}
    end = scores[-3]
    total = 10 ** end + sum(10 ** (scores[k] - end) for k in range(len(tried)))
    assert 0.85 < total <= 1


def test_an_empty_table_has_no_scores(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert text_likelihood(spark, str(tmp_path)).count() == 0
