"""Secrets and look-alikes, all made up for the test."""

from __future__ import annotations

import random

import pytest

from payrisk.llm.secrets import Evidence, candidates_in, dictionary, find_secrets, fit_filter, odds

WORDS = "we wrote down what this page says about places people visit every year before winter comes".split()


def hexadecimal(rng):
    return f"{rng.getrandbits(160):040x}"


def made_up(seed, rows):
    """(candidate, before, after, path, is_secret): keys after 'token', hashes after 'commit', long numbers and names in prose."""
    rng = random.Random(seed)
    for k in range(rows):
        prose = " ".join(rng.choices(WORDS, k=5))
        yield [(hexadecimal(rng), f"{prose} token = ", prose, "src/app", True), (hexadecimal(rng), f"{prose} commit ", prose, "log", False),
               (hexadecimal(rng), f"{prose} key: ", prose, None, True), (str(rng.randrange(10**15, 10**16)), prose + " ", prose, "src/app", False),
               ("_".join(rng.choices(WORDS, k=4)) + "_2x", prose + " ", prose, "tests/data", False)][k % 5]


@pytest.fixture(scope="module")
def chosen(spark):
    rows = spark.createDataFrame(list(made_up(1, 1500)), "candidate string, before string, after string, path string, is_secret boolean")
    return fit_filter(rows, frozenset(WORDS))


def test_candidates_are_found_over_whole_texts():
    text = "short1 " + "a" * 20 + " " + "b" * 19 + "1 " + "word " * 30_000 + "thisIsOneLongName="
    assert [(at, found) for at, found, _, _ in candidates_in(text)] == [(28, "b" * 19 + "1"), (len(text) - 18, "thisIsOneLongName=")]
    assert list(candidates_in("")) == []


def test_measures():
    evidence = Evidence(frozenset(["page", "pages", "winter"]), odds([({"token"}, True)] * 9 + [({"commit"}, False)] * 9), {})
    assert evidence.covered("pagesXwinter") == 11 / 12 and evidence.covered("") == 0
    assert evidence.beside["token"] > 1 > -1 > evidence.beside["commit"]


def test_held_out_findings_are_told_apart(spark, chosen):
    rows = list(made_up(2, 500))
    docs = [(k, before + candidate + " " + after, path) for k, (candidate, before, after, path, _) in enumerate(rows)]
    found = {r.id for r in find_secrets(spark.createDataFrame(docs, "doc_id long, text string, path string"), chosen, path_col="path").collect()}
    assert sum((k in found) == row[-1] for k, row in enumerate(rows)) / len(rows) > 0.97


def test_odd_rows(spark, chosen):
    secret = "token = " + hexadecimal(random.Random(3))
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, secret, "x"), (3, secret, "x"), (None, secret, None)], "doc_id long, text string, begin string")
    assert sorted((str(r.id), r.begin, r.length) for r in find_secrets(docs, chosen, path_col="begin").collect()) == [("3", 8, 40), ("3", 8, 40), ("None", 8, 40)]
    assert find_secrets(docs.limit(0), chosen).count() == 0
    assert "token" in dictionary(docs)
    alike = spark.createDataFrame([("a1" * 9, "", "", "", True)], "candidate string, before string, after string, path string, is_secret boolean")
    assert find_secrets(docs, fit_filter(alike, frozenset())).count() == 0


def test_dictionary_counts_every_document(spark):
    """A word that only one of many documents has is in it, whichever document that is."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('page ', translate(cast(id % 20000 AS string), '0123456789', 'abcdefghij'), 'word') AS text")
    assert len(dictionary(docs)) == 20_001
