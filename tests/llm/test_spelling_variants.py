"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from payrisk.llm import spelling_variants
from payrisk.llm.spelling_variants import group_variants, word_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(words, min_length=7, ratio=10):
    count = {w: n for w, n in Counter(w for w in words if w and len(w) >= min_length).items() if n >= 2}
    near = {w: [o for o in count if one_edit(w, o)] for w in count}
    form = {w: min(near[w], key=lambda o: (-count[o], o)) for w in count if near[w]}
    form = {w: o for w, o in form.items() if count[o] >= ratio * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items())


def made_up_words(seed=2):
    """Words over few letters and their misspellings, so that many are one edit apart, in chains too."""
    rng, words = random.Random(seed), []
    stems = ["".join(rng.choice("abéÿ") for _ in range(rng.randint(6, 9))) for _ in range(40)] + ["aaaaaaa", "b" * 300, "a" * 64]
    for stem in stems:
        for _ in range(6):
            at = rng.randrange(len(stem))
            edited = rng.choice([stem, stem[:at] + stem[at + 1:], stem[:at] + rng.choice("abé") + stem[at:], stem[:at] + "b" + stem[at + 1:]])
            words += [edited] * rng.choice([1, 2, 3, 30, 400])
    return words


def found(spark, words):
    rows = group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    return sorted((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in rows)


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    words = made_up_words() + [None, "", "short", "once-only"]
    chain = [w for w, n in (("abcdefgh", 2), ("abcdefg", 20), ("abcdefx", 200), ("abcdxfx", 2000)) for _ in range(n)]
    assert found(spark, words + chain) == plain(words + chain)
    monkeypatch.setattr(spelling_variants, "MAX_BLOCKS", 70)     # a full filter only lets more edits through
    assert found(spark, words) == plain(words)


def test_no_words(spark):
    assert found(spark, []) == [] and found(spark, ["abcdefg"]) == []


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder_the SEA-side2x", "w"), (2, None, None)], "doc_id long, text string, word string")
    assert [tuple(r) for r in word_runs(docs).collect()] == [(1, "Ünder"), (1, "the"), (1, "sea"), (1, "side"), (1, "x")]
