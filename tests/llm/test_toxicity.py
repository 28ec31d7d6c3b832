"""Toxicity learned from invented texts, with terms spelt rightly and wrongly, quoted and uttered."""

from __future__ import annotations

import random
import zlib

from payrisk.llm.queries import document_toxicity
from payrisk.llm.toxicity import LexiconAutomaton, ToxicityModel, window_score


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_comparing_with_every_term():
    rng = random.Random(3)
    terms = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 7))) for _ in range(25)}
    automaton = LexiconAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 8)))
        begun = max((t for t in terms if word.startswith(t)), key=len, default=None)
        near = min((t for t in terms if len(t) >= 5 and distance(word, t) == 1), default=None)
        assert automaton.find(word) == ((begun, 0) if begun else near and (near, 1))


def test_windows_equal_summing_each():
    rng = random.Random(4)
    for _ in range(200):
        matches = [(at, rng.choice([0.5, 1.0, 2.0])) for at in sorted(rng.sample(range(300), rng.randint(0, 20)))]
        assert window_score(matches) == max((sum(w for at, w in matches if begin <= at < begin + 50) for begin, _ in matches), default=0)


def test_quoted_and_misspelt_terms_count_less():
    model = ToxicityModel({"grumble": 4.0}, frozenset(["crumble"]))      # made-up abuse
    assert [w for _, w in model.matches('Grumble! grumbles grumbel grumblle "you grumble, she" «grumble» crumble')] == [4, 4, 2, 1, 1]
    assert model.measures("nothing here") == (0, [0.0, 0.0])


def made_up_documents(seed=1):
    """Texts in an invented language; the toxic ones hold one of three terms."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiourst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=rng.randint(10, 60))
        if i % 4 == 0:
            text[::12] = rng.choices(["grumble", "wretchy", "nastoid"], k=len(text[::12]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def run(spark, folder, rows, labels):
    spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, label int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return {r.doc_id: r for r in document_toxicity(spark, str(folder)).collect()}


def test_held_out_documents_are_told_apart_and_their_labels_unused(spark, tmp_path):
    rows = made_up_documents()
    more = [(1000, None), (1001, ""), (1002, "you grumblee, go away"), (1003, "word " * 20_000 + "nastoid wretchy")]
    texts = [(i, t) for i, t, _ in rows] + more
    held = {i for i, _ in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    found = run(spark, tmp_path / "a", texts, [(i, y) for i, _, y in rows])
    assert {i for i, r in found.items() if r.held_out} == held and len(found) == len(texts)
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == y for i, _, y in rows if i in held) / sum(i in held for i, *_ in rows) > 0.95
    assert found[1000].score == found[1001].score < 0.5 and found[1002].n_matches == 1
    turned = run(spark, tmp_path / "b", texts, [(i, 1 - y if i in held else y) for i, _, y in rows])
    assert all(abs(turned[i].score - found[i].score) < 1e-9 for i in found)


def test_without_labels_every_score_is_zero(spark, tmp_path):
    assert [r.score for r in run(spark, tmp_path / "a", [(1, "grumble"), (2, None)], []).values()] == [0, 0]
    assert run(spark, tmp_path / "b", [], []) == {}
