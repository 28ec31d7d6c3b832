"""Benchmark passages, document quality and the whole pipeline on small invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from payrisk.llm.decontamination import contaminated, drop_contaminated, tiles
from payrisk.llm.quality import score_quality, site_statistics
from pyspark.sql import functions as F

RNG = random.Random(11)
WORDS = [a + b for a in "ba ke li mo nu ra se ti".split() for b in "ne ro su ta vi".split()]


def prose(count):
    return " ".join(RNG.choice(WORDS) for _ in range(count))


def plain_tiles(doc, item, size):
    """Greedy tiling by comparing every place with every other: covered words of the item."""
    free_doc, free_item, covered = [True] * len(doc), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(doc)):
            for i in range(len(item)):
                k = 0
                while a + k < len(doc) and i + k < len(item) and free_doc[a + k] and free_item[i + k] and doc[a + k] == item[i + k]:
                    k += 1
                best = max(best, (k, -a, -i))
        if best[0] < size:
            return covered
        for k in range(best[0]):
            free_doc[k - best[1]] = free_item[k - best[2]] = False
        covered += best[0]


def test_tiling_equals_comparing_every_place():
    for _ in range(60):
        item = [RNG.choice("abcd") for _ in range(RNG.randint(3, 16))]
        doc = [RNG.choice("abcd") for _ in range(10)] + item[len(item) // 2:] + item[:len(item) // 2]
        shared = [(a, i) for a in range(len(doc) - 2) for i in range(len(item) - 2) if doc[a:a + 3] == item[i:i + 3]]
        assert sum(length for _, _, length in tiles(shared, 3)) == plain_tiles(doc, item, 3)


@pytest.fixture(scope="module")
def leaks(spark):
    first, second = prose(40), prose(30)
    half = first.split()
    texts = {1: prose(50) + " " + first.upper() + ". " + prose(20), 2: " ".join(half[20:]) + ", and: " + " ".join(half[:20]),
             3: prose(300), 4: " ".join(half[:25]), 5: None, 6: "", 7: second + "\n" + first, 8: (second + " ") * 40}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(3, second, "again")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(0, first), (1, second), (2, None), (3, "too short")], "item_id long, text string")
    return docs, benchmark


def test_passages_are_found_whole_reordered_and_repeated(leaks):
    found = contaminated(*leaks).collect()
    assert sorted((r.id, r.item_id) for r in found) == [(1, 0), (2, 0), (3, 1), (7, 0), (7, 1), (8, 1)]
    left = drop_contaminated(*leaks)
    assert left.columns == leaks[0].columns
    assert sorted((r.doc_id, r.item_id) for r in left.collect()) == [(3, "x"), (4, "x"), (5, "x"), (6, "x")]
    assert drop_contaminated(leaks[0].limit(0), leaks[1]).count() == 0
    assert drop_contaminated(leaks[0], leaks[1].limit(0)).count() == 9


def corpus(spark, folder):
    """Prose from a good host, texts full of signs from a poor one, both with labels for most."""
    good = [(k, prose(80) + ".", "good", "en") for k in range(60)]
    poor = [(100 + k, " ".join(w + "***" for w in prose(60).split()), "poor", "en") for k in range(30)]
    odd = [(200, None, None, None), (201, good[0][1], "good", "en"), (202, good[1][1] + " " + good[2][1], "good", "en")]
    docs = spark.createDataFrame(good + poor + odd, "doc_id long, text string, source string, lang string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d[0], int(d[0] < 100)) for d in good[:50] + poor[:25]], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, good[5][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    corpus(spark, tmp_path)
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) - {200} == {k for k in range(60) if k not in (0, 5)} | {201, 202}
    assert all(r.n_tokens == len(r.ids) and r.n_tokens > 0 for k, r in rows.items() if k != 200)


def test_columns_with_the_names_of_results(spark, tmp_path):
    docs = corpus(spark, tmp_path / "plain").selectExpr(
        "*", "'a' AS label", "'b' AS ids", "'c' AS n_tokens", "'d' AS row", "'e' AS quality", "'f' AS labelled_id")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/plain/{name}.parquet").write.parquet(f"{tmp_path}/more/{name}.parquet")
    docs.write.parquet(f"{tmp_path}/more/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{tmp_path}/more").collect()
    assert {r.doc_id for r in rows} - {200} == {k for k in range(60) if k not in (0, 5)} | {201, 202}
    assert {(r.label, r["row"], r.quality, r.n_tokens == len(r.ids)) for r in rows} == {("a", "d", "e", True)}


def test_sparse_sites_are_drawn_to_the_mean(spark):
    rows = [("big", "a", 0.9)] * 200 + [("low", "a", 0.2)] * 200 + [("rare", "a", 0.2)]
    stats = {r.host: r for r in site_statistics(spark.createDataFrame(rows, "host string, section string, p double")).collect()}
    assert stats["low"].prior < stats["rare"].prior < stats["big"].prior
    assert abs(stats["low"].prior - 0.2) < 0.01


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "h"), (None, None, None)], "doc_id long, text string, host string")
    labelled = spark.createDataFrame([], "text string, label int")
    assert [round(r.quality, 6) for r in score_quality(docs, labelled, F.col("host"), F.lit("")).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), labelled, F.col("host"), F.lit("")).count() == 0
