"""Repeated passages against a plain search through all windows."""

from __future__ import annotations

import hashlib
import random

from payrisk.llm import substring_dedup
from payrisk.llm.queries import repeated_passages
from payrisk.llm.substring_dedup import remove_repeats, split_words


def plain(rows, window=13):
    """(id, words, words removed, kept text) by looking up every window."""
    seen = {}
    texts = [(-1 << 63 if i is None else i, split_words(t or "")) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            seen[key] = min(i, seen.get(key, i))
    result = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        result.append((None if i == -1 << 63 else i, len(words), len(gone), kept))
    return sorted(result, key=str)


def random_rows(seed=3):
    """Made-up texts that share passages, some shorter than a window, with rare and very frequent words."""
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = rng.choice(passages)
            begin = rng.randint(0, len(part) - 1)
            words += part[begin:] if rng.random() < 0.7 else [str(rng.random()) for _ in range(rng.randint(1, 20))]
        rows.append((i, rng.choice([" ", "\n", " \t\x0b"]).join(words)))
    return rows


ODD = [(None, "a " * 30), (5, "a " * 30), (5, "a " * 30), (6, None), (7, ""), (8, "  \x1c 　 é"), (9, "b " * 40_000), (10, "b " * 13), (11, "b " * 12)]


def test_equals_a_search_through_all_windows(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 4000)   # several shards and parts
    monkeypatch.setattr(substring_dedup, "EXCHANGED_BYTES", 1)
    for rows, window in ((random_rows(), 13), (random_rows(4), 6), (ODD, 13)):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=window).collect()
        assert sorted(((r.id, r.n_words, r.n_removed, r.kept) for r in found), key=str) == plain(rows, window)
        assert all(r.n_removed == sum(r.ends) - sum(r.begins) and all(e - b >= window for b, e in zip(r.begins, r.ends)) for r in found)


def test_job_ignores_other_columns_and_takes_an_empty_table(spark, tmp_path):
    rows = random_rows(5)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, shard long")
    docs.write.parquet(str(tmp_path / "full/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    found = repeated_passages(spark, str(tmp_path / "full")).collect()
    assert sorted(map(tuple, found), key=str) == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain(rows)]
    assert repeated_passages(spark, str(tmp_path / "none")).count() == 0
