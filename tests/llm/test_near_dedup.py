"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random

import pytest
import xxhash

from payrisk.llm.near_dedup import codes_near, drop_near_duplicates, link_fingerprints, near_duplicate_groups
from payrisk.llm.simhash import fingerprint


def plain_fingerprint(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(values, bits):
    """Smallest position reachable from each value, comparing all pairs."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "One two", "The cat SAT on the mat", "É é İ a b c\x0bd", "a b c " * 500])
def test_fingerprint_equals_the_plain_count_of_bits(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_each_segment_is_within_three_bits_of_one_codeword_and_neighbours_share_it():
    nearest, within = codes_near()
    for segment in random.Random(1).sample(range(65536), 300):
        for bit in range(16):
            assert nearest[segment] in within[segment ^ 1 << bit]


def test_no_link_is_lost(spark):
    rng = random.Random(7)
    values = {0, -1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        values.add(centre - (1 << 63))
        for _ in range(rng.randint(0, 5)):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                centre ^= 1 << bit
            values.add(centre - (1 << 63))
    values = sorted(values)
    found = {r.node: r.root for r in link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    expected = [values[g] for g in plain_groups(values, 3)]
    assert [found.get(v, v) for v in values] == expected
    assert len(set(expected)) < len(values)


def documents():
    """Invented sentences: two near copies, exact copies, empty and missing texts, a repeated row."""
    rng = random.Random(3)
    long_text = " ".join(rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randint(0, 99)) for _ in range(3000))
    return [(9, long_text, 1), (4, long_text + " tail", 2), (5, "short and alone in here", 3), (7, "other words stand in this one", 4),
            (2, "other words stand in this one", 5), (11, None, 6), (12, "", 7), (None, "", 8), (5, "short and alone in here", 9)]


def test_groups_of_documents(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, fingerprint long")
    rows = near_duplicate_groups(docs).collect()
    texts = [d[1] for d in documents()]
    groups = plain_groups([plain_fingerprint(t, 3) for t in texts], 3)
    ids = [d[0] for d in documents()]
    reach = {g: min(i for i, h in zip(ids, groups) if h == g and i is not None) for g in groups}
    assert sorted((r.id or 0, r.fingerprint, r.component_id) for r in rows) == sorted(
        (i or 0, plain_fingerprint(t, 3), reach[g]) for i, t, g in zip(ids, texts, groups))
    assert reach[groups[0]] == 4


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, fingerprint long")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.fingerprint) for r in left.collect() if r.doc_id != 5) == [(2, 5), (4, 2), (11, 6)]
    assert left.where("doc_id = 5").count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0
