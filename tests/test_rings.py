"""Fraud rings against their DuckDB statement and a plain union-find."""

from __future__ import annotations

import random

from payrisk.jobs import rings as rj
from payrisk.operators.rings import fraud_rings
from tests.oracle import assert_matches


def test_rings_match_sql(spark, sf_mid):
    assert_matches(rj.fraud_rings(spark, sf_mid), rj.FRAUD_RINGS_SQL, sf_mid, key=["entity_type", "entity"])


def test_rings_equal_union_find(spark):
    """Made-up payments; some emails look like cards, some keys are null."""
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "1_1", "a:b", *(f"e{k}" for k in range(40))]), rng.choice([None, *(f"{k}_1" for k in range(40))]), int(rng.random() < 0.25))
            for i in range(200)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    links = [(i, ("email", e), ("card", c)) for i, e, c, y in rows if y and e is not None and c is not None]
    for _, a, b in links:
        parent[find(a)] = find(b)
    expected = set()
    for kind, entity in list(parent):
        ring = {m for m in parent if find(m) == find((kind, entity))}
        own = [i for i, a, _ in links if a in ring]
        touched = sum(("email", e) in ring or ("card", c) in ring for _, e, c, _ in rows)
        expected.add((kind, entity, min(own), sum(k == "email" for k, _ in ring), sum(k == "card" for k, _ in ring), len(own), touched))
    df = spark.createDataFrame(rows, "payment_id long, buyer_email string, card_identifier string, is_fraud_transaction long")
    assert {tuple(r) for r in fraud_rings(df).collect()} == expected
    assert fraud_rings(df.where("is_fraud_transaction = 0")).count() == 0
