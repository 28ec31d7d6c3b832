"""Exact deduplication against grouping in plain Python and the DuckDB statement."""

from __future__ import annotations

import hashlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payrisk.llm.exact_dedup import drop_copies, mark_copies
from payrisk.llm.queries import EXACT_COPIES_SQL, exact_copies

SCHEMA = "doc_id long, text string, keep_id string, kept string"


def rows():
    """A text with very many copies, small groups, equal beginnings, empty and missing texts."""
    beginning = "the same long beginning " * 30
    return ([(k, "copied everywhere", "x", None) for k in range(100, 160)]
            + [(1, "Once", "a", "b"), (2, "once", None, "b"), (3, beginning + "1", "", ""), (4, beginning + "2", "", ""),
               (5, beginning + "1", "", ""), (6, None, "n", ""), (7, "", "e", ""), (8, "é" * 5000, "l", ""), (9, "é" * 5000, "l", "")])


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_plain_grouping(spark, keep):
    groups: dict = {}
    for r in rows():
        groups.setdefault(r[1] or "", []).append(r[0])
    best = min if keep == "smallest" else max
    expected = sorted((i, best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    marked = mark_copies(spark.createDataFrame(rows(), SCHEMA), keep=keep)
    assert sorted((r.row.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in marked.collect()) == expected
    assert sorted(r.row.doc_id * 10 for r in marked.collect()) == sorted(r[0] * 10 for r in rows())


def test_documents_keep_their_columns_and_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([*rows(), (1, "Once", "a", "b"), (None, "Once", "z", "z"), (None, "lone", "z", "z")], SCHEMA)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    kept = left.collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 2, 3, 4, 6, 8, 100]
    assert next(r for r in kept if r.doc_id == 6).text is None
    assert drop_copies(docs.limit(0)).count() == 0


def test_normalised_texts_are_compared_but_the_original_stays(spark):
    left = drop_copies(spark.createDataFrame(rows(), SCHEMA), normalise=F.lower, keep="largest")
    assert {r.text for r in left.collect()} & {"Once", "once"} == {"once"}


def test_statement_over_a_table(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    documents = pa.table(dict(zip(("doc_id", "text"), zip(*[r[:2] for r in rows()]))))
    expected = duckdb.connect().register("documents", documents).execute(EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies(spark, str(tmp_path)).collect())) == sorted(expected)
