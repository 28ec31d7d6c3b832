"""Tokens against the public libraries, over whole texts and odd strings."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from payrisk.llm.byte_bpe import SPLIT, BytePairEncoder, parse_ranks, round_trip
from payrisk.llm.common import tokenizer_file
from payrisk.llm.queries import byte_tokens, document_token_counts
from payrisk.llm.token_counts import TokenCounter, balanced

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [*"ab  \n\t\x1c\x85\xa0'sdé中文1²٣!?　​<|>😀ΣİTHÉ", "the", "tion", "<|endoftext|>", "'ll", "  ", "\r\n"]
TEXTS = [None, "", " ", "The cat's tail, 12 inches.\n\nEnd  ", "x" * 20_000, "word " * 5_000, "<|endoftext|> and <|startoftext|>", "naïve 文字"]


def odd_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def public(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_encoder_and_decode_to_the_text(ranks, public):
    encoder = BytePairEncoder(ranks, SPLIT)
    for text in TEXTS + odd_texts(3000):
        ids = encoder.encode(text)
        assert ids.tolist() == public.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_pieces_without_a_split_pattern_equal_plain_merging(ranks):
    encoder = BytePairEncoder(ranks)
    rng = random.Random(2)
    for _ in range(500):
        piece = bytes(rng.choice(b"theinonatio \xc3\xa9") for _ in range(rng.randint(1, 40)))
        assert [encoder.tokens[i] for i in encoder.encode_piece(piece)] == ([piece] if piece in ranks else encoder.merge(piece))


def test_documents_keep_other_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, ids string")
    rows = round_trip(spark, docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert sorted((r.row.ids or "", bytes(r.decoded), len(r.ids)) for r in rows) == [("", b"", 0), ("x", b"a b", 2), ("x", b"a b", 2)]
    assert round_trip(spark, docs.limit(0), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_job_digests_and_counts(spark, tmp_path, public):
    texts = TEXTS + odd_texts(50)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ids = [public.encode_ordinary(t or "") for t in texts]
    assert sorted(map(tuple, byte_tokens(spark, str(tmp_path)).collect())) == [
        (k, len(i), sha256(" ".join(map(str, i))), sha256(t or "")) for k, (t, i) in enumerate(zip(texts, ids))]
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    lengths = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted(map(tuple, document_token_counts(spark, str(tmp_path)).collect())) == [
        (k, len((t or "").encode()), n, n > 2048) for k, (t, n) in enumerate(zip(texts, lengths))]


def test_batches_are_balanced_by_bytes():
    words = ["é" * k for k in range(1, 200)]
    batches = list(balanced(words, 1000))
    assert [w for b in batches for w in b] == words
    assert all(sum(len(w.encode()) for w in b) <= 1000 for b in batches)
    assert list(balanced(["x" * 5000, "y"], 1000)) == [["x" * 5000], ["y"]]


def test_tokenizers_that_keep_white_space_are_refused():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="white space"):
        TokenCounter(file.read())
