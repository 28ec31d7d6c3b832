"""Aligned tokens against a plain walk over both token lists, whole and in ranges."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from payrisk.llm import token_alignment
from payrisk.llm.byte_bpe import parse_ranks
from payrisk.llm.common import tokenizer_file
from payrisk.llm.queries import aligned_tokens
from payrisk.llm.token_alignment import Aligner, Fragment, byte_ranges

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [*"ab, \n\t\x00\x1c\x85\xa0'sé中文1²😀Σ　.", "the", "tion", " ", " ", " of", " a", "'ll", "  ", "\r\n", "</s>", "<0x41>", "́", "ﬁ"]
#: Made-up texts, among them one that a tokenizer changes and some without any place to cut.
TEXTS = [None, "", " ", "The cat's tail, 12 inches.\n\nEnd  ", "x" * 3000, "word " * 900, "a ▁b", " " * 700, "naïve 文字 <|endoftext|>"]


def odd_texts(count, parts, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, parts))) for _ in range(count)]


@pytest.fixture(scope="module")
def files():
    paths = [tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")]
    return [open(path, "rb").read() for path in paths]


@pytest.fixture(scope="module")
def plain(files):
    ranks = parse_ranks(files[0])
    a_tokens = {i: token for token, i in ranks.items()}
    a_side = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    b_side = sentencepiece.SentencePieceProcessor(model_proto=files[1])

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    def walk(text):
        """Groups and links by laying both token lists over the bytes."""
        a, b = a_side.encode_ordinary(" " + (text or "")), b_side.encode(text or "")
        a_sizes, b_sizes = [len(a_tokens[i]) for i in a], [len(b_bytes(i)) for i in b]
        if not text or b"".join(map(b_bytes, b)) != (" " + text).encode():
            return 0, 0, [], []
        owner_a = [k for k, size in enumerate(a_sizes) for _ in range(size)]
        owner_b = [k for k, size in enumerate(b_sizes) for _ in range(size)]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, last = [], (-1, -1)
        for at in range(len(owner_a)):
            if at + 1 == len(owner_a) or owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]:
                groups.append((a[last[0] + 1:owner_a[at] + 1], b[last[1] + 1:owner_b[at] + 1]))
                last = owner_a[at], owner_b[at]
        return len(a), len(b), groups, [(a[i], b[j]) for i, j in links]

    return walk


def written_out(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_fragments_compose_in_any_order(files, plain):
    aligner, rng = Aligner(*files), random.Random(1)
    for text in odd_texts(300, 60):
        n_a, n_b, groups, links = plain(text)
        for parts in ([text], byte_ranges(text, 7), byte_ranges(text, 20)):
            left = [aligner.fragment(part) for part in parts]
            while len(left) > 1:
                at = rng.randrange(len(left) - 1)
                left[at:at + 2] = [aligner.compose(left[at], left[at + 1])]
            whole = aligner.complete(left[0])
            if whole.changed or not text:
                assert not groups
            else:
                assert (whole.n_a, whole.n_b, whole.n_groups, whole.n_links) == (n_a, n_b, len(groups), len(links))
                assert whole.groups == written_out(groups) + ";"


def test_job_counts_links_over_all_documents(spark, tmp_path, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", 40)      # most texts are long, over several levels
    monkeypatch.setattr(token_alignment, "COMPOSED", 4)
    texts = TEXTS + odd_texts(60, 80) + odd_texts(5, 600, 9)
    spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_a int").write.parquet(str(tmp_path / "documents.parquet"))
    walked = [plain(t) for t in texts]
    held = Counter(pair for *_, links in walked for pair in set(links))
    highest = {}
    for (a, _), count in held.items():
        highest[a] = max(count, highest.get(a, 0))
    expected = [(k, n_a, n_b, len(groups), len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links),
                 hashlib.sha256(written_out(groups).encode()).hexdigest() if groups else "") for k, (n_a, n_b, groups, links) in enumerate(walked)]
    for sent in (2_000_000, 40, 0):                              # all pairs sent, some of them, none
        monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
        assert sorted(map(tuple, aligned_tokens(spark, str(tmp_path)).collect())) == expected


def test_empty_table_and_default_fragment(spark, tmp_path, files):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert aligned_tokens(spark, str(tmp_path)).count() == 0
    assert Aligner(*files).complete(Fragment()).n_groups == 0
