"""Token counts of texts by a tokenizer file, without keeping the tokens.

Texts of one Arrow batch are cut at spaces and line ends, a boundary that no token
crosses in a tokenizer that drops white space.  Words not met before are
encoded in batches of about equal bytes, and only their lengths are kept; a
text's count is the sum over its words.  So one very long text is as many
small pieces of work as many short ones.

Defined cases: a null text counts as empty and has no tokens.  Special tokens
written out in a text count as the tokenizer treats them by default; none are
added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Bytes in one call of the tokenizer, and words whose counts a worker remembers.
BATCH_BYTES, REMEMBERED = 1 << 18, 400_000


def balanced(words: Iterable[str], batch_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The words in lists of about ``batch_bytes`` bytes; a longer word is a list of its own."""
    batch, size = [], 0
    for word in words:
        length = len(word.encode("utf-8", "surrogatepass"))
        if batch and size + length > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(word)
        size += length
    if batch:
        yield batch


class TokenCounter:
    """Counts with one tokenizer, given as the content of its JSON file."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._lengths(["one, two"])[0] != sum(self._lengths(["one,", "two"])) or self._lengths([" \n "]) != [0]:
            raise ValueError("this tokenizer keeps white space; its texts can't be cut there")
        self.known: dict[str, int] = {}

    def _lengths(self, words: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, texts: Iterable[str | None]) -> list[int]:
        cut = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {word for words in cut for word in words if word not in self.known}
        for batch in balanced(new):
            self.known.update(zip(batch, self._lengths(batch)))
        return [sum(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def _counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; the tokenizer file is read here and sent to the tasks."""
    with open(tokenizer_path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(content.value)
        for texts in batches:
            yield pd.Series(counter.count(texts), dtype="int64")

    return count(text)
