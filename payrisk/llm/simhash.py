"""SimHash fingerprints of word shingles, 64 bits each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: XXH64 seed of a shingle's hash.
SEED = 42
#: Shingles hashed at once; bounds memory for very long texts.
BLOCK = 200_000
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number.

    A-Z is lower-cased and words part at ASCII white space.  A bit is set when
    over half of the shingles' hashes have it; repeated shingles count each
    time.  A text with fewer words is one shingle, a text without words is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, count, BLOCK):
        part = words[at:min(at + BLOCK, count) + size - 1]
        hashes = np.array([digest(join(s), SEED) for s in zip(*(part[k:] for k in range(size)))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf(T.LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)
