"""Word shingles as 64-bit hashes.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A shingle is a fixed
number of consecutive words. A shorter text yields one shingle, and a text without words none.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from corater.llm.columns import apply_kernel
from corater.llm.ragged import Ragged, splitmix64

# Shingling makes several passes over its arrays, so it is fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 18


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int, fraction: float = 1.0
) -> Ragged:
    """Return each text's sorted, distinct shingles in the lowest ``fraction`` of the hash range."""
    raw = Ragged.utf8(texts)
    lowercased = raw.holding(np.frombuffer(raw.values.tobytes().lower(), np.uint8))
    is_space = (raw.values == 0x20) | ((raw.values >= 0x09) & (raw.values <= 0x0D))
    words, starts = lowercased.runs(~is_space)
    word_hashes = starts.holding(words.hashes())
    hashes = splitmix64(word_hashes.values)
    is_complete = starts.holding(np.ones(len(words), bool))
    for _ in range(shingle_size - 1):
        word_hashes = word_hashes.shifted()
        is_complete = is_complete.shifted()
        hashes = splitmix64(hashes + word_hashes.values)
    is_sampled = hashes <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    shingles = starts.holding(hashes).keep(
        (is_complete.values | starts.opens()) & is_sampled
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.keep(
        shingles.opens() | (shingles.values != np.roll(shingles.values, 1))
    )


def shingle_set(text: Column, shingle_size: int, fraction: float = 1.0) -> Column:
    """Apply ``compute_shingle_sets`` to a text column and return an array column."""

    def kernel(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, shingle_size, fraction)
        return sets.holding(sets.values.view(np.int64)).to_lists()

    return apply_kernel(text, kernel, "array<bigint>", SLICE_BYTES)


def shingle_count(text: Column, shingle_size: int) -> Column:
    """Count the distinct shingles in each row of a text column."""

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(compute_shingle_sets(texts, shingle_size).lengths)

    return apply_kernel(text, kernel, "bigint", SLICE_BYTES)
