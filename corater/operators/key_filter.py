"""Identify, without a shuffle, the rows of a large table that cannot have a join match in another.

The other table's keys set bits in a broadcast bitmap of bounded size: a single-hash Bloom filter.
It has no false negatives. The false positive rate grows with the number of keys, so an exact join
must follow.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.workspace import pin

# Maximum bitmap size in 64-bit words; 1 million keys give a false positive rate of 3%.
WORDS = 500_000


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over join keys, materialized as the non-zero ``words`` of its bitmap."""

    words: DataFrame

    @classmethod
    def of(cls, table: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build the filter from the keys of ``table`` in a single scan."""
        word_index, bit_mask = _bit_position(key)
        return cls(
            pin(
                table.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(bit_mask).alias("_bits")
                )
            )
        )

    def mark(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the row's ``key`` may be in the filter.

        The key columns must have the same types as those the filter was built from.
        """
        word_index, bit_mask = _bit_position(key)
        joined = rows.withColumn("_word", word_index).join(
            F.broadcast(self.words), "_word", "left"
        )
        is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        return joined.withColumn(name, is_set).drop("_word", "_bits")


def _bit_position(key: Sequence[str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    bit_mask = F.call_function(
        "shiftleft", F.expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 6) % WORDS, bit_mask
