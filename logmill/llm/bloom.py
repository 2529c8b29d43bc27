"""A size-bounded Bloom filter for dropping non-matching hashes before a join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^23 words take 64 MB. More hashes raise the false positive rate but cause no false negatives.
MAX_WORD_BITS = 23
_MIN_WORD_BITS = 16
# The top bits of a hash select a word; the six bits at each offset select a bit within that word.
_BIT_OFFSETS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over well-mixed 64-bit hashes, sized at about one word per hash."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build the filter from a hash column. ``df`` is read twice, so materialize it first."""
        index_bits = min(max(df.count().bit_length(), _MIN_WORD_BITS), MAX_WORD_BITS)
        bit_masks = [
            F.expr(f"shiftleft(1L, int({column} >> {offset} & 63))")
            for offset in _BIT_OFFSETS
        ]
        nonzero_words = (
            df.groupBy(
                F.shiftrightunsigned(column, 64 - index_bits).cast("int").alias("place")
            )
            .agg(F.bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("word"))
            .toArrow()
        )
        words = np.zeros(1 << index_bits, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned hashes for membership. May give false positives, never false negatives."""
        words = self.words[hashes >> (65 - len(self.words).bit_length())]
        shifted_words = [words >> (hashes >> offset & 63) for offset in _BIT_OFFSETS]
        return (reduce(np.bitwise_and, shifted_words) & 1).astype(bool)
