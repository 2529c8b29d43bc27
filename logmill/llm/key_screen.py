"""A size-bounded bitmap for pre-filtering join inputs, using only built-in Spark functions."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each Spark bitmap is 4 KB, so the broadcast blocks total at most 64 MB.
BLOCK_BITS = 32_768
MAX_BLOCKS = 16_384
# At this key count, the largest bitmap still filters out about 60% of non-matching rows.
MAX_SCREENED_KEYS = MAX_BLOCKS * BLOCK_BITS // 2
_BITS_PER_KEY = 64


class KeyBitmapFilter:
    """A single-hash Bloom filter over the ``count`` values in ``column`` of ``keys_df``.

    A row whose bit is unset cannot match any key. The false positive rate is about 1 in 64, and
    increases once the bitmap reaches its maximum size.
    """

    def __init__(self, keys_df: DataFrame, column: str, count: int):
        num_blocks = min(max(ceil(count * _BITS_PER_KEY / BLOCK_BITS), 1), MAX_BLOCKS)
        bit_position = F.pmod(F.xxhash64(column), F.lit(num_blocks * BLOCK_BITS))
        self._block = F.floor(bit_position / BLOCK_BITS)
        self._bit = bit_position % BLOCK_BITS
        # Repartition by block first so that tasks don't each shuffle a partial copy of every block.
        self._bitmaps = (
            keys_df.select(self._block.alias("_block"), self._bit.alias("_bit"))
            .repartition("_block")
            .groupBy("_block")
            .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows, plus some false positives, without shuffling ``rows``."""
        return self._where(rows, self._is_set())

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``passed`` filters out."""
        return self._where(rows, ~self._is_set())

    def _is_set(self) -> Column:
        byte = F.substring("_bitmap", (F.floor(self._bit / 8) + 1).cast("int"), 1)
        byte_value = F.coalesce(F.conv(F.hex(byte), 16, 10).cast("int"), F.lit(0))
        return F.bit_get(byte_value, (self._bit % 8).cast("int")) == 1

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(self._bitmaps), self._block == F.col("_block"), "left"
        )
        return joined_df.filter(condition).drop("_block", "_bitmap")
