"""Heavy-hitter detection and Bloom filters for large columns, built on ordinary DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HISTOGRAM_BUCKETS = 4096

# Allocating 16 bits per value and setting 6 gives a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], percent: float
) -> DataFrame:
    """Return the values, including null, that make up at least ``percent`` of a column.

    Two passes avoid shuffling every distinct value. The first counts rows in a fixed number of
    hash buckets. Only a bucket that reaches the threshold can contain a frequent value, so the
    second counts only the values in those buckets (at most 100 / ``percent`` buckets per column).
    The resulting ``row_count`` is exact.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "_bucket", F.pmod(F.xxhash64("value"), F.lit(_HISTOGRAM_BUCKETS))
    )
    is_frequent = F.col("row_count") * 100 >= F.col("_total") * percent
    candidate_buckets = (
        unpivoted_df.groupBy("column_name", "_bucket")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "_total", F.sum("row_count").over(Window.partitionBy("column_name"))
        )
        .filter(is_frequent)
        .drop("row_count")
    )
    return (
        unpivoted_df.join(F.broadcast(candidate_buckets), ["column_name", "_bucket"])
        .groupBy("column_name", "value", "_total")
        .agg(F.count("*").alias("row_count"))
        .filter(is_frequent)
        .drop("_total")
    )


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter sized for a column's non-null values, as (word, bits, words) rows.

    All bits for a value fall in one 64-bit word, so the filter is built with an aggregation and
    probed with a join. It never has to fit on a single node.
    """
    non_null_df = df.select(column).dropna()
    num_words = non_null_df.agg(
        F.floor(F.approx_count_distinct(column) / _VALUES_PER_WORD) + 1
    ).scalar()
    return (
        non_null_df.withColumn("words", num_words)
        .groupBy(_word_index(column, F.col("words")).alias("word"), "words")
        .agg(F.bit_or(_bit_mask(column)).alias("bits"))
        .select("word", "bits", "words")
    )


def might_contain(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to distinct values: false only if definitely absent from the filter."""
    num_words = bloom_filter.agg(F.max("words")).scalar()
    mask = _bit_mask(column)
    return (
        df.withColumn("word", _word_index(column, num_words))
        .join(bloom_filter, "word", "left")
        .select(
            *df.columns, F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
        )
    )


def _word_index(column: str, num_words: Column) -> Column:
    return F.pmod(F.xxhash64(column), num_words)


def _bit_mask(column: str) -> Column:
    """Build a value's bit mask, using 6-bit chunks of a second hash as bit positions."""
    hash_value = F.xxhash64(column, F.lit(1))
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(hash_value, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_VALUE)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
