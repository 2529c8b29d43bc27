"""Find all pairs of 64-bit fingerprints within a Hamming distance using equi-joins.

When split into ``distance // 2 + 1`` segments, two matching fingerprints have a segment that
differs in at most one bit, so they share a 1-deletion variant with that bit as a wildcard (Zhang et
al., "HmSearch", 2013). A variant is represented by a ``mask`` of the bits that must match, and a
bucket contains all fingerprints that are equal under one mask.

Oversized buckets are split before the self-join. Their unmasked bits are divided into
``distance + 1`` parts, at least one of which is identical in any matching pair, and the bucket is
split on each part until the sub-buckets are small. This bounds the work per join key without
losing any pairs.
"""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.operators.layout import union_tables
from logmill.operators.skew import KEY_ROW_COUNT, count_rows_by_key, salted_join
from logmill.sources.scratch import materialize

_ALL_BITS = (1 << 64) - 1


def find_near_pairs(
    fingerprints: DataFrame, distance: int, bucket_size: int = 1_024
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming ``distance``.

    Buckets with more than ``bucket_size`` rows are split. This affects the plan, not the result.
    """
    if not 0 <= distance < 32 or bucket_size < 1:
        raise ValueError(
            "The distance must be from 0 to 31, and the bucket size positive"
        )
    variants = F.inline(F.array(*_deletion_variants(distance)))
    index_df = _with_bucket(fingerprints.select("fingerprint", variants))
    masks = {
        segment & ~bit
        for segment in _segment_masks(distance)
        for bit in _single_bit_masks(segment)
    }
    small_bucket_dfs = []
    # With at most `distance` unmasked bits, every pair in a bucket matches, so splitting can stop.
    while min(64 - mask.bit_count() for mask in masks) > distance:
        hot_buckets_df = count_rows_by_key(index_df, ["bucket"]).filter(
            F.col(KEY_ROW_COUNT) > bucket_size
        )
        hot_buckets_df = materialize(hot_buckets_df, "crowded-buckets")
        if hot_buckets_df.isEmpty():
            break
        small_bucket_dfs.append(
            salted_join(
                index_df, hot_buckets_df, ["bucket"], "left_anti", counts=hot_buckets_df
            )
        )
        skewed_df = salted_join(
            index_df, hot_buckets_df, ["bucket"], "left_semi", counts=hot_buckets_df
        )
        index_df, masks = _split(skewed_df, masks, distance)
    return _join_and_verify_pairs(union_tables([*small_bucket_dfs, index_df]), distance)


def _deletion_variants(distance: int) -> Iterable[Column]:
    """Yield each variant's ``mask`` and the ``flipped`` bit in which its pairs must differ.

    Fingerprints with an identical segment share all its variants but are paired only in the first.
    """
    for segment in _segment_masks(distance):
        for bit_idx, bit in enumerate(_single_bit_masks(segment)):
            mask = _to_signed_long(segment & ~bit)
            flipped = _to_signed_long(bit if bit_idx else 0)
            yield F.expr(f"named_struct('mask', {mask}L, 'flipped', {flipped}L)")


def _split(
    skewed_df: DataFrame, masks: set[int], distance: int
) -> tuple[DataFrame, set[int]]:
    """Reindex rows into sub-buckets, each extending the mask with one part of its unmasked bits."""
    refinements = [
        (m, m | part) for m in masks for part in _parts(_ALL_BITS & ~m, distance + 1)
    ]
    refinements_df = skewed_df.sparkSession.createDataFrame(
        [
            (_to_signed_long(mask), _to_signed_long(refined))
            for mask, refined in refinements
        ],
        "mask long, finer long",
    )
    refined_df = skewed_df.join(F.broadcast(refinements_df), "mask").withColumn(
        "mask", F.col("finer")
    )
    return materialize(_with_bucket(refined_df.drop("finer")), "finer-buckets"), {
        m for _, m in refinements
    }


def _join_and_verify_pairs(index_df: DataFrame, distance: int) -> DataFrame:
    """Join rows with the ``flipped`` bit unset to rows with it set, then filter by distance."""
    a = F.col("a")
    b = F.col("b")
    flipped = F.col("flipped")

    def select_join_side(alias: str, bit: Column | int) -> DataFrame:
        side_df = index_df.filter(F.col("fingerprint").bitwiseAND(flipped) == bit)
        return side_df.select("bucket", F.col("fingerprint").alias(alias))

    return (
        select_join_side("a", 0)
        .join(select_join_side("b", flipped).hint("merge"), "bucket")
        .filter(F.bit_count(a.bitwiseXOR(b)).between(1, distance))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    masked_fingerprint = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return df.withColumn("bucket", F.xxhash64("mask", "flipped", masked_fingerprint))


def _segment_masks(distance: int) -> list[int]:
    return _parts(_ALL_BITS, distance // 2 + 1)


def _parts(mask: int, num_parts: int) -> list[int]:
    bits = _single_bit_masks(mask)
    bounds = [len(bits) * part // num_parts for part in range(num_parts + 1)]
    return [sum(bits[start:end]) for start, end in pairwise(bounds)]


def _single_bit_masks(mask: int) -> list[int]:
    return [1 << position for position in range(64) if mask >> position & 1]


def _to_signed_long(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed long."""
    return bits - (bits >> 63 << 64)
