"""Group hashes, roughly one per corpus word, without creating a Spark row for each.

Each task pre-aggregates its hashes and packs them into one binary value per bucket. Spark shuffles
the packed values and groups them by bucket. Groups stay small because the bucket count scales with
the input, and even a hash present in every document appears at most twice per packed value.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.batches import to_binary_array, split_batches, hash_word_ngrams
from logmill.sources.scratch import materialize

# Approximate number of hashes a task processes at a time.
BUCKET_HASHES = 1 << 19


class RepeatedNgrams(NamedTuple):
    """Word n-grams that also occur in an earlier document, ordered by span ``row`` and ``place``.

    ``origin`` is the rank of the first document containing the n-gram. ``place`` and
    ``origin_place`` are word offsets from the start of their respective documents.
    """

    row: np.ndarray
    place: np.ndarray
    origin: np.ndarray
    origin_place: np.ndarray


def find_duplicate_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], Iterable[np.ndarray]],
    hashes_per_byte: float,
) -> DataFrame:
    """Return each ``hash`` that ``hash_fn`` produces more than once across the ``text`` column.

    ``hashes_per_byte`` is an estimate used to size the buckets and does not affect the result.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = _bucket_count(texts, total_bytes * hashes_per_byte)

    def hash_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in split_batches(batches)
            for chunk in hash_fn(batch["text"])
        )
        for hashes in map(np.sort, _coalesce_arrays(chunks)):
            capped_hashes = np.concatenate(
                [hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]]
            )
            yield _pack_buckets(capped_hashes % num_buckets, hash=capped_hashes)

    def find_bucket_duplicates(packed: pa.Table) -> pa.Table:
        hashes = np.sort(_unpack_column(packed, "hash", np.int64))
        duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
        return pa.table({"hash": duplicates[find_group_boundaries(duplicates)[0]]})

    packed_df = texts.select("text").mapInArrow(
        hash_and_pack, "bucket long, hash binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(find_bucket_duplicates, "hash long")


def find_repeated_ngrams(
    spans: DataFrame,
    total_words: int,
    size: int,
    build_output: Callable[[pa.RecordBatch, RepeatedNgrams], pa.Table],
    schema: str,
) -> DataFrame:
    """Find each ``size``-word n-gram's first occurrence and pass the repeats to ``build_output``.

    ``spans`` is read twice. Each row has its document's ``rank``, its ``start`` offset in that
    document, and its ``words`` as 32-bit hashes (about ``total_words`` across all rows). Each block
    of spans emits its distinct n-grams, is cogrouped with their first occurrences in earlier
    documents, and produces rows matching ``schema``.
    """
    num_buckets = _bucket_count(spans, total_words)
    packed_schema = "bucket long, hash binary, rank binary, place binary"

    def pack_distinct_ngrams(block: pa.Table) -> pa.Table:
        _, hashes, ranks, positions = _extract_ngrams(_sort_block(block), size)
        is_first = _first_occurrence_indices(hashes) == np.arange(len(hashes))
        occurrences = {
            "hash": hashes[is_first],
            "rank": ranks[is_first],
            "place": positions[is_first],
        }
        return pa.table(_pack_buckets(occurrences["hash"] % num_buckets, **occurrences))

    def find_origins(packed: pa.Table) -> pa.Table:
        hashes, ranks, positions = _unpack_occurrences(packed)
        order = ranks.argsort(kind="stable")
        first_idx = order[_first_occurrence_indices(hashes[order])]
        repeat_idx = order[first_idx != order]
        first_idx = first_idx[first_idx != order]
        origins = {
            "hash": hashes[first_idx],
            "rank": ranks[first_idx],
            "place": positions[first_idx],
        }
        return pa.table(_pack_buckets(ranks[repeat_idx] % num_buckets, **origins))

    def resolve_repeats(block: pa.Table, packed_origins: pa.Table) -> pa.Table:
        block = _sort_block(block)
        row_idx, hashes, ranks, positions = _extract_ngrams(block, size)
        combined = map(
            np.concatenate,
            zip(_unpack_occurrences(packed_origins), (hashes, ranks, positions)),
        )
        all_hashes, all_ranks, all_positions = combined
        first_idx = _first_occurrence_indices(all_hashes)[
            len(all_hashes) - len(hashes) :
        ]
        is_repeat = all_ranks[first_idx] < ranks
        origins = all_ranks[first_idx[is_repeat]], all_positions[first_idx[is_repeat]]
        return build_output(
            block, RepeatedNgrams(row_idx[is_repeat], positions[is_repeat], *origins)
        )

    def group_by_block(rows: DataFrame):
        return rows.withColumn("block", F.col("rank") % num_buckets).groupBy("block")

    ngrams_df = group_by_block(spans.select("rank", "start", "words")).applyInArrow(
        pack_distinct_ngrams, packed_schema
    )
    origins_df = materialize(
        ngrams_df.groupBy("bucket").applyInArrow(find_origins, packed_schema),
        "lost-claims",
    )
    return (
        group_by_block(spans)
        .cogroup(origins_df.groupBy("bucket"))
        .applyInArrow(resolve_repeats, schema)
    )


def find_group_boundaries(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def _bucket_count(rows: DataFrame, num_hashes: float) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, ceil(num_hashes / BUCKET_HASHES))


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + len(chunk)) >= BUCKET_HASHES:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, with each column's values packed as binary."""
    order = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))).argsort(
        kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int64)
    group_starts, _ = find_group_boundaries(bucket_ids)
    offsets = np.append(group_starts, len(bucket_ids))
    packed = {
        name: to_binary_array(c[order], offsets * c.itemsize)
        for name, c in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[group_starts], **packed})


def _unpack_column(packed: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed[name].to_pylist()), dtype)


def _unpack_occurrences(packed: pa.Table) -> list[np.ndarray]:
    dtypes = {"hash": np.uint64, "rank": np.int64, "place": np.int32}
    return [_unpack_column(packed, name, dtype) for name, dtype in dtypes.items()]


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    sorted_block = block.sort_by([("rank", "ascending"), ("start", "ascending")])
    return pa.concat_batches(sorted_block.to_batches())


def _extract_ngrams(block: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """Return the row index, hash, document rank and word position of each n-gram."""
    hashes, offsets = hash_word_ngrams(block["words"], size)
    row_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
    positions = (
        np.arange(len(hashes)) + (block["start"].to_numpy() - offsets[:-1])[row_idx]
    )
    return (
        row_idx,
        hashes,
        block["rank"].to_numpy()[row_idx],
        positions.astype(np.int32),
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    order = values.argsort()
    group_starts, group_ends = find_group_boundaries(values[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.minimum.reduceat(order, group_starts).repeat(
        group_ends - group_starts + 1
    )
    return first_idx
