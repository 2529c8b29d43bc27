"""Detect benchmark contamination in training documents using winnowing.

Both sides select the k-gram with the minimum hash in every window of words (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003), so a shared window always produces a shared fingerprint. Each
fingerprint includes the context words of the windows containing it, so a hit can be extended after
the join by comparing the actual words. The result is exact, the corpus is read once, and full
texts are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
that is shorter than a window but has at least one word is treated as a single window.
"""

from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.batches import (
    Words,
    build_byte_lookup,
    split_batches,
    hash_ngrams,
    mix64,
)
from logmill.llm.bloom import BloomFilter
from logmill.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    DocumentSet,
    doc_id_from_key,
    select_keyed_texts,
)
from logmill.llm.intervals import merge_intervals
from logmill.operators.skew import count_rows_by_key, salted_join
from logmill.sources.scratch import materialize

_WORD_BYTES = build_byte_lookup(
    [*(ascii_lowercase + digits).encode(), *range(128, 256)]
)
_FINGERPRINT_SCHEMA = (
    "window int, hash long, place long, lead long, words array<string>"
)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return the word spans covered by matching windows, per document and benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, the word
    offsets ``start`` and ``end`` (exclusive), and ``doc_key``. Null texts have no words, and
    duplicate rows on either side are ignored. ``gram`` affects only the number of candidates.
    """
    _, hits = _find_verified_hits(docs, benchmark, window, gram)
    spans = merge_intervals(hits, [DOC_KEY, "item_id"])
    return spans.select(doc_id_from_key(), "item_id", "start", "end", DOC_KEY)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``doc_key`` for each input row.

    ``n_hit`` counts the words in any span from ``find_benchmark_overlaps``, and ``item_ids`` is the
    sorted list of matching items. Items with a null id count towards ``n_hit`` but are not listed.
    An empty benchmark produces no hits, and empty ``docs`` produces no rows.
    """
    word_counts, hits = _find_verified_hits(docs, benchmark, window, gram)
    spans = merge_intervals(hits, [DOC_KEY], F.collect_set("item_id").alias("item_ids"))
    totals = spans.groupBy(DOC_KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return word_counts.join(totals, DOC_KEY, "left").select(
        doc_id_from_key(),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        DOC_KEY,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop the documents that ``find_benchmark_overlaps`` matches, preserving all columns."""
    _, hits = _find_verified_hits(docs, benchmark, window, gram)
    return DocumentSet(hits).remove_from(docs)


def winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    count = len(hashes) - width + 1
    min_hashes = hashes[:count]
    min_offsets = np.zeros(max(count, 0), np.int32)
    for offset in range(1, width if len(starts) else 0):
        shifted = hashes[offset : offset + count]
        min_offsets = np.maximum(
            min_offsets, (shifted <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted)
    positions = starts + min_offsets[starts]
    return positions[np.diff(positions, prepend=-1) > 0]


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of each row and the verified hits, which may overlap."""
    if min(window, gram) < 1:
        raise ValueError("A window and a k-gram have at least one word")
    item_fingerprints = materialize(
        _fingerprint_benchmark_items(benchmark, window, gram), "item-fingerprints"
    )
    probed_docs = materialize(
        _probe_bloom_filter(docs, item_fingerprints, gram), "document-fingerprints"
    )
    doc_fingerprints = probed_docs.select(DOC_KEY, F.inline("fingerprints"))
    join_keys = ["window", "hash"]
    candidates = salted_join(
        doc_fingerprints,
        item_fingerprints,
        join_keys,
        "inner",
        counts=count_rows_by_key(doc_fingerprints, join_keys),
    )

    def split_context(words_col: str, lead_col: str) -> tuple[Column, Column]:
        return F.reverse(F.slice(words_col, 1, lead_col)), F.slice(
            words_col, F.col(lead_col) + 1, window
        )

    left_length, right_length = map(
        _common_prefix_length,
        split_context("words", "lead"),
        split_context("item", "item_lead"),
    )
    hits = candidates.withColumns(
        {"start": F.col("place") - left_length, "end": F.col("place") + right_length}
    )
    hits = hits.filter(F.col("end") - F.col("start") >= F.col("window"))
    return probed_docs.select(DOC_KEY, "n_words"), hits.select(
        DOC_KEY, "item_id", "start", "end"
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(pc.ascii_lower(batch["text"]), _WORD_BYTES)
            window_sizes = np.minimum(words.counts, window)
            for size in np.unique(window_sizes[window_sizes > 0]):
                row_indices, fingerprints = _compute_fingerprints(
                    words, window_sizes == size, int(size), gram
                )
                yield fingerprints.append_column(
                    "item_id", batch["item_id"].take(row_indices)
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select("item_id", "text")
        .filter(F.isnotnull("text"))
        .mapInArrow(fingerprint_batches, f"{_FINGERPRINT_SCHEMA}, item_id {id_type}")
        .withColumnsRenamed({"words": "item", "lead": "item_lead"})
        .drop("place")
        .distinct()
    )


def _probe_bloom_filter(
    docs: DataFrame, item_fingerprints: DataFrame, gram: int
) -> DataFrame:
    """Winnow each document at every window size and keep fingerprints that pass a Bloom filter."""
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_fingerprints, "hash")
    )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(pc.ascii_lower(batch["text"]), _WORD_BYTES)
            all_rows = np.ones(len(batch), bool)
            results = [
                _compute_fingerprints(
                    words, all_rows, size, gram, bloom_broadcast.value
                )
                for size in window_sizes or [1]
            ]
            row_indices = np.concatenate([indices for indices, _ in results])
            order = np.argsort(row_indices, kind="stable")
            fingerprints = pa.ListArray.from_arrays(
                np.searchsorted(row_indices[order], np.arange(len(batch) + 1)).astype(
                    np.int32
                ),
                pa.concat_arrays(
                    [records.to_struct_array() for _, records in results]
                ).take(order),
            )
            columns = [batch[DOC_KEY], words.counts, fingerprints]
            yield pa.record_batch(columns, [DOC_KEY, "n_words", "fingerprints"])

    schema = f"{DOC_KEY} {DOC_KEY_TYPE}, n_words long, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>"
    return select_keyed_texts(docs).mapInArrow(probe_batches, schema)


def _compute_fingerprints(
    words: Words,
    row_mask: np.ndarray,
    window: int,
    gram: int,
    bloom_filter: BloomFilter | None = None,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Fingerprint the texts selected by ``row_mask``, returning row indices and fingerprints.

    A fingerprint's k-gram starts at word ``place`` of its text and index ``lead`` of its ``words``.
    """
    gram = min(gram, window)
    remaining_words = np.repeat(words.first[1:] * row_mask, words.counts) - np.arange(
        len(words.starts)
    )
    gram_hashes = hash_ngrams(words.hashes, gram)
    positions = winnow(
        gram_hashes, np.flatnonzero(remaining_words >= window), window - gram + 1
    )
    # Minimum hashes are biased towards zero, so rehash them to restore a uniform distribution.
    hashes = mix64(gram_hashes[positions])
    if bloom_filter:
        is_candidate = bloom_filter.may_contain(hashes)
        positions = positions[is_candidate]
        hashes = hashes[is_candidate]
    row_indices = np.searchsorted(words.first, positions, "right") - 1
    positions_in_text = positions - words.first[row_indices]
    left_context_sizes = np.minimum(positions_in_text, window - gram)
    return row_indices, pa.record_batch(
        {
            "window": np.full(len(positions), window, np.int32),
            "hash": hashes.view(np.int64),
            "place": positions_in_text,
            "lead": left_context_sizes,
            "words": words.runs(
                positions - left_context_sizes,
                left_context_sizes + np.minimum(remaining_words[positions], window),
            ),
        }
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1
