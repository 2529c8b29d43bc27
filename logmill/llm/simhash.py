"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logmill.llm.documents import (
    DOC_KEY,
    select_kept_documents,
    doc_id_from_key,
    select_keyed_texts,
    text_or_empty,
)
from logmill.llm.hamming_join import find_near_pairs
from logmill.operators.graph import find_component_roots
from logmill.operators.skew import KEY_ROW_COUNT, salted_join
from logmill.sources.scratch import materialize

_HASH_SEED = 42
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words is a single shingle, and null or blank texts hash to zero.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
            packed = b"".join(
                _compute_simhash(text.as_py().split(), shingle_words)
                for text in lowercased
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text_or_empty(text))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``doc_key``.

    Groups are the connected components formed by linking fingerprints within a Hamming distance
    of ``max_distance``. The smallest document id (nulls last) becomes the ``component_id``, and
    that canonical document is marked ``kept``. Duplicate rows get the same result, texts without
    words form a regular component, and empty input returns no rows. Only distinct fingerprints
    are searched, so a large group of duplicates costs no more than one document.
    """
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        select_keyed_texts(docs).select(DOC_KEY, fingerprint), "fingerprints"
    )
    sort_key = F.struct(F.isnull(doc_id_from_key()).alias("has_no_id"), DOC_KEY)
    fingerprint_groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias(KEY_ROW_COUNT)
        ),
        "fingerprint-classes",
    )

    edges = find_near_pairs(fingerprint_groups.select("fingerprint"), max_distance)
    members = fingerprint_groups.join(
        find_component_roots(edges).toDF("fingerprint", "root"), "fingerprint"
    )
    components = materialize(
        members.groupBy("root").agg(
            F.min("first").alias("winner"), F.count("*").alias(KEY_ROW_COUNT)
        ),
        "components",
    )
    resolved_members = salted_join(
        members, components.drop(KEY_ROW_COUNT), ["root"], "inner", counts=components
    )
    canonical_keys = fingerprint_groups.join(
        resolved_members.select("fingerprint", "winner"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("winner", "first")[DOC_KEY].alias("winner"))
    return salted_join(
        doc_fingerprints,
        canonical_keys,
        ["fingerprint"],
        "inner",
        counts=fingerprint_groups,
    ).select(
        doc_id_from_key(),
        "fingerprint",
        F.col("winner.doc_id").alias("component_id"),
        (F.col("winner") == F.col(DOC_KEY)).alias("kept"),
        DOC_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving all input columns."""
    return select_kept_documents(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    if not words:
        return bytes(8)
    shifted_words = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    # Row r holds bit r of every byte. Sum at most 255 values at a time so no byte lane overflows.
    lanes = hashes >> np.arange(8, dtype=np.uint64)[:, None] & _LOW_BIT_OF_EACH_BYTE
    partial_sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    bit_counts = partial_sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1).T
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()
