from collections import Counter

import numpy as np
import pyarrow as pa

from logmill.llm import hash_buckets
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm import brute_force


def test_finds_duplicate_hashes_within_and_across_partitions(spark):
    hash_lists = np.random.default_rng(0).integers(-3_000, 3_000, (40, 100)).tolist()
    hash_lists += [[9_000] * 500, [9_001] * 2, []]
    texts_df = make_df(
        spark, [(" ".join(map(str, hashes)),) for hashes in hash_lists], "text string"
    )

    def parse_hashes(texts: pa.Array):
        return (
            np.array(text.split(), np.int64).view(np.uint64)
            for text in texts.to_pylist()
        )

    counts = Counter(value for hashes in hash_lists for value in hashes)
    duplicates_df = hash_buckets.find_duplicate_hashes(
        texts_df.repartition(5), parse_hashes, 0.2
    )
    assert to_multiset(duplicates_df) == to_multiset(
        (value,) for value, count in counts.items() if count > 1
    )


def test_repeated_ngrams_map_to_their_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(hash_buckets, "BUCKET_HASHES", 100)
    rng = np.random.default_rng(1)
    spans = [
        (rank, start, rng.integers(0, 7, rng.integers(0, 40), np.uint32))
        for rank in [*range(30), 2**40]
        for start in (0, 100)
    ]
    first_occurrences, expected = {}, []
    for rank, start, words in spans:
        for position, ngram in enumerate(brute_force.runs(words.tolist(), 3), start):
            if first_occurrences.setdefault(ngram, (rank, position))[0] < rank:
                expected.append((rank, position, *first_occurrences[ngram]))

    def build_repeats_table(
        batch: pa.RecordBatch, repeats: hash_buckets.RepeatedNgrams
    ) -> pa.Table:
        return pa.table(repeats._asdict() | {"row": batch["rank"].take(repeats.row)})

    rows = [(rank, start, words.tobytes()) for rank, start, words in reversed(spans)]
    spans_df = make_df(spark, rows, "rank bigint, start int, words binary")
    schema = "row long, place int, origin long, origin_place int"
    assert len(expected) > 500
    assert to_multiset(
        hash_buckets.find_repeated_ngrams(
            spans_df, 1_300, 3, build_repeats_table, schema
        )
    ) == to_multiset(expected)
