import random

import pytest

from logmill.llm.hamming_join import find_near_pairs
from logmill.llm.queries import find_near_duplicate_groups
from logmill.llm.simhash import drop_near_duplicates, group_near_duplicates
from logmill.operators import skew
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import documents, make_random_text


def test_fingerprints_and_groups_match_brute_force(spark, corpus_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.find_connected_components(fingerprints)
    assert to_multiset(find_near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def test_grouping_is_transitive_and_does_not_split_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    words = make_random_text(1, 700).split()
    texts = {n: " ".join(words[n : n + 600]) for n in range(100)}
    texts |= dict.fromkeys(range(100, 160), texts[50].upper())
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = brute_force.find_connected_components(fingerprints)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2 for a, b in expected.items()
    )
    groups_df = group_near_duplicates(documents(spark, texts.items()))
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        expected.items()
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(1, 1_024), (2, 1_024), (2, 40), (5, 1_024)]
)
def test_finds_all_near_pairs_with_skewed_buckets(spark, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for centre, bits in [(rng.getrandbits(64), range(64)), (0, range(32, 64))]
        for _ in range(150)
    }
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    pairs_df = find_near_pairs(
        make_df(spark, zip(signed_fingerprints), "fingerprint bigint"),
        distance,
        bucket_size,
    )
    assert to_multiset(pairs_df) == to_multiset(
        brute_force.near_pairs(signed_fingerprints, distance)
    )


def test_keeps_one_row_per_group_with_duplicates_blank_texts_and_null_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A  b"),
        (5, "A  b"),
        (5, "other"),
        (7, None),
        (8, " "),
        (None, "z"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[3:5], rows[6]]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
