"""Tiles over variants of one text. Every text here is made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logmill.llm import tile_matches, tiles
from logmill.llm.alignment import similar_ranges
from logmill.llm.batches import hash_ngrams
from logmill.llm.documents import DOC_KEY_TYPE
from logmill.llm.passage_search import PassageSearchConfig
from tests.builders import make_df


def test_tiles_cover_each_pair_once_without_a_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_WORDS", 8_000)
    monkeypatch.setattr(tiles, "SHARD_MEETINGS", 8_000)
    n_docs = 200
    windows_df = make_df(
        spark,
        [((n, n), n, 7, 0, 30, 10, [0, 1]) for n in range(n_docs)],
        f"doc_key {DOC_KEY_TYPE}, rank long, hash long, first int, centre int, last int, "
        "origins array<long>",
    )
    sources_df = windows_df.selectExpr(
        "doc_key source_key",
        "rank",
        "hash",
        "centre low",
        "centre high",
        "origins source_origins",
    )
    known_matches_df = windows_df.selectExpr("doc_key", "0 as start", "50 as `end`")
    target_spans_df = tiles.open_stretches(
        windows_df, known_matches_df, PassageSearchConfig()
    )
    tiled_spans_df = tiles.assign_spans_to_tiles(
        target_spans_df, sources_df, windows_df.select("hash").distinct()
    )
    rows = tiled_spans_df.withColumn("tile", F.explode("shards")).collect()

    colocated_pairs = [
        (target.rank, source.rank)
        for target in rows
        if target.windows
        for source in rows
        if source.holdings
        and (source.block, source.tile) == (target.block, target.tile)
    ]
    assert sorted(colocated_pairs) == [
        (i, j) for i in range(n_docs) for j in range(n_docs)
    ]
    assert len({(row.block, row.tile) for row in rows}) > 4
    assert len(rows) < 10 * n_docs


@pytest.mark.parametrize("period", [150, 60, 7])
def test_candidate_pruning_preserves_maximal_matches(period, monkeypatch):
    monkeypatch.setattr(tile_matches, "STEP_SIZE", 500)
    rng, variants = random.Random(period), []
    for _ in range(60):
        words = [position % period for position in range(150)]
        for position in rng.sample(range(140), rng.randrange(1, 7)):
            words[position : position + 1] = rng.choices(
                range(1_000, 9_000), k=rng.randrange(3)
            )
        variants.append(np.array(words, np.uint32))

    window = {"first": 0, "centre": 0, "last": 150}
    target_fields = {
        "windows": [window | {"links": [n]} for n in (1, 2)],
        "holdings": None,
    }
    source_fields = {
        "windows": None,
        "holdings": [{"link": n, "low": 0, "high": 0} for n in (1, 2)],
    }
    common_fields = {"start": 0, "known": [{"start": 20, "end": 90}]}
    tile = pa.Table.from_pylist(
        [
            {"doc_key": rank, "rank": rank, "words": words.tobytes()}
            | common_fields
            | side_fields
            for rank, words in enumerate(variants)
            for side_fields in (target_fields, source_fields)
        ]
    )
    alignment_calls = []

    def align_and_record(*args):
        alignment_calls.append(args)
        return similar_ranges(*args)

    def select_maximal_matches(matches) -> list[tuple]:
        maximal_matches, max_end_by_rank = [], {}
        known_matches = [(rank, -1, 20, 90) for rank in range(len(variants))]
        for match in sorted(
            [*known_matches, *matches], key=lambda m: (m[0], m[2], -m[3], m[1])
        ):
            if match[3] > max_end_by_rank.get(match[0], 0):
                max_end_by_rank[match[0]] = match[3]
                maximal_matches.append(match)
        return maximal_matches

    monkeypatch.setattr(tile_matches, "similar_ranges", align_and_record)
    actual = tile_matches.find_tile_matches(tile, PassageSearchConfig()).to_pylist()
    shingles = [hash_ngrams(words, 5) for words in variants]
    pairs = [
        (rank, source_rank)
        for rank in range(len(variants))
        for source_rank in range(rank)
    ]
    expected = select_maximal_matches(
        (
            rank,
            source_rank,
            m.start,
            m.end + 4,
            m.source_start,
            m.source_end + 4,
            m.similarity,
        )
        for rank, source_rank in pairs
        for m in similar_ranges(shingles[rank], shingles[source_rank], 46, 0.8)
    )
    assert select_maximal_matches(tuple(row.values()) for row in actual) == expected
    assert len(expected) > len(variants) + 10
    assert period < 150 or len(alignment_calls) < len(pairs) / 4
