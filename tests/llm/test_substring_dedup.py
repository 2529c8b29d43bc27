import time

import numpy as np
import pyarrow as pa
import pytest

from logmill.llm.alignment import find_candidate_ranges, similar_ranges
from logmill.llm.batches import Words
from logmill.llm.compact_windows import generate_compact_windows
from logmill.llm.queries import deduplicate_passages
from logmill.llm.substring_dedup import remove_repeated_passages, find_repeated_passages
from logmill.operators import skew
from tests.comparison import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import write_dataset, documents, make_random_text


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "edit" if n in positions else word for n, word in enumerate(text.split())
    )


def get_removed_ranges(spark, texts: list[str]) -> list[list[tuple[int, int]]]:
    rows = (
        remove_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.removed)) for row in rows]


@pytest.mark.parametrize(
    "text", [make_random_text(1, 400), "a b c " * 130, "a " * 400], ids=lambda t: t[:5]
)
def test_each_passage_maps_to_one_window_with_matching_min_hash(text):
    words = text.split()
    passages = [" ".join(ngram) for ngram in brute_force.runs(words, 50)]
    for windows in generate_compact_windows(
        Words.of(pa.array(["too short", text, *passages])), 5, 46, 3
    ):
        passage_hashes = {
            row - 2: min_hash for row, min_hash, *_ in zip(*windows) if row >= 2
        }
        window_hashes = [
            (start, min_hash)
            for row, min_hash, first, _, last in zip(*windows)
            for start in range(first, last + 1)
            if row < 2
        ]
        assert sorted(window_hashes) == sorted(passage_hashes.items())
        assert np.count_nonzero(windows.row == 1) < 4 * len(words) / 46


def test_alignment_tolerates_small_edits_but_splits_at_inserted_paragraph():
    source = np.arange(300, dtype=np.uint64)
    shingles = np.r_[
        1_000:1_020, 0:50, 2_000:2_005, 55:150, 3_000:3_030, 150:300
    ].astype(np.uint64)
    assert list(similar_ranges(shingles, source, 46, 0.8)) == [
        (20, 170, 0, 150, 145 / 155),
        (200, 350, 150, 300, 1.0),
    ]


@pytest.mark.parametrize("size, expected", [(46, [(5, 51, 10, 56, 1.0)]), (45, [])])
def test_contiguous_match_requires_minimum_length(size, expected):
    source = np.arange(100, dtype=np.uint64)
    shingles = np.r_[1_000:1_005, 10 : 10 + size, 2_000:2_005].astype(np.uint64)
    assert list(similar_ranges(shingles, source, 46, 0.8)) == expected
    assert list(similar_ranges(source, source, 46, 0.8)) == [(0, 100, 0, 100, 1.0)]


def test_finds_near_duplicate_prefix_when_longer_ranges_are_below_threshold():
    passage = make_random_text(1, 89)
    line = make_random_text(2, 45)
    shingle_ids = {}
    target_words, source_words = (
        " ".join([text, *(f"{first_line_number + n} {line}" for n in range(5))]).split()
        for text, first_line_number in ((replace_words(passage, 44), 10), (passage, 20))
    )
    shingles = (
        np.array(
            [
                shingle_ids.setdefault(ngram, len(shingle_ids))
                for ngram in brute_force.runs(words, 5)
            ]
        )
        for words in (target_words, source_words)
    )
    ends = range(89, len(target_words) + 1, 46)
    scores = {
        end: brute_force.jaccard(target_words[:end], source_words[:end]) for end in ends
    }
    end = max(end for end in ends if scores[end] >= 0.8)
    assert end < ends[-2]
    assert list(similar_ranges(*shingles, 46, 0.8))[:1] == [
        (0, end - 4, 0, end - 4, scores[end])
    ]


def test_near_duplicate_ranges_can_overlap():
    source = np.arange(70, dtype=np.uint64)
    shingles = np.r_[0:10, 1_000:1_005, 15:55, 2_000:2_005, 60:70].astype(np.uint64)
    assert list(similar_ranges(shingles, source, 46, 0.8)) == [
        (0, 55, 0, 55, 50 / 60),
        (15, 70, 15, 70, 50 / 60),
    ]


def test_repetitive_passage_does_not_match_on_a_single_shared_shingle():
    source = np.r_[7, 100:200].astype(np.uint64)
    assert not list(similar_ranges(np.full(60, 7, np.uint64), source, 46, 0.8))


def test_passages_meet_similarity_threshold_and_cover_all_exact_duplicates(
    spark, texts
):
    words_by_doc = {
        doc_id: brute_force.split_words(text) for doc_id, text in texts.items()
    }
    passages = find_repeated_passages(documents(spark, texts.items())).collect()
    removed_positions = set()
    for row in passages:
        doc_id, source_id = row.doc_key.doc_id, row.source_key.doc_id
        source_words = words_by_doc[source_id][row.source_start : row.source_end]
        assert source_id < doc_id and row.end - row.start >= 50
        similarity = brute_force.jaccard(
            words_by_doc[doc_id][row.start : row.end], source_words
        )
        assert similarity == row.similarity >= 0.8
        removed_positions.update(
            (doc_id, position) for position in range(row.start, row.end)
        )
    duplicate_starts = brute_force.find_duplicate_ngram_starts(texts, 50)
    assert len(duplicate_starts) > 10
    for doc_id, starts in duplicate_starts.items():
        assert {
            (doc_id, start + offset) for start in starts for offset in range(50)
        } <= removed_positions


def test_removes_injected_duplicates_and_keeps_first_occurrences_and_near_misses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    frequent = make_random_text(-1, 50)
    unedited = make_random_text(-2, 89)
    fragmented = make_random_text(-3, 52)
    too_short = make_random_text(-4, 49)
    fragments = [" ".join(fragmented.split()[start : start + 40]) for start in (0, 12)]
    retained = [
        *fragments,
        frequent,
        unedited,
        fragmented,
        too_short,
        too_short,
        replace_words(unedited, 15, 30, 45, 60, 75),
    ]
    duplicates = [
        fragmented,
        replace_words(unedited, 44),
        frequent.upper(),
        *[frequent] * 30,
    ]
    passages = enumerate(retained + duplicates)
    texts = [
        f"{make_random_text(10 + n, 30)}\n{passage} {make_random_text(100 + n, 9)}"
        for n, passage in passages
    ]
    data_dir = write_dataset(tmp_path, documents=documents(spark, enumerate(texts)))
    rows = deduplicate_passages(spark, data_dir).orderBy("doc_id").collect()

    n_retained = len(retained)
    assert [row.text for row in rows[:n_retained]] == texts[:n_retained]
    assert [row.doc_id for row in rows[:n_retained] if row.has_repeat] == [2, 3, 4]
    for row, text, passage in zip(
        rows[n_retained:], texts[n_retained:], duplicates, strict=True
    ):
        assert (row.text, row.n_removed_words) == (
            text.replace(f"{passage} ", ""),
            len(passage.split()),
        )
    assert [row.source_ids for row in rows[n_retained:]] == [[4], [3]] + [[2]] * 31


def test_finds_exact_duplicate_overlapping_a_removed_passage(spark):
    texts, expected = [], []
    for n in range(0, 80, 10):
        passage = make_random_text(n, 80)
        tail = make_random_text(n + 1, 10)
        overlap = " ".join([*passage.split()[-45:], tail])
        texts += [
            passage,
            f"{passage} {tail}",
            f"{make_random_text(n + 2, 20)} {overlap}",
        ]
        expected += [[], [(0, 80)], [(20, 75)]]
        texts += [f"{passage} {tail} {make_random_text(n + 3, 5)}"]
        expected += [[(0, 90)]]
    assert get_removed_ranges(spark, texts) == expected


def test_finds_near_duplicates_despite_earlier_fragments_and_variants(spark):
    texts, expected = [], []
    for n in range(9):
        passage = make_random_text(n, 89)
        head = " ".join(passage.split()[:44])
        tail = " ".join(passage.split()[45:])
        retained = [
            [head, tail, passage],
            [
                replace_words(passage, 20, 32, 44, 56, 68).replace("edit", "other"),
                passage,
            ],
            [
                f"{tail} {make_random_text(100 + n, 200)} {head} {make_random_text(200 + n, 200)} {passage}"
            ],
        ][n % 3]
        duplicates = [
            replace_words(passage, 44).replace("edit", f"edit{k}")
            for k in range(1 if n else 200)
        ]
        texts += retained + duplicates
        expected += [[]] * len(retained) + [[(0, 89)]] * len(duplicates)
    assert get_removed_ranges(spark, texts) == expected


def test_candidate_ranges_cover_all_matches_and_exclude_short_overlaps():
    rng, match_count = np.random.default_rng(0), 0
    for _ in range(300):
        source = np.resize(np.arange(rng.integers(10, 150), dtype=np.uint64), 150)
        shingles = source.copy()
        shingles[rng.integers(0, 150, 20)] = rng.integers(1_000, 1_020, 20)
        candidates = list(
            find_candidate_ranges(shingles, np.flatnonzero(shingles < 1_000), 46, 0.8)
        )
        for match in similar_ranges(shingles, source, 46, 0.8):
            assert any(
                start <= match.start and match.end <= end for start, end in candidates
            )
            match_count += 1
    assert match_count > 100
    assert not list(
        find_candidate_ranges(np.arange(200), np.r_[50:90, 110:115], 46, 0.8)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(
    spark, monkeypatch
):
    monkeypatch.setattr("logmill.llm.documents.MAX_BROADCAST_KEYS", 0)
    text = make_random_text(1, 60)
    rows = [(None, text), (1, text), (1, text), (2, None), (3, "a " * 200)]
    deduped_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(None, ""), (1, text), (1, text), (2, ""), rows[-1]]
    )


def test_search_cleans_up_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[str]:
        return {
            name
            for name in disk_block_manager.getAllFiles().mkString(",").split(",")
            if "shuffle_" in name
        }

    initial_files = list_shuffle_files()
    passage = make_random_text(1, 60)
    passages_df = find_repeated_passages(
        documents(spark, [(1, passage), (2, f"new {passage}")])
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert to_multiset(
        passages_df.select("doc_key.doc_id", "start", "end")
    ) == to_multiset([(2, 1, 61)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
