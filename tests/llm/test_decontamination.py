import random

import numpy as np
import pytest

from logmill.llm.decontamination import (
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
    winnow,
)
from logmill.llm.queries import measure_benchmark_contamination
from logmill.llm.queries_sql import BENCHMARK_CONTAMINATION
from logmill.operators import skew
from logmill.session import session_settings
from tests.builders import make_df
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text

ITEM_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql(spark, corpus_dir):
    result = measure_benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result, BENCHMARK_CONTAMINATION, corpus_dir)


def test_winnow_selects_rightmost_min_hash_per_window_without_duplicates():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, np.arange(14), 4).tolist() == [3, 6, 8, 11, 15]


@pytest.mark.parametrize("gram", [2, 7])
def test_report_matches_brute_force_on_small_vocabulary(spark, monkeypatch, gram):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 30)
    rng = random.Random(gram)

    def make_text(size: int) -> str:
        return "".join(rng.choice(["a ", "A,", "é\n", "É-", "é_"]) for _ in range(size))

    items = [
        (n, make_text(size))
        for n, size in enumerate([0, 5, 7, 8, 9, 10, 11, *[60] * 10])
    ]
    items += [(20, "One"), (20, "two words"), (21, None), (None, "it s"), items[-1]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(90)) for _ in range(150)),
        "a " * 300,
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = documents(spark, enumerate(texts))
        benchmark_df = make_df(spark, items, ITEM_SCHEMA)
        report = to_multiset(
            build_contamination_report(docs, benchmark_df, gram=gram).drop("doc_key")
        )
    assert report == to_multiset(
        (n, *row)
        for n, row in enumerate(brute_force.measure_contamination(texts, items))
    )


def test_match_extends_to_full_span_and_nine_word_overlap_is_ignored(spark):
    item_words = make_random_text(1, 40).split()
    contaminated, near_miss = (
        f"{make_random_text(2, 5)} {' '.join(item_words[3:end])} end"
        for end in (30, 12)
    )
    docs = documents(
        spark,
        [
            (None, contaminated),
            (1, contaminated),
            (1, contaminated),
            (1, near_miss),
            (2, None),
        ],
    )
    benchmark_df = make_df(spark, [(9, " ".join(item_words))], ITEM_SCHEMA)
    spans_df = find_benchmark_overlaps(docs, benchmark_df).drop("doc_key")
    assert to_multiset(spans_df) == to_multiset([(None, 9, 5, 32), (1, 9, 5, 32)])
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert to_multiset(decontaminated_df.select("doc_id", "text")) == to_multiset(
        [(1, near_miss), (2, None)]
    )


def test_empty_inputs_report_no_contamination(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark_df = make_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert build_contamination_report(docs, benchmark_df.limit(0)).first()[:4] == (
        1,
        2,
        0,
        [],
    )
    assert build_contamination_report(docs.limit(0), benchmark_df).isEmpty()
