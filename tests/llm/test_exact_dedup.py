import pytest
from pyspark.sql import functions as F

from logmill.llm import documents as document_sets
from logmill.llm import exact_dedup
from logmill.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from logmill.llm.queries import find_exact_duplicate_groups
from logmill.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from logmill.operators import skew
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.corpora import documents


def collect_dedup_results(groups_df) -> dict:
    return to_multiset(groups_df.select("doc_id", "keep_id", "group_size", "kept"))


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        find_exact_duplicate_groups(spark, corpus_dir),
        EXACT_DUPLICATE_GROUPS,
        corpus_dir,
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        " a b",
        "a\u00a0b",
        "A b",
        None,
        "",
        " ",
        "\n\n",
    ]
    rows = (
        group_exact_duplicates(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 8]


def test_salted_hot_keys_stay_in_separate_groups_when_all_digests_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: F.substring(content, 1, 1)
    )
    docs = spark.range(0, 900, 1, 12).selectExpr(
        "id AS doc_id", "concat('t', id % 3) AS text"
    )
    assert collect_dedup_results(
        group_exact_duplicates(docs, partitions_per_salt=2)
    ) == to_multiset((n, n % 3, 300, n < 3) for n in range(900))


EDGE_CASE_ROWS = [
    (7, "a"),
    (7, "b"),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (None, "c"),
    (None, "c"),
]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    assert collect_dedup_results(
        group_exact_duplicates(documents(spark, EDGE_CASE_ROWS), partitions_per_salt=1)
    ) == to_multiset(
        [
            (3, 3, 4, True),
            (3, 3, 4, False),
            (7, 3, 4, False),
            (None, 3, 4, False),
            (7, 7, 1, True),
        ]
        + [(None, None, 2, True), (None, None, 2, False)]
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_dedup_preserves_all_columns_with_either_join_strategy(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(document_sets, "MAX_BROADCAST_KEYS", max_broadcast)
    deduped_df = drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert to_multiset(deduped_df) == to_multiset(
        documents(spark, [(7, "b"), (3, "a"), (None, "c")])
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()
