import pytest
from pyspark.sql import functions as F

from logmill.llm import key_screen
from logmill.llm.documents import DocumentSet, select_keyed_texts
from logmill.llm.key_screen import KeyBitmapFilter
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

JOIN_STRATEGY_LIMITS = {
    "broadcast": (1_000, 1_000),
    "screened": (0, 1_000),
    "shuffled": (0, 0),
}


def set_limits(monkeypatch, max_broadcast_keys: int, max_screened_keys: int) -> None:
    monkeypatch.setattr("logmill.llm.documents.MAX_BROADCAST_KEYS", max_broadcast_keys)
    monkeypatch.setattr("logmill.llm.documents.MAX_SCREENED_KEYS", max_screened_keys)


@pytest.mark.parametrize("plan", JOIN_STRATEGY_LIMITS)
def test_document_set_filters_consistently_across_join_strategies(
    spark, monkeypatch, plan
):
    set_limits(monkeypatch, *JOIN_STRATEGY_LIMITS[plan])
    member_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    non_member_rows = [(0, "same id"), (None, None), (51, "twice"), (51, "twice")]
    members_df = documents(spark, member_rows)
    non_members_df = documents(spark, non_member_rows)
    docs = members_df.union(non_members_df)
    doc_set = DocumentSet(select_keyed_texts(members_df))

    assert to_multiset(doc_set.select_from(docs)) == to_multiset(members_df)
    assert to_multiset(doc_set.remove_from(docs)) == to_multiset(non_members_df)
    assert to_multiset(doc_set.select_from(doc_set.thin_out(docs))) == to_multiset(
        members_df
    )
    assert doc_set.remove_from(docs).dtypes == docs.dtypes
    assert doc_set.remove_from(documents(spark, [])).isEmpty()


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(110_000)
    bitmap_filter = KeyBitmapFilter(spark.range(10_000), "id", 10_000)
    true_positives, passed_count = (
        bitmap_filter.passed(df)
        .agg(F.count_if(F.col("id") < 10_000), F.count("*"))
        .first()
    )
    assert true_positives == 10_000 and passed_count - true_positives < 2_000
    assert bitmap_filter.stopped(df).count() == 110_000 - passed_count


def test_document_set_excludes_bitmap_filter_false_positives(spark, monkeypatch):
    set_limits(monkeypatch, 0, 50_000)
    monkeypatch.setattr(key_screen, "MAX_BLOCKS", 1)
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    doc_set = DocumentSet(select_keyed_texts(docs.filter("doc_id < 20000")))

    def get_id_range_and_count(df):
        return tuple(df.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first())

    assert 25_000 < doc_set.thin_out(docs).count() < 35_000
    assert get_id_range_and_count(doc_set.select_from(docs)) == (0, 19_999, 20_000)
    assert get_id_range_and_count(doc_set.remove_from(docs)) == (20_000, 39_999, 20_000)
