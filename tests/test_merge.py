import pytest
from logmill.operators.compare import subtract_distinct
from tests.builders import make_df
from tests.comparison import to_multiset

SCHEMA = "value string, key string"


def test_subtract_distinct_matches_columns_by_name_and_is_null_safe(spark):
    left_df = make_df(
        spark, [("a", None), ("a", None), ("a", ""), ("a", ""), (None, "a")], SCHEMA
    )
    right_df = make_df(spark, [(None, "a")], "key string, value string")
    assert to_multiset(subtract_distinct(left_df, right_df)) == to_multiset(
        [("a", ""), (None, "a")]
    )
    assert subtract_distinct(left_df, left_df).isEmpty()
