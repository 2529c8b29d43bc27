import pytest
from pyspark.sql import functions as F

from logmill.operators import skew
from logmill.operators.groups import top_n_per_group
from logmill.operators.layout import cluster_by, repartition_with_salt
from logmill.operators.skew import count_rows_by_key, salted_join
from logmill.session import session_settings
from tests.builders import make_df, get_physical_plan
from tests.comparison import to_multiset


@pytest.fixture
def unaided(spark):
    """Disable automatic broadcast joins and AQE so only the operator under test mitigates skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key: int | None):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, 200_000, numPartitions=10).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    left_keys = (
        ["hot"] * 20
        + ["lonely"] * 9
        + ["warm"] * 5
        + [None] * 4
        + ["cold", "left only"]
    )
    left_df = make_df(
        spark, [(n % 3, key) for n, key in enumerate(left_keys)], "a int, key string"
    )
    right_keys = ["hot", "hot", "warm", "cold", "right only", None, None]
    right_df = make_df(spark, enumerate(right_keys), "b int, key string")
    joined_df = salted_join(
        left_df.repartition(4),
        right_df,
        ["key"],
        how,
        counts=count_rows_by_key(left_df, ["key"]),
    )
    assert joined_df.columns[:2] == left_df.columns
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(right_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("hot", [0, None])
def test_salted_join_distributes_hot_or_null_key_across_partitions(spark, unaided, hot):
    left_df = make_skewed_df(spark, hot)
    right_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    assert largest_partition_share(left_df.join(right_df, "key", "left")) > 0.5
    salted_df = salted_join(
        left_df, right_df, ["key"], "left", counts=count_rows_by_key(left_df, ["key"])
    )
    assert largest_partition_share(salted_df) < 0.2


def test_cluster_by_splits_hot_key_across_sorted_partitions(spark, unaided):
    clustered_df = cluster_by(make_skewed_df(spark, 0), ["key"])
    assert largest_partition_share(clustered_df) < 0.2
    keys = clustered_df.toArrow()["key"].to_pylist()
    assert keys == sorted(keys)


def test_repartition_with_salt_distributes_hot_key_evenly(spark, unaided):
    salted_df = repartition_with_salt(make_skewed_df(spark, 0), "key")
    counts = dict(salted_df.filter("key = 0").groupBy("salt").count().collect())
    assert sorted(counts) == list(range(10))
    assert all(9_500 < count < 10_500 for count in counts.values())
    assert largest_partition_share(salted_df) < 0.2


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(make_skewed_df(spark, 0), ["key"], ["id"], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
