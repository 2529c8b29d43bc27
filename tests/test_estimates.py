"""Test sketches and sampling against exact results."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logmill.operators.groups import sample_per_group
from logmill.operators.sketches import (
    build_bloom_filter,
    find_frequent_values,
    might_contain,
)
from logmill.plans.estimates import estimate_active_users, build_daily_user_sketches
from logmill.queries import estimates, quality
from logmill.queries.quality_sql import CLEAN_RAW_LOGS, RULE_VIOLATIONS
from logmill.queries.record_sql import PARSED_TIMESTAMP_EXPR
from logmill.sources.parquet import write_parquet
from tests.builders import Log, make_df
from tests.comparison import assert_matches_sql, to_multiset, connect


@pytest.fixture(scope="module")
def data_dir(datasets) -> str:
    return f"{datasets}/sf0.01"


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_reference_sql(
        data_dir,
        """SELECT period, date_trunc(period, timestamp)::DATE, region, count(*),
            count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM stored_logs)
        GROUP BY ALL""",
    )
    estimated_users = {
        row[:4]: row.users
        for row in estimates.approx_active_users(spark, data_dir).collect()
    }
    assert len(estimated_users) == len(exact_rows)
    for *group, user_count in exact_rows:
        assert estimated_users[tuple(group)] == pytest.approx(user_count, rel=0.05)


def test_sketch_has_bounded_size_and_counts_empty_user_id(spark):
    base_df = make_df(spark, [Log(user_id="").stored()], "stored_logs")
    many_users_df = base_df.withColumns(
        {"region": F.lit("US"), "user_id": F.expr("sequence(1, 300000)")}
    )
    many_users_df = many_users_df.withColumn(
        "user_id", F.explode(F.col("user_id").cast("array<string>"))
    )
    sketches_df = build_daily_user_sketches(base_df.unionByName(many_users_df))
    assert all(len(row.user_sketch) < 40_000 for row in sketches_df.collect())
    users_by_region = {
        row.region: row.users for row in estimate_active_users(sketches_df).collect()
    }
    assert users_by_region == {"IN": 1, "US": pytest.approx(300_000, rel=0.02)}


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = run_reference_sql(
        data_dir,
        f"""SELECT received_at::DATE, region, list((epoch_us(received_at) - epoch_us({PARSED_TIMESTAMP_EXPR})) / 1e6)
        FROM log_feed WHERE {PARSED_TIMESTAMP_EXPR} IS NOT NULL GROUP BY ALL""",
    )
    delays = {(day, region): sorted(seconds) for day, region, seconds in exact_rows}
    rows = estimates.approx_arrival_delay(spark, data_dir).collect()
    assert {row[:2]: row.deliveries for row in rows} == {
        key: len(v) for key, v in delays.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            low, high = (
                delays[row[:2]][math.ceil((quantile + rank_error) * row.deliveries) - 1]
                for rank_error in (-0.005, 0.005)
            )
            assert low - 0.001 <= estimate <= high + 0.001


def test_frequent_values_include_null_and_values_at_threshold(spark):
    values = (
        [None] * 20 + ["at"] * 10 + ["below"] * 9 + [f"rare {n}" for n in range(961)]
    )
    df = make_df(spark, [(value, "same") for value in values], "a string, b string")
    expected = [("a", None, 20), ("a", "at", 10), ("b", "same", 1000)]
    assert to_multiset(find_frequent_values(df, ["a", "b"], percent=1)) == to_multiset(
        expected
    )


def test_known_id_screen_has_no_false_negatives(spark, data_dir):
    is_stored_by_id = dict(
        run_reference_sql(
            data_dir,
            """SELECT log_id, (log_id IN (SELECT log_id FROM stored_logs)) IS TRUE
            FROM log_feed WHERE log_id IS NOT NULL""",
        )
    )
    predictions = estimates.approx_known_id_screen(spark, data_dir).collect()
    assert sorted(row.log_id for row in predictions) == sorted(is_stored_by_id)
    confusion_matrix = Counter(
        (is_stored_by_id[log_id], predicted) for log_id, predicted in predictions
    )
    assert confusion_matrix[True, True] == sum(is_stored_by_id.values()) > 0
    assert confusion_matrix[False, True] < 0.02 * confusion_matrix[False, False]


def test_bloom_filter_is_smaller_than_input_and_handles_empty_input(spark, tmp_path):
    def get_size_bytes(directory: Path) -> int:
        return sum(file.stat().st_size for file in directory.glob("*.parquet"))

    ids_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).substr(1, 12).alias("id")
    )
    stored_df = write_parquet(ids_df, str(tmp_path / "ids"))
    write_parquet(build_bloom_filter(stored_df, "id"), str(tmp_path / "bloom"))
    assert get_size_bytes(tmp_path / "bloom") < get_size_bytes(tmp_path / "ids") / 3
    result_df = might_contain(
        ids_df, "id", build_bloom_filter(ids_df.limit(0), "id"), "maybe"
    )
    assert result_df.select("maybe").distinct().collect() == [(False,)]


def test_review_sample_has_up_to_fifty_distinct_violations_per_rule(spark, data_dir):
    violations = set(run_reference_sql(data_dir, RULE_VIOLATIONS))
    sample = quality.quarantine_review_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and set(sample) <= violations
    expected_sizes = {
        rule: min(size, 50)
        for rule, size in Counter(row[0] for row in violations).items()
    }
    assert Counter(row.rule for row in sample) == expected_sizes


def test_sampling_is_deterministic_and_unbiased_by_duplicates(spark):
    records = [(group, value) for group in range(400) for value in [0] * 10 + [1, 2, 3]]

    def draw_sample(rows: list[tuple], seed: int) -> Counter:
        return to_multiset(
            sample_per_group(make_df(spark, rows, "g int, value int"), ["g"], 1, seed)
        )

    sample = draw_sample(records, 42)
    assert sample == draw_sample(records[::-1], 42) != draw_sample(records, 43)
    assert all(
        70 < count < 130 for count in Counter(value for _, value in sample).values()
    )


def test_salting_preserves_clean_rows_and_distributes_hot_key(spark, data_dir):
    salted_df = quality.salted_user_spread(spark, data_dir)
    assert_matches_sql(salted_df.drop("salt"), CLEAN_RAW_LOGS, data_dir)
    salted_keys = salted_df.select("user_id", "salt").collect()
    [(hot_key, row_count)] = Counter(user for user, _ in salted_keys).most_common(1)
    salt_counts = Counter(salt for user, salt in salted_keys if user == hot_key)
    assert sorted(salt_counts) == list(range(10))
    assert all(0.04 <= count / row_count <= 0.16 for count in salt_counts.values())
