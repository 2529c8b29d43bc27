from datetime import datetime, timedelta

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from logmill.operators.rules import NotAfter, NotNull, Unique, build_rules_from_config
from logmill.operators.validation import (
    clean_and_align,
    clean_rows,
    get_distinct_valid_rows,
    find_rule_violations,
    tag,
)
from logmill.plans.cleaning import (
    clean_logs,
    compute_control_counts,
    fill_defaults,
    parse_timestamp,
)
from logmill.record import LOG_FIELDS, current_run_time, build_log_rules
from tests.builders import RUN_TIME, Log, make_df, get_physical_plan
from tests.comparison import to_multiset
from tests.odd_rows import RAW, VALIDATION_CASES

RULES = {rule.name: rule for rule in build_log_rules(RUN_TIME)}


@pytest.mark.parametrize(
    ("rule", "column", "offending", "sound"),
    [
        ("null_user_id", "user_id", [None], ["", " "]),
        ("null_status", "status", [None], ["", "unknown"]),
        (
            "invalid_status",
            "status",
            ["unknown", "", "failed "],
            ["success", "failed", None],
        ),
        ("invalid_timestamp", "timestamp", ["invalid", None], ["2099-01-01T00:00:00Z"]),
        ("future_timestamp", "timestamp", ["2024-06-01T01:00:00Z"], ["invalid", None]),
        ("missing_ip", "ip_address", [None, "", " "], ["x", "\t"]),
        ("empty_action", "action", [None, "", " "], [" view", "\n"]),
        (
            "invalid_region",
            "region",
            ["XX", "null", ""],
            ["IN", "US", "EU", "AU", None],
        ),
        ("invalid_version", "version", ["vX", "1.0", "v1"], ["v02.10", None]),
        ("duplicate_log_id", "log_id", ["a", "a", "", ""], ["A", None, None]),
    ],
)
def test_each_rule_detects_violations_in_isolation(
    spark, rule, column, offending, sound
):
    df = make_df(spark, enumerate(offending + sound), f"number int, {column} string")
    assert to_multiset(find_rule_violations(df, RULES[rule])) == to_multiset(
        enumerate(offending)
    )


def test_rows_are_tagged_with_all_failed_rules(spark):
    tagged_df = tag(make_df(spark, RAW), build_log_rules(RUN_TIME))
    assert to_multiset(tagged_df) == to_multiset(
        (*record, failed_rules) for record, failed_rules in VALIDATION_CASES
    )


def test_parsed_and_raw_timestamps_give_same_validation_results(spark):
    tagged_df = tag(parse_timestamp(make_df(spark, RAW)), build_log_rules(RUN_TIME))
    expected = [
        (record.log_id, failed_rules) for record, failed_rules in VALIDATION_CASES
    ]
    assert to_multiset(tagged_df.select("log_id", "failed_rules")) == to_multiset(
        expected
    )


def test_cleaning_is_independent_of_row_and_column_order(spark):
    reordered_df = (
        make_df(spark, reversed(RAW)).select(*sorted(LOG_FIELDS)).repartition(3)
    )
    expected = {
        record.parsed() for record, failed_rules in VALIDATION_CASES if not failed_rules
    }
    assert to_multiset(clean_logs(reordered_df, RUN_TIME)) == to_multiset(expected)


def test_cleaning_uses_one_scan_and_one_shuffle(spark, datasets):
    raw_df = spark.read.parquet(f"{datasets}/sf0.001/raw_logs.parquet")
    plan = get_physical_plan(clean_logs(raw_df, RUN_TIME))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan


_VALUES = st.sampled_from([None, "", "a", "b", "c", "d"])


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(records=st.lists(st.tuples(_VALUES, _VALUES, _VALUES), min_size=10, max_size=40))
@example(records=[])
def test_both_cleaning_methods_match_brute_force(spark, records):
    rules = [NotNull("no_value", "value"), Unique("repeated", ["site", "number"])]
    keys = [record[1:] for record in records]
    expected = {
        record
        for record in records
        if record[0] is not None and (None in record[1:] or keys.count(record[1:]) == 1)
    }
    df = make_df(spark, records, "value string, site string, number string")
    assert to_multiset(clean_rows(df, rules)) == to_multiset(expected)
    assert to_multiset(
        get_distinct_valid_rows(tag(df, rules), ["site", "number"])
    ) == to_multiset(expected)


def test_clean_and_align_cleans_each_table_independently(spark):
    old_rows = [
        ("both", 1),
        ("twin", 2),
        ("twin", None),
        ("spoilt", 3),
        (None, 4),
        (None, 4),
    ]
    new_rows = [
        ("both", 5),
        ("twin", 6),
        ("spoilt", None),
        ("invalid", None),
        (None, 4),
        (None, None),
    ]
    aligned_df = clean_and_align(
        make_df(spark, old_rows, "key string, n int"),
        make_df(spark, new_rows, "key string, n int").select("n", "key"),
        ["key"],
        [NotNull("no_n", "n")],
    )
    assert to_multiset(aligned_df.select("key", "old.n", "new.n")) == to_multiset(
        [
            ("both", 1, 5),
            ("twin", None, 6),
            ("spoilt", 3, None),
            (None, 4, None),
            (None, None, 4),
        ]
    )


def test_cleaning_supports_any_number_of_unique_keys(spark):
    df = make_df(
        spark, [(1, 1), (1, 2), (2, 3), (3, 3), (4, 4), (None, None)], "a int, b int"
    )
    unique_rules = [Unique("same_a", ["a"]), Unique("same_b", ["b"])]
    assert to_multiset(clean_rows(df, unique_rules)) == to_multiset(
        [(4, 4), (None, None)]
    )
    assert clean_rows(df.unionByName(df), [NotNull("no_a", "a")]).count() == 5


def test_default_run_time_rejects_future_timestamps(spark):
    now = current_run_time()
    timestamps = {"past": now - timedelta(hours=1), "coming": now + timedelta(hours=1)}
    df = make_df(
        spark,
        [Log(log_id, f"{ts:%Y-%m-%dT%H:%M:%SZ}") for log_id, ts in timestamps.items()],
    )
    assert [row.log_id for row in clean_logs(df, now).collect()] == ["past"]


def test_defaults_replace_only_nulls(spark):
    blank_log = Log(*[""] * 8)
    filled_df = fill_defaults(make_df(spark, [Log(*[None] * 8), blank_log]))
    defaults = (
        None,
        None,
        "UNKNOWN_USER",
        "unknown",
        "unknown",
        "0.0.0.0",
        "UNKNOWN",
        "v0.0",
    )
    assert to_multiset(filled_df) == to_multiset([defaults, blank_log])


def test_control_counts_are_zero_for_empty_snapshot(spark):
    assert compute_control_counts(make_df(spark, []), RUN_TIME).collect() == [
        (0, 0, 0, 0, 0)
    ]


def test_builds_rules_from_config():
    entry = {"kind": "not_after", "name": "late", "column": "at", "limit": "2001-01-01"}
    assert build_rules_from_config([entry]) == [
        NotAfter("late", "at", datetime(2001, 1, 1))
    ]


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({"kind": "sometimes", "name": "x"}, "Unknown rule kind"),
        ({"kind": "unique", "name": "x", "columns": "id"}, "must be a list"),
    ],
)
def test_rejects_invalid_rule_config(entry, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_rules_from_config([entry])


def test_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="used twice: bad"):
        tag(make_df(spark, []), [NotNull("bad", "action"), Unique("bad", ["log_id"])])
