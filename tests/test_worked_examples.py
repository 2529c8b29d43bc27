"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

from logmill.operators.profile import compute_distribution_drift
from logmill.plans.behaviour import compute_daily_funnel, compute_weekly_retention
from logmill.plans.trends import detect_failure_spikes, compute_success_rate_trend
from logmill.queries.quality import address_format_audit
from tests.builders import Log, add_parquet_file, make_df
from tests.comparison import to_multiset


def date_in_may(day: int) -> date:
    return date(2024, 5, day)


def make_stored_row(day: int, minute: int = 0, **fields: str) -> tuple:
    return Log(None, f"2024-05-{day:02d}T10:{minute:02d}:00Z", **fields).stored()


def test_address_audit_counts_addresses_and_valid_rows_by_format(spark, tmp_path):
    addresses = [
        "10.0.0.1",
        "10.0.0.1",
        "192.168.1.1",
        "203.0.113.9",
        "::1",
        "10.0.0",
        " ",
        None,
    ]
    rows = [Log(ip_address=address) for address in addresses] + [
        Log(ip_address="x", status=None)
    ]
    add_parquet_file(tmp_path, "raw_logs", rows)
    assert to_multiset(address_format_audit(spark, str(tmp_path))) == to_multiset(
        [
            ("private_ipv4", 2, 3, 3),
            ("ipv4", 1, 1, 1),
            ("ipv6", 1, 1, 1),
            ("malformed", 2, 2, 1),
            ("missing", 1, 2, 0),
        ]
    )


def test_drift_equals_total_variation_distance(spark):
    before_df = make_df(spark, zip(["a", "a", "a", "b"]), "region string")
    after_df = make_df(
        spark, zip(["a", "a", "c", "c", "d", "d", None, None]), "region string"
    )
    assert compute_distribution_drift(before_df, after_df, ["region"]).collect() == [
        ("region", 0.75, 3, 1, "a", 0.75, 0.25)
    ]


def test_funnel_counts_only_successful_same_day_steps_in_strict_order(spark):
    events_by_user = {
        "buyer": [(1, 0, "login"), (1, 1, "view"), (1, 2, "buy")],
        "backwards": [(1, 0, "view"), (1, 1, "login"), (1, 2, "buy")],
        "same minute": [(1, 0, "login"), (1, 0, "view")],
        "next day": [(1, 0, "login"), (1, 1, "view"), (2, 0, "buy")],
    }
    rows = [
        make_stored_row(day, minute, user_id=user, action=action)
        for user, events in events_by_user.items()
        for day, minute, action in events
    ]
    logs_df = make_df(
        spark,
        [*rows, make_stored_row(1, user_id="locked out", status="failed")],
        "stored_logs",
    )
    steps = {"logged_in": "login", "viewed": "view", "bought": "buy"}
    assert compute_daily_funnel(logs_df, steps).collect() == [(date_in_may(1), 4, 2, 1)]


def test_retention_cohorts_start_on_monday_and_allow_inactive_weeks(spark):
    visits = [("a", 6), ("a", 12), ("a", 20), ("b", 12), ("b", 13), ("c", 13)]
    logs_df = make_df(
        spark,
        [make_stored_row(day, user_id=user) for user, day in visits],
        "stored_logs",
    )
    assert to_multiset(compute_weekly_retention(logs_df)) == to_multiset(
        [
            (date_in_may(6), 0, 2, 2, 1),
            (date_in_may(6), 1, 1, 2, 0.5),
            (date_in_may(6), 2, 1, 2, 0.5),
        ]
        + [(date_in_may(13), 0, 1, 1, 1)]
    )


def test_rolling_window_spans_seven_calendar_days_not_seven_rows(spark):
    rows = [make_stored_row(1)] * 3 + [
        make_stored_row(7, status="failed"),
        make_stored_row(8),
    ]
    trend_df = compute_success_rate_trend(make_df(spark, rows, "stored_logs"))
    assert to_multiset(
        trend_df.select("date", "success_rate", "success_rate_7d")
    ) == to_multiset(
        [(date_in_may(1), 1, 1), (date_in_may(7), 0, 0.75), (date_in_may(8), 1, 0.5)]
    )


def test_flags_spike_at_exactly_twice_baseline_failure_rate(spark):
    rows = [
        make_stored_row(day, status="failed" if i < failure_count else "success")
        for day, failure_count in {1: 1, 2: 2, 3: 2}.items()
        for i in range(10)
    ]
    spikes_df = detect_failure_spikes(make_df(spark, rows, "stored_logs"))
    assert to_multiset(
        spikes_df.select("date", "baseline_rate", "is_spike")
    ) == to_multiset(
        [
            (date_in_may(1), None, False),
            (date_in_may(2), 0.1, True),
            (date_in_may(3), 0.15, False),
        ]
    )
