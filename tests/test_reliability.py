from datetime import date, datetime, timedelta

from logmill.plans.reliability import (
    find_crash_hotspots,
    compute_peak_concurrency,
    detect_region_outages,
    detect_release_regressions,
)
from tests.builders import Log, make_df
from tests.comparison import to_multiset

MIDNIGHT = datetime(2024, 3, 10)


def minutes_after_midnight(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def test_outages_merge_adjacent_windows_and_ignore_single_client_failures(spark):
    def make_failures(minute: int, hosts: list[int], region: str | None) -> list[tuple]:
        failure = Log(
            None,
            minutes_after_midnight(minute).isoformat(),
            status="failed",
            region=region,
        )
        return [
            failure._replace(ip_address=f"10.0.0.{host}").stored() for host in hosts
        ]

    rows = [
        row for minute in (-1, 14, 30) for row in make_failures(minute, [1, 2, 3], None)
    ]
    rows += make_failures(0, [1] * 50, "US")
    rows += (
        make_failures(0, [1, 2, 3], "IN")
        + [Log(None, MIDNIGHT.isoformat()).stored()] * 4
    )
    assert to_multiset(
        detect_region_outages(make_df(spark, rows, "stored_logs"))
    ) == to_multiset(
        [
            (None, minutes_after_midnight(-15), minutes_after_midnight(15), 6, 6),
            (None, minutes_after_midnight(30), minutes_after_midnight(45), 3, 3),
        ]
    )


def test_lists_all_releases_but_flags_regressions_only_with_enough_samples(spark):
    totals_and_failures = {
        "v2.7": (50, 0),
        "v2.8": (5, 5),
        "v2.9": (100, 0),
        "v2.10": (100, 20),
    }
    rows = [
        Log(version=version, status="failed" if n < failures else "success").stored()
        for version, (total, failures) in totals_and_failures.items()
        for n in range(total)
    ]
    releases_df = detect_release_regressions(make_df(spark, rows, "stored_logs"))
    assert to_multiset(
        releases_df.select(
            "version", "previous_version", "failure_rate", "is_regression"
        )
    ) == {
        ("v2.7", None, 0, False): 1,
        ("v2.8", "v2.7", 1, False): 1,
        ("v2.9", "v2.8", 0, False): 1,
        ("v2.10", "v2.9", 0.2, True): 1,
    }


def test_hotspots_count_function_once_per_crash_and_top_frame_as_innermost(spark):
    events = [
        (0, "u1", "crash_report:\n at io.read:1\n at main:7\n at io.read:2"),
        (5, "u2", "crash_report:\n at main:9"),
        (9, "u2", "crash_report:\n at main:9"),
        (7, "u3", "view at main:3"),
    ]
    rows = [
        Log(None, minutes_after_midnight(minute).isoformat(), user, action).stored()
        for minute, user, action in events
    ]
    assert to_multiset(
        find_crash_hotspots(make_df(spark, rows, "stored_logs"))
    ) == to_multiset(
        [
            ("io.read", 1, 1, 1, minutes_after_midnight(0), minutes_after_midnight(0)),
            ("main", 3, 2, 2, minutes_after_midnight(0), minutes_after_midnight(9)),
        ]
    )


def test_peak_concurrency_counts_sessions_on_each_date_with_inclusive_end(spark):
    intervals = [(-10, 24 * 60), (5, 20), (20, 20), (20.5, 30)]
    schema = "session_start timestamp_ntz, session_end timestamp_ntz"
    sessions_df = make_df(
        spark,
        [
            (minutes_after_midnight(start), minutes_after_midnight(end))
            for start, end in intervals
        ],
        schema,
    )
    assert to_multiset(compute_peak_concurrency(sessions_df)) == to_multiset(
        [
            (date(2024, 3, 9), 1, 1, minutes_after_midnight(-10)),
            (date(2024, 3, 10), 4, 3, minutes_after_midnight(20)),
            (date(2024, 3, 11), 1, 1, minutes_after_midnight(24 * 60)),
        ]
    )
