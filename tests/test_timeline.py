"""Compare timeline operators to brute-force results on rows near time bucket boundaries."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from logmill.operators.history import build_change_history
from logmill.operators.timeline import as_of_join
from tests.builders import make_df
from tests.comparison import to_multiset


def random_time(rng: random.Random) -> datetime:
    hours = rng.choice([0, 1, 2, 30, 2000])
    seconds = rng.choice([-1, 0, 0.5, 1800])
    return datetime(2024, 1, 1) + timedelta(hours=hours, seconds=seconds)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_join_finds_nearest_value(spark, ahead, strict):
    rng = random.Random(3)
    keys = ["a", "a", "b", "c", None]
    left_rows = [(rng.choice([*keys, "d"]), random_time(rng)) for _ in range(150)] + [
        ("a", None)
    ]
    right_rows = [
        (rng.choice(keys), random_time(rng), rng.choice([None, *range(9)]))
        for _ in range(50)
    ]

    def find_nearest_value(left_key, left_ts):
        candidates = [
            (right_ts, value)
            for right_key, right_ts, value in right_rows
            if None not in (left_key, left_ts, value) and right_key == left_key
            if (right_ts > left_ts if ahead else right_ts < left_ts)
            or (right_ts == left_ts and not strict)
        ]
        return (min if ahead else max)(candidates, default=(None, None))[1]

    joined_df = as_of_join(
        make_df(spark, left_rows, "key string, at timestamp_ntz"),
        make_df(spark, right_rows, "key string, at timestamp_ntz, value int"),
        ["key"],
        "at",
        ahead=ahead,
        strict=strict,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, find_nearest_value(*row)) for row in left_rows
    )


@pytest.mark.parametrize("ranges", [1, 12])
def test_change_history_is_independent_of_range_boundaries(spark, ranges):
    rng = random.Random(5)
    keys = ["hot"] * 60 + ["steady"] * 40 + ["one instant"] * 30 + list("abcdefg") * 2
    records = [
        (
            key,
            datetime(2024, 1, 1) if key == "one instant" else random_time(rng),
            seq_num,
            (
                "x"
                if key == "steady" and seq_num != 70
                else rng.choice(["x", "x", "y", None])
            ),
        )
        for seq_num, key in enumerate(keys)
    ]
    expected = []
    for key, key_records in groupby(sorted(records), lambda row: row[0]):
        starts = [
            (value, next(run)[1])
            for value, run in groupby(key_records, lambda row: row[3])
        ]
        ends = [time for _, time in starts[1:]] + [None]
        expected += [
            (key, value, n + 1, time, ends[n]) for n, (value, time) in enumerate(starts)
        ]

    df = make_df(
        spark, records, "key string, at timestamp_ntz, number int, value string"
    )
    assert to_multiset(
        build_change_history(df, "key", "at", "number", ranges)
    ) == to_multiset(expected)
