from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from logmill.functions import clock
from tests.builders import make_df

# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid_cases = {
        "2024-03-10T02:30:00Z": DST_GAP_TIME,
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
        "9999-12-31T00:00:00Z": datetime(9999, 12, 31),
    }
    invalid_cases = [
        *("2023-02-29T00:00:00Z", "2024-13-01T00:00:00Z", "2024-01-01T25:00:00Z"),
        *("2024-01-01T00:00:00", "2024-01-01 00:00:00Z", "2024-01-01t00:00:00z"),
        *(
            " 2024-01-01T00:00:00Z",
            "2024-01-01T00:00:00+00:00",
            "２０２４-01-01T00:00:00Z",
        ),
        *("1704067200", "", None),
    ]
    input_df = make_df(
        spark, [(text,) for text in (*valid_cases, *invalid_cases)], "text string"
    )
    parsed_df = input_df.withColumn("time", clock.parse_clock(F.col("text")))
    rows = parsed_df.withColumn(
        "again", clock.format_timestamp(F.col("time"))
    ).collect()
    assert {row.text: row.time for row in rows} == {
        **valid_cases,
        **dict.fromkeys(invalid_cases),
    }
    assert all(row.again == row.text for row in rows if row.time)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    timestamp = DST_GAP_TIME + timedelta(microseconds=7)
    timestamp_col = clock.timestamp_ntz_literal(timestamp)
    result_df = spark.range(1).select(
        clock.seconds_between(
            clock.timestamp_ntz_literal(datetime(2024, 3, 10)), timestamp_col
        ),
        clock.to_local_timestamp(
            F.lit(f"{timestamp}+05:30").cast("timestamp"), "Asia/Kolkata"
        ),
        clock.unix_time(
            clock.timestamp_ntz_literal(datetime(1970, 1, 1, 5, 30)), "Asia/Kolkata"
        ),
    )
    assert result_df.first() == (Decimal("9000.000007"), timestamp, 0)


def test_periods_have_equal_length_before_and_after_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=s)
        for s in (-3600, -0.5, 0, 3599.5, 3600)
    ]
    indexes = [
        clock.period_index(clock.timestamp_ntz_literal(ts), clock.HOUR)
        for ts in timestamps
    ]
    first, *others = spark.range(1).select(*indexes).first()
    assert [index - first for index in others] == [0, 1, 1, 2]
