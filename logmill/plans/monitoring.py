"""Data quality monitoring: rejection metrics and quality gates for daily loads."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.addresses import classify_ip_address
from logmill.functions.clock import parse_clock
from logmill.functions.logic import is_true
from logmill.operators.validation import FAILED_RULES, is_valid, tag
from logmill.plans.cleaning import parse_timestamp
from logmill.record import log_date, build_log_rules, build_row_rules


def load_date() -> Column:
    """Return the date a record was received, aliased as ``load_date``."""
    return F.col("received_at").cast("date").alias("load_date")


def in_load_dates(dates: Iterable[date]) -> Column:
    """Check whether ``load_date`` is one of ``dates``."""
    return F.col("load_date").isin(
        [F.lit(day.isoformat()).cast("date") for day in sorted(dates)]
    )


def is_on_time(tolerance: timedelta) -> Column:
    """Check whether the event timestamp is valid and within ``tolerance`` of ``received_at``."""
    time_diff = F.abs(F.col("received_at") - parse_clock(F.col("timestamp")))
    return is_true(time_diff <= F.lit(tolerance))


def compute_rejection_rates(raw_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Compute the rejection rate per event date and client version, including null groups."""
    return (
        tag(parse_timestamp(raw_logs), build_log_rules(run_time))
        .groupBy(log_date(), "version")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.size(FAILED_RULES) > 0).alias("rejected_rows"),
        )
        .withColumn("rejected_share", F.col("rejected_rows") / F.col("total_rows"))
    )


def profile_address_formats(raw_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Count rows and distinct IP addresses by address type.

    Validation only checks that an address is present, so ``valid_rows`` shows which types pass.
    """
    return (
        raw_logs.groupBy("ip_address")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_valid(raw_logs, build_row_rules(run_time))).alias(
                "valid_rows"
            ),
        )
        .groupBy(classify_ip_address(F.col("ip_address")).alias("address_kind"))
        .agg(
            F.count("ip_address").alias("addresses"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("valid_rows").alias("valid_rows"),
        )
    )


def evaluate_daily_loads(
    feed: DataFrame, run_time: datetime, max_invalid_percent: float
) -> DataFrame:
    """Return one row per daily load, ``passed`` if at most ``max_invalid_percent`` is invalid."""
    return (
        feed.groupBy(load_date())
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(~is_valid(feed, build_row_rules(run_time))).alias(
                "invalid_rows"
            ),
        )
        .withColumn(
            "passed",
            F.col("invalid_rows") * 100 <= F.col("total_rows") * max_invalid_percent,
        )
    )
