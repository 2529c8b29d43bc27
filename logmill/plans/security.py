"""Detect brute-force logins and accounts linked by shared IP addresses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions.clock import SECOND, local_epoch_seconds
from logmill.operators.graph import find_connected_components, find_nearest_source
from logmill.operators.timeline import IS_LOOKBACK, TIME_BUCKET, bucket_with_lookback
from logmill.record import DEFAULTS, is_failure, log_totals, is_success


def detect_failed_login_bursts(
    logs: DataFrame,
    window_size: timedelta = timedelta(minutes=10),
    min_failures: int = 5,
) -> DataFrame:
    """Find IPs with at least ``min_failures`` failed logins in a sliding window, and their peak."""
    failures = logs.filter(_is_login() & is_failure())
    failure_counts = failures.groupBy("ip_address", "timestamp").agg(
        F.count("*").alias("_failures")
    )
    sliding_window = (
        Window.partitionBy("ip_address", TIME_BUCKET)
        .orderBy(local_epoch_seconds(F.col("timestamp")))
        .rangeBetween(-(window_size // SECOND), 0)
    )
    peaks = (
        bucket_with_lookback(failure_counts, "timestamp", window_size)
        .withColumn("_in_span", F.sum("_failures").over(sliding_window))
        .filter(~F.col(IS_LOOKBACK) & (F.col("_in_span") >= min_failures))
        .groupBy("ip_address")
        .agg(
            F.max("_in_span").alias("peak_failures"),
            F.min_by("timestamp", F.struct(-F.col("_in_span"), "timestamp")).alias(
                "peak_time"
            ),
        )
    )
    totals = failures.groupBy("ip_address").agg(
        F.count("*").alias("failed_logins"),
        F.count_distinct("user_id").alias("users_tried"),
    )
    return peaks.join(totals, "ip_address")


def find_suspicious_addresses(
    logs: DataFrame, min_logins: int = 8, min_failed_percent: float = 75
) -> DataFrame:
    """Find IP addresses that meet both the login count and failure rate thresholds."""
    logins = F.col("total_logs")
    failures = F.col("failed_logs")
    return (
        logs.filter(_is_login() & _has_address())
        .groupBy("ip_address")
        .agg(*log_totals())
        .filter(
            (logins >= min_logins) & (failures * 100 >= logins * min_failed_percent)
        )
        .select("ip_address")
    )


def group_linked_users(logs: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared IP addresses.

    ``group_id`` is the component's smallest user_id. Unlinked users form singleton groups.
    """
    components = find_connected_components(
        _get_user_address_pairs(logs)
    ).withColumnRenamed("member", "user_id")
    return (
        logs.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
        .fillna({"group_size": 1})
    )


def find_reachable_users(logs: DataFrame, source_ips: DataFrame) -> DataFrame:
    """Find users reachable from ``source_ips`` via shared IPs, with nearest source and hops."""
    reachable = find_nearest_source(
        _get_user_address_pairs(logs), source_ips.toDF("link")
    )
    return reachable.toDF("user_id", "hops", "nearest_suspect")


def _get_user_address_pairs(logs: DataFrame) -> DataFrame:
    """Return the distinct (user, IP address) edges from successful requests."""
    edges = logs.filter(is_success() & _has_address()).select("user_id", "ip_address")
    return edges.toDF("member", "link").distinct()


def _is_login() -> Column:
    return F.col("action") == "login"


def _has_address() -> Column:
    return F.col("ip_address") != DEFAULTS["ip_address"]
