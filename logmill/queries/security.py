"""Abuse detection queries over the stored log table."""

from pyspark.sql import DataFrame, SparkSession

from logmill.plans import security
from logmill.queries.dataset import Dataset


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with five or more failed logins within ten minutes."""
    return security.detect_failed_login_bursts(Dataset(spark, data_dir).logs)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components linked by shared IP addresses."""
    return security.group_linked_users(Dataset(spark, data_dir).logs)


def suspect_address_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users reachable from suspected brute-force IPs through shared IPs, with hop counts."""
    logs = Dataset(spark, data_dir).logs
    return security.find_reachable_users(logs, security.find_suspicious_addresses(logs))
