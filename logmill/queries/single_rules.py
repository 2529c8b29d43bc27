"""Run individual data quality rules on the raw snapshot and return the violating rows unchanged."""

from pyspark.sql import DataFrame, SparkSession

from logmill.operators.validation import find_rule_violations
from logmill.queries.dataset import Dataset
from logmill.record import build_log_rules


def null_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null user_id."""
    return _run_single_rule(spark, data_dir, "null_user_id")


def null_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null status."""
    return _run_single_rule(spark, data_dir, "null_status")


def invalid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a status other than ``success`` or ``failed``."""
    return _run_single_rule(spark, data_dir, "invalid_status")


def invalid_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose timestamp is null, malformed or not a valid date and time."""
    return _run_single_rule(spark, data_dir, "invalid_timestamp")


def future_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a timestamp after the run time."""
    return _run_single_rule(spark, data_dir, "future_timestamp")


def missing_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null or blank IP address."""
    return _run_single_rule(spark, data_dir, "missing_ip")


def empty_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null or blank action."""
    return _run_single_rule(spark, data_dir, "empty_action")


def invalid_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an unknown region."""
    return _run_single_rule(spark, data_dir, "invalid_region")


def invalid_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a malformed version."""
    return _run_single_rule(spark, data_dir, "invalid_version")


def duplicate_log_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows whose log_id occurs more than once."""
    return _run_single_rule(spark, data_dir, "duplicate_log_id")


def _run_single_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    rule = next(rule for rule in build_log_rules(data.run_time) if rule.name == name)
    return find_rule_violations(data.raw, rule)
