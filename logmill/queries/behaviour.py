"""User behaviour queries over the stored log table."""

from pyspark.sql import DataFrame, SparkSession

from logmill.plans import behaviour
from logmill.queries.dataset import Dataset


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's logs, splitting on inactivity gaps longer than 30 minutes."""
    return behaviour.sessionize_logs(Dataset(spark, data_dir).logs)


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive actions within a session."""
    return behaviour.count_action_transitions(Dataset(spark, data_dir).logs)


def login_to_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each funnel step: login, view, add to cart and purchase."""
    return behaviour.compute_daily_funnel(Dataset(spark, data_dir).logs)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day active user counts, plus daily new users."""
    return behaviour.count_rolling_active_users(Dataset(spark, data_dir).logs)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by weekly cohort."""
    return behaviour.compute_weekly_retention(Dataset(spark, data_dir).logs)


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed request to the next success for the same user and action."""
    return behaviour.compute_recovery_times(Dataset(spark, data_dir).logs)


def fill_from_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null regions and versions with each user's last known values."""
    return behaviour.forward_fill_nulls(Dataset(spark, data_dir).logs)
