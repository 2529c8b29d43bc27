"""Standard reports and dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from logmill.jobs.publishing import deliver_reports
from logmill.plans import reports, trends
from logmill.queries.dataset import Dataset
from logmill.sources.scratch import materialize, new_scratch_path


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw snapshot, publish the six standard reports, and union their counts."""
    clean_df = materialize(Dataset(spark, data_dir).clean_raw, "clean")
    return reports.stack_reports(
        deliver_reports(clean_df, new_scratch_path(spark, "reports"))
    )


def clean_region_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and successful requests per region in the cleaned raw snapshot."""
    return reports.region_status_pivot(Dataset(spark, data_dir).clean_raw)


def filter_region_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored logs with region ``IN`` and status ``success``."""
    return reports.filter_region_status(Dataset(spark, data_dir).logs, "IN", "success")


def count_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored logs per action, most frequent first."""
    return reports.count_by_action(Dataset(spark, data_dir).logs)


def daily_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored logs, grouped and sorted by date and action."""
    return reports.daily_action_summary(Dataset(spark, data_dir).logs)


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored logs for every user, most active first."""
    return reports.top_active_users(Dataset(spark, data_dir).logs)


def version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored logs per client version, most used first."""
    return reports.version_usage(Dataset(spark, data_dir).logs)


def region_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored logs per region, pivoted by status."""
    return reports.region_status_pivot(Dataset(spark, data_dir).logs)


def region_success_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day success rates per region."""
    return trends.compute_success_rate_trend(Dataset(spark, data_dir).logs)


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a region's failure rate is at least twice that of the previous 7 days."""
    return trends.detect_failure_spikes(Dataset(spark, data_dir).logs)


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs, failures and distinct users over a cube of region, version and action."""
    return trends.compute_activity_subtotals(Dataset(spark, data_dir).logs)


def top_users_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per region, with their share of its traffic."""
    return trends.get_top_users_per_region(Dataset(spark, data_dir).logs)


def version_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by the highest client version they used that day."""
    return trends.compute_version_adoption(Dataset(spark, data_dir).logs)
