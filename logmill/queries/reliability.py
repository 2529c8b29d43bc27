"""Application reliability queries over the stored log table."""

from pyspark.sql import DataFrame, SparkSession

from logmill.plans import reliability
from logmill.plans.behaviour import sessionize_logs
from logmill.queries.dataset import Dataset


def region_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages per region: consecutive 15-minute windows in which most requests failed."""
    return reliability.detect_region_outages(Dataset(spark, data_dir).logs)


def release_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag failure rate regressions between consecutive client releases for each action."""
    return reliability.detect_release_regressions(Dataset(spark, data_dir).logs)


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes and affected users for each function in crash report stack traces."""
    return reliability.find_crash_hotspots(Dataset(spark, data_dir).logs)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent session count and peak time, for capacity planning."""
    return reliability.compute_peak_concurrency(
        sessionize_logs(Dataset(spark, data_dir).logs)
    )
