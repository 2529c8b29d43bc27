"""Queries based on sketches and on models trained on the stored log table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.clock import timestamp_ntz_literal
from logmill.models.anomalies import rank_user_days
from logmill.models.failure_risk import score_failure_risk, train_failure_model
from logmill.models.forecast import forecast_hourly_volume
from logmill.models.segments import segment_users
from logmill.operators.sketches import (
    build_bloom_filter,
    find_frequent_values,
    might_contain,
)
from logmill.plans import estimates
from logmill.queries.dataset import Dataset
from logmill.sources.parquet import write_parquet
from logmill.sources.scratch import new_scratch_path

RISK_CUTOFF = datetime(2024, 4, 1)
FORECAST_CUTOFF = datetime(2024, 4, 8)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per region by day, week and month from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    sketches = estimates.build_daily_user_sketches(dataset.logs)
    stored_sketches = write_parquet(sketches, new_scratch_path(spark, "sketches"))
    return estimates.estimate_active_users(stored_sketches)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, IP addresses and log_ids that appear in at least 1% of raw snapshot rows."""
    raw_logs = Dataset(spark, data_dir).raw
    hot_keys = find_frequent_values(
        raw_logs, ["user_id", "ip_address", "log_id"], percent=1
    )
    return hot_keys.withColumnRenamed("row_count", "estimated_rows")


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay by day and region."""
    return estimates.estimate_arrival_delays(Dataset(spark, data_dir).feed)


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's log_ids against a stored Bloom filter; false means definitely new."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = build_bloom_filter(dataset.logs, "log_id")
    stored_filter = write_parquet(bloom_filter, new_scratch_path(spark, "known-ids"))
    incoming_ids = dataset.feed.select("log_id").dropna().distinct()
    return might_contain(incoming_ids, "log_id", stored_filter, "maybe_stored")


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a failure risk model on logs before April 2024, then score the rest."""
    logs = Dataset(spark, data_dir).logs
    is_training = F.col("timestamp") < timestamp_ntz_literal(RISK_CUTOFF)
    model = train_failure_model(
        logs.filter(is_training), new_scratch_path(spark, "failure-model")
    )
    return score_failure_risk(logs.filter(~is_training), model)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into four segments by action distribution and save the centroids."""
    segmentation = segment_users(Dataset(spark, data_dir).logs)
    write_parquet(segmentation.centres, new_scratch_path(spark, "segment-centres"))
    return segmentation.users


def log_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume per region for the week starting 8 April 2024."""
    return forecast_hourly_volume(Dataset(spark, data_dir).logs, FORECAST_CUTOFF)


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user-days by deviation from the user's own baseline, with the anomaly reason."""
    return rank_user_days(Dataset(spark, data_dir).logs)
