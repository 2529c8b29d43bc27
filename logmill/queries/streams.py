"""Run the streaming jobs over the full dataset and return their final output tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from logmill.queries.dataset import SCHEMAS, Dataset, create_partitioned_scratch_table
from logmill.record import DELIVERY_ORDER
from logmill.sources.scratch import new_scratch_path
from logmill.sources.streams import (
    BATCH_BYTES,
    estimate_shuffle_partitions,
    replay_in_order,
    watch_parquet,
)
from logmill.streaming.cleaning import CleanLogStream
from logmill.streaming.ingest import DeduplicationStream, JsonIngest
from logmill.streaming.job import StreamJob
from logmill.streaming.monitors import RegionFailureAlerts, RuleViolationCounts
from logmill.streaming.sessions import SessionStream
from logmill.streaming.summaries import (
    DailyActionSummary,
    FileSummary,
    watch_snapshot_files,
)
from logmill.streaming.upserts import UpsertStream

_MIN_REPLAY_BATCHES = 2
_REPLAY_FILE_BYTES = 1024**3


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each JSON line to the accepted, rejected or malformed table."""
    data = Dataset(spark, data_dir)
    return _stream_table_files(
        JsonIngest(spark, _folder(spark), data.run_time), data, "log_lines"
    )


def stream_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the landing directory and maintain totals per snapshot and region."""
    data = Dataset(spark, data_dir)
    stream = watch_snapshot_files(spark, data.restore_files())
    job = FileSummary(spark, _folder(spark), data.run_time)
    return job.catch_up(
        stream, estimate_shuffle_partitions(spark, data.size("log_files"))
    )


def stream_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the clean table, retracting a row when a duplicate of its log_id arrives."""
    data = Dataset(spark, data_dir)
    return _stream_table_files(
        CleanLogStream(spark, _folder(spark), data.run_time), data, "log_feed"
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each distinct record once."""
    return _stream_table_files(
        DeduplicationStream(spark, _folder(spark)), Dataset(spark, data_dir), "log_feed"
    )


def stream_daily_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily action summary, counting late records under their event date."""
    data = Dataset(spark, data_dir)
    return _stream_table_files(
        DailyActionSummary(spark, _folder(spark), data.run_time), data, "log_feed"
    )


def stream_upsert_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the feed into the log table, keeping the latest delivery per log_id."""
    data = Dataset(spark, data_dir)
    job = UpsertStream(
        spark,
        _folder(spark),
        create_partitioned_scratch_table(data.stored).path,
        data.run_time,
    )
    return _stream_table_files(job, data, "log_feed")


def stream_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each row-level rule per arrival hour."""
    data = Dataset(spark, data_dir)
    return _replay_feed(RuleViolationCounts(spark, _folder(spark), data.run_time), data)


def stream_region_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-hour sliding windows per region in which at least 40% of ten or more logs failed."""
    return _replay_feed(
        RegionFailureAlerts(spark, _folder(spark)), Dataset(spark, data_dir)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain user sessions, merging two when a late record closes the gap between them."""
    return _replay_feed(SessionStream(spark, _folder(spark)), Dataset(spark, data_dir))


def _stream_table_files(job: StreamJob, data: Dataset, name: str) -> DataFrame:
    """Stream a table's Parquet files directly, for jobs that do not depend on input order."""
    stream = watch_parquet(job.spark, data.path(name), SCHEMAS[name])
    return job.catch_up(stream, estimate_shuffle_partitions(job.spark, data.size(name)))


def _replay_feed(job: StreamJob, data: Dataset) -> DataFrame:
    """Replay the feed through ``job`` in arrival order."""
    feed_bytes = data.size("log_feed")
    num_partitions = estimate_shuffle_partitions(job.spark, feed_bytes)
    num_files = max(num_partitions, math.ceil(feed_bytes / _REPLAY_FILE_BYTES))
    num_batches = max(_MIN_REPLAY_BATCHES, math.ceil(feed_bytes / BATCH_BYTES))
    for stream in replay_in_order(data.feed, DELIVERY_ORDER, num_files, num_batches):
        job.catch_up(stream, num_partitions)
    return job.result()


def _folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
