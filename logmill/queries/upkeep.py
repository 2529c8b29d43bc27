"""Incremental feed loads and maintenance for the stored log table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logmill.jobs import loads, maintenance
from logmill.operators.layout import union_with_source_name
from logmill.operators.merge import merge_conflicts
from logmill.plans.reports import daily_action_summary
from logmill.queries.dataset import (
    Dataset,
    create_partitioned_scratch_table,
    create_scratch_table,
)
from logmill.record import LOG_FIELDS, LOG_KEY, STORED_SCHEMA
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.scratch import new_scratch_path
from logmill.sources.table import Table

RETENTION = timedelta(days=90)


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log_ids that would fail an upsert of the unvalidated feed into the log table."""
    data = Dataset(spark, data_dir)
    conflicts_df = merge_conflicts(data.stored, data.feed.select(*LOG_FIELDS), LOG_KEY)
    return conflicts_df.withColumnRenamed("target_rows", "stored_rows")


def daily_upserts_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert the feed's daily loads in order, each exactly once, and return the table."""
    data = Dataset(spark, data_dir)
    table = create_partitioned_scratch_table(data.stored)
    loads.apply_daily_loads(
        table, data.feed, new_scratch_path(spark, "quarantine"), data.run_time
    )
    return table.read()


def append_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed records not yet in the log table, adding the ``device`` column to its schema."""
    data = Dataset(spark, data_dir)
    table = create_scratch_table(data.stored)
    loads.append_new_records(
        table, data.feed, new_scratch_path(spark, "set-aside"), data.run_time
    )
    return table.read()


def log_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's SCD Type 2 history: every revision of a record with its validity period."""
    data = Dataset(spark, data_dir)
    history_table = Table(spark, new_scratch_path(spark, "history"))
    maintenance.rebuild_history(history_table, data.feed, data.run_time)
    return history_table.read()


def daily_summary_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily action summary, update it from the feed, and return old and new counts."""
    data = Dataset(spark, data_dir)
    summary_table = create_scratch_table(daily_action_summary(data.stored))
    before_df = summary_table.read().withColumnRenamed("action_count", "old_count")
    maintenance.update_daily_summary(
        summary_table, data.stored, data.feed, data.run_time, label="feed"
    )
    after_df = summary_table.read().withColumnRenamed("action_count", "new_count")
    return before_df.join(after_df, ["date", "action"], "full").fillna(0)


def date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log table's date partitions covered by the modified snapshot."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "by-date")
    maintenance.overwrite_date_partitions(data.stored, path)
    return maintenance.backfill_dates(data.modified, path, data.run_time)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive logs older than 90 days and return live and archived rows tagged by ``location``."""
    data = Dataset(spark, data_dir)
    live_table = create_partitioned_scratch_table(data.stored)
    archive_table = DatePartitionedTable(
        spark, new_scratch_path(spark, "archive"), STORED_SCHEMA
    )
    maintenance.purge_expired(live_table, archive_table, data.run_time - RETENTION)
    combined_df = union_with_source_name(
        {"live": live_table.read(), "archive": archive_table.read()}, "location"
    )
    return combined_df.drop(maintenance.ARCHIVED_BY)
