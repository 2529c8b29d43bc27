"""Load, merge and compare the raw and modified snapshots."""

from pyspark.sql import DataFrame, SparkSession

from logmill.jobs import loads
from logmill.operators.compare import subtract_distinct
from logmill.plans import snapshots
from logmill.plans.cleaning import clean_and_align_logs, add_audit_columns
from logmill.queries.dataset import (
    Dataset,
    create_partitioned_scratch_table,
    create_scratch_table,
)
from logmill.sources.scratch import new_scratch_path
from logmill.sources.table import Table


def modified_snapshot_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the log table with the cleaned modified snapshot and read it back by path."""
    data = Dataset(spark, data_dir)
    table = create_scratch_table(data.stored)
    loads.load_snapshot(table, data.modified, data.run_time)
    return Table(spark, table.path).read()


def schema_evolving_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a log table that has no audit columns, evolving its schema to add them."""
    data = Dataset(spark, data_dir)
    table = create_scratch_table(data.logs)
    loads.load_snapshot(table, data.modified, data.run_time, "inserted")
    return table.read()


def upsert_stored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned raw rows into the log table by log_id and return the full table."""
    data = Dataset(spark, data_dir)
    table = create_partitioned_scratch_table(data.stored)
    loads.upsert_snapshot(table, data.raw, data.run_time)
    return table.read()


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the merge audit columns (run time and CDC flag ``updated``) to the cleaned raw rows."""
    data = Dataset(spark, data_dir)
    return add_audit_columns(data.clean_raw, "updated", data.run_time)


def snapshot_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned snapshots into one table with audit columns; raw rows take precedence."""
    data = Dataset(spark, data_dir)
    table = Table(spark, new_scratch_path(spark, "merged"))
    loads.merge_snapshots(table, data.raw, data.modified, data.run_time)
    return table.read()


def snapshot_sync_edits_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned snapshots, preferring modified rows, and flag each record's change type."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "synced")
    table = Table(spark, f"{output_dir}/table")
    loads.sync_snapshots(
        table, data.raw, data.modified, f"{output_dir}/set_aside", data.run_time
    )
    return table.read()


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and column-level updates between the cleaned snapshots."""
    data = Dataset(spark, data_dir)
    return snapshots.change_log(
        clean_and_align_logs(data.raw, data.modified, data.run_time)
    )


def snapshot_quality_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the modified snapshot fixed, invalidated, dropped or added."""
    data = Dataset(spark, data_dir)
    return snapshots.quality_shift(data.raw, data.modified, data.run_time)


def subtract_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows only in the modified snapshot, comparing full, unvalidated rows."""
    data = Dataset(spark, data_dir)
    return subtract_distinct(data.modified, data.raw)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log table against the cleaned raw snapshot for each date."""
    data = Dataset(spark, data_dir)
    return snapshots.reconcile(data.clean_raw, data.stored)
