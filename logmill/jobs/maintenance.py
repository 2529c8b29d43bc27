"""Table maintenance jobs: change history, summaries, backfills, retention and compaction."""

import math
from datetime import datetime
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.clock import timestamp_ntz_literal
from logmill.operators.groups import merge_totals, keep_last
from logmill.operators.history import build_change_history
from logmill.plans.cleaning import clean_logs, filter_valid_logs
from logmill.plans.snapshots import summary_corrections
from logmill.record import DELIVERY_ORDER, LOG_FIELDS, LOG_KEY, log_date
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.folder import Folder
from logmill.sources.parquet import overwrite_partitions
from logmill.sources.table import Table

# Archive column holding the label of the purge that archived the row.
ARCHIVED_BY = "archived_by"
TARGET_FILE_BYTES = 128 * 1024**2

_PURGE_LABEL_PREFIX = "purge-"


def rebuild_history(
    history_table: Table, feed_df: DataFrame, run_time: datetime
) -> None:
    """Overwrite ``history_table`` with each record version in the feed and its validity period."""
    history_table.overwrite(
        build_change_history(
            _get_valid_deliveries(feed_df, run_time), *LOG_KEY, *DELIVERY_ORDER
        )
    )


def update_daily_summary(
    summary_table: Table,
    existing_df: DataFrame,
    feed_df: DataFrame,
    run_time: datetime,
    label: str,
) -> None:
    """Apply the feed's inserts and updates to the daily action summary of ``existing_df``.

    Replaced rows are subtracted from their groups, their replacements are added, and groups with
    a zero count are dropped. ``label`` is an idempotency key: a feed is counted once per label.
    """
    changes_df = keep_last(
        _get_valid_deliveries(feed_df, run_time), LOG_KEY, DELIVERY_ORDER
    )
    updated_df = merge_totals(
        summary_table.read(),
        summary_corrections(existing_df, changes_df),
        ["date", "action"],
    )
    summary_table.overwrite(updated_df.filter(F.col("action_count") != 0), label)


def overwrite_date_partitions(logs_df: DataFrame, path: str) -> DataFrame:
    """Write logs partitioned by ``date``, overwriting only the partitions they cover."""
    return overwrite_partitions(logs_df.select(*LOG_FIELDS, log_date()), path, "date")


def backfill_dates(snapshot_df: DataFrame, path: str, run_time: datetime) -> DataFrame:
    """Overwrite each date partition with clean rows in the snapshot, and return the whole table.

    The written rows depend only on the snapshot, so rerunning completes an interrupted backfill.
    """
    return overwrite_date_partitions(clean_logs(snapshot_df, run_time), path)


def purge_expired(
    live_table: DatePartitionedTable,
    archive_table: DatePartitionedTable,
    cutoff: datetime,
) -> None:
    """Move logs older than ``cutoff`` to the archive, rewriting only the affected partitions.

    The archive is written first, and both writes share a label. A label found only in the archive
    indicates an interrupted purge. Recovery deletes exactly the archived rows from the live
    table, which is correct even if the cutoff or the table has changed since.
    """
    committed_labels = set(live_table.labels())
    for label in archive_table.labels():
        if label.startswith(_PURGE_LABEL_PREFIX) and label not in committed_labels:
            archived_df = archive_table.read().filter(F.col(ARCHIVED_BY) == label)
            live_df = live_table.read(dates := live_table.dates_of(archived_df))
            live_table.replace(
                dates, live_df.exceptAll(archived_df.to(live_df.schema)), label
            )

    is_expired = F.col("timestamp") < timestamp_ntz_literal(cutoff)
    candidates_df = live_table.read(
        [day for day in live_table.dates() if day <= cutoff.date().isoformat()]
    )
    if dates := live_table.dates_of(candidates_df.filter(is_expired)):
        live_df = live_table.read(dates)
        label = f"{_PURGE_LABEL_PREFIX}{uuid4().hex}"
        expired_df = live_df.filter(is_expired).withColumn(ARCHIVED_BY, F.lit(label))
        archive_table.append(expired_df, label, add_columns=True)
        live_table.replace(dates, live_df.filter(~is_expired), label)


def compact_small_files(
    table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact only the date partitions with more files than needed at ``target_bytes`` per file.

    Returns each ``date`` with its ``total_logs``, ``files_before`` and ``files_after``.
    """
    sizes_before = _get_file_sizes_by_date(table)
    target_file_counts = {
        day: math.ceil(sum(sizes) / target_bytes) for day, sizes in sizes_before.items()
    }
    if compaction_plan := {
        day: num_files
        for day, num_files in target_file_counts.items()
        if num_files < len(sizes_before[day])
    }:
        table.replace(
            compaction_plan,
            _repartition_for_compaction(table, compaction_plan),
            arranged=True,
        )
    file_counts = [
        (day, len(sizes_before[day]), len(sizes))
        for day, sizes in _get_file_sizes_by_date(table).items()
    ]
    file_counts_df = table.spark.createDataFrame(
        file_counts, "date string, files_before long, files_after long"
    )
    log_counts_df = (
        table.read()
        .groupBy(table.date().alias("date"))
        .agg(F.count("*").alias("total_logs"))
    )
    return log_counts_df.join(file_counts_df, "date").withColumn(
        "date", F.col("date").cast("date")
    )


def _get_file_sizes_by_date(table: DatePartitionedTable) -> dict[str, list[int]]:
    return {
        d: Folder(table.spark, table.folder_of(d)).data_file_sizes()
        for d in table.dates()
    }


def _repartition_for_compaction(
    table: DatePartitionedTable, target_file_counts: dict[str, int]
) -> DataFrame:
    """Read the given dates and repartition them into one Spark partition per output file."""
    partition_offsets = accumulate(target_file_counts.values(), initial=0)
    plan_df = table.spark.createDataFrame(
        list(zip(target_file_counts, target_file_counts.values(), partition_offsets)),
        "_day string, _files int, _first int",
    )
    df = table.read(target_file_counts)
    # Hashing file path and row index spreads duplicate rows and is deterministic on task retries.
    hashed_df = df.withColumn(
        "_lot", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    partition_id = (F.col("_first") + F.pmod("_lot", "_files")).cast("int")
    return (
        hashed_df.join(F.broadcast(plan_df), table.date() == F.col("_day"))
        .repartitionById(sum(target_file_counts.values()), partition_id)
        .select(*df.columns)
    )


def _get_valid_deliveries(feed_df: DataFrame, run_time: datetime) -> DataFrame:
    return filter_valid_logs(
        feed_df.select(*LOG_FIELDS, *DELIVERY_ORDER), run_time
    ).dropna(subset="log_id")
