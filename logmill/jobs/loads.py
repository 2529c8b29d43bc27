"""Jobs that load snapshots and daily feeds into the stored log table."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions.clock import timestamp_ntz_literal
from logmill.operators.groups import keep_first
from logmill.operators.layout import union_tables, union_with_source_name
from logmill.operators.merge import last_per_key, upsert
from logmill.operators.rules import NotNull, Unique
from logmill.operators.validation import (
    get_distinct_valid_rows,
    filter_invalid_rows,
    tag,
)
from logmill.plans.cleaning import (
    clean_and_align_logs,
    clean_logs,
    parse_timestamp,
    add_audit_columns,
    filter_valid_logs,
)
from logmill.plans.monitoring import in_load_dates, load_date
from logmill.plans.snapshots import merge_edits_win, merge_raw_wins
from logmill.record import (
    DELIVERY_ORDER,
    LOG_FIELDS,
    LOG_KEY,
    UNIQUE_LOG_ID,
    build_row_rules,
)
from logmill.session import cached, run_concurrently
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.parquet import overwrite_partitions, write_parquet
from logmill.sources.scratch import materialize
from logmill.sources.table import Table

LogTable = Table | DatePartitionedTable

_LOAD_LABEL_PREFIX = "load-"


def load_snapshot(
    table: LogTable,
    snapshot_df: DataFrame,
    run_time: datetime,
    audit_flag: str | None = None,
) -> None:
    """Overwrite the table with the snapshot's clean rows.

    If ``audit_flag`` is given, it and the run time populate the audit columns, which are added to
    the table if missing. Otherwise, any existing audit columns are left null.
    """
    clean_df = clean_logs(snapshot_df, run_time)
    if audit_flag is None:
        table.overwrite(clean_df)
    else:
        table.overwrite(
            add_audit_columns(clean_df, audit_flag, run_time), add_columns=True
        )


def merge_snapshots(
    table: LogTable, raw_df: DataFrame, modified_df: DataFrame, run_time: datetime
) -> None:
    """Clean and merge both snapshots, then overwrite the table. Raw rows take precedence."""
    merged_df = merge_raw_wins(
        clean_and_align_logs(raw_df, modified_df, run_time), run_time
    )
    table.overwrite(merged_df, add_columns=True)


def sync_snapshots(
    table: LogTable,
    raw_df: DataFrame,
    modified_df: DataFrame,
    quarantine_path: str,
    run_time: datetime,
) -> None:
    """Clean and merge both snapshots, then overwrite the table. Modified rows take precedence.

    Clean rows with a null log_id can't be matched across snapshots and go to ``quarantine_path``.
    """
    null_key_dfs = {
        name: clean_logs(snapshot_df.filter(F.isnull("log_id")), run_time)
        for name, snapshot_df in (("raw", raw_df), ("modified", modified_df))
    }
    merged_df = merge_edits_win(
        clean_and_align_logs(raw_df, modified_df, run_time), run_time
    )
    run_concurrently(
        table.spark,
        lambda: write_parquet(
            union_with_source_name(null_key_dfs, "snapshot"), quarantine_path
        ),
        lambda: table.overwrite(merged_df, add_columns=True),
    )


def upsert_logs(
    table: DatePartitionedTable,
    source_df: DataFrame,
    label: str = "",
    *,
    newer_by: str | None = None,
) -> None:
    """Upsert by log_id. A failed or ambiguous merge leaves the table unchanged.

    Only affected date partitions are rewritten; they are found by scanning ids and timestamps.
    New source columns are added to the table schema. See ``upsert`` for ``newer_by``.
    """
    with cached(source_df):
        affected_dates = table.dates_of(source_df)
        other_partitions_df = table.read(set(table.dates()) - affected_dates)
        source_keys_df = source_df.select(*LOG_KEY).distinct()
        affected_dates |= table.dates_of(
            other_partitions_df.join(source_keys_df, list(LOG_KEY), "left_semi")
        )
        target_df = union_tables([table.read(affected_dates), source_df.limit(0)])
        table.replace(
            affected_dates,
            upsert(target_df, source_df, LOG_KEY, newer_by=newer_by),
            label,
        )


def upsert_snapshot(
    table: DatePartitionedTable, snapshot_df: DataFrame, run_time: datetime
) -> None:
    """Upsert a snapshot's clean rows with the audit flag ``updated``."""
    upsert_logs(
        table, add_audit_columns(clean_logs(snapshot_df, run_time), "updated", run_time)
    )


def append_new_records(
    table: LogTable, feed_df: DataFrame, quarantine_path: str, run_time: datetime
) -> None:
    """Append the first valid record received for each log_id not already in the table.

    New feed columns are added to the table schema. Records that are invalid or have a null
    log_id are written to ``quarantine_path``.
    """
    rules = [*build_row_rules(run_time), NotNull("null_log_id", "log_id")]
    valid_df = filter_valid_logs(feed_df, run_time).filter(F.isnotnull("log_id"))
    existing_ids_df = table.read().select("log_id").distinct()
    new_df = keep_first(valid_df, LOG_KEY, DELIVERY_ORDER).join(
        existing_ids_df, "log_id", "left_anti"
    )
    inserts_df = add_audit_columns(new_df, "inserted", F.col("received_at")).drop(
        *DELIVERY_ORDER
    )
    run_concurrently(
        table.spark,
        lambda: write_parquet(
            filter_invalid_rows(tag(feed_df, rules)), quarantine_path
        ),
        lambda: table.append(inserts_df, add_columns=True),
    )


def filter_closed_loads(feed_df: DataFrame, run_time: datetime) -> DataFrame:
    """Keep records received before the run date, since an applied load accepts no more rows."""
    start_of_day = datetime.combine(run_time.date(), time())
    return feed_df.filter(F.col("received_at") < timestamp_ntz_literal(start_of_day))


def apply_daily_loads(
    table: DatePartitionedTable,
    feed_df: DataFrame,
    quarantine_path: str,
    run_time: datetime,
    batch_size: int = 7,
) -> list[date]:
    """Upsert the feed's pending daily loads in date order and return their dates.

    Each write's label lists its load dates, so loads are applied and recorded atomically and an
    interrupted run can be restarted. A backlog is batched up to ``batch_size`` loads per write,
    with later loads taking precedence, so shared partitions are rewritten once per batch.
    """
    applied_dates = get_applied_load_dates(table)
    pending_df = feed_df.select(*LOG_FIELDS, load_date()).filter(
        ~in_load_dates(applied_dates)
    )
    # Collects only one row per date to the driver, regardless of feed size.
    pending_dates = sorted(
        row.load_date for row in pending_df.select("load_date").distinct().collect()
    )
    if pending_dates and applied_dates and pending_dates[0] < max(applied_dates):
        raise ValueError(
            f"The load of {pending_dates[0]} would undo the later load of {max(applied_dates)}"
        )
    if pending_dates:
        rules = [
            *build_row_rules(run_time),
            Unique(UNIQUE_LOG_ID.name, ["load_date", "log_id"]),
        ]
        tagged_df = materialize(tag(pending_df, rules), "loads")
        overwrite_partitions(
            filter_invalid_rows(tagged_df), quarantine_path, "load_date"
        )
        for batch_dates in (
            pending_dates[start : start + batch_size]
            for start in range(0, len(pending_dates), batch_size)
        ):
            upsert_logs(
                table,
                _get_latest_clean_records(tagged_df, batch_dates),
                _LOAD_LABEL_PREFIX + "_".join(map(str, batch_dates)),
            )
    return pending_dates


def get_applied_load_dates(table: DatePartitionedTable) -> list[date]:
    """Return the dates of the daily loads already committed to the table."""
    labels = [label for label in table.labels() if label.startswith(_LOAD_LABEL_PREFIX)]
    date_strings = [
        day
        for label in labels
        for day in label.removeprefix(_LOAD_LABEL_PREFIX).split("_")
    ]
    return list(map(date.fromisoformat, date_strings))


def _get_latest_clean_records(
    tagged_df: DataFrame, load_dates: list[date]
) -> DataFrame:
    """Return the latest clean row per log_id, using the midnight after its load as audit time."""
    valid_df = parse_timestamp(
        get_distinct_valid_rows(tagged_df.filter(in_load_dates(load_dates)), LOG_KEY)
    )
    load_end_time = F.date_add("load_date", 1).cast("timestamp_ntz")
    latest_df = last_per_key(valid_df, LOG_KEY, ["load_date"])
    return add_audit_columns(latest_df, "updated", load_end_time).drop("load_date")
