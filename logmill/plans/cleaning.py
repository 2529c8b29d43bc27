"""Validate and clean raw log records, and identify invalid ones for quarantine."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.clock import (
    timestamp_ntz_literal,
    local_epoch_seconds,
    parse_clock,
)
from logmill.functions.text import ascii_lower, ascii_upper
from logmill.operators.validation import (
    FAILED_RULES,
    clean_and_align,
    clean_rows,
    is_valid,
    tag,
    explode_violations,
)
from logmill.record import (
    DEFAULTS,
    LOG_FIELDS,
    LOG_KEY,
    UNIQUE_LOG_ID,
    build_log_rules,
    build_row_rules,
)

# Matches the log timestamp format, allowing a space for T, fractional seconds or a missing Z.
_REPAIRABLE_TIMESTAMP_PATTERN = r"\A([0-9-]{10})[T ]([0-9:]{8})(?:\.[0-9]+)?Z?\z"


def parse_timestamp(logs: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` column, setting unparseable values to null."""
    return logs.withColumn("timestamp", parse_clock(F.col("timestamp")))


def filter_valid_logs(raw_logs: DataFrame, run_time: datetime | None) -> DataFrame:
    """Parse records that pass the nine row-level rules, keeping duplicates and extra columns."""
    return parse_timestamp(
        raw_logs.filter(is_valid(raw_logs, build_row_rules(run_time)))
    )


def clean_logs(raw_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Return the distinct records that pass all ten rules, with parsed timestamps."""
    return clean_rows(
        parse_timestamp(raw_logs.select(*LOG_FIELDS)), build_log_rules(run_time)
    )


def clean_and_align_logs(
    raw_logs: DataFrame, modified_logs: DataFrame, run_time: datetime
) -> DataFrame:
    """Clean two snapshots and align them on log_id, with the raw snapshot as ``old``."""
    old_df, new_df = (
        parse_timestamp(snapshot.select(*LOG_FIELDS))
        for snapshot in (raw_logs, modified_logs)
    )
    return clean_and_align(old_df, new_df, LOG_KEY, build_row_rules(run_time))


def find_log_violations(raw_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Return each invalid record, unchanged, once per violated ``rule``."""
    return explode_violations(tag(raw_logs, build_log_rules(run_time)))


def fill_defaults(logs: DataFrame) -> DataFrame:
    """Fill nulls with the field defaults, leaving blank and invalid values unchanged."""
    return logs.fillna(DEFAULTS)


def drop_null_users(logs: DataFrame) -> DataFrame:
    """Drop records with a null user_id. Empty strings are kept."""
    return logs.filter(F.isnotnull("user_id"))


def add_audit_columns(
    logs: DataFrame, cdc_flag: str | Column, event_time: datetime | Column
) -> DataFrame:
    """Add the ``event_time`` (load timestamp) and ``cdc_flag`` audit columns."""
    if isinstance(event_time, datetime):
        event_time = timestamp_ntz_literal(event_time)
    return logs.withColumns({"event_time": event_time, "cdc_flag": F.lit(cdc_flag)})


def compute_control_counts(raw_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Compute a quality run's five control counts in one scan, shuffling little more than IDs.

    Both bad-row metrics count violations, so the clean and bad counts may not sum to the raw count.
    """
    has_null_key = F.isnull("log_id")
    row_count = F.col("copies")
    violation_count = F.col("faults")
    is_duplicate = ~has_null_key & (row_count > 1)
    record_counts = (
        tag(raw_logs, build_row_rules(run_time))
        .groupBy("log_id", F.when(has_null_key, F.struct(*LOG_FIELDS)))
        .agg(
            F.count("*").alias("copies"),
            F.count("user_id").alias("with_user"),
            F.sum(F.size(FAILED_RULES)).alias("faults"),
        )
    )
    total_violations = F.sum(
        violation_count + F.when(is_duplicate, row_count).otherwise(0)
    )
    return record_counts.agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum("with_user").alias("rows_with_user"),
        total_violations.alias("filled_bad_rows"),
        F.count_if((violation_count == 0) & ~is_duplicate).alias("clean_rows"),
        total_violations.alias("bad_rows"),
    ).fillna(0)


def keep_latest(raw_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Clean and deduplicate logs, keeping the latest valid record for each log_id.

    Ties are broken by the remaining fields in ascending order, nulls last. Valid records with a
    null log_id are kept, with exact duplicates removed.
    """
    sort_key = F.struct(
        -local_epoch_seconds(F.col("timestamp")),
        *("timestamp", "user_id", "action", "status", "ip_address"),
        *(F.isnull("region"), "region"),
        *(F.isnull("version"), "version"),
    )
    return (
        filter_valid_logs(raw_logs, run_time)
        .select("log_id", sort_key.alias("_row"))
        .groupBy("log_id", F.when(F.isnull("log_id"), F.col("_row")))
        .agg(F.min("_row").alias("_row"))
        .select("log_id", "_row.*")
        .select(*LOG_FIELDS)
    )


def repair_formatting(raw_logs: DataFrame) -> DataFrame:
    """Fix minor formatting errors: surrounding spaces, letter case and timestamp variants."""
    return raw_logs.withColumns(
        {
            "timestamp": F.regexp_replace(
                F.trim("timestamp"), _REPAIRABLE_TIMESTAMP_PATTERN, "$1T$2Z"
            ),
            "status": ascii_lower(F.trim("status")),
            "region": ascii_upper(F.trim("region")),
            "version": ascii_lower(F.trim("version")),
        }
    )


def repair_and_revalidate(rejected_logs: DataFrame, run_time: datetime) -> DataFrame:
    """Repair and revalidate tagged records, preserving the unmodified record in ``original``.

    Repairs never change log_id, so uniqueness violations from the full snapshot carry over.
    """
    unique_violation = F.array_intersect(
        FAILED_RULES, F.lit([UNIQUE_LOG_ID.name])
    ).alias("_repeats")
    original = F.struct(*LOG_FIELDS).alias("original")
    revalidated_df = tag(
        repair_formatting(
            rejected_logs.select(*LOG_FIELDS, original, unique_violation)
        ),
        build_row_rules(run_time),
    )
    return revalidated_df.withColumn(
        FAILED_RULES, F.concat(FAILED_RULES, "_repeats")
    ).drop("_repeats")
