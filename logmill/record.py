"""Schemas, data quality rules and default values for application log records."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from logmill.functions.clock import to_local_timestamp
from logmill.operators.rules import (
    Matches,
    NotAfter,
    NotBlank,
    NotNull,
    OneOf,
    ValidTimestamp,
    RowRule,
    Rule,
    Unique,
)

# Data contract with log producers: fields, allowed values, version format, defaults and time zone.
LOG_FIELDS = (
    "log_id",
    "timestamp",
    "user_id",
    "action",
    "status",
    "ip_address",
    "region",
    "version",
)
STATUSES = ("success", "failed")
REGIONS = ("IN", "US", "EU", "AU")
VERSION_PATTERN = r"^v\d+\.\d+$"
DEFAULTS = {
    "user_id": "UNKNOWN_USER",
    "action": "unknown",
    "status": "unknown",
    "ip_address": "0.0.0.0",
    "region": "UNKNOWN",
    "version": "v0.0",
}
LOG_ZONE = "Asia/Kolkata"

LOG_KEY = ("log_id",)
# Feed records are ordered by arrival time, with the unique feed ID as a tiebreaker.
DELIVERY_ORDER = ("received_at", "feed_id")

_TEXT = StringType()
_TIME = TimestampNTZType()
_NUMBER = LongType()
_RAW_FIELD_TYPES = dict.fromkeys(LOG_FIELDS, _TEXT)
_CLEAN_FIELD_TYPES = {**_RAW_FIELD_TYPES, "timestamp": _TIME}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMA = _schema(**_RAW_FIELD_TYPES)
CLEAN_SCHEMA = _schema(**_CLEAN_FIELD_TYPES)
STORED_SCHEMA = _schema(**_CLEAN_FIELD_TYPES, event_time=_TIME, cdc_flag=_TEXT)
FEED_SCHEMA = _schema(
    feed_id=_NUMBER, received_at=_TIME, **_RAW_FIELD_TYPES, device=_TEXT
)
LINE_SCHEMA = _schema(line_id=_NUMBER, received_at=_TIME, payload=_TEXT)
ARCHIVED_FILE_SCHEMA = _schema(file_id=_NUMBER, snapshot=_TEXT, content=_TEXT)
ERASURE_REQUEST_SCHEMA = _schema(request_id=_NUMBER, user_id=_TEXT, requested_at=_TIME)
# Input files land in snapshot=<name> directories, which add a partition column.
SNAPSHOT_FILE_SCHEMA = _schema(**_RAW_FIELD_TYPES, snapshot=_TEXT)

UNIQUE_LOG_ID = Unique("duplicate_log_id", LOG_KEY)


def build_row_rules(run_time: datetime | None) -> list[RowRule]:
    """Build the nine row-level rules. A record that passes them is *valid*.

    Long-running streams pass ``run_time=None`` to use each micro-batch's start time instead. Spark
    checkpoints that time, so a batch replayed after a restart gets the same validation results.
    """
    now = run_time or to_local_timestamp(F.current_timestamp(), LOG_ZONE)
    return [
        NotNull("null_user_id", "user_id"),
        NotNull("null_status", "status"),
        OneOf("invalid_status", "status", STATUSES),
        ValidTimestamp("invalid_timestamp", "timestamp"),
        NotAfter("future_timestamp", "timestamp", now),
        NotBlank("missing_ip", "ip_address"),
        NotBlank("empty_action", "action"),
        OneOf("invalid_region", "region", REGIONS),
        Matches("invalid_version", "version", VERSION_PATTERN),
    ]


def build_log_rules(run_time: datetime) -> list[Rule]:
    """Build the row-level and uniqueness rules. Distinct records that pass all ten are *clean*."""
    return [*build_row_rules(run_time), UNIQUE_LOG_ID]


def current_run_time(zone: str = LOG_ZONE) -> datetime:
    """Return the current time in ``zone`` (the log time zone by default) as a naive datetime."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def is_success() -> Column:
    """Return a predicate that matches successful requests."""
    return F.col("status") == "success"


def is_failure() -> Column:
    """Return a predicate that matches failed requests."""
    return F.col("status") == "failed"


def log_date() -> Column:
    """Return the calendar date of the parsed timestamp, aliased as ``date``."""
    return F.col("timestamp").cast("date").alias("date")


def log_totals() -> list[Column]:
    """Return the ``total_logs`` and ``failed_logs`` aggregate expressions."""
    return [
        F.count("*").alias("total_logs"),
        F.count_if(is_failure()).alias("failed_logs"),
    ]
