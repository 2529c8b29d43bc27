"""Registry of streaming jobs by name, each with the reader for its input directory."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logmill.record import FEED_SCHEMA, LINE_SCHEMA
from logmill.sources.streams import watch_parquet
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


class StreamSettings(NamedTuple):
    """A job's output directory, log table path and run time (None uses the current time)."""

    folder: str
    log_table: str
    run_time: datetime | None


class StreamDefinition(NamedTuple):
    """A streaming job's description, factory and source reader."""

    purpose: str
    new_job: Callable[[SparkSession, StreamSettings], StreamJob]
    watch: Callable[[SparkSession, str], DataFrame] = partial(
        watch_parquet, schema=FEED_SCHEMA
    )


STREAMS = {
    "ingest": StreamDefinition(
        "Route JSON lines to the accepted, the rejected or the malformed table.",
        lambda spark, settings: JsonIngest(spark, settings.folder, settings.run_time),
        partial(watch_parquet, schema=LINE_SCHEMA),
    ),
    "file-summary": StreamDefinition(
        "Keep totals of the JSON files that arrive in folders named snapshot=<name>.",
        lambda spark, settings: FileSummary(spark, settings.folder, settings.run_time),
        watch_snapshot_files,
    ),
    "clean": StreamDefinition(
        "Keep the feed's clean rows, withdrawing one when its log_id comes again.",
        lambda spark, settings: CleanLogStream(
            spark, settings.folder, settings.run_time
        ),
    ),
    "distinct": StreamDefinition(
        "Pass each distinct record of the feed on once.",
        lambda spark, settings: DeduplicationStream(spark, settings.folder),
    ),
    "upsert": StreamDefinition(
        "Upsert the feed into the log table; the latest delivery wins.",
        lambda spark, settings: UpsertStream(
            spark, settings.folder, settings.log_table, settings.run_time
        ),
    ),
    "daily-summary": StreamDefinition(
        "Count the feed's actions on the day they happened, however late they come.",
        lambda spark, settings: DailyActionSummary(
            spark, settings.folder, settings.run_time
        ),
    ),
    "rule-counts": StreamDefinition(
        "Count the feed's rule violations per hour of arrival.",
        lambda spark, settings: RuleViolationCounts(
            spark, settings.folder, settings.run_time
        ),
    ),
    "alerts": StreamDefinition(
        "Flag the sliding hours in which much of a region's traffic fails.",
        lambda spark, settings: RegionFailureAlerts(spark, settings.folder),
    ),
    "sessions": StreamDefinition(
        "Keep the feed's user sessions, merging two when a late record bridges them.",
        lambda spark, settings: SessionStream(spark, settings.folder),
    ),
}
