"""Helpers for local timestamps (``TIMESTAMP_NTZ``), independent of the session time zone.

Spark's ``to_timestamp``, ``date_trunc``, ``date_format`` and ``timestampdiff`` all convert through
the session time zone, which shifts timestamps in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

# Log timestamp format: yyyy-MM-dd'T'HH:mm:ss'Z'. The Z is a literal, not a UTC designator.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal, ignoring any time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_clock(text: Column) -> Column:
    """Parse a log timestamp as ``TIMESTAMP_NTZ``; return null if the format or value is invalid."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), text.substr(1, 19).try_cast("timestamp_ntz")
    )


def is_timestamp_after(text: Column, cutoff: datetime) -> Column:
    """Return true if ``parse_clock`` parses ``text`` to a timestamp later than ``cutoff``.

    The format sorts chronologically. Comparing strings first allows predicate pushdown to the
    file scan and skips parsing for nearly all rows.
    """
    cutoff_text = f"{cutoff.replace(tzinfo=None).isoformat(timespec='seconds')}Z"
    return (text > cutoff_text) & parse_clock(text).isNotNull()


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as a log timestamp string; the inverse of ``parse_clock``."""
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)")


def local_epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, for use in window range frames."""
    return seconds_between(timestamp_ntz_literal(_UNIX_EPOCH), timestamp)


def unix_time(timestamp: Column, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to Unix time in whole seconds."""
    return local_epoch_seconds(
        F.convert_timezone(F.lit(time_zone), F.lit("UTC"), timestamp)
    ).cast("long")


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of ``duration`` that contains ``timestamp``."""
    return F.floor(
        (timestamp - timestamp_ntz_literal(datetime.min)).cast("long")
        / (duration // SECOND)
    )


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` that contains ``timestamp``."""
    return timestamp_ntz_literal(datetime.min) + F.lit(duration) * period_index(
        timestamp, duration
    )


def to_local_timestamp(instant: Column, time_zone: str) -> Column:
    """Convert an instant to a local timestamp in ``time_zone``."""
    utc_timestamp = timestamp_ntz_literal(_UNIX_EPOCH) + F.lit(
        timedelta(microseconds=1)
    ) * F.unix_micros(instant)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)
