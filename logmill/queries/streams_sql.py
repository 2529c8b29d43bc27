"""DuckDB reference SQL: batch equivalents of the final results of the ``streams`` queries."""

from logmill.queries.behaviour_sql import sessions
from logmill.queries.json_input_sql import FILE_RECORDS, LINE_RECORDS
from logmill.queries.record_sql import (
    FIELDS,
    IS_VALID,
    ROW_RULES,
    PARSED_TIMESTAMP_EXPR,
    TOTALS,
    clean,
    upsert_sql,
    valid_rows_sql,
)

ROUTED_LINES = f"""
SELECT line_id, CASE WHEN record IS NULL THEN 'malformed' WHEN {IS_VALID} THEN 'accepted'
    ELSE 'rejected' END AS route, {FIELDS}
FROM {LINE_RECORDS}
"""

FILE_SUMMARY = f"SELECT snapshot, region, {TOTALS} FROM {valid_rows_sql(f'({FILE_RECORDS})')} GROUP BY 1, 2"

CLEAN_FEED = f"SELECT * FROM {clean('log_feed')}"

DISTINCT_RECORDS = f"SELECT DISTINCT {FIELDS} FROM log_feed"

DAILY_ACTIONS_WITH_LATE = f"""
SELECT timestamp::DATE AS date, action, count(*) AS action_count,
    count(*) FILTER (received_at > timestamp + INTERVAL 3600 SECONDS) AS late_count
FROM {valid_rows_sql("log_feed")} GROUP BY 1, 2
"""

LOGS_AFTER_FEED = f"""
WITH source AS (
    SELECT {FIELDS}, received_at AS event_time, 'updated' AS cdc_flag FROM {valid_rows_sql("log_feed")}
    QUALIFY log_id IS NULL
        OR row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, feed_id DESC) = 1)
{upsert_sql("stored_logs", "source")}
"""

HOURLY_RULE_COUNTS = " UNION ALL ".join(f"""
    SELECT date_trunc('hour', received_at) AS hour_start, '{name}' AS rule, count(*) AS total_rows,
        count(*) FILTER ({condition}) AS violations
    FROM log_feed GROUP BY 1""" for name, condition in ROW_RULES.items())


def _on_time_records_sql(tolerance_hours: int) -> str:
    return f"""(
    FROM (SELECT * REPLACE ({PARSED_TIMESTAMP_EXPR} AS timestamp) FROM log_feed)
    WHERE abs(epoch_us(timestamp) - epoch_us(received_at)) <= {tolerance_hours * 3_600_000_000})"""


FAILURE_WINDOWS = f"""
SELECT region, window_start, {TOTALS},
    total_logs >= 10 AND 5 * failed_logs >= 2 * total_logs AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM {_on_time_records_sql(2)} WHERE status IN ('success', 'failed'))
GROUP BY 1, 2
"""

FEED_SESSIONS = f"""
SELECT * EXCLUDE (session_no) FROM ({sessions(_on_time_records_sql(24))}) WHERE user_id IS NOT NULL
"""
