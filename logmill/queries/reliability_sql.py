"""DuckDB reference SQL for the ``reliability`` queries."""

from logmill.queries.behaviour_sql import USER_SESSIONS
from logmill.queries.record_sql import TOTALS

REGION_OUTAGES = f"""
WITH slots AS (
    SELECT region, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot, {TOTALS}
    FROM stored_logs GROUP BY ALL
    HAVING failed_logs * 2 >= total_logs
        AND count(DISTINCT ip_address) FILTER (status = 'failed') >= 3
), runs AS (
    SELECT *, epoch(slot) - 900 * row_number() OVER (PARTITION BY region ORDER BY slot) AS run
    FROM slots
)
SELECT region, min(slot) AS outage_start, max(slot) + INTERVAL 15 MINUTE AS outage_end,
    sum(total_logs)::BIGINT AS total_logs, sum(failed_logs)::BIGINT AS failed_logs
FROM runs GROUP BY region, run"""

RELEASE_REGRESSIONS = rf"""
WITH releases AS (
    SELECT action, version, {TOTALS} FROM stored_logs
    WHERE regexp_full_match(version, 'v\d+\.\d+') GROUP BY ALL
), compared AS (
    SELECT *, lag(releases) OVER (
        PARTITION BY action ORDER BY string_split(version[2:], '.')::HUGEINT[], version) AS earlier
    FROM releases
), rated AS (
    SELECT *, (failed_logs + earlier.failed_logs) / (total_logs + earlier.total_logs) AS pooled
    FROM compared
)
SELECT action, version, earlier.version AS previous_version, total_logs,
    failed_logs / total_logs AS failure_rate,
    earlier.failed_logs / earlier.total_logs AS previous_rate,
    (failure_rate - previous_rate) / nullif(
        sqrt(pooled * (1 - pooled) * (1 / total_logs + 1 / earlier.total_logs)), 0) AS z_score,
    (z_score >= 3 AND total_logs >= 30 AND earlier.total_logs >= 30) IS TRUE AS is_regression
FROM rated"""

CRASH_HOTSPOTS = r"""
WITH reports AS (
    SELECT *, regexp_extract_all(action, '\bat ([\w.]+):\d+', 1) AS frames
    FROM stored_logs WHERE starts_with(action, 'crash_report:')
)
SELECT function, count(*) AS crashes, count(*) FILTER (function = frames[1]) AS innermost,
    count(DISTINCT user_id) AS users, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT *, unnest(list_distinct(frames)) AS function FROM reports) GROUP BY ALL"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH sessions AS (
    SELECT date_trunc('second', session_start) AS opened, session_end AS closed,
        unnest(generate_series(opened::DATE, closed::DATE, INTERVAL 1 DAY)) AS midnight
    FROM ({USER_SESSIONS})
), moments AS (
    SELECT m.midnight, moment, count(*) AS sessions,
        count(*) FILTER (moment BETWEEN opened AND closed) AS open_sessions
    FROM (SELECT DISTINCT midnight, greatest(opened, midnight) AS moment FROM sessions) m
    JOIN sessions USING (midnight) GROUP BY ALL
)
SELECT midnight::DATE AS date, sessions, open_sessions AS peak_sessions, moment AS peak_time
FROM moments
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY open_sessions DESC, moment) = 1"""
