"""DuckDB reference SQL for the ``reports`` queries."""

from logmill.queries.record_sql import FIELDS, TOTALS, clean

STACKED_REPORTS = f"""
WITH logs AS {clean("raw_logs")}
SELECT 'in_success' AS report, NULL::VARCHAR AS key_1, NULL::VARCHAR AS key_2, count(*) AS n
    FROM logs WHERE region = 'IN' AND status = 'success'
UNION ALL SELECT 'by_action', action, NULL, count(*) FROM logs GROUP BY 2
UNION ALL SELECT 'daily_action', timestamp::DATE::VARCHAR, action, count(*) FROM logs GROUP BY 2, 3
UNION ALL SELECT 'by_user', user_id, NULL, count(*) FROM logs GROUP BY 2
UNION ALL SELECT 'by_version', version, NULL, count(*) FROM logs GROUP BY 2
UNION ALL SELECT 'region_status', region, known, count(*) FILTER (status = known)
    FROM (SELECT *, unnest((SELECT list(DISTINCT status) FROM logs)) AS known FROM logs)
    GROUP BY 2, 3
"""

_STATUS_COUNTS = """count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'success') AS success"""

CLEAN_REGION_STATUS = (
    f"SELECT region, {_STATUS_COUNTS} FROM {clean('raw_logs')} GROUP BY region"
)

REGION_STATUS_PIVOT = (
    f"SELECT region, {_STATUS_COUNTS} FROM stored_logs GROUP BY region"
)

IN_SUCCESS_LOGS = (
    f"SELECT {FIELDS} FROM stored_logs WHERE region = 'IN' AND status = 'success'"
)

COUNT_BY_ACTION = (
    "SELECT action, count(*) AS count FROM stored_logs GROUP BY 1 ORDER BY 2 DESC, 1"
)

VERSION_USAGE = (
    "SELECT version, count(*) AS count FROM stored_logs GROUP BY 1 ORDER BY 2 DESC, 1"
)

TOP_ACTIVE_USERS = """
SELECT user_id, count(*) AS activity_count FROM stored_logs GROUP BY 1 ORDER BY 2 DESC, 1
"""

DAILY_ACTION_SUMMARY = """
SELECT timestamp::DATE AS date, action, count(*) AS action_count
FROM stored_logs GROUP BY 1, 2 ORDER BY 1, 2
"""

_DAILY_REGION_COUNTS = f"""
SELECT region, timestamp::DATE AS date, {TOTALS},
    count(*) FILTER (status = 'success') AS success_logs
FROM stored_logs GROUP BY 1, 2"""

SUCCESS_RATE_TREND = f"""
WITH days AS ({_DAILY_REGION_COUNTS})
SELECT d.region, d.date, d.total_logs, d.success_logs,
    d.success_logs / d.total_logs AS success_rate,
    sum(w.success_logs) / sum(w.total_logs) AS success_rate_7d
FROM days d JOIN days w
    ON w.region IS NOT DISTINCT FROM d.region AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
"""

FAILURE_SPIKES = f"""
WITH days AS ({_DAILY_REGION_COUNTS})
SELECT d.region, d.date, d.total_logs, d.failed_logs / d.total_logs AS failure_rate,
    sum(w.failed_logs) / sum(w.total_logs) AS baseline_rate,
    (d.total_logs >= 10 AND sum(w.total_logs) >= 10 AND d.failed_logs > 0
        AND d.failed_logs * sum(w.total_logs) >= 2 * sum(w.failed_logs) * d.total_logs
    ) IS TRUE AS is_spike
FROM days d LEFT JOIN days w
    ON w.region IS NOT DISTINCT FROM d.region AND w.date BETWEEN d.date - 7 AND d.date - 1
GROUP BY d.region, d.date, d.total_logs, d.failed_logs
"""

ACTIVITY_SUBTOTALS = f"""
SELECT concat_ws(',', if(grouping(region) = 0, 'region', NULL),
        if(grouping(version) = 0, 'version', NULL), if(grouping(action) = 0, 'action', NULL)
    ) AS grouped_by,
    region, version, action, {TOTALS}, count(DISTINCT user_id) AS users
FROM stored_logs GROUP BY CUBE (region, version, action) HAVING count(*) > 0
"""

TOP_USERS_PER_REGION = """
SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, user_id)::INT AS position,
    user_id, count(*) AS activity_count,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM stored_logs GROUP BY region, user_id QUALIFY position <= 10
"""

VERSION_ADOPTION = r"""
WITH highest AS (
    SELECT timestamp::DATE AS date, version FROM stored_logs
    WHERE regexp_full_match(version, 'v\d+\.\d+')
    QUALIFY row_number() OVER (PARTITION BY timestamp::DATE, user_id
        ORDER BY try_cast(string_split(version[2:], '.') AS HUGEINT[]) DESC, version DESC) = 1)
SELECT date, version, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY date) AS user_share
FROM highest GROUP BY date, version
"""
