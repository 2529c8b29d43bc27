"""DuckDB reference SQL for the ``behaviour`` queries."""

from logmill.queries.record_sql import TOTALS


def sessions(source: str) -> str:
    """Build a query that groups the parsed logs in ``source`` into numbered sessions."""
    return f"""
    SELECT user_id, session_no, min(timestamp) AS session_start, max(timestamp) AS session_end,
        {TOTALS}
    FROM (
        SELECT *,
            count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp) AS session_no
        FROM (
            SELECT *, (timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                <= INTERVAL 1800 SECONDS) IS NOT TRUE AS opens
            FROM {source}))
    GROUP BY 1, 2"""


USER_SESSIONS = sessions("stored_logs")

ACTION_TRANSITIONS = """
WITH steps AS (
    SELECT lag(action) OVER in_order AS from_action, action AS to_action FROM stored_logs
    WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, action)
    QUALIFY timestamp - lag(timestamp) OVER in_order <= INTERVAL 1800 SECONDS)
SELECT from_action, to_action, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share
FROM steps GROUP BY 1, 2
"""

PURCHASE_FUNNEL = """
WITH steps AS (
    SELECT DISTINCT timestamp::DATE AS date, user_id, action, timestamp
    FROM stored_logs WHERE status = 'success'),
logins AS (FROM steps WHERE action = 'login'),
viewings AS (FROM steps s WHERE action = 'view' AND EXISTS (
    FROM logins p WHERE p.date = s.date AND p.user_id = s.user_id AND p.timestamp < s.timestamp)),
carts AS (FROM steps s WHERE action = 'add_to_cart' AND EXISTS (
    FROM viewings p WHERE p.date = s.date AND p.user_id = s.user_id AND p.timestamp < s.timestamp)),
purchases AS (FROM steps s WHERE action = 'purchase' AND EXISTS (
    FROM carts p WHERE p.date = s.date AND p.user_id = s.user_id AND p.timestamp < s.timestamp))
SELECT date, count(DISTINCT user_id) FILTER (action = 'login') AS logged_in,
    count(DISTINCT user_id) FILTER (action = 'view') AS viewed,
    count(DISTINCT user_id) FILTER (action = 'add_to_cart') AS carted,
    count(DISTINCT user_id) FILTER (action = 'purchase') AS purchased
FROM (FROM logins UNION ALL FROM viewings UNION ALL FROM carts UNION ALL FROM purchases)
GROUP BY date
"""

ROLLING_ACTIVE_USERS = """
WITH visits AS (
    SELECT DISTINCT user_id, timestamp::DATE AS day,
        min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM stored_logs)
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS users_1d,
    count(DISTINCT user_id) FILTER (day >= date - 6) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = date) AS new_users
FROM (SELECT DISTINCT day AS date FROM visits) JOIN visits ON day BETWEEN date - 27 AND date
GROUP BY date
"""

WEEKLY_RETENTION = """
WITH visits AS (
    SELECT user_id, date_trunc('week', timestamp)::DATE AS week,
        min(date_trunc('week', timestamp)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM stored_logs),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 4
"""

RECOVERY_TIMES = """
SELECT f.log_id, f.timestamp, f.user_id, f.action, s.timestamp AS recovered_at,
    date_sub('second', f.timestamp, s.timestamp) AS recovery_seconds
FROM (FROM stored_logs WHERE status = 'failed') f
ASOF LEFT JOIN (FROM stored_logs WHERE status = 'success') s
    ON s.user_id = f.user_id AND s.action = f.action AND f.timestamp < s.timestamp
"""

LOGS_FILLED_FROM_HISTORY = """
WITH known AS (
    SELECT user_id, timestamp, max(region) AS region, max(version) AS version
    FROM stored_logs GROUP BY 1, 2)
SELECT l.log_id, l.timestamp, l.user_id, l.action, l.status, l.ip_address,
    coalesce(l.region, r.region, 'UNKNOWN') AS region,
    coalesce(l.version, v.version, 'v0.0') AS version
FROM stored_logs l
ASOF LEFT JOIN (FROM known WHERE region IS NOT NULL) r
    ON r.user_id = l.user_id AND l.timestamp >= r.timestamp
ASOF LEFT JOIN (FROM known WHERE version IS NOT NULL) v
    ON v.user_id = l.user_id AND l.timestamp >= v.timestamp
"""
