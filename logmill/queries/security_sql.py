"""DuckDB reference SQL for the ``security`` queries."""

FAILED_LOGIN_BURSTS = """
WITH failures AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY timestamp
        RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS recent
    FROM stored_logs WHERE action = 'login' AND status = 'failed')
SELECT ip_address, max(recent) AS peak_failures,
    first(timestamp ORDER BY recent DESC, timestamp) AS peak_time, count(*) AS failed_logins,
    count(DISTINCT user_id) AS users_tried
FROM failures GROUP BY 1 HAVING peak_failures >= 5
"""

_USER_ADDRESSES_CTE = """uses AS (
    SELECT DISTINCT user_id, ip_address FROM stored_logs
    WHERE status = 'success' AND ip_address <> '0.0.0.0')"""

LINKED_USER_GROUPS = f"""
WITH RECURSIVE {_USER_ADDRESSES_CTE},
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM stored_logs
    UNION
    SELECT b.user_id, r.origin
    FROM reached r JOIN uses a USING (user_id) JOIN uses b USING (ip_address)
    WHERE r.origin < b.user_id)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
"""

SUSPECT_ADDRESS_REACH = f"""
WITH RECURSIVE {_USER_ADDRESSES_CTE},
suspects AS (
    SELECT ip_address FROM stored_logs WHERE action = 'login'
    GROUP BY 1 HAVING count(*) >= 8 AND 4 * count(*) FILTER (status = 'failed') >= 3 * count(*)),
reached(user_id, hops, nearest_suspect) USING KEY (user_id) AS (
    SELECT user_id, 1, min(ip_address) FROM uses JOIN suspects USING (ip_address) GROUP BY 1
    UNION ALL
    SELECT b.user_id, min(r.hops) + 1, min(r.nearest_suspect)
    FROM reached r JOIN uses a USING (user_id) JOIN uses b USING (ip_address)
    WHERE b.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY 1)
SELECT * FROM reached
"""
