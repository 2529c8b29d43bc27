"""DuckDB reference SQL for the ``upkeep`` queries."""

from logmill.queries.record_sql import FIELDS, clean, upsert_sql, valid_rows_sql

_KEYED_DELIVERIES = f"(FROM {valid_rows_sql('log_feed')} WHERE log_id IS NOT NULL)"

MERGE_CONFLICTS = f"""
SELECT * FROM (
    SELECT log_id, count(*) AS source_rows, count(DISTINCT [{FIELDS}]) AS source_variants
    FROM log_feed GROUP BY 1 HAVING source_rows > 1)
JOIN (SELECT log_id, count(*) AS stored_rows FROM stored_logs GROUP BY 1) USING (log_id)
"""

LOGS_AFTER_DAILY_LOADS = f"""
WITH unrepeated AS (
    FROM log_feed
    QUALIFY log_id IS NULL OR count(*) OVER (PARTITION BY log_id, received_at::DATE) = 1),
loads AS (
    SELECT DISTINCT {FIELDS}, (received_at::DATE + 1)::TIMESTAMP AS event_time,
        'updated' AS cdc_flag
    FROM {valid_rows_sql("unrepeated")}),
source AS (
    FROM loads QUALIFY log_id IS NULL OR event_time = max(event_time) OVER (PARTITION BY log_id))
{upsert_sql("stored_logs", "source")}
"""

LOGS_WITH_NEW_RECORDS = f"""
SELECT *, NULL::VARCHAR AS device FROM stored_logs
UNION ALL SELECT {FIELDS}, received_at, 'inserted', device
FROM {_KEYED_DELIVERIES} ANTI JOIN stored_logs USING (log_id)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at, feed_id) = 1
"""

CHANGE_HISTORY = f"""
WITH starts AS (
    FROM {_KEYED_DELIVERIES}
    QUALIFY struct_pack({FIELDS}) IS DISTINCT FROM
        lag(struct_pack({FIELDS})) OVER (PARTITION BY log_id ORDER BY received_at, feed_id))
SELECT {FIELDS}, (row_number() OVER in_order)::INT AS revision, received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY log_id ORDER BY received_at, feed_id)
"""

SUMMARY_BEFORE_AND_AFTER = f"""
WITH earlier AS (SELECT {FIELDS} FROM stored_logs),
source AS (
    SELECT {FIELDS} FROM {_KEYED_DELIVERIES}
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC, feed_id DESC) = 1),
later AS ({upsert_sql("earlier", "source")})
SELECT timestamp::DATE AS date, action, count(*) FILTER (is_old) AS old_count,
    count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT *, true AS is_old FROM earlier UNION ALL SELECT *, false FROM later) GROUP BY 1, 2
"""

BACKFILLED_LOGS = f"""
WITH reloaded AS (SELECT *, timestamp::DATE AS date FROM {clean("modified_logs")})
SELECT * FROM reloaded
UNION ALL SELECT {FIELDS}, timestamp::DATE FROM stored_logs
WHERE timestamp::DATE NOT IN (SELECT date FROM reloaded)
"""

LOGS_BY_LOCATION = """
SELECT if(timestamp < TIMESTAMP '2024-03-03', 'archive', 'live') AS location, * FROM stored_logs
"""
