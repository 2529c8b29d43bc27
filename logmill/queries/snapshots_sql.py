"""DuckDB reference SQL for the ``snapshots`` queries."""

from logmill.queries.record_sql import FIELDS, IS_VALID, RUN_TIME, clean, upsert_sql


def _with_audit_columns_sql(source: str, cdc_flag: str) -> str:
    return f"(SELECT *, {RUN_TIME} AS event_time, '{cdc_flag}' AS cdc_flag FROM {clean(source)})"


def merge_prefer_raw_sql(raw: str, modified: str) -> str:
    """Build a query that merges two snapshots, with the raw snapshot taking precedence."""
    return f"""
    SELECT * FROM {_with_audit_columns_sql(raw, "updated")}
    UNION ALL
    SELECT * FROM {_with_audit_columns_sql(modified, "inserted")} ANTI JOIN {clean(raw)} USING (log_id)"""


LOADED_MODIFIED_LOGS = f"""
SELECT *, NULL::TIMESTAMP AS event_time, NULL::VARCHAR AS cdc_flag FROM {clean("modified_logs")}
"""

STAMPED_MODIFIED_LOGS = (
    f"SELECT * FROM {_with_audit_columns_sql('modified_logs', 'inserted')}"
)

STAMPED_RAW_LOGS = f"SELECT * FROM {_with_audit_columns_sql('raw_logs', 'updated')}"

UPSERTED_STORED_LOGS = (
    f"WITH source AS ({STAMPED_RAW_LOGS}) {upsert_sql('stored_logs', 'source')}"
)

MERGED_SNAPSHOTS = merge_prefer_raw_sql("raw_logs", "modified_logs")

_SNAPSHOT_CTES = f"""
WITH earlier AS (FROM {clean("raw_logs")} WHERE log_id IS NOT NULL),
    later AS (FROM {clean("modified_logs")} WHERE log_id IS NOT NULL)"""

SYNCED_SNAPSHOTS = f"""{_SNAPSHOT_CTES}
SELECT *, {RUN_TIME} AS event_time, 'inserted' AS cdc_flag
FROM later ANTI JOIN earlier USING (log_id)
UNION ALL SELECT *, {RUN_TIME}, 'deleted' FROM earlier ANTI JOIN later USING (log_id)
UNION ALL SELECT *, {RUN_TIME}, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
UNION ALL SELECT *, {RUN_TIME}, 'updated'
    FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (log_id)
"""

_SELECT_RAW_FORMAT = (
    "SELECT * REPLACE (strftime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS timestamp)"
)
CHANGE_LOG = f"""{_SNAPSHOT_CTES}
SELECT log_id, 'insert' AS change_type, '' AS column_name, NULL::VARCHAR AS old_value,
    NULL::VARCHAR AS new_value
    FROM later ANTI JOIN earlier USING (log_id)
UNION ALL SELECT log_id, 'delete', '', NULL, NULL FROM earlier ANTI JOIN later USING (log_id)
""" + "".join(
    f"""UNION ALL SELECT log_id, 'update', '{column}', a.{column}, b.{column}
    FROM ({_SELECT_RAW_FORMAT} FROM earlier) a JOIN ({_SELECT_RAW_FORMAT} FROM later) b USING (log_id)
    WHERE a.{column} IS DISTINCT FROM b.{column} """
    for column in FIELDS.split(", ")[1:]
)

_QUALITY_STATES = f"""
SELECT log_id, CASE WHEN count(*) > 1 THEN 'duplicated' WHEN bool_and({IS_VALID}) THEN 'clean'
    ELSE 'invalid' END AS state"""
QUALITY_SHIFT = f"""
SELECT coalesce(a.state, 'absent') AS raw_state, coalesce(b.state, 'absent') AS modified_state,
    count(*) AS log_ids
FROM ({_QUALITY_STATES} FROM raw_logs WHERE log_id IS NOT NULL GROUP BY 1) a
FULL JOIN ({_QUALITY_STATES} FROM modified_logs WHERE log_id IS NOT NULL GROUP BY 1) b USING (log_id)
GROUP BY 1, 2
"""

ROWS_ONLY_IN_MODIFIED = "SELECT * FROM modified_logs EXCEPT SELECT * FROM raw_logs"

RECONCILIATION = f"""
WITH source AS {clean("raw_logs")}, kept AS (SELECT {FIELDS} FROM stored_logs)
SELECT timestamp::DATE AS date, count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'missing') AS missing_rows,
    count(*) FILTER (side = 'extra') AS extra_rows
FROM (
    SELECT timestamp, 'source' AS side FROM source
    UNION ALL SELECT timestamp, 'stored' FROM kept
    UNION ALL SELECT timestamp, 'missing' FROM (FROM source EXCEPT FROM kept)
    UNION ALL SELECT timestamp, 'extra' FROM (FROM kept EXCEPT ALL FROM source))
GROUP BY 1
"""
