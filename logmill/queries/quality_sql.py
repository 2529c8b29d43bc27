"""DuckDB reference SQL for the ``quality`` queries."""

from logmill.queries.record_sql import (
    FIELDS,
    FILLED_FIELDS,
    IS_VALID,
    LINE_END,
    RULES,
    PARSED_TIMESTAMP_EXPR,
    clean,
    tagged_rows_sql,
    valid_rows_sql,
    violations_sql,
)

CLEAN_RAW_LOGS = f"SELECT * FROM {clean('raw_logs')}"

RULE_VIOLATIONS = f"SELECT * FROM {violations_sql('raw_logs')}"

FILLED_VIOLATIONS = f"SELECT rule, {FILLED_FIELDS} FROM {violations_sql('raw_logs')}"

QUALITY_COUNTS = f"""
WITH bad AS (SELECT count(*) FROM {violations_sql("raw_logs")})
SELECT count(*) AS raw_rows, count(user_id) AS rows_with_user, (FROM bad) AS filled_bad_rows,
    (SELECT count(*) FROM {clean("raw_logs")}) AS clean_rows, (FROM bad) AS bad_rows
FROM raw_logs
"""

# Asia/Kolkata has been 19,800 seconds ahead of UTC since 1945.
PARSED_TIMESTAMPS = f"""
SELECT log_id, timestamp AS timestamp_text, {PARSED_TIMESTAMP_EXPR} AS parsed_time,
    epoch(parsed_time)::BIGINT - 19800 AS epoch_seconds
FROM raw_logs
"""

ROWS_WITH_USER = f"SELECT * REPLACE ({PARSED_TIMESTAMP_EXPR} AS timestamp) FROM raw_logs WHERE user_id IS NOT NULL"

LATEST_VALID_ROWS = f"""
SELECT DISTINCT * FROM {valid_rows_sql("raw_logs")}
QUALIFY log_id IS NULL OR row_number() OVER (
    PARTITION BY log_id
    ORDER BY timestamp DESC, user_id, action, status, ip_address,
        region NULLS LAST, version NULLS LAST) = 1
"""

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
RECOVERED_ROWS = rf"""
WITH repaired AS (
    SELECT * REPLACE (
        regexp_replace(trim(timestamp, ' '),
            '^(\d{{4}}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(\.\d+)?Z?$', '\1T\2Z') AS timestamp,
        translate(trim(status, ' '), {_UPPER}, {_LOWER}) AS status,
        translate(trim(region, ' '), {_LOWER}, {_UPPER}) AS region,
        translate(trim(version, ' '), {_UPPER}, {_LOWER}) AS version)
    FROM {tagged_rows_sql("raw_logs")} WHERE len(failed_rules) > 0)
SELECT * FROM {clean("repaired")}
"""

RULE_SCORECARD = f"""
WITH raw_verdicts AS {tagged_rows_sql("raw_logs")}, modified_verdicts AS {tagged_rows_sql("modified_logs")}
""" + " UNION ALL ".join(
    f"""
    SELECT '{snapshot}' AS snapshot, '{rule}' AS rule,
        count(*) FILTER (list_contains(failed_rules, '{rule}')) AS violations,
        count(*) FILTER (failed_rules = ['{rule}']) AS sole_cause,
        violations / nullif(count(*), 0) AS violation_share
    FROM {snapshot}_verdicts""" for snapshot in ("raw", "modified") for rule in RULES
)

REJECTIONS_BY_DAY_AND_VERSION = f"""
SELECT ({PARSED_TIMESTAMP_EXPR})::DATE AS date, version, count(*) AS total_rows,
    count(*) FILTER (len(failed_rules) > 0) AS rejected_rows,
    rejected_rows / total_rows AS rejected_share
FROM {tagged_rows_sql("raw_logs")} GROUP BY 1, 2
"""

GATED_LOADS = f"""
SELECT received_at::DATE AS load_date, count(*) AS total_rows,
    count(*) FILTER (NOT ({IS_VALID})) AS invalid_rows, 5 * invalid_rows <= total_rows AS passed,
    if(passed, total_rows - invalid_rows, 0) AS published_rows,
    total_rows - published_rows AS held_rows
FROM log_feed GROUP BY 1
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {column} AS value, count(*) AS n FROM raw_logs WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_rows,
        count(*) FILTER (trim({column}, ' ') = '') AS blank_rows,
        count(DISTINCT {column}) AS distinct_values, min(length({column}))::INT AS min_length,
        max(length({column}))::INT AS max_length, (SELECT value FROM top) AS top_value,
        coalesce((SELECT n FROM top), 0) AS top_value_rows
    FROM raw_logs)""" for column in FIELDS.split(", "))

TOP_OFFENDING_VALUES = f"""
WITH offences AS (
    SELECT rule, CASE rule WHEN 'invalid_status' THEN status WHEN 'invalid_region' THEN region
        WHEN 'invalid_version' THEN version WHEN 'invalid_timestamp' THEN timestamp END AS value
    FROM {violations_sql("raw_logs")})
SELECT rule, row_number() OVER (PARTITION BY rule ORDER BY count(*) DESC, value)::INT AS position,
    value, count(*) AS row_count
FROM offences WHERE value IS NOT NULL GROUP BY rule, value QUALIFY position <= 10
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in FIELDS.split(", ")[1:]
)
DUPLICATE_ID_PROFILE = f"""
SELECT log_id, count(*) AS copies, count(DISTINCT [{FIELDS}]) AS variants,
    concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM raw_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING copies > 1
"""

ORDER_VIOLATIONS = f"""
SELECT o_orderkey, 'null_customer' AS rule FROM orders WHERE o_custkey IS NULL
UNION ALL SELECT o_orderkey, 'invalid_status' FROM orders WHERE o_orderstatus NOT IN ('F', 'O')
UNION ALL SELECT o_orderkey, 'blank_priority' FROM orders
    WHERE coalesce(trim(o_orderpriority, ' '), '') = ''
UNION ALL SELECT o_orderkey, 'invalid_priority' FROM orders
    WHERE NOT regexp_full_match(o_orderpriority, '[1-5]-[A-Z]+{LINE_END}')
UNION ALL SELECT o_orderkey, 'future_date' FROM orders WHERE o_orderdate > TIMESTAMP '2001-01-01'
UNION ALL SELECT o_orderkey, 'duplicate_order' FROM orders a WHERE EXISTS (
    FROM orders b WHERE b.o_custkey = a.o_custkey AND b.o_orderdate = a.o_orderdate
        AND b.o_orderkey <> a.o_orderkey)
"""

VALUE_DRIFT = " UNION ALL ".join(
    f"""(
    WITH stored AS (
        SELECT {column} AS value, count(*) / sum(count(*)) OVER () AS share
        FROM stored_logs GROUP BY 1
    ), feed AS (
        SELECT {column} AS value, count(*) / sum(count(*)) OVER () AS share
        FROM {valid_rows_sql("log_feed")} GROUP BY 1
    ), shares AS (
        SELECT coalesce(s.value, f.value) AS top_value,
            coalesce(s.share, (SELECT 0 FROM stored LIMIT 1)) AS share_before,
            coalesce(f.share, (SELECT 0 FROM feed LIMIT 1)) AS share_after
        FROM stored s FULL JOIN feed f ON s.value IS NOT DISTINCT FROM f.value
    )
    SELECT '{column}' AS column_name,
        sum(abs(share_after - share_before)) OVER () / 2 AS moved_share,
        count(*) FILTER (share_before = 0) OVER () AS new_values,
        count(*) FILTER (share_after = 0) OVER () AS lost_values, *
    FROM shares ORDER BY abs(share_after - share_before) DESC, top_value NULLS FIRST LIMIT 1)"""
    for column in ("action", "status", "region", "version")
)
