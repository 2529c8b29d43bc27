"""DuckDB SQL fragments for log record validation, shared by the ``_sql`` modules.

They use straightforward SQL (unions, windows, subqueries) and share no logic with the Spark plans.
"""

FIELDS = "log_id, timestamp, user_id, action, status, ip_address, region, version"
RUN_TIME = "TIMESTAMP '2024-06-01 00:00:00'"

# Optional trailing line terminator, which a final $ allows in Java regexes but not in DuckDB.
LINE_END = r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?"

PARSED_TIMESTAMP_EXPR = r"""CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
    THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END"""

ROW_RULES = {
    "null_user_id": "user_id IS NULL",
    "null_status": "status IS NULL",
    "invalid_status": "status NOT IN ('success', 'failed')",
    "invalid_timestamp": f"{PARSED_TIMESTAMP_EXPR} IS NULL",
    "future_timestamp": f"{PARSED_TIMESTAMP_EXPR} > {RUN_TIME}",
    "missing_ip": "coalesce(trim(ip_address, ' '), '') = ''",
    "empty_action": "coalesce(trim(action, ' '), '') = ''",
    "invalid_region": "region NOT IN ('IN', 'US', 'EU', 'AU')",
    "invalid_version": rf"NOT regexp_full_match(version, 'v\d+\.\d+{LINE_END}')",
}
IS_VALID = " AND ".join(
    f"({condition}) IS NOT TRUE" for condition in ROW_RULES.values()
)
IS_DUPLICATE = "(log_id IS NOT NULL AND count(*) OVER (PARTITION BY log_id) > 1)"
RULES = {**ROW_RULES, "duplicate_log_id": IS_DUPLICATE}

TOTALS = "count(*) AS total_logs, count(*) FILTER (status = 'failed') AS failed_logs"

FILLED_FIELDS = """log_id, timestamp, coalesce(user_id, 'UNKNOWN_USER') AS user_id,
    coalesce(action, 'unknown') AS action, coalesce(status, 'unknown') AS status,
    coalesce(ip_address, '0.0.0.0') AS ip_address, coalesce(region, 'UNKNOWN') AS region,
    coalesce(version, 'v0.0') AS version"""


def valid_rows_sql(source: str) -> str:
    """Build a subquery for the valid rows of ``source``, with all columns and parsed timestamps."""
    return f"(SELECT * REPLACE ({PARSED_TIMESTAMP_EXPR} AS timestamp) FROM (FROM {source} WHERE {IS_VALID}))"


def clean(source: str) -> str:
    """Build a subquery for the distinct valid rows of ``source``, excluding duplicated log_ids."""
    return f"(SELECT DISTINCT {FIELDS} FROM {valid_rows_sql(f'(FROM {source} QUALIFY NOT {IS_DUPLICATE})')})"


def tagged_rows_sql(source: str) -> str:
    """Build a subquery that adds a ``failed_rules`` list column to ``source``."""
    rule_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in RULES.items()
    )
    return f"(SELECT *, list_distinct([{rule_exprs}]) AS failed_rules FROM {source})"


def violations_sql(source: str) -> str:
    """Build a subquery that explodes ``source`` into one row per record and violated ``rule``."""
    return f"(SELECT unnest(failed_rules) AS rule, {FIELDS} FROM {tagged_rows_sql(source)})"


def upsert_sql(target: str, source: str) -> str:
    """Build a query for ``target`` after upserting ``source``, which must have the same columns."""
    return f"""
    SELECT s.* FROM {target} t JOIN {source} s ON s.log_id = t.log_id
    UNION ALL SELECT t.* FROM {target} t ANTI JOIN {source} s ON s.log_id = t.log_id
    UNION ALL SELECT s.* FROM {source} s ANTI JOIN {target} t ON s.log_id = t.log_id"""
