"""DuckDB reference SQL for the ``single_rules`` queries."""

from logmill.queries.record_sql import IS_DUPLICATE, ROW_RULES

NULL_USER_ID = f"SELECT * FROM raw_logs WHERE {ROW_RULES['null_user_id']}"
NULL_STATUS = f"SELECT * FROM raw_logs WHERE {ROW_RULES['null_status']}"
INVALID_STATUS = f"SELECT * FROM raw_logs WHERE {ROW_RULES['invalid_status']}"
INVALID_TIMESTAMP = f"SELECT * FROM raw_logs WHERE {ROW_RULES['invalid_timestamp']}"
FUTURE_TIMESTAMP = f"SELECT * FROM raw_logs WHERE {ROW_RULES['future_timestamp']}"
MISSING_IP = f"SELECT * FROM raw_logs WHERE {ROW_RULES['missing_ip']}"
EMPTY_ACTION = f"SELECT * FROM raw_logs WHERE {ROW_RULES['empty_action']}"
INVALID_REGION = f"SELECT * FROM raw_logs WHERE {ROW_RULES['invalid_region']}"
INVALID_VERSION = f"SELECT * FROM raw_logs WHERE {ROW_RULES['invalid_version']}"
DUPLICATE_LOG_ID = f"SELECT * FROM raw_logs QUALIFY {IS_DUPLICATE}"
