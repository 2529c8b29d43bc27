"""DuckDB reference SQL for the ``publishing`` queries."""

from logmill.queries.record_sql import FILLED_FIELDS, TOTALS, clean, violations_sql

DIRTY_LOGS = f"SELECT {FILLED_FIELDS} FROM {violations_sql('raw_logs')}"

CLEAN_LOGINS = f"SELECT * FROM {clean('raw_logs')} WHERE action = 'login'"

CLEAN_REGION_IN = f"SELECT * FROM {clean('raw_logs')} WHERE region = 'IN'"

CLEAN_FAILURES = f"SELECT * FROM {clean('raw_logs')} WHERE status = 'failed'"

VIEW_ROWS = f"""
SELECT 'login_view' AS view_name, * FROM ({CLEAN_LOGINS})
UNION ALL SELECT 'region_in_view', * FROM ({CLEAN_REGION_IN})
UNION ALL SELECT 'failed_status_view', * FROM ({CLEAN_FAILURES})
"""

LOG_SUMMARIES = f"""
SELECT {TOTALS} FROM {clean("raw_logs")} UNION ALL SELECT {TOTALS} FROM {clean("modified_logs")}
"""
