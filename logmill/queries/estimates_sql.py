"""DuckDB reference SQL for the only ``estimates`` query with exact results."""

HOT_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS value, count(*) AS estimated_rows FROM raw_logs
    GROUP BY 2 HAVING 100 * count(*) >= (SELECT count(*) FROM raw_logs)"""
    for name in ("user_id", "ip_address", "log_id")
)
