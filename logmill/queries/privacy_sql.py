"""DuckDB reference SQL for the ``privacy`` queries."""

ERASURE_REPORT = """
WITH asked AS (
    SELECT user_id, min(requested_at) AS first_requested_at
    FROM erasure_requests WHERE user_id IS NOT NULL GROUP BY 1
), logs AS (
    SELECT user_id, first_requested_at, first_requested_at IS NOT NULL AS erased,
        timestamp < TIMESTAMP '2024-03-03' AS archived
    FROM stored_logs FULL JOIN asked USING (user_id)
)
SELECT user_id, first_requested_at,
    count(*) FILTER (erased AND NOT archived) AS live_removed,
    count(*) FILTER (erased AND archived) AS archive_removed,
    count(*) FILTER (NOT erased AND NOT archived) AS live_rows,
    count(*) FILTER (NOT erased AND archived) AS archive_rows
FROM logs GROUP BY 1, 2
"""
