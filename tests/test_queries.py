"""Compare each SQL-expressible query to its reference SQL on the small dataset plus edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logmill.queries import (
    behaviour,
    behaviour_sql,
    estimates,
    estimates_sql,
    privacy,
    privacy_sql,
    quality,
    quality_sql,
    reliability,
    reliability_sql,
    reports,
    reports_sql,
    security,
    security_sql,
    single_rules,
    single_rules_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from logmill.queries.dataset import SCHEMAS
from tests import odd_rows
from tests.builders import add_parquet_file, make_arrow_table
from tests.comparison import assert_matches_sql, connect

QUERIES_AND_SQL = {
    single_rules.null_user_id: single_rules_sql.NULL_USER_ID,
    single_rules.null_status: single_rules_sql.NULL_STATUS,
    single_rules.invalid_status: single_rules_sql.INVALID_STATUS,
    single_rules.invalid_timestamp: single_rules_sql.INVALID_TIMESTAMP,
    single_rules.future_timestamp: single_rules_sql.FUTURE_TIMESTAMP,
    single_rules.missing_ip: single_rules_sql.MISSING_IP,
    single_rules.empty_action: single_rules_sql.EMPTY_ACTION,
    single_rules.invalid_region: single_rules_sql.INVALID_REGION,
    single_rules.invalid_version: single_rules_sql.INVALID_VERSION,
    single_rules.duplicate_log_id: single_rules_sql.DUPLICATE_LOG_ID,
    quality.quality_run_clean_logs: quality_sql.CLEAN_RAW_LOGS,
    quality.clean: quality_sql.CLEAN_RAW_LOGS,
    quality.rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.fill_defaults: quality_sql.FILLED_VIOLATIONS,
    quality.quality_counts: quality_sql.QUALITY_COUNTS,
    quality.parse_timestamps: quality_sql.PARSED_TIMESTAMPS,
    quality.drop_null_user_rows: quality_sql.ROWS_WITH_USER,
    quality.dedupe_keep_latest: quality_sql.LATEST_VALID_ROWS,
    quality.quarantine_repair_replay: quality_sql.RECOVERED_ROWS,
    quality.cluster_by_user: quality_sql.CLEAN_RAW_LOGS,
    quality.rule_scorecard: quality_sql.RULE_SCORECARD,
    quality.quality_by_day_and_version: quality_sql.REJECTIONS_BY_DAY_AND_VERSION,
    quality.quality_gate_daily_loads: quality_sql.GATED_LOADS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.top_offending_values: quality_sql.TOP_OFFENDING_VALUES,
    quality.duplicate_id_diagnosis: quality_sql.DUPLICATE_ID_PROFILE,
    quality.value_distribution_drift: quality_sql.VALUE_DRIFT,
    quality.orders_rule_check: quality_sql.ORDER_VIOLATIONS,
    reports.report_suite: reports_sql.STACKED_REPORTS,
    reports.clean_region_status: reports_sql.CLEAN_REGION_STATUS,
    reports.filter_region_status: reports_sql.IN_SUCCESS_LOGS,
    reports.count_by_action: reports_sql.COUNT_BY_ACTION,
    reports.daily_action_summary: reports_sql.DAILY_ACTION_SUMMARY,
    reports.top_active_users: reports_sql.TOP_ACTIVE_USERS,
    reports.version_usage: reports_sql.VERSION_USAGE,
    reports.region_status_pivot: reports_sql.REGION_STATUS_PIVOT,
    reports.region_success_rate_trend: reports_sql.SUCCESS_RATE_TREND,
    reports.failure_spikes: reports_sql.FAILURE_SPIKES,
    reports.activity_subtotals: reports_sql.ACTIVITY_SUBTOTALS,
    reports.top_users_per_region: reports_sql.TOP_USERS_PER_REGION,
    reports.version_adoption_daily: reports_sql.VERSION_ADOPTION,
    snapshots.modified_snapshot_table_load: snapshots_sql.LOADED_MODIFIED_LOGS,
    snapshots.schema_evolving_overwrite: snapshots_sql.STAMPED_MODIFIED_LOGS,
    snapshots.upsert_stored_logs: snapshots_sql.UPSERTED_STORED_LOGS,
    snapshots.audit_stamp: snapshots_sql.STAMPED_RAW_LOGS,
    snapshots.snapshot_cdc_merge: snapshots_sql.MERGED_SNAPSHOTS,
    snapshots.snapshot_sync_edits_win: snapshots_sql.SYNCED_SNAPSHOTS,
    snapshots.snapshot_change_log: snapshots_sql.CHANGE_LOG,
    snapshots.snapshot_quality_shift: snapshots_sql.QUALITY_SHIFT,
    snapshots.subtract_known_rows: snapshots_sql.ROWS_ONLY_IN_MODIFIED,
    snapshots.load_reconciliation: snapshots_sql.RECONCILIATION,
    upkeep.merge_conflict_check: upkeep_sql.MERGE_CONFLICTS,
    upkeep.daily_upserts_with_restart: upkeep_sql.LOGS_AFTER_DAILY_LOADS,
    upkeep.append_new_logs: upkeep_sql.LOGS_WITH_NEW_RECORDS,
    upkeep.log_change_history: upkeep_sql.CHANGE_HISTORY,
    upkeep.daily_summary_maintenance: upkeep_sql.SUMMARY_BEFORE_AND_AFTER,
    upkeep.date_backfill: upkeep_sql.BACKFILLED_LOGS,
    upkeep.retention_purge: upkeep_sql.LOGS_BY_LOCATION,
    behaviour.user_sessions: behaviour_sql.USER_SESSIONS,
    behaviour.action_transitions: behaviour_sql.ACTION_TRANSITIONS,
    behaviour.login_to_purchase_funnel: behaviour_sql.PURCHASE_FUNNEL,
    behaviour.rolling_active_users: behaviour_sql.ROLLING_ACTIVE_USERS,
    behaviour.weekly_retention: behaviour_sql.WEEKLY_RETENTION,
    behaviour.failure_recovery_times: behaviour_sql.RECOVERY_TIMES,
    behaviour.fill_from_user_history: behaviour_sql.LOGS_FILLED_FROM_HISTORY,
    security.failed_login_bursts: security_sql.FAILED_LOGIN_BURSTS,
    security.linked_user_groups: security_sql.LINKED_USER_GROUPS,
    security.suspect_address_reach: security_sql.SUSPECT_ADDRESS_REACH,
    reliability.region_outages: reliability_sql.REGION_OUTAGES,
    reliability.release_regressions: reliability_sql.RELEASE_REGRESSIONS,
    reliability.crash_hotspots: reliability_sql.CRASH_HOTSPOTS,
    reliability.peak_concurrent_sessions: reliability_sql.PEAK_CONCURRENT_SESSIONS,
    privacy.erase_user_logs: privacy_sql.ERASURE_REPORT,
    streams.stream_json_ingest: streams_sql.ROUTED_LINES,
    streams.stream_file_summary: streams_sql.FILE_SUMMARY,
    streams.stream_clean_logs: streams_sql.CLEAN_FEED,
    streams.stream_drop_redeliveries: streams_sql.DISTINCT_RECORDS,
    streams.stream_daily_action_summary: streams_sql.DAILY_ACTIONS_WITH_LATE,
    streams.stream_upsert_logs: streams_sql.LOGS_AFTER_FEED,
    streams.stream_rule_counts: streams_sql.HOURLY_RULE_COUNTS,
    streams.stream_region_failure_alerts: streams_sql.FAILURE_WINDOWS,
    streams.stream_user_sessions: streams_sql.FEED_SESSIONS,
    estimates.approx_hot_keys: estimates_sql.HOT_KEYS,
}


@pytest.fixture(scope="module")
def data_dir(datasets, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("dataset")
    for name in (*SCHEMAS, "orders"):
        base_table = pq.read_table(f"{datasets}/sf0.001/{name}.parquet")
        if name in SCHEMAS:
            edge_cases = make_arrow_table(odd_rows.TABLES[name], SCHEMAS[name]).cast(
                base_table.schema
            )
        else:
            edge_cases = pa.Table.from_pylist(odd_rows.ORDERS, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


@pytest.mark.parametrize("query", QUERIES_AND_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES_AND_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        privacy.erase_user_logs,
        quality.column_profile,
        quality.quality_gate_daily_loads,
        quality.rule_scorecard,
        reports.report_suite,
        streams.stream_json_ingest,
        streams.stream_user_sessions,
        upkeep.daily_upserts_with_restart,
        upkeep.date_backfill,
        upkeep.retention_purge,
    ],
)
def test_query_handles_empty_input(spark, tmp_path, query):
    for name in SCHEMAS:
        add_parquet_file(tmp_path, name, [])
    assert_matches_sql(query(spark, str(tmp_path)), QUERIES_AND_SQL[query], tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        reports.count_by_action,
        reports.daily_action_summary,
        reports.top_active_users,
        reports.version_usage,
    ],
)
def test_sorted_report_matches_reference_row_order(spark, data_dir, query):
    with connect(data_dir) as connection:
        expected = connection.sql(QUERIES_AND_SQL[query]).fetchall()
    assert query(spark, data_dir).collect() == expected
