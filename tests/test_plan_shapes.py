"""Check physical plans for cost drivers at scale: scans, shuffles, pushdown and join strategies."""

import pytest
from logmill.queries import (
    behaviour,
    quality,
    reliability,
    reports,
    single_rules,
    snapshots,
)
from logmill.queries.catalog import all_queries
from tests.builders import get_physical_plan

LAZY_QUERIES = [
    query
    for query in all_queries().values()
    if query.__module__
    in {module.__name__ for module in (behaviour, reliability, single_rules)}
]


@pytest.fixture(scope="module")
def data_dir(datasets) -> str:
    return f"{datasets}/sf0.001"


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (quality.quality_counts, 1, 2),
        (quality.dedupe_keep_latest, 1, 1),
        (quality.column_profile, 1, 2),
        (snapshots.snapshot_change_log, 2, 1),
        (snapshots.subtract_known_rows, 2, 1),
        (reports.region_status_pivot, 1, 1),
        (behaviour.user_sessions, 1, 2),
    ],
)
def test_inputs_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, data_dir, query, scans, shuffles
):
    plan = get_physical_plan(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert "partial_" in plan.split("Exchange")[-1]


@pytest.mark.parametrize(
    ("query", "in_scan"),
    [
        (reports.filter_region_status, "EqualTo(region,IN), EqualTo(status,success)"),
        (single_rules.future_timestamp, "GreaterThan(timestamp,2024-06-01T00:00:00Z)"),
        (reliability.crash_hotspots, "StringStartsWith(action,crash_report:)"),
        (reports.count_by_action, "ReadSchema: struct<action:string>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, query, in_scan
):
    assert in_scan in get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert operator not in plan
