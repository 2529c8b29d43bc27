"""Test crash recovery and idempotency of jobs that modify stored tables."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logmill.jobs import loads, maintenance
from logmill.queries.dataset import (
    create_partitioned_scratch_table,
    create_scratch_table,
)
from logmill.record import STORED_SCHEMA
from logmill.sources import dated_table
from logmill.sources.dated_table import DatePartitionedTable
from tests.builders import (
    RUN_TIME,
    Log,
    SimulatedCrash,
    get_data_file_mtimes,
    make_df,
    stop_at_table_write,
    read_values_on_disk,
)
from tests.comparison import to_multiset


def make_stored_table(spark, *records: Log) -> DatePartitionedTable:
    return create_partitioned_scratch_table(
        make_df(spark, [record.stored() for record in records], "stored_logs")
    )


def test_upsert_merge_conflict_leaves_table_unchanged(spark):
    table = make_stored_table(spark, Log("a"))
    source_df = make_df(
        spark, [Log("a", action=action).stored() for action in "xy"], "stored_logs"
    )
    with pytest.raises(PySparkException, match="Merge conflict"):
        loads.upsert_logs(table, source_df)
    assert table.read().collect() == [Log("a").stored()]


def test_upsert_adds_missing_audit_columns(spark):
    table = create_partitioned_scratch_table(
        make_stored_table(spark, Log("a"), Log("b")).read().select(*Log._fields)
    )
    loads.upsert_snapshot(table, make_df(spark, [Log("a")]), RUN_TIME)
    assert to_multiset(table.read()) == to_multiset(
        [Log("a").stored(RUN_TIME, "updated"), Log("b").stored()]
    )


def test_snapshot_merge_adds_audit_columns_and_recovers_from_crash(spark):
    table = create_partitioned_scratch_table(
        make_stored_table(spark, Log("earlier")).read().select(*Log._fields)
    )
    raw_df = make_df(spark, [Log("both", region=None), Log(None)])
    modified_df = make_df(spark, [Log("both", action="edited"), Log("new"), Log(None)])
    with pytest.raises(SimulatedCrash), stop_at_table_write(1):
        loads.merge_snapshots(table, raw_df, modified_df, RUN_TIME)
    assert table.read().collect() == [Log("earlier").parsed()]
    loads.merge_snapshots(table, raw_df, modified_df, RUN_TIME)
    assert to_multiset(table.read()) == to_multiset(
        [
            record.stored(RUN_TIME, "updated")
            for record in (Log("both", region=None), Log(None))
        ]
        + [record.stored(RUN_TIME, "inserted") for record in (Log("new"), Log(None))]
    )


@pytest.mark.parametrize("stopped_write", [2, 3])
def test_daily_loads_apply_exactly_once_despite_crash(spark, tmp_path, stopped_write):
    table = make_stored_table(spark, Log("a"), Log("a"))
    logs_by_day = {
        25: [Log("a", action="first"), Log(None), Log(None), Log("twin"), Log("twin")],
        26: [Log("a", action="second", region=None), Log(None), Log("twin")],
        27: [Log("a", status=None)],
    }
    rows = [
        log.delivered(0, f"2024-05-{day}T23:59")
        for day, logs in logs_by_day.items()
        for log in logs
    ]

    def run_loads(feed_rows: list[tuple], loads_per_write: int = 7) -> list[date]:
        feed_df = make_df(spark, feed_rows, "log_feed")
        return loads.apply_daily_loads(
            table, feed_df, str(tmp_path), RUN_TIME, loads_per_write
        )

    with pytest.raises(SimulatedCrash), stop_at_table_write(stopped_write):
        run_loads(rows, loads_per_write=1)
    assert loads.get_applied_load_dates(table) == [date(2024, 5, 25)]
    assert run_loads(rows) == [date(2024, 5, 26), date(2024, 5, 27)]
    files_before = table.read().inputFiles()
    assert run_loads(rows) == []
    assert table.read().inputFiles() == files_before

    assert to_multiset(table.read()) == to_multiset(
        [Log(None).stored(datetime(2024, 5, 26), "updated")]
        + [log.stored(datetime(2024, 5, 27), "updated") for log in logs_by_day[26]]
        + [logs_by_day[26][0].stored(datetime(2024, 5, 27), "updated")]
    )
    quarantine_df = spark.read.parquet(str(tmp_path)).select("log_id", "failed_rules")
    assert to_multiset(quarantine_df) == to_multiset(
        [("twin", ["duplicate_log_id"])] * 2 + [("a", ["null_status"])]
    )
    with pytest.raises(ValueError, match="would undo the later load"):
        run_loads([Log("a").delivered(0, "2024-05-24T12:00")])


def test_append_new_records_is_idempotent(spark, tmp_path):
    table = create_scratch_table(make_df(spark, [Log("known").stored()], "stored_logs"))
    files_before = set(table.read().inputFiles())
    records = [
        Log("known"),
        Log("new", status=None),
        Log("new"),
        Log("new", action="x"),
        Log(None),
    ]
    rows = [
        record.delivered(n, "2024-05-28T12:00", "phone")
        for n, record in enumerate(records)
    ]
    for _ in range(2):
        loads.append_new_records(
            table, make_df(spark, rows, "log_feed"), str(tmp_path), RUN_TIME
        )
    appended_row = (*Log("new").stored(datetime(2024, 5, 28, 12), "inserted"), "phone")
    assert to_multiset(table.read()) == to_multiset(
        [(*Log("known").stored(), None), appended_row]
    )
    assert files_before < set(table.read().inputFiles())
    assert to_multiset(
        spark.read.parquet(str(tmp_path)).select("feed_id")
    ) == to_multiset([(1,), (4,)])


def test_backfill_leaves_other_partitions_unchanged(spark, tmp_path):
    retained_log = Log("a", "2024-05-04T10:00:00Z")
    replaced_log = Log("b")
    stored_df = make_df(
        spark,
        [retained_log.stored(), retained_log.stored(), replaced_log.stored()],
        "stored_logs",
    )
    maintenance.overwrite_date_partitions(stored_df, str(tmp_path))

    def get_other_partition_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns for file in tmp_path.glob("date=2024-05-04/*")
        }

    mtimes_before = get_other_partition_mtimes()
    snapshot_df = make_df(
        spark, [Log("a"), retained_log._replace(log_id="faulty", status=None)]
    )
    for _ in range(2):
        result_df = maintenance.backfill_dates(snapshot_df, str(tmp_path), RUN_TIME)
    assert mtimes_before and get_other_partition_mtimes() == mtimes_before
    assert to_multiset(result_df.drop("date")) == to_multiset(
        [retained_log.parsed(), retained_log.parsed(), Log("a").parsed()]
    )


@pytest.mark.parametrize("stopped_write", [1, 2, 3, 4])
def test_interrupted_purge_does_not_lose_or_duplicate_rows(
    spark, tmp_path, stopped_write
):
    expired_log, expiring_log, retained_log = (
        Log(None, f"2024-03-0{day}T00:00:00Z") for day in (1, 2, 3)
    )
    live_table = make_stored_table(
        spark, expired_log, expired_log, expiring_log, retained_log
    )
    archive_table = DatePartitionedTable(spark, str(tmp_path), STORED_SCHEMA)
    with pytest.raises(SimulatedCrash), stop_at_table_write(stopped_write):
        maintenance.purge_expired(live_table, archive_table, datetime(2024, 3, 2))
    live_table.append(make_df(spark, [expired_log.stored()], "stored_logs"))
    for _ in range(2):
        maintenance.purge_expired(live_table, archive_table, datetime(2024, 3, 3))
    assert live_table.read().collect() == [retained_log.stored()]
    archived_df = archive_table.read().drop(maintenance.ARCHIVED_BY)
    assert to_multiset(archived_df) == to_multiset(
        [expired_log.stored()] * 3 + [expiring_log.stored()]
    )


def make_log_on_day(log_id: str, day: int, hour: int = 10) -> Log:
    return Log(log_id, f"2024-05-{day:02d}T{hour}:00:00Z")


def test_upsert_rewrites_only_affected_partitions(spark):
    table = make_stored_table(
        spark,
        make_log_on_day("moves", 1),
        make_log_on_day("far", 2),
        make_log_on_day("near", 3),
    )
    mtimes_before = get_data_file_mtimes(table.path, "date=2024-05-02")
    loads.upsert_logs(
        table, make_df(spark, [make_log_on_day("moves", 3).stored()], "stored_logs")
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(table.path, "date=2024-05-02") == mtimes_before
    )
    on_disk_df = spark.read.parquet(table.path).select("log_id", F.day("date"))
    assert to_multiset(on_disk_df) == to_multiset(
        [("far", 2), ("near", 3), ("moves", 3)]
    )


def test_purge_moves_expired_rows_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    live_table = make_stored_table(
        spark,
        make_log_on_day("old", 1),
        make_log_on_day("early", 2),
        make_log_on_day("late", 2, 12),
        make_log_on_day("new", 3),
    )
    mtimes_before = get_data_file_mtimes(live_table.path, "date=2024-05-03")
    archive_table = DatePartitionedTable(spark, str(tmp_path), STORED_SCHEMA)
    maintenance.purge_expired(live_table, archive_table, datetime(2024, 5, 2, 12))
    assert sorted(read_values_on_disk(live_table.path, "log_id")) == ["late", "new"]
    assert sorted(read_values_on_disk(archive_table.path, "log_id")) == ["early", "old"]
    assert (
        mtimes_before
        and get_data_file_mtimes(live_table.path, "date=2024-05-03") == mtimes_before
    )


def test_upsert_preserves_extra_columns_in_externally_written_partitions(
    spark, tmp_path
):
    logs_df = make_df(spark, [Log("a").stored()], "stored_logs").withColumn(
        "device", F.lit("phone")
    )
    logs_df.write.parquet(str(tmp_path / "date=2024-05-05"))
    table = DatePartitionedTable(spark, str(tmp_path), STORED_SCHEMA)
    loads.upsert_logs(table, make_df(spark, [Log("b").stored()], "stored_logs"))
    assert to_multiset(table.read().select("log_id", "device")) == to_multiset(
        [("a", "phone"), ("b", None)]
    )


def test_write_interrupted_between_partitions_completes_on_next_access(spark):
    table = make_stored_table(
        spark, make_log_on_day("moves", 1), make_log_on_day("stays", 2)
    )
    source_df = make_df(
        spark,
        [make_log_on_day("moves", 2).stored(), make_log_on_day(None, 3).stored()],
        "stored_logs",
    )
    with pytest.raises(SimulatedCrash), mock.patch.object(
        dated_table, "empty_partitions", side_effect=SimulatedCrash
    ):
        loads.upsert_logs(table, source_df, "load")
    loads.upsert_logs(table, source_df, "load")
    assert to_multiset(table.read()) == to_multiset(
        [*source_df.collect(), make_log_on_day("stays", 2).stored()]
    )


def test_compaction_respects_target_size_and_preserves_rows_after_crash(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path))
    rows = [make_log_on_day("copy", 1).stored()] * 60 + [
        make_log_on_day("alone", 2).stored()
    ]
    table.replace([], make_df(spark, rows, "stored_logs").repartition(6), arranged=True)
    mtimes_before = get_data_file_mtimes(table.path, "date=2024-05-02")
    partition_bytes = sum(
        file.stat().st_size
        for file in get_data_file_mtimes(table.path, "date=2024-05-01")
    )

    with pytest.raises(SimulatedCrash), stop_at_table_write(1):
        maintenance.compact_small_files(table)
    compaction_report = maintenance.compact_small_files(
        table, target_bytes=partition_bytes - 1
    )
    assert to_multiset(compaction_report) == to_multiset(
        [(date(2024, 5, 1), 60, 6, 2), (date(2024, 5, 2), 1, 1, 1)]
    )
    with pytest.raises(SimulatedCrash), stop_at_table_write(2):
        maintenance.compact_small_files(table)
    assert to_multiset(
        maintenance.compact_small_files(table).select("files_after")
    ) == {(1,): 2}
    assert to_multiset(spark.read.parquet(table.path).drop("date")) == to_multiset(rows)
    assert get_data_file_mtimes(table.path, "date=2024-05-02") == mtimes_before
