"""Test that streaming jobs match batch SQL across multiple micro-batches and crash recovery."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logmill.queries import streams_sql
from logmill.queries.dataset import SCHEMAS, create_partitioned_scratch_table
from logmill.record import current_run_time
from logmill.session import session_settings
from logmill.sources.json_files import unpack_files
from logmill.sources.streams import replay_in_order, watch_parquet
from logmill.streaming.cleaning import CleanLogStream
from logmill.streaming.ingest import DeduplicationStream, JsonIngest
from logmill.streaming.job import StreamJob
from logmill.streaming.monitors import RegionFailureAlerts, RuleViolationCounts
from logmill.streaming.sessions import SessionStream
from logmill.streaming.summaries import (
    DailyActionSummary,
    FileSummary,
    watch_snapshot_files,
)
from logmill.streaming.upserts import UpsertStream
from tests.builders import RUN_TIME, Log, add_parquet_file, make_df, stop_at_table_write
from tests.comparison import assert_matches_sql, to_multiset
from tests.odd_rows import FEED, FILES, LINES, STORED, as_json

IN_ORDER_BATCHES = [
    [row for row in FEED if first_day <= row[1].day <= last_day]
    for first_day, last_day in ((25, 25), (26, 27), (28, 31))
]
OUT_OF_ORDER_BATCHES = [IN_ORDER_BATCHES[1], IN_ORDER_BATCHES[0], IN_ORDER_BATCHES[2]]


def run_batches_with_crash(
    job_factory: Callable[[], StreamJob],
    data_dir: Path,
    batches: list[list[tuple]],
    crash_at_write: int,
    table_name: str = "log_feed",
) -> StreamJob:
    """Run each batch with a new job instance. Crash the last at a table write, then retry it."""
    for rows in batches:
        add_parquet_file(data_dir, table_name, rows)
        job = job_factory()
        stream = watch_parquet(
            job.spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name]
        )
        if rows is batches[-1]:
            with (
                pytest.raises(StreamingQueryException, match="stopped for the test"),
                stop_at_table_write(crash_at_write),
            ):
                job_factory().catch_up(stream, partitions=2)
        job.catch_up(stream, partitions=2)
    return job


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def test_json_lines_are_routed_exactly_once(spark, tmp_path, folder):
    job_factory = partial(JsonIngest, spark, folder, RUN_TIME)
    job = run_batches_with_crash(
        job_factory, tmp_path, [LINES[::2], LINES[1::2]], 2, "log_lines"
    )
    assert_matches_sql(job.result(), streams_sql.ROUTED_LINES, tmp_path)
    assert set(to_multiset(job.malformed.read())) < set(LINES)
    invalid_date_row = job.rejected.read().filter("log_id = 'feb_30'").first()
    assert invalid_date_row.failed_rules == ["invalid_timestamp"]
    assert list(Path(folder).glob("accepted/*/region=IN/*.parquet"))


def test_stream_without_run_time_uses_current_time(spark, tmp_path, folder):
    now = current_run_time()
    times = [now + timedelta(minutes=minutes) for minutes in (-1, 20)]
    payloads = [as_json(Log(timestamp=f"{time:%Y-%m-%dT%H:%M:%SZ}")) for time in times]
    add_parquet_file(
        tmp_path, "log_lines", [(n, now, payload) for n, payload in enumerate(payloads)]
    )
    stream = watch_parquet(spark, f"{tmp_path}/log_lines.parquet", SCHEMAS["log_lines"])
    routed_df = JsonIngest(spark, folder, run_time=None).catch_up(stream, 2)
    assert to_multiset(routed_df.select("line_id", "route")) == to_multiset(
        [(0, "accepted"), (1, "rejected")]
    )


def test_input_files_are_counted_exactly_once(spark, tmp_path, folder):
    input_dir = str(tmp_path / "inbox")
    for files in ([], FILES[::2], FILES[1::2]):
        add_parquet_file(tmp_path, "log_files", files)
        unpack_files(make_df(spark, files, "log_files"), input_dir)
        stream = watch_snapshot_files(spark, input_dir)
        summary_df = FileSummary(spark, folder, RUN_TIME).catch_up(stream, 2)
    assert_matches_sql(summary_df, streams_sql.FILE_SUMMARY, tmp_path)


def test_small_files_are_read_in_few_tasks_without_extra_input_files(
    spark, tmp_path, folder
):
    input_dir, task_counts = tmp_path / "inbox", []

    class InstrumentedFileSummary(FileSummary):
        def store(self, batch_df, label):
            task_counts.append(batch_df.rdd.getNumPartitions())
            super().store(batch_df, label)

    max_tasks = max(64, 4 * spark.sparkContext.defaultParallelism)
    files = [(n, "raw", as_json(Log(f"id-{n}"))) for n in range(3 * max_tasks)]
    unpack_files(make_df(spark, files, "log_files"), str(input_dir))
    stream = watch_snapshot_files(spark, str(input_dir))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        summary_df = InstrumentedFileSummary(spark, folder, RUN_TIME).catch_up(
            stream, 2
        )
    assert [row.total_logs for row in summary_df.collect()] == [len(files)]
    assert len(list((input_dir / "snapshot=raw").iterdir())) == len(files)
    assert 0 < sum(task_counts) <= max_tasks


def test_clean_rows_are_retracted_when_duplicate_id_arrives(spark, tmp_path, folder):
    job = run_batches_with_crash(
        partial(CleanLogStream, spark, folder, RUN_TIME), tmp_path, IN_ORDER_BATCHES, 2
    )
    assert_matches_sql(job.result(), streams_sql.CLEAN_FEED, tmp_path)
    clean_ids = {row.log_id for row in job.result().collect()}
    rejected_rows = [row[2:-1] for row in FEED if row[2] not in clean_ids]
    assert to_multiset(
        job.quarantine.read().dropna(subset="log_id").select(*Log._fields)
    ) == to_multiset(rejected_rows)


def test_records_are_deduplicated_across_batches(spark, tmp_path, folder):
    job = run_batches_with_crash(
        partial(DeduplicationStream, spark, folder), tmp_path, OUT_OF_ORDER_BATCHES, 1
    )
    assert_matches_sql(job.result(), streams_sql.DISTINCT_RECORDS, tmp_path)


def test_batch_replayed_after_write_is_not_double_counted(spark, tmp_path, folder):
    class CrashAfterWriteSummary(DailyActionSummary):
        def store(self, batch_df, label):
            super().store(batch_df, label)
            raise RuntimeError("stopped for the test")

    add_parquet_file(tmp_path, "log_feed", IN_ORDER_BATCHES[2])
    stream = watch_parquet(spark, f"{tmp_path}/log_feed.parquet", SCHEMAS["log_feed"])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        CrashAfterWriteSummary(spark, folder, RUN_TIME).catch_up(stream, 2)
    add_parquet_file(tmp_path, "log_feed", IN_ORDER_BATCHES[0] + IN_ORDER_BATCHES[1])
    summary_df = DailyActionSummary(spark, folder, RUN_TIME).catch_up(stream, 2)
    assert_matches_sql(summary_df, streams_sql.DAILY_ACTIONS_WITH_LATE, tmp_path)


def test_upsert_does_not_overwrite_newer_record_with_older(spark, tmp_path, folder):
    add_parquet_file(tmp_path, "stored_logs", STORED)
    table = create_partitioned_scratch_table(make_df(spark, STORED, "stored_logs"))
    job_factory = partial(UpsertStream, spark, folder, table.path, RUN_TIME)
    job = run_batches_with_crash(
        job_factory,
        tmp_path,
        [IN_ORDER_BATCHES[1] + IN_ORDER_BATCHES[2], IN_ORDER_BATCHES[0]],
        2,
    )
    assert_matches_sql(job.result(), streams_sql.LOGS_AFTER_FEED, tmp_path)
    assert max(to_multiset(job.quarantine.read().select("feed_id")).values()) == 1


def test_hourly_counts_accumulate_across_out_of_order_batches(spark, tmp_path, folder):
    rows_by_arrival = sorted(FEED, key=lambda row: row[1])
    clock_reset_row = Log().delivered(0, "1969-12-31T19:00")
    batches = [rows_by_arrival[20:], [clock_reset_row, *rows_by_arrival[:20]]]
    job = run_batches_with_crash(
        partial(RuleViolationCounts, spark, folder, RUN_TIME), tmp_path, batches, 1
    )
    assert_matches_sql(job.result(), streams_sql.HOURLY_RULE_COUNTS, tmp_path)


def test_alerts_include_records_arriving_days_out_of_order(spark, tmp_path, folder):
    batches = [
        IN_ORDER_BATCHES[2][-1:],
        IN_ORDER_BATCHES[2][:-1],
        IN_ORDER_BATCHES[0] + IN_ORDER_BATCHES[1],
    ]
    job = run_batches_with_crash(
        partial(RegionFailureAlerts, spark, folder), tmp_path, batches, 2
    )
    assert_matches_sql(job.result(), streams_sql.FAILURE_WINDOWS, tmp_path)
    assert to_multiset(job.result().filter("alert").select("region")) == {("XX",): 4}
    aggregated_count = sum(row.total_logs for row in job.result().collect()) // 4
    assert aggregated_count + job.set_aside.read().count() == len(FEED)


def test_late_record_merges_two_sessions(spark, tmp_path, folder):
    job = run_batches_with_crash(
        partial(SessionStream, spark, folder), tmp_path, IN_ORDER_BATCHES, 2
    )
    assert_matches_sql(job.result(), streams_sql.FEED_SESSIONS, tmp_path)
    merged_session = ("bridged", datetime(2024, 5, 27, 23), datetime(2024, 5, 28), 3, 0)
    assert job.result().filter("user_id = 'bridged'").collect() == [merged_session]


def test_replay_emits_ordered_batches(spark, tmp_path):
    batches = []

    def collect_batch(batch_df, _batch_id):
        batches.append(sorted(row.id for row in batch_df.collect()))

    descending_df = spark.range(300).orderBy("id", ascending=False)
    for stream in replay_in_order(descending_df, ["id"], files=5, batches=3):
        writer = stream.writeStream.foreachBatch(collect_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(batches) == 3
    assert [row_id for batch in batches for row_id in batch] == list(range(300))
