import json
from pathlib import Path

import pytest

from logmill.cli import main
from logmill.queries.catalog import all_queries
from logmill.sources.database import DatabaseTable, create_embedded_database
from logmill.sources.dated_table import DatePartitionedTable
from logmill.streaming.catalog import STREAMS, StreamSettings
from tests.builders import RUN_TIME, Log, add_parquet_file, make_df
from tests.comparison import to_multiset
from tests.odd_rows import as_json


def run_cli(capsys, command: str, *flags: str, **options: object) -> dict:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([command, *flags, *option_args])
    return json.loads(capsys.readouterr().out)


def json_lines(path: Path, *records: Log) -> Path:
    path.write_text("\n".join(map(as_json, records)))
    return path


def test_etl_writes_all_outputs_and_can_be_rerun(spark, tmp_path, capsys):
    snapshots = {
        "raw": [Log("a", status="failed"), Log("b", user_id=None, region="XX")],
        "modified": [Log("a", action="edited"), Log("b")],
    }
    for name, records in snapshots.items():
        (tmp_path / name).write_text(
            json.dumps([log._asdict() for log in records], indent=2)
        )
    database = create_embedded_database(spark, "nightly")
    paths = {name: tmp_path / name for name in ("raw", "modified", "output", "table")}
    first_run, second_run = (
        run_cli(
            capsys,
            "etl",
            "--append-summary",
            jdbc_url=database.url,
            run_time=RUN_TIME,
            **paths,
        )
        for _ in range(2)
    )

    assert first_run == second_run
    assert list(first_run["raw"].values()) == [2, 1, 2, 1, 2]
    assert to_multiset(
        DatePartitionedTable(spark, str(paths["table"])).read()
    ) == to_multiset(
        [
            snapshots["raw"][0].stored(RUN_TIME, "updated"),
            Log("b").stored(RUN_TIME, "inserted"),
        ]
    )
    expected_tables = {
        "clean_logs": [snapshots["raw"][0].parsed()],
        "dirty_logs": [Log("b", user_id="UNKNOWN_USER", region="XX")] * 2,
        "log_summary_table": [(1, 1)] * 2,
    }
    for name, rows in expected_tables.items():
        assert DatabaseTable(spark, database, name).read().collect() == rows
    assert len(list(paths["output"].glob("reports/*/_SUCCESS"))) == 6
    region_status_df = spark.read.parquet(
        str(paths["output"] / "reports" / "region_status")
    )
    assert region_status_df.first().asDict() == {
        "region": "IN",
        "failed": 1,
        "success": 0,
    }
    assert run_cli(capsys, "summary", jdbc_url=database.url) == {"summary_rows": 3}
    assert set(run_cli(capsys, "views", jdbc_url=database.url).values()) == {1}


def test_check_validates_table_against_rules_file(spark, tmp_path, capsys):
    add_parquet_file(tmp_path, "raw_logs", [Log(), Log(), Log(action="jump")])
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        '[{"kind": "one_of", "name": "odd", "column": "action", "values": ["login"]}]'
    )
    paths = {"input": tmp_path / "raw_logs.parquet", "output": tmp_path / "checked"}
    assert run_cli(capsys, "check", rules=rules_path, **paths) == {
        "accepted_rows": 2,
        "rejected_rows": 1,
    }


def test_load_creates_table_and_purge_archives_expired_rows(spark, tmp_path, capsys):
    today = "2024-05-26T00:00"
    deliveries = [Log().delivered(1, "2024-05-25T12:00"), Log("b").delivered(2, today)]
    add_parquet_file(tmp_path, "log_feed", deliveries)
    table_path = tmp_path / "table"
    archive_path = tmp_path / "archive"
    paths = {
        "feed": tmp_path / "log_feed.parquet",
        "quarantine": tmp_path / "quarantine",
    }
    load_result = run_cli(capsys, "load", table=table_path, run_time=today, **paths)
    assert load_result == {"applied_loads": ["2024-05-25"]}
    run_cli(
        capsys,
        "purge",
        table=table_path,
        archive=archive_path,
        days=7,
        run_time=RUN_TIME,
    )
    assert [
        DatePartitionedTable(spark, str(path)).read().count()
        for path in (table_path, archive_path)
    ] == [0, 1]


def test_repair_backfill_and_upsert_commands(spark, tmp_path, capsys):
    snapshot_path = json_lines(tmp_path / "logs.json", Log("a"), Log("b", region="in"))
    table = DatePartitionedTable(spark, str(tmp_path / "table"))
    table.overwrite(
        make_df(spark, [Log("a").stored(), Log("c").stored()], "stored_logs")
    )

    def run_on_snapshot(command: str, **paths: object) -> dict:
        return run_cli(capsys, command, "--json-lines", input=snapshot_path, **paths)

    repair_result = run_on_snapshot("repair", output=tmp_path / "repaired")
    assert repair_result == {"recovered_rows": 1, "rejected_rows": 0}
    assert run_on_snapshot("backfill", output=tmp_path / "by-date") == {"table_rows": 1}
    assert run_on_snapshot("upsert", table=table.path) == {"table_rows": 2}


def test_export_compact_and_erase_commands(spark, tmp_path, capsys):
    snapshot_path = json_lines(tmp_path / "logs.json", Log("a"), Log("b", user_id="u2"))
    key_path = tmp_path / "key"
    table_path = tmp_path / "table"
    key_path.write_text("made up for the test")
    paths = {
        "input": snapshot_path,
        "output": tmp_path / "export",
        "key_file": key_path,
    }
    assert run_cli(capsys, "export", "--json-lines", **paths) == {"exported_rows": 2}

    run_cli(capsys, "upsert", "--json-lines", input=snapshot_path, table=table_path)
    assert run_cli(capsys, "compact", table=table_path) == {
        "files_before": 1,
        "files_after": 1,
    }
    add_parquet_file(tmp_path, "erasure_requests", [(1, "u2", RUN_TIME)])
    requests_path = tmp_path / "erasure_requests.parquet"
    assert run_cli(capsys, "erase", table=table_path, requests=requests_path) == {
        "live_removed": 1
    }
    with pytest.raises(FileNotFoundError):
        run_cli(
            capsys,
            "erase",
            table=table_path,
            requests=requests_path,
            archive=tmp_path / "mistyped",
        )


def test_gate_and_stream_commands(spark, tmp_path, capsys):
    add_parquet_file(tmp_path, "log_feed", [Log().delivered(1, "2024-05-25T12:00")])
    feed_path = tmp_path / "log_feed.parquet"
    table_path = tmp_path / "table"
    [gate_result] = run_cli(capsys, "gate", feed=feed_path, output=tmp_path / "gate")[
        "loads"
    ]
    assert (gate_result["load_date"], gate_result["published_rows"]) == (
        "2024-05-25",
        1,
    )
    run_cli(
        capsys,
        "stream",
        "upsert",
        input=feed_path,
        output=tmp_path / "stream",
        table=table_path,
    )
    assert spark.read.parquet(str(table_path)).select(*Log._fields).collect() == [
        Log().parsed()
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_transform_accepts_source_schema(spark, tmp_path, name):
    job = STREAMS[name].new_job(
        spark, StreamSettings(f"{tmp_path}/job", f"{tmp_path}/table", None)
    )
    assert job.transform(STREAMS[name].watch(spark, str(tmp_path))).isStreaming


def test_query_runs_by_name_with_given_run_time(spark, tmp_path, capsys):
    add_parquet_file(tmp_path, "raw_logs", [Log()])
    options = {
        "data": tmp_path,
        "output": tmp_path / "result",
        "run_time": "2024-05-01",
    }
    assert run_cli(capsys, "query", "future_timestamp", **options) == {"rows": 1}


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text
        for name, query in all_queries().items()
    )
