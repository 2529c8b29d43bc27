"""The command line: ``python -m logmill <job> ...``. Spark settings come from ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.jobs import loads, maintenance, privacy, publishing, quality
from logmill.jobs.etl import EtlSettings, run_etl
from logmill.operators.rules import build_rules_from_config
from logmill.queries.catalog import all_queries
from logmill.queries.dataset import RUN_TIME_CONFIG_KEY
from logmill.record import LOG_ZONE, RAW_SCHEMA, STORED_SCHEMA, current_run_time
from logmill.session import session_settings
from logmill.sources.database import Database
from logmill.sources.dated_table import DatePartitionedTable
from logmill.sources.json_files import read_json
from logmill.streaming.catalog import STREAMS, StreamSettings

Job = Callable[[SparkSession, argparse.Namespace], dict]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result as a line of JSON. Progress is logged to stderr."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"logmill {args.command}").getOrCreate()
    print(json.dumps(args.job(spark, args), default=str))


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean two JSON snapshots, report on and publish the raw one, and merge the two."""
    settings = EtlSettings(
        raw_input=args.raw,
        modified_input=args.modified,
        output=args.output,
        merged_table=args.table,
        database=_database_from_args(args),
        run_time=args.run_time,
        whole_files=not args.json_lines,
    )
    result = run_etl(spark, settings)
    if args.append_summary:
        result.log_summary()
    return {
        "raw": _first_row_as_dict(result.raw.counts),
        "modified": _first_row_as_dict(result.modified.counts),
        "merged_rows": result.merged.count(),
    }


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Append the total and failed counts of the database's clean logs to its summary table."""
    database = _database_from_args(args)
    publishing.append_database_summary(spark, database)
    return {"summary_rows": publishing.summary_table(spark, database).count()}


def _run_views(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Migrate the database views over the clean logs to their current definitions."""
    database = _database_from_args(args)
    publishing.migrate_database_views(publishing.clean_logs_table(spark, database))
    return publishing.database_view_sizes(spark, database)


def _run_quality(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Validate one JSON snapshot, and write its clean rows, quarantine and counts."""
    whole_files = not args.json_lines
    result = quality.run_quality_on_files(
        spark, args.input, args.output, args.run_time, whole_files
    )
    return _first_row_as_dict(result.counts)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Validate any Parquet table against the rules in a JSON file."""
    df = spark.read.parquet(args.input)
    accepted_df, rejected_df = quality.check_table(
        df, build_rules_from_config(args.rules), args.output
    )
    return {"accepted_rows": accepted_df.count(), "rejected_rows": rejected_df.count()}


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Repair the rejected records of a JSON snapshot and write those that now pass validation."""
    result = quality.replay_quarantine(
        _read_snapshot(spark, args), args.output, args.run_time
    )
    return {
        "recovered_rows": result.accepted.count(),
        "rejected_rows": result.rejected.count(),
    }


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Publish a Parquet feed's daily loads that meet the quality threshold, and hold the rest."""
    feed_df = spark.read.parquet(args.feed)
    results_df = quality.gate_daily_loads(
        feed_df, args.output, args.run_time, args.max_invalid_percent
    )
    return {
        "loads": [row.asDict() for row in results_df.orderBy("load_date").collect()]
    }


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Upsert the clean rows of a JSON snapshot into the log table."""
    table = _open_log_table(spark, args.table)
    loads.upsert_snapshot(table, _read_snapshot(spark, args), args.run_time)
    return {"table_rows": table.read().count()}


def _run_load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Upsert the pending daily loads of a Parquet feed, up to and including yesterday's."""
    table = _open_log_table(spark, args.table)
    feed_df = loads.filter_closed_loads(spark.read.parquet(args.feed), args.run_time)
    return {
        "applied_loads": loads.apply_daily_loads(
            table, feed_df, args.quarantine, args.run_time
        )
    }


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Backfill the Parquet date partitions covered by a JSON snapshot."""
    table_df = maintenance.backfill_dates(
        _read_snapshot(spark, args), args.output, args.run_time
    )
    return {"table_rows": table_df.count()}


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Move logs older than the retention period from the log table to an archive."""
    live_table = DatePartitionedTable(spark, args.table)
    cutoff = args.run_time - timedelta(days=args.days)
    maintenance.purge_expired(live_table, _open_log_table(spark, args.archive), cutoff)
    return {"cutoff": cutoff, "table_rows": live_table.read().count()}


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compact the small files in the log table's date partitions."""
    report_df = maintenance.compact_small_files(
        DatePartitionedTable(spark, args.table), args.megabytes * 1024**2
    )
    return _sum_columns(report_df, "files_before", "files_after")


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Delete the users in a Parquet table of erasure requests from the log table and archive."""
    paths = {"live": args.table, "archive": args.archive}
    tables = {
        name: DatePartitionedTable(spark, path) for name, path in paths.items() if path
    }
    report_df = privacy.erase_users(tables, spark.read.parquet(args.requests))
    return _sum_columns(report_df, *[f"{name}_removed" for name in tables])


def _run_export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export a JSON snapshot's clean rows, hashing user ids and masking IPs to network prefixes."""
    key = Path(args.key_file).read_bytes().strip()
    exported_df = privacy.export_pseudonymized(
        _read_snapshot(spark, args), args.output, key, args.run_time
    )
    return {"exported_rows": exported_df.count()}


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Start or resume a streaming job on the files that arrive in a folder."""
    settings = StreamSettings(
        args.output, args.table or f"{args.output}/table", args.run_time
    )
    stream = STREAMS[args.name]
    job = stream.new_job(spark, settings)
    source = stream.watch(spark, args.input)
    if args.every:
        job.start(source, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(source)
    return {"table_rows": job.result().count()}


def _query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a predefined query on a dataset folder, and write its result to a new Parquet folder."""
    with session_settings(spark, {RUN_TIME_CONFIG_KEY: args.run_time.isoformat()}):
        all_queries()[args.name](spark, args.data).write.parquet(args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logmill", description="Run a job on application logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path in path_options:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        return subparser

    etl = add_command("etl", _run_etl, "raw", "modified", "output", "table")
    etl.add_argument(
        "--append-summary", action="store_true", help="add a row to the summary table"
    )
    summary = add_command("summary", _run_summary)
    views = add_command("views", _run_views)
    validate = add_command("quality", _run_quality, "input", "output")
    check = add_command("check", _run_check, "input", "output")
    check.add_argument("--rules", type=_read_json_file, required=True, metavar="FILE")
    repair = add_command("repair", _run_repair, "input", "output")
    gate = add_command("gate", _run_quality_gate, "feed", "output")
    gate.add_argument(
        "--max-invalid-percent", type=float, default=20, help="(default: 20)"
    )
    upsert = add_command("upsert", _run_upsert, "input", "table")
    load = add_command("load", _run_load, "feed", "table", "quarantine")
    backfill = add_command("backfill", _run_backfill, "input", "output")
    purge = add_command("purge", _run_purge, "table", "archive")
    purge.add_argument(
        "--days", type=int, default=90, help="the retention period (default: 90)"
    )
    compact = add_command("compact", _run_compact, "table")
    compact.add_argument(
        "--megabytes", type=int, default=128, help="of a file (default: 128)"
    )
    erase = add_command("erase", _run_erase, "requests", "table")
    erase.add_argument(
        "--archive", metavar="PATH", help="the table's archive, if it has one"
    )
    export = add_command("export", _run_export, "input", "output", "key-file")
    stream = add_command("stream", _run_stream, "input", "output")
    _add_choice_argument(
        stream, {name: entry.purpose for name, entry in STREAMS.items()}
    )
    stream.add_argument(
        "--table", metavar="PATH", help="the log table that upsert writes to"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="run on, such as every '5 minutes'"
    )
    _add_run_time_argument(stream, None, "the start of each batch")
    query = add_command("query", _query, "data", "output")
    _add_choice_argument(
        query, {name: query_fn.__doc__ for name, query_fn in all_queries().items()}
    )

    for command_parser in (etl, summary, views):
        _add_database_arguments(command_parser)
    for command_parser in (etl, validate, repair, upsert, backfill, export):
        command_parser.add_argument(
            "--json-lines", action="store_true", help="one record per line"
        )
    for command_parser in (
        etl,
        validate,
        repair,
        gate,
        upsert,
        load,
        backfill,
        purge,
        export,
        query,
    ):
        _add_run_time_argument(command_parser, current_run_time(), "the present")
    return parser


def _add_choice_argument(
    parser: argparse.ArgumentParser, descriptions: dict[str, str]
) -> None:
    parser.add_argument(
        "name", choices=descriptions, metavar="NAME", help="one of the names below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {description}" for name, description in descriptions.items()
    )


def _add_run_time_argument(
    parser: argparse.ArgumentParser, default: datetime | None, default_help: str
) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=default,
        help=f"the clock time that counts as now (default: {default_help} in {LOG_ZONE})",
    )


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument(
        "--jdbc-options",
        type=_read_json_file,
        default={},
        metavar="FILE",
        help="a JSON object of further JDBC options, such as user and password",
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _database_from_args(args: argparse.Namespace) -> Database:
    return Database(args.jdbc_url, args.jdbc_options, args.connections)


def _open_log_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the log table at ``path``, starting with an empty table if none exists."""
    return DatePartitionedTable(spark, path, STORED_SCHEMA)


def _read_snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_json(spark, args.input, RAW_SCHEMA, whole_files=not args.json_lines)


def _read_json_file(path: str) -> object:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _first_row_as_dict(df: DataFrame) -> dict:
    return df.first().asDict()


def _sum_columns(df: DataFrame, *columns: str) -> dict:
    return _first_row_as_dict(
        df.agg(*[F.sum(name).alias(name) for name in columns]).fillna(0)
    )
