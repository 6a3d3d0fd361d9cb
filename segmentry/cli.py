"""Command-line interface for ingesting tables, listing and running jobs, and starting streams."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmentry.plans import all_jobs
from segmentry.plans.mall import segmentation_folder
from segmentry.plans.properties.domain import load_properties
from segmentry.plans.properties.imports import (
    import_extracts,
    import_extracts_with_quarantine,
)
from segmentry.session import build_session
from segmentry.sources.csv import NULL_MARKERS
from segmentry.sources.database import import_table
from segmentry.sources.deliveries import Rule, load_deliveries
from segmentry.sources.parquet import write_table
from segmentry.sources.tables import SCHEMAS
from segmentry.sources.versions import get_current_version
from segmentry.streaming import latest, monthly, segments, snapshot
from segmentry.streaming.feeds import AVAILABLE_NOW_TRIGGER, read_feed

STREAMS = ["latest-transactions", "monthly-errors", "snapshot", "customer-segments"]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "load" and args.format == "csv" and args.rule:
        parser.error("--rule applies only to Parquet deliveries")
    if args.command == "list":
        jobs = sorted(all_jobs().items())
        print(
            "\n".join(f"{name:34}{job.__doc__.splitlines()[0]}" for name, job in jobs)
        )
    elif args.command == "import":
        _import_table(build_session(), args)
    elif args.command == "load":
        _load_files(build_session(), args)
    elif args.command == "run":
        _run_job(build_session(), args)
    else:
        _start_stream(build_session(), args).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    data, output = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    data.add_argument("--data", required=True, help="folder of the source tables")
    output.add_argument(
        "--output", required=True, help="folder for everything that is stored"
    )

    parser = argparse.ArgumentParser(prog="segmentry", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the jobs")

    import_ = commands.add_parser(
        "import", parents=[data], help="copy a table from a database"
    )
    import_.add_argument("table", choices=SCHEMAS)
    import_.add_argument(
        "--connection", required=True, type=Path, help="JSON file of JDBC options"
    )
    import_.add_argument(
        "--remote", help="the table's name in the database, if it differs"
    )
    import_.add_argument(
        "--readers", type=int, default=16, help="number of parallel connections"
    )
    import_.add_argument(
        "--split-by", nargs="+", default=(), help="columns to balance the readers by"
    )

    load = commands.add_parser(
        "load", parents=[output], help="store delivered files as one table"
    )
    load.add_argument("format", choices=["csv", "parquet"])
    load.add_argument("name", help="name of the stored table")
    load.add_argument(
        "--files", required=True, help="folder of CSV files or Parquet deliveries"
    )
    load.add_argument(
        "--schema", required=True, help="a source table's name, or 'id bigint, ...'"
    )
    load.add_argument(
        "--null", nargs="*", default=NULL_MARKERS, help="CSV's missing-value markers"
    )
    load.add_argument(
        "--set-aside", action="store_true", help="store faulty CSV rows apart"
    )
    load.add_argument(
        "--legacy-encoding", help="of CSV text that is not UTF-8, as windows-1252"
    )
    pairs = {"nargs": 2, "action": "append", "default": []}
    load.add_argument(
        "--alias", metavar=("THEIRS", "OURS"), help="a CSV column's names", **pairs
    )
    load.add_argument(
        "--rule", metavar=("COLUMN", "SQL"), help="that Parquet rows obey", **pairs
    )

    run = commands.add_parser(
        "run", parents=[data, output], help="run a job and store its result"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "--refresh", action="store_true", help="rebuild snapshots even if complete"
    )

    stream = commands.add_parser(
        "stream", parents=[data, output], help="take in new files"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _import_table(spark: SparkSession, args: argparse.Namespace) -> None:
    jdbc_options = json.loads(args.connection.read_text())
    source_args = args.remote, args.readers, args.split_by
    import_table(spark, jdbc_options, args.data, args.table, *source_args)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    schema = SCHEMAS.get(args.schema, args.schema)
    output_dir = args.output
    import_args = args.files, output_dir, schema, args.null, args.name
    csv_options = {"aliases": dict(args.alias), "legacy_encoding": args.legacy_encoding}
    if args.format == "csv" and args.set_aside:
        import_result = import_extracts_with_quarantine(
            spark, *import_args, **csv_options
        )
        print(import_result.rejected_rows.count(), "rows were set aside")
        import_result.rejected_rows.select("fault.*").show(truncate=100)
    elif args.format == "csv":
        import_extracts(spark, *import_args, **csv_options)
    else:
        rules = [Rule(*rule_args) for rule_args in args.rule]
        load_result = load_deliveries(
            spark, args.files, schema, output_dir, args.name, rules
        )
        load_result.refused_files.select("file", "fault").show(truncate=False)
    print("Stored in", get_current_version(spark, f"{output_dir}/{args.name}").path)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    optional_kwargs = {"output_dir": args.output, "refresh": args.refresh}
    accepted_params = optional_kwargs.keys() & inspect.signature(job).parameters
    result = job(
        spark, args.data, **{name: optional_kwargs[name] for name in accepted_params}
    )
    results_dir = f"{args.output}/results"
    write_table(result, results_dir, args.job).show()
    print("Stored in", get_current_version(spark, f"{results_dir}/{args.job}").path)


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    folder = args.output
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    if args.stream == "customer-segments":
        customers = read_feed(spark, args.feed, "mall_customers")
        return segments.label_customers(
            customers, segmentation_folder(folder), folder, trigger
        )

    feed = read_feed(spark, args.feed, "predictions_2017")
    if args.stream == "latest-transactions":
        table = latest.latest_transactions_table(spark, folder)
        return latest.track_latest_transactions(feed, table, trigger)
    properties = load_properties(spark, args.data)
    if args.stream == "monthly-errors":
        table = monthly.monthly_error_table(spark, folder)
        return monthly.track_monthly_errors(feed, properties, table, trigger)
    table = snapshot.snapshot_table(spark, folder)
    return snapshot.track_snapshot(feed, properties, table, trigger)
