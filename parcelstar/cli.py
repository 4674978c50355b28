"""Run a job or a query. Secrets are read from environment variables that you name, never from the command line."""

from __future__ import annotations

import datetime as dt
import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelstar.model import COMPACT_STAR, FULL_STAR
from parcelstar.operators.stacking import union_with_label
from parcelstar.plans.transform import stars
from parcelstar.plans.warehouse import consolidation, jobs
from parcelstar.plans.warehouse.loading import Warehouse
from parcelstar.registry import discover_queries
from parcelstar.schemas import RECORD_SCHEMA, RESPONSE_SCHEMA
from parcelstar.scratch import removing_scratch_tables
from parcelstar.session import build_session
from parcelstar.sources.csv_export import CsvExport
from parcelstar.sources.csv_files import read_csv_rows
from parcelstar.sources.database import Database
from parcelstar.sources.json_files import read_record_arrays, read_record_lines
from parcelstar.sources.service import HttpSource, LoggedSource, ResponseSource
from parcelstar.sources.store import TableStore
from parcelstar.streaming.health import watch_fetch_health
from parcelstar.streaming.landing import Landing
from parcelstar.streaming.sales import pass_on_distinct_sales, raise_sale_alerts
from parcelstar.streaming.stars import append_to_star, refresh_star

STARS = {"full": FULL_STAR, "compact": COMPACT_STAR}

STREAMING_JOBS = {
    "refresh-star": refresh_star,
    "append-star": append_to_star,
    "distinct-sales": pass_on_distinct_sales,
    "sale-alerts": raise_sale_alerts,
    "fetch-health": watch_fetch_health,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    with removing_scratch_tables():
        options.run(options)


def daily(options: Namespace) -> None:
    """Fetch a snapshot, land it, then build, export and load the full star."""
    spark = build_session()
    landing = TableStore(spark, options.landing)
    export = CsvExport(spark, options.export)
    days = None if options.all_snapshots else [options.day]
    jobs.run_daily(
        _create_source(spark, options),
        landing,
        export,
        _create_warehouse(spark, options),
        days,
        options.strict,
    )


def full_star(options: Namespace) -> None:
    """Build, export and load the five-dimension star from JSON files."""
    spark = build_session()
    export = CsvExport(spark, options.export)
    jobs.load_full_star(
        _read_records(spark, options),
        export,
        _create_warehouse(spark, options),
        options.strict,
    )


def compact_star(options: Namespace) -> None:
    """Build and load the three-dimension star from JSON files."""
    spark = build_session()
    jobs.load_compact_star(
        _read_records(spark, options), _create_warehouse(spark, options), options.strict
    )


def load_csv(options: Namespace) -> None:
    """Load a star from CSV files, mapping columns by position."""
    spark = build_session()
    warehouse = _create_warehouse(spark, options)
    paths = dict(options.table)
    table_names = [table.name for table in warehouse.star.tables]
    if set(paths) != set(table_names):
        raise SystemExit(f"Give --table once for each of: {', '.join(table_names)}")
    rows_df = union_with_label(
        {name: read_csv_rows(spark, path) for name, path in paths.items()},
        "target_table",
    )
    columns_by_table = {name: columns.split(",") for name, columns in options.columns}
    jobs.load_csv_rows(rows_df, warehouse, columns_by_table, options.strict)


def publish(options: Namespace) -> None:
    """Publish a loaded star to a relational database."""
    if not options.jdbc_url:
        raise SystemExit("Give the database's address as --jdbc-url")
    warehouse = _create_warehouse(build_session(), options)
    warehouse.database.publish(warehouse.star, warehouse.tables())


def delete(options: Namespace) -> None:
    """Delete dimension members and their fact rows from a loaded star."""
    spark = build_session()
    jobs.apply_deletes(
        spark.read.parquet(options.requests), _create_warehouse(spark, options)
    )


def consolidate(options: Namespace) -> None:
    """Combine a loaded full star and a loaded compact star in one warehouse."""
    spark = build_session()
    full_tables, compact_tables = (
        TableStore(spark, path).read_all() for path in (options.full, options.compact)
    )
    consolidation.consolidate(
        full_tables, compact_tables, _create_warehouse(spark, options)
    )


def backfill(options: Namespace) -> None:
    """Build one full star for each past snapshot."""
    spark = build_session()
    records_df = spark.read.schema(RECORD_SCHEMA).parquet(options.records)
    stars.backfill(records_df, TableStore(spark, options.target), options.day)


def stream(options: Namespace) -> None:
    """Run a streaming job on a landing directory."""
    landing_config = Landing(
        options.landing, options.max_files_per_batch, options.poll_seconds
    )
    STREAMING_JOBS[options.job](
        landing_config, TableStore(build_session(), options.target)
    )


def query(options: Namespace) -> None:
    """Run a query on a data directory."""
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def queries(options: Namespace) -> None:
    """List the queries."""
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(func)}"
            for name, func in discover_queries().items()
        )
    )


def _create_source(spark: SparkSession, options: Namespace) -> ResponseSource:
    if options.response_log:
        return LoggedSource(
            spark.read.schema(RESPONSE_SCHEMA).parquet(options.response_log)
        )
    return HttpSource(
        options.url,
        options.day,
        api_key=os.environ[options.api_key_env] if options.api_key_env else None,
        key_header=options.key_header,
        headers=dict(options.header),
        record_limit=options.record_limit,
        requests=options.requests,
        connections=options.connections,
    )


def _read_records(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        read_record_arrays(spark, options.arrays)
        if options.arrays
        else read_record_lines(spark, options.lines)
    )


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    schema = options.schema or f"{options.star}_star"
    properties = dict(options.jdbc_option)
    if options.password_env:
        properties["password"] = os.environ[options.password_env]
    database = options.jdbc_url and Database(
        spark, options.jdbc_url, schema, properties, options.jdbc_connections
    )
    return Warehouse(
        TableStore(spark, options.warehouse), STARS[options.star], schema, database
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="parcelstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable[[Namespace], None], *option_groups: Callable, **defaults: str
    ) -> None:
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for add_options in option_groups:
            add_options(command)
        command.set_defaults(run=handler, **defaults)

    add_command(daily, _service_options, _export_options, _load_options, star="full")
    add_command(full_star, _json_options, _export_options, _load_options, star="full")
    add_command(compact_star, _json_options, _load_options, star="compact")
    add_command(load_csv, _star_options, _csv_options, _load_options)
    add_command(publish, _star_options, _warehouse_options)
    add_command(delete, _star_options, _warehouse_options, _delete_options)
    add_command(consolidate, _consolidation_options, _warehouse_options, star="full")
    add_command(backfill, _backfill_options)
    add_command(stream, _stream_options)
    add_command(query, _query_options)
    add_command(queries)
    return parser


def _add_key_value_option(
    command: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    command.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
    )


def _service_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="address of the property service")
    source_group.add_argument(
        "--response-log", help="Parquet log of answers to replay instead"
    )
    command.add_argument(
        "--api-key-env",
        metavar="VARIABLE",
        help="environment variable that holds the key",
    )
    command.add_argument(
        "--key-header",
        default=HttpSource.key_header,
        help="header that carries the key",
    )
    _add_key_value_option(command, "--header", "NAME=VALUE", "a further request header")
    command.add_argument(
        "--record-limit",
        type=int,
        default=HttpSource.record_limit,
        help="records per request",
    )
    command.add_argument(
        "--requests",
        type=int,
        default=HttpSource.requests,
        help="requests per snapshot",
    )
    command.add_argument(
        "--connections",
        type=int,
        default=HttpSource.connections,
        help="requests at a time",
    )
    today = dt.datetime.now(dt.timezone.utc).date()
    command.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        default=today,
        help="the snapshot's date (today, UTC)",
    )
    command.add_argument(
        "--all-snapshots",
        action="store_true",
        help="build from every landed day, not just this one",
    )
    command.add_argument("--landing", required=True, help="folder for the raw records")


def _json_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--arrays",
        metavar="PATH",
        help="files with one JSON array each, as the service sends them",
    )
    source_group.add_argument(
        "--lines", metavar="PATH", help="JSON Lines in the record schema"
    )


def _csv_options(command: ArgumentParser) -> None:
    _add_key_value_option(command, "--table", "TABLE=PATH", "the files of one table")
    _add_key_value_option(
        command,
        "--columns",
        "TABLE=A,B,...",
        "the columns in a table's files, if they are not all, in order",
    )


def _star_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--star", choices=STARS, default="full", help="which star (full)"
    )


def _export_options(command: ArgumentParser) -> None:
    command.add_argument("--export", required=True, help="folder for the CSV export")


def _warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="folder of the typed tables"
    )
    command.add_argument(
        "--schema", help="SQL schema of the tables (full_star or compact_star)"
    )
    _add_database_options(command)


def _load_options(command: ArgumentParser) -> None:
    _warehouse_options(command)
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on any bad line instead of quarantining it",
    )


def _add_database_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--jdbc-url", help="address of a database to deliver the star to"
    )
    _add_key_value_option(
        command, "--jdbc-option", "NAME=VALUE", "a connection property, such as user"
    )
    command.add_argument(
        "--password-env",
        metavar="VARIABLE",
        help="environment variable that holds the password",
    )
    command.add_argument(
        "--jdbc-connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )


def _delete_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--requests",
        required=True,
        help="Parquet table with one column per foreign key",
    )


def _consolidation_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--full", required=True, help="warehouse folder of the full star"
    )
    command.add_argument(
        "--compact", required=True, help="warehouse folder of the compact star"
    )


def _backfill_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--records", required=True, help="Parquet table in the record schema"
    )
    command.add_argument("--target", required=True, help="folder of the daily stars")
    command.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        action="append",
        help="only this snapshot; repeatable",
    )


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--landing",
        required=True,
        help="folder in which deliveries land as Parquet files",
    )
    command.add_argument(
        "--target", required=True, help="folder for the job's tables and progress"
    )
    command.add_argument(
        "--max-files-per-batch",
        type=int,
        help="take a backlog in batches of this many files",
    )
    command.add_argument(
        "--poll-seconds",
        type=int,
        help="keep running and look for new files this often",
    )


def _query_options(command: ArgumentParser) -> None:
    command.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    command.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
