"""The command line. Each command is one Spark application, for any scheduler to start."""

import json
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matchmart import schemas
from matchmart.catalog import get_all_queries
from matchmart.models.deliveries import mark_deduplicated
from matchmart.models.facts import delivery_facts
from matchmart.plans import history, load, mart, refresh
from matchmart.plans.drift import measure_drift
from matchmart.plans.publish import Publication
from matchmart.plans.run import Run
from matchmart.quality.integrity import check_mart_integrity
from matchmart.quality.validation import quarantine_deliveries
from matchmart.session import create_job_session
from matchmart.sources.csv_records import NULL_TOKENS, CsvFormat
from matchmart.sources.databases import (
    CatalogTable,
    JdbcTable,
    ParquetTable,
    SourceTable,
    SqliteTable,
)
from matchmart.sources.file_streams import stream_parquet
from matchmart.sources.text_files import stream_whole_files
from matchmart.storage.warehouse import TARGETS, Warehouse
from matchmart.streaming import deliveries as delivery_feeds
from matchmart.streaming import matches as match_feeds

LAYERS = {"capture": mart.CDC_LAYER, "mart": mart.MART_LAYER}
SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")

# Each feed with what it reads: folders of Parquet files with these columns, or of JSON files.
FEEDS = {
    "capture": (delivery_feeds.DeliveryCapture, [schemas.DELIVERY_SCHEMA]),
    "scorecard": (delivery_feeds.LiveScorecard, [schemas.DELIVERY_SCHEMA]),
    "enrichment": (
        delivery_feeds.MatchEnrichment,
        [schemas.DELIVERY_SCHEMA, schemas.MATCH_SCHEMA],
    ),
    "volume": (delivery_feeds.HourlyVolume, [schemas.DELIVERY_SCHEMA]),
    "unknown_names": (delivery_feeds.UnknownNames, [schemas.DELIVERY_SCHEMA]),
    "matches": (match_feeds.NewestMatches, [schemas.FILE_BODY_SCHEMA]),
    "points": (match_feeds.LivePointsTable, [schemas.MATCH_SCHEMA]),
}


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.target:
        return Warehouse.of_target(spark, args.warehouse, args.target)
    return Warehouse(spark, args.warehouse)


def _create_run(spark: SparkSession, args: Namespace) -> Run:
    return Run(_create_warehouse(spark, args), args.time, args.resume)


def _build_delivery_source(args: Namespace) -> SourceTable:
    if args.deliveries.startswith("jdbc:"):
        options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        return JdbcTable(
            args.deliveries, args.table, args.split_column, args.connections, options
        )
    if args.deliveries.startswith("table:"):
        return CatalogTable(args.deliveries.removeprefix("table:"))
    if args.deliveries.endswith(SQLITE_SUFFIXES):
        return SqliteTable(args.deliveries, args.table)
    return ParquetTable(args.deliveries)


def _build_sources(args: Namespace) -> load.Sources:
    files = {"columns_from_headers": args.all_columns, "multiline": args.multiline}
    csv = CsvFormat(schemas.PROFILE_RECORD_SCHEMA, args.null_tokens, **files)
    return load.Sources(
        _build_delivery_source(args), args.matches, args.players, args.json_lines, csv
    )


def _read_team_renames(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        ParquetTable(args.renames).read(spark, schemas.TEAM_RENAME_SCHEMA)
        if args.renames
        else None
    )


def _build_mart_options(spark: SparkSession, args: Namespace) -> mart.Options:
    return mart.Options(
        renames=_read_team_renames(spark, args),
        full_refresh=args.full_refresh,
        append_roster=args.append_roster,
        rename_scoresheets=args.rename_scoresheets,
        publication=args.register and Publication(args.register, args.target),
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def load_command(spark: SparkSession, args: Namespace) -> None:
    """Load the three sources into the raw tables."""
    run = _create_run(spark, args)
    load.load_sources(run, _build_sources(args), args.only)
    load.build_load_report(run.warehouse, args.only).show()


def build_command(spark: SparkSession, args: Namespace) -> None:
    """Capture the new raw rows and build the mart."""
    models = [model for name in args.only for model in LAYERS.get(name, [name])]
    mart.build_models(
        _create_run(spark, args), _build_mart_options(spark, args), models
    )


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Load, capture and build in one go."""
    mart.run_pipeline(
        _create_run(spark, args), _build_sources(args), _build_mart_options(spark, args)
    )


def refresh_command(spark: SparkSession, args: Namespace) -> None:
    """Update innings totals and the roster from what was captured since the last time."""
    refresh.refresh_tables(
        _create_run(spark, args),
        _read_team_renames(spark, args),
        args.full_refresh,
        args.only,
    )


def history_command(spark: SparkSession, args: Namespace) -> None:
    """Record the edits, withdrawals and standings in the raw tables."""
    history.update_history_tables(_create_run(spark, args), args.only)


def check_command(spark: SparkSession, args: Namespace) -> None:
    """Quarantine broken deliveries, and check the mart's keys and foreign keys."""
    warehouse = _create_warehouse(spark, args)
    captured = (
        mark_deduplicated(warehouse.deliveries_cdc.read()),
        warehouse.match_info_cdc.read(),
    )
    quarantine_deliveries(warehouse, *captured)
    _write_or_show(check_mart_integrity(warehouse), args)


def facts_command(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the ball-by-ball fact table from the capture tables."""
    warehouse = _create_warehouse(spark, args)
    balls, matches, profiles = (
        warehouse.tables()[name].read() for name in mart.CDC_LAYER
    )
    warehouse.delivery_facts.replace(
        delivery_facts(mark_deduplicated(balls), matches, profiles)
    )


def drift_command(spark: SparkSession, args: Namespace) -> None:
    """Compare the mart with a rebuild from the raw tables alone. Nothing stored is changed."""
    options = mart.Options(
        _read_team_renames(spark, args), rename_scoresheets=args.rename_scoresheets
    )
    _write_or_show(measure_drift(_create_warehouse(spark, args), options), args)


def stream_command(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date from folders in which files arrive."""
    warehouse, (kind, inputs) = _create_warehouse(spark, args), FEEDS[args.feed]
    static = (
        [warehouse.players_info_cdc.read()]
        if kind is delivery_feeds.UnknownNames
        else []
    )
    streams = [
        (
            stream_whole_files(spark, folder)
            if schema == schemas.FILE_BODY_SCHEMA
            else stream_parquet(spark, folder, schema)
        )
        for folder, schema in zip(args.folders, inputs, strict=True)
    ]
    kind(warehouse, *static).start(*streams, every=args.every).awaitTermination()


def sql_command(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the stored tables."""
    # Opening a table lists all its files, so only those that the statement may name are opened.
    words = re.findall(r"\w+", args.statement.lower())
    _create_warehouse(spark, args).create_views(only=words)
    _write_or_show(spark.sql(args.statement), args)


def query_command(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of extracts."""
    _write_or_show(get_all_queries()[args.name](spark, args.extracts), args)


def status_command(spark: SparkSession, args: Namespace) -> None:
    """Print the state of each step of a run."""
    for step, state in Run(_create_warehouse(spark, args), args.time).states().items():
        print(step, state)


def compact_command(spark: SparkSession, args: Namespace) -> None:
    """Make the merged tables cheap to read again. No other job may be writing them."""
    _create_warehouse(spark, args).compact()


def obsolete_command(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that no table needs any more. Removing them is left to you."""
    for folder in _create_warehouse(spark, args).obsolete_folders():
        print(folder)


def _warehouse_argument(command: ArgumentParser) -> None:
    command.add_argument("warehouse", help="the folder that holds all tables")
    command.add_argument(
        "--target", choices=TARGETS, help="work in this environment's subfolder"
    )


def _run_arguments(command: ArgumentParser) -> None:
    _warehouse_argument(command)
    command.add_argument(
        "--time", type=datetime.fromisoformat, help="UTC; now by default"
    )
    command.add_argument(
        "--resume", action="store_true", help="skip the steps done at --time"
    )


def _source_arguments(command: ArgumentParser) -> None:
    add = command.add_argument_group("sources").add_argument
    add(
        "--deliveries",
        required=True,
        help="a JDBC URL, SQLite file, table:NAME or Parquet path",
    )
    add("--matches", required=True, help="a folder of JSON files")
    add("--players", required=True, help="a folder of CSV files")
    add(
        "--json-lines",
        action="store_true",
        help="the JSON files hold one object per line",
    )
    add("--all-columns", action="store_true", help="store every CSV column as a column")
    add(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    add(
        "--null-tokens",
        nargs="*",
        default=NULL_TOKENS,
        help="the CSV fields that mean null",
    )
    add("--table", default="deliveries", help="the table in the database")
    add(
        "--split-column",
        default="match_id",
        help="the integer column that JDBC reads in ranges",
    )
    add(
        "--connections",
        type=int,
        default=JdbcTable.connections,
        help="parallel JDBC reads",
    )
    add(
        "--jdbc-options",
        type=Path,
        help="a JSON file with user, password and other options",
    )


def _rename_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--renames", help="a Parquet table of clubs by new_name and old_name"
    )
    command.add_argument(
        "--full-refresh", action="store_true", help="ignore the high-water marks"
    )


def _mart_arguments(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--append-roster",
        action="store_true",
        help="keep the roster rows of earlier runs",
    )
    add(
        "--rename-scoresheets",
        action="store_true",
        help="apply the renames to the roster too",
    )
    add(
        "--register",
        metavar="PROJECT",
        help="show the tables in the catalog under this prefix",
    )


def _output_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def build_parser() -> ArgumentParser:
    root = ArgumentParser(prog="matchmart", description=__doc__)
    commands = root.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *groups: Callable, steps: Sequence[str] = ()
    ) -> ArgumentParser:
        name = action.__name__.removesuffix("_command")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_arguments in groups:
            add_arguments(added)
        if steps:
            added.add_argument(
                "--only", nargs="+", choices=steps, default=steps, metavar="STEP"
            )
            added.epilog = f"steps: {', '.join(steps)}"
        return added

    building = _run_arguments, _rename_arguments, _mart_arguments
    command(run_command, *building, _source_arguments)
    command(load_command, _run_arguments, _source_arguments, steps=load.LOAD_STEPS)
    command(build_command, *building, steps=(*LAYERS, *mart.MODELS))
    command(refresh_command, _run_arguments, _rename_arguments, steps=refresh.REFRESHES)
    command(history_command, _run_arguments, steps=history.HISTORY_TABLES)
    command(check_command, _warehouse_argument, _output_arguments)
    command(sql_command, _warehouse_argument, _output_arguments).add_argument(
        "statement"
    )
    command(status_command, _warehouse_argument).add_argument(
        "time", type=datetime.fromisoformat
    )
    command(facts_command, _warehouse_argument)
    command(compact_command, _warehouse_argument)
    command(obsolete_command, _warehouse_argument)

    drift = command(drift_command, _warehouse_argument, _output_arguments)
    drift.add_argument("--renames", help="as given to build")
    drift.add_argument(
        "--rename-scoresheets", action="store_true", help="as given to build"
    )

    stream = command(stream_command, _warehouse_argument)
    stream.add_argument("feed", choices=FEEDS)
    stream.add_argument(
        "folders", nargs="+", help="for enrichment: deliveries, then matches"
    )
    stream.add_argument(
        "--every", help="an interval like '1 minute'; else stop once caught up"
    )

    query = command(query_command, _output_arguments)
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("extracts", help="a folder of Parquet extracts")
    return root


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchmart").setLevel(logging.INFO)
    args.action(create_job_session(), args)
