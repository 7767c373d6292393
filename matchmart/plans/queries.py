"""Replay each job against a folder of extracts, starting from an empty temporary warehouse.

Incremental jobs run twice, a day apart: first on the previous extracts, then on the current ones.
Results are read back from the persisted tables.
"""

import uuid
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from matchmart.functions.keys import wall_clock
from matchmart.models.dimensions import SOURCE_TS_COLUMN
from matchmart.operators.changes import get_incremental_rows
from matchmart.operators.joins import union_by_name
from matchmart.people.roster import ROSTER_COLUMNS
from matchmart.plans import history, load, mart
from matchmart.plans.drift import measure_drift
from matchmart.plans.drill import run_with_injected_failures
from matchmart.plans.publish import SCHEMA_BY_TABLE, Publication
from matchmart.plans.run import Run
from matchmart.quality.integrity import check_mart_integrity
from matchmart.reports.seasons import build_season_summary
from matchmart.schemas import PROFILE_SCHEMA, UPDATE_TS_COLUMN
from matchmart.sources.csv_records import CsvFormat
from matchmart.sources.databases import ParquetTable
from matchmart.sources.extracts import get_extract_path, read_extract, read_extracts
from matchmart.storage.scratch import create_scratch_dir
from matchmart.storage.warehouse import Warehouse

FIRST_RUN, SECOND_RUN, THIRD_RUN = (datetime(2025, 1, day) for day in (1, 2, 3))
EXTRACT_SUFFIXES = {FIRST_RUN: "_prev", SECOND_RUN: ""}
# Delay between change capture and the dimension merge, when the merge is a separate run.
MERGE_DELAY = timedelta(hours=1)


def _runs(
    warehouse: Warehouse, folder: str
) -> Iterator[tuple[Run, dict[str, DataFrame]]]:
    """Yield each of the two runs with its extracts, keyed by raw table name."""
    for run_time, suffix in EXTRACT_SUFFIXES.items():
        extracts = {
            name: read_extract(warehouse.spark, folder, name + suffix)
            for name in load.LOAD_STEPS
        }
        yield Run(warehouse, run_time), extracts


def _get_sources(folder: str) -> load.Sources:
    return load.Sources(
        deliveries=ParquetTable(get_extract_path(folder, "deliveries")),
        matches=get_extract_path(folder, "match_files"),
        players=get_extract_path(folder, "player_lines"),
    )


def _build_options(
    spark: SparkSession, folder: str, full_refresh: bool = False
) -> mart.Options:
    return mart.Options(read_extract(spark, folder, "team_renames"), full_refresh)


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw deliveries after two loads: only the second extract, with its load timestamp."""
    warehouse = Warehouse.temporary(spark)
    for run_time, suffix in EXTRACT_SUFFIXES.items():
        source = ParquetTable(get_extract_path(folder, "deliveries" + suffix))
        load.load_deliveries(Run(warehouse, run_time), source)
    return warehouse.deliveries.read()


def load_matches_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return raw matches from the JSON files, excluding unreadable files."""
    warehouse = Warehouse.temporary(spark)
    load.load_matches(warehouse, _get_sources(folder).matches)
    return warehouse.match_info.read()


def load_players_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return raw profiles from the CSV files, including two career stat columns."""
    warehouse = Warehouse.temporary(spark)
    load.load_players(warehouse, _get_sources(folder).players)
    career_columns = ["bowling_first_class_balls", "bowling_list_a_econ"]
    return warehouse.players_info.read().select(
        "row_id", *PROFILE_SCHEMA.names, *career_columns
    )


def load_players_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load every CSV column as a string and return per-column statistics."""
    warehouse = Warehouse.temporary(spark)
    all_strings_format = CsvFormat(StructType(), columns_from_headers=True)
    load.load_players(warehouse, _get_sources(folder).players, all_strings_format)
    return load.build_column_report(warehouse)


def load_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three sources and return the loaded and rejected counts."""
    warehouse = Warehouse.temporary(spark)
    load.load_sources(Run(warehouse, FIRST_RUN), _get_sources(folder))
    return load.build_load_report(warehouse)


def rejected_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON and CSV sources and return reject counts by file and reason."""
    warehouse = Warehouse.temporary(spark)
    load.load_sources(
        Run(warehouse, FIRST_RUN), _get_sources(folder), ["match_info", "players_info"]
    )
    return load.build_reject_report(warehouse)


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models twice and return CDC and mart table row counts, excluding the roster."""
    warehouse = Warehouse.temporary(spark)
    for run, extracts in _runs(warehouse, folder):
        mart.build_models(run, _build_options(spark, folder), extracts=extracts)
    counts = [
        table.read().agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in warehouse.tables().items()
        if name in mart.MODELS and table is not warehouse.game_player
    ]
    return union_by_name(*counts)


def publish_named_tables(
    spark: SparkSession, folder: str, target: str = "dev"
) -> DataFrame:
    """Return table row counts, queried by catalog name, after each of two runs."""
    warehouse = Warehouse.of_target(spark, create_scratch_dir(spark), target)
    publisher = Publication(f"replay_{uuid.uuid4().hex}", target)
    options = replace(_build_options(spark, folder), publication=publisher)
    counts = []
    for run_no, (run, extracts) in enumerate(_runs(warehouse, folder), start=1):
        load.load_extracts(run, extracts)
        mart.build_models(run, options)
        count_queries = (
            f"SELECT {run_no}, '{schema}', '{name}', count(*) FROM {publisher.name(name)}"
            for name, schema in SCHEMA_BY_TABLE.items()
        )
        counts += spark.sql(" UNION ALL ".join(count_queries)).collect()
    result_schema = "run_no int, schema_name string, table_name string, row_count long"
    return spark.createDataFrame(counts, result_schema)


def mart_source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mart after two incremental runs with a full rebuild from the current extracts."""
    warehouse = Warehouse.temporary(spark)
    options = _build_options(spark, folder)
    for run, extracts in _runs(warehouse, folder):
        mart.build_models(run, options, extracts=extracts)
    return measure_drift(warehouse, options, extracts)


def mart_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count primary and foreign key violations in a mart built from the current extracts."""
    warehouse = Warehouse.temporary(spark)
    extracts = {name: read_extract(spark, folder, name) for name in load.LOAD_STEPS}
    mart.build_models(
        Run(warehouse, FIRST_RUN), _build_options(spark, folder), extracts=extracts
    )
    return check_mart_integrity(warehouse)


def sources_to_mart_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end and return each season's games, leader and runs scored."""
    warehouse = Warehouse.temporary(spark)
    mart.run_pipeline(
        Run(warehouse, FIRST_RUN), _get_sources(folder), _build_options(spark, folder)
    )
    return build_season_summary(
        warehouse.game.read(),
        warehouse.points_table_season.read(),
        warehouse.scorecard.read(),
    )


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts by table and run after the second run is interrupted twice and resumed."""
    warehouse = Warehouse.temporary(spark)
    run_ts_columns = {
        "deliveries_cdc": UPDATE_TS_COLUMN,
        "match_info_cdc": UPDATE_TS_COLUMN,
        "game": SOURCE_TS_COLUMN,
    }
    extracts_by_run_time = {
        run.time: extracts for run, extracts in _runs(warehouse, folder)
    }

    def run_job(run: Run) -> None:
        for model in run_ts_columns:
            mart.build_models(
                run, only=[model], extracts=extracts_by_run_time[run.time]
            )

    def count_rows_per_run(table_name: str) -> DataFrame:
        row_ts = col(run_ts_columns[table_name])
        counts = [
            struct(
                run_ts.alias("run_ts"), count_if(row_ts == run_ts).alias("row_count")
            )
            for run_ts in map(wall_clock, extracts_by_run_time)
        ]
        counts_df = (
            warehouse.tables()[table_name].read().agg(array(*counts).alias("counts"))
        )
        return counts_df.select(lit(table_name).alias("table_name"), inline("counts"))

    run_job(Run(warehouse, FIRST_RUN))
    run_with_injected_failures(
        run_job, warehouse, SECOND_RUN, ["deliveries_cdc", "match_info_cdc"]
    )
    return union_by_name(*map(count_rows_per_run, run_ts_columns))


def watermark_delivery_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return current deliveries newer than the previous extract's high watermark."""
    return get_incremental_rows(
        *read_extracts(spark, folder, "deliveries", "deliveries_prev"),
        UPDATE_TS_COLUMN,
        UPDATE_TS_COLUMN,
    )


def upsert_player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current profiles into the previous ones and return the result."""
    warehouse = Warehouse.temporary(spark)
    warehouse.profiles.replace(read_extract(spark, folder, "players_info_prev"))
    history.upsert_profiles(warehouse, read_extract(spark, folder, "players_info"))
    return warehouse.profiles.read()


def points_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a snapshot of the season points for each run and return the history."""
    warehouse = Warehouse.temporary(spark)
    for run, extracts in _runs(warehouse, folder):
        history.append_points(run, extracts["match_info"])
    return warehouse.points_history.read()


def match_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each match record with its validity period (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    for run, extracts in _runs(warehouse, folder):
        history.track_match_versions(run, extracts["match_info"])
    return warehouse.match_versions.read()
