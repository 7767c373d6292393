"""Load the three sources into raw tables.

Each load overwrites its staging table with the full source, then overwrites the raw table from
staging. The source is therefore read only once, and a failed read leaves the raw table unchanged.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    when,
)

from matchmart.functions.keys import quoted, wall_clock
from matchmart.operators.joins import union_by_name
from matchmart.plans.run import Run, validate_step_names
from matchmart.schemas import (
    BALL_SCHEMA,
    MATCH_SCHEMA,
    PROFILE_RECORD_SCHEMA,
    UPDATE_TS_COLUMN,
)
from matchmart.sources import csv_records
from matchmart.sources.csv_records import CsvFormat
from matchmart.sources.databases import SourceTable
from matchmart.sources.json_records import parse_json_arrays, parse_json_lines
from matchmart.sources.text_files import read_whole_files, read_lines
from matchmart.storage.scratch import materialize
from matchmart.storage.table import Table
from matchmart.storage.warehouse import RAW_LAYER, Warehouse

LOAD_STEPS = RAW_LAYER
PROFILE_CSV_FORMAT = CsvFormat(PROFILE_RECORD_SCHEMA)


@dataclass(frozen=True)
class Sources:
    """Source configuration: a database table, a JSON directory and a CSV directory."""

    deliveries: SourceTable
    matches: str
    players: str
    json_lines: bool = False
    csv: CsvFormat = PROFILE_CSV_FORMAT


def _stage_records(
    staging_table: Table, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the staging table and read back the accepted and rejected records."""
    staging_table.replace(records)
    staged = staging_table.read()
    is_rejected = isnotnull("reject_reason")
    return staged.filter(~is_rejected), staged.filter(is_rejected)


def _replace_deliveries(run: Run, extract: DataFrame) -> None:
    timestamped = extract.select(*BALL_SCHEMA.names).withColumn(
        UPDATE_TS_COLUMN, wall_clock(run.time)
    )
    run.warehouse.deliveries_stage.replace(timestamped)
    run.warehouse.deliveries.replace_from_stage()


def load_deliveries(run: Run, source: SourceTable) -> None:
    """Overwrite the raw deliveries table with the source rows, adding the run timestamp."""
    _replace_deliveries(run, source.read(run.warehouse.spark, BALL_SCHEMA))


def load_extracts(run: Run, extracts: Mapping[str, DataFrame]) -> None:
    """Overwrite the raw tables with DataFrame extracts, keyed by table name."""
    _replace_deliveries(run, extracts["deliveries"])
    run.warehouse.match_info.replace(extracts["match_info"])
    run.warehouse.players_info.replace(extracts["players_info"])


def load_matches(warehouse: Warehouse, location: str, json_lines: bool = False) -> None:
    """Overwrite the raw matches from JSON files, writing malformed records to the rejects table."""
    if json_lines:
        records = parse_json_lines(read_lines(warehouse.spark, location), MATCH_SCHEMA)
    else:
        records = parse_json_arrays(
            read_whole_files(warehouse.spark, location), MATCH_SCHEMA
        )
    accepted, rejected = _stage_records(warehouse.match_info_stage, records)
    matches = accepted.select(*MATCH_SCHEMA.names)
    warehouse.match_info.check_columns(matches)
    warehouse.match_info_rejects.replace(rejected.drop(*MATCH_SCHEMA.names))
    warehouse.match_info.replace(matches)


def load_players(
    warehouse: Warehouse, location: str, csv_format: CsvFormat = PROFILE_CSV_FORMAT
) -> None:
    """Overwrite the raw profiles from CSV files.

    Malformed lines go to the rejects table, along with one row with a null ``line_no`` for each
    file that lacks a valid header. Schema changes are allowed only with ``columns_from_headers``.
    """
    lines = read_lines(
        warehouse.spark, location, "\n" if csv_format.multiline else None
    )
    if csv_format.multiline:
        lines = materialize(csv_records.merge_multiline_records(lines))
    accepted, rejected = _stage_records(
        warehouse.players_info_stage, csv_records.parse_csv(lines, csv_format)
    )
    profiles = accepted.select("record.*")
    if csv_format.columns_from_headers:
        warehouse.players_info_columns.replace(csv_records.count_header_columns(lines))
    else:
        warehouse.players_info.check_columns(profiles)
    rejected_files = csv_records.find_rejected_files(lines)
    warehouse.players_info_rejects.replace(
        union_by_name(rejected.drop("record"), rejected_files)
    )
    warehouse.players_info.replace(profiles)


def load_sources(
    run: Run, sources: Sources, only: Collection[str] = LOAD_STEPS
) -> None:
    """Run the loads concurrently. If one fails, the others still finish and the call raises."""
    validate_step_names(only, LOAD_STEPS)
    run.side_by_side(
        {"deliveries": lambda: load_deliveries(run, sources.deliveries)},
        {
            "match_info": lambda: load_matches(
                run.warehouse, sources.matches, sources.json_lines
            )
        },
        {
            "players_info": lambda: load_players(
                run.warehouse, sources.players, sources.csv
            )
        },
        only=only,
    )


def _filter_countable_rejects(rejects: Table) -> DataFrame:
    """Exclude file-level CSV reject rows, so a rejected file is counted only by its records."""
    df = rejects.read()
    return df.filter(isnotnull("line_no")) if "line_no" in df.columns else df


def build_load_report(
    warehouse: Warehouse, only: Collection[str] = LOAD_STEPS
) -> DataFrame:
    """Count ``loaded`` rows and ``rejected`` files or lines per raw table."""
    tables = warehouse.tables()

    def count_rows(name: str) -> DataFrame:
        df = tables[name].read().select(lit(True).alias("accepted"))
        if rejects := tables.get(f"{name}_rejects"):
            df = union_by_name(
                df,
                _filter_countable_rejects(rejects).select(lit(False).alias("accepted")),
            )
        return df.agg(
            lit(name).alias("table_name"),
            count_if("accepted").alias("loaded"),
            count_if(~col("accepted")).alias("rejected"),
        )

    return union_by_name(*map(count_rows, only))


def build_reject_report(warehouse: Warehouse) -> DataFrame:
    """Count rejects per file and reason, for follow-up with the data providers.

    ``rejected`` is the number of lines, or 1 for a file with no countable lines.
    """
    reject_tables = {
        "match_info": warehouse.match_info_rejects,
        "players_info": warehouse.players_info_rejects,
    }
    tagged_dfs = [
        table.read().withColumn("table_name", lit(name))
        for name, table in reject_tables.items()
    ]
    grouped = union_by_name(*tagged_dfs).groupBy(
        "table_name", "file_name", "reject_reason"
    )
    line_count = nullif(count("line_no"), lit(0))
    return grouped.agg(coalesce(line_count, count("*")).alias("rejected"))


def build_column_report(warehouse: Warehouse) -> DataFrame:
    """Report file, row and distinct value counts for each ``players_info`` column.

    Requires a prior load with ``columns_from_headers``.
    """
    profiles = warehouse.players_info.read()
    string_values = array(
        *(col(quoted(name)).cast("string") for name in profiles.columns)
    )
    grouped_values = profiles.select(
        posexplode(string_values).alias("place", "value")
    ).groupBy("place", "value")
    is_null = isnull("value")
    metrics = {
        "filled_rows": F.sum(when(~is_null, col("count"))),
        "null_rows": F.sum(when(is_null, col("count"))),
        "distinct_values": count("value"),
    }
    aggregated = (
        grouped_values.count()
        .groupBy(get(lit(profiles.columns), "place"))
        .agg(*metrics.values())
    )
    column_stats = aggregated.toDF("column_name", *metrics)
    return (
        warehouse.players_info_columns.read()
        .join(column_stats, "column_name", "left")
        .fillna(0)
    )
