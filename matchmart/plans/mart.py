"""Build the mart models from the CDC tables, individually or in dependency order."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchmart.models import dimensions, points
from matchmart.models.deliveries import mark_deduplicated
from matchmart.models.dimensions import SOURCE_TS_COLUMN
from matchmart.models.scorecard import scorecard
from matchmart.operators.changes import get_incremental_rows, get_new_rows
from matchmart.people.roster import build_roster
from matchmart.plans import capture
from matchmart.plans.load import Sources, load_sources
from matchmart.plans.publish import Publication
from matchmart.plans.run import Run, validate_step_names
from matchmart.schemas import UPDATE_TS_COLUMN
from matchmart.storage.table import KeyedTable, Table
from matchmart.storage.warehouse import CDC_LAYER, MART_LAYER, Warehouse

MODELS = CDC_LAYER + MART_LAYER


@dataclass(frozen=True)
class Options:
    """Options for building the mart.

    ``renames`` lists team renames as ``new_name`` and ``old_name``.
    ``full_refresh`` rebuilds the incremental tables from all CDC rows, so new renames also apply
    to existing rows. The CDC tables hold history and are never rebuilt.
    ``append_roster`` keeps ``game_player`` rows from earlier runs.
    ``rename_scoresheets`` lists the players of a renamed team under its original name.
    ``publication`` registers the raw, CDC and mart tables in the catalog after the build.
    """

    renames: DataFrame | None = None
    full_refresh: bool = False
    append_roster: bool = False
    rename_scoresheets: bool = False
    publication: Publication | None = None


def update_team(warehouse: Warehouse, options: Options = Options()) -> None:
    """Merge teams from all captured matches. Only inserts are needed, as the name is the only column."""
    teams = dimensions.teams(warehouse.match_info_cdc.read(), options.renames)
    if options.full_refresh:
        warehouse.team.replace(teams)
    else:
        warehouse.team.append(
            get_new_rows(teams, warehouse.team.read_if_exists(), ["team_name"])
        )


def update_game(run: Run, options: Options = Options()) -> None:
    """Merge the matches captured since the table's high-water mark."""
    target = run.warehouse.game
    increment = _read_increment(run.warehouse.match_info_cdc, target, options)
    _merge_or_replace(
        target, dimensions.games(increment, options.renames, run.time), options
    )


def update_person(run: Run, options: Options = Options()) -> None:
    """Merge the profiles captured since the table's high-water mark."""
    target = run.warehouse.person
    increment = _read_increment(run.warehouse.players_info_cdc, target, options)
    _merge_or_replace(target, dimensions.people(increment, run.time), options)


def _read_increment(
    cdc_table: Table, target: KeyedTable, options: Options
) -> DataFrame:
    existing = target.read_if_exists()
    return get_incremental_rows(
        cdc_table.read(),
        existing,
        UPDATE_TS_COLUMN,
        SOURCE_TS_COLUMN,
        options.full_refresh,
    )


def _merge_or_replace(target: KeyedTable, df: DataFrame, options: Options) -> None:
    if options.full_refresh:
        target.replace(df)
    else:
        target.merge(df)


def build_scorecard(warehouse: Warehouse) -> None:
    deliveries = mark_deduplicated(warehouse.deliveries_cdc.read())
    warehouse.scorecard.replace(scorecard(deliveries, warehouse.match_info_cdc.read()))


def build_points_table(warehouse: Warehouse) -> None:
    warehouse.points_table_season.replace(
        points.compute_points_table(warehouse.match_info_cdc.read())
    )


def build_season(warehouse: Warehouse) -> None:
    warehouse.season.replace(points.get_top_teams(warehouse.points_table_season.read()))


def build_game_player(warehouse: Warehouse, options: Options = Options()) -> None:
    roster = build_roster(
        mark_deduplicated(warehouse.deliveries_cdc.read()),
        warehouse.match_info_cdc.read(),
        warehouse.players_info_cdc.read(),
        warehouse.team.read(),
        options.renames if options.rename_scoresheets else None,
    )
    if options.append_roster:
        warehouse.game_player.append(roster)
    else:
        warehouse.game_player.replace(roster)


def build_models(
    run: Run,
    options: Options = Options(),
    only: Collection[str] = MODELS,
    extracts: Mapping[str, DataFrame] | None = None,
) -> None:
    """Capture new raw rows into the CDC tables, then build the mart.

    ``only`` selects a layer or individual models. ``extracts`` are read instead of the raw
    tables with the same names. Models downstream of a failed model are skipped.
    """
    validate_step_names(only, MODELS)
    warehouse = run.warehouse

    def read_raw(name: str) -> DataFrame:
        return extracts[name] if extracts else warehouse.tables()[name].read()

    run.side_by_side(
        {
            "deliveries_cdc": lambda: capture.capture_deliveries(
                run, read_raw("deliveries")
            )
        },
        {
            "match_info_cdc": lambda: capture.capture_matches(
                run, read_raw("match_info")
            )
        },
        {
            "players_info_cdc": lambda: capture.capture_players(
                run, read_raw("players_info")
            )
        },
        only=only,
    )
    run.side_by_side(
        {
            "team": lambda: update_team(warehouse, options),
            "game_player": lambda: build_game_player(warehouse, options),
        },
        {
            "points_table_season": lambda: build_points_table(warehouse),
            "season": lambda: build_season(warehouse),
        },
        {"game": lambda: update_game(run, options)},
        {"person": lambda: update_person(run, options)},
        {"scorecard": lambda: build_scorecard(warehouse)},
        only=only,
    )
    if options.publication:
        options.publication.publish(warehouse)


def run_pipeline(run: Run, sources: Sources, options: Options = Options()) -> None:
    """Run the full pipeline. Models are built only after all three loads succeed."""
    load_sources(run, sources)
    build_models(run, options)
