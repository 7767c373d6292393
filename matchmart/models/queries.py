"""Build each mart model from a folder of extracts and store it in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.models import dimensions, points
from matchmart.models.calendar import parse_match_dates
from matchmart.models.deliveries import canonicalize_team_names
from matchmart.models.facts import delivery_facts
from matchmart.people.roster import build_roster
from matchmart.sources.extracts import read_extract, read_extracts
from matchmart.storage.warehouse import Warehouse


def season_points_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the points table: two points per win, summed and ranked within each season."""
    table = Warehouse.temporary(spark).points_table_season
    table.replace(
        points.compute_points_table(read_extract(spark, folder, "match_info"))
    )
    return table.read()


def season_top_three(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three teams of each season's points table."""
    table = Warehouse.temporary(spark).season
    table.replace(points.get_top_teams(season_points_table(spark, folder)))
    return table.read()


def _materialize_roster(
    spark: SparkSession, folder: str, rename_scoresheets: bool
) -> DataFrame:
    deliveries, matches, profiles, renames = read_extracts(
        spark, folder, "deliveries", "match_info", "players_info", "team_renames"
    )
    teams = dimensions.teams(matches, renames)
    table = Warehouse.temporary(spark).game_player
    scoresheet_renames = renames if rename_scoresheets else None
    table.replace(
        build_roster(deliveries, matches, profiles, teams, scoresheet_renames)
    )
    return table.read()


def game_player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return every player and umpire that resolves to a profile, with team and main role."""
    return _materialize_roster(spark, folder, rename_scoresheets=False)


def renamed_club_player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the roster with canonical club names, retaining players who appear after a rename."""
    return _materialize_roster(spark, folder, rename_scoresheets=True)


def canonical_team_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries with clubs mapped to their old name, so they join to the team table."""
    table = Warehouse.temporary(spark).canonical_deliveries
    table.replace(
        canonicalize_team_names(
            *read_extracts(spark, folder, "deliveries", "team_renames")
        )
    )
    return table.read()


def delivery_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery with its season and a profile id for every player it references."""
    table = Warehouse.temporary(spark).delivery_facts
    lookup_extracts = ("match_info", "players_info")
    table.replace(
        delivery_facts(*read_extracts(spark, folder, "deliveries", *lookup_extracts))
    )
    return table.read()


def match_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each match date, flagging dates that are unparseable or outside the season."""
    return parse_match_dates(read_extract(spark, folder, "match_info"))
