"""Build the team, game and person dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame

from matchmart.functions.keys import wall_clock
from matchmart.operators.dedup import distinct_values
from matchmart.operators.renames import apply_renames
from matchmart.schemas import MATCH_SCHEMA, PROFILE_SCHEMA, UPDATE_TS_COLUMN

# The row's capture timestamp. Its maximum is a dimension's high-water mark.
SOURCE_TS_COLUMN = "src_ts"

# Mappings from source column names to mart column names.
GAME_COLUMN_MAPPING = {
    "id": "match_id",
    "venue": "match_stadium",
    "city": "match_city",
    "date": "match_date",
    "result": "match_result",
    "winner": "match_winner",
}
PERSON_COLUMN_MAPPING = {"id": "person_id", "name": "person_name"}


def teams(matches: DataFrame, renames: DataFrame | None) -> DataFrame:
    """Return each ``team_name`` that played, with renamed clubs mapped to their old name."""
    raw_names = distinct_values(matches, ["team1", "team2"], "team_name")
    return apply_renames(raw_names, ["team_name"], renames).distinct()


def games(
    captured_matches: DataFrame, renames: DataFrame | None, load_time: datetime
) -> DataFrame:
    """Return one row per captured match record, with renamed clubs mapped to their old name."""
    leading_columns = ["id", "season", "venue"]
    columns = leading_columns + [
        name for name in MATCH_SCHEMA.names if name not in leading_columns
    ]
    renamed = apply_renames(
        captured_matches, ["team1", "team2", "toss_winner", "winner"], renames
    )
    return _with_audit_timestamps(
        renamed.select(*columns, UPDATE_TS_COLUMN), load_time
    ).withColumnsRenamed(GAME_COLUMN_MAPPING)


def people(captured_profiles: DataFrame, load_time: datetime) -> DataFrame:
    """Return one row per captured profile."""
    profiles = captured_profiles.select(*PROFILE_SCHEMA.names, UPDATE_TS_COLUMN)
    return _with_audit_timestamps(profiles, load_time).withColumnsRenamed(
        PERSON_COLUMN_MAPPING
    )


def _with_audit_timestamps(captured: DataFrame, load_time: datetime) -> DataFrame:
    return captured.withColumnRenamed(UPDATE_TS_COLUMN, SOURCE_TS_COLUMN).withColumn(
        UPDATE_TS_COLUMN, wall_clock(load_time)
    )
