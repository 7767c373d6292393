"""Extract raw player and umpire names from deliveries and match records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    soundex,
    struct,
    when,
)

from matchmart.functions.names import after_last_space, match_key, without_marker
from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.operators.dedup import distinct_values


class RoleSpec(NamedTuple):
    """The player name column, team column and label for one role in a delivery."""

    name: str
    team: str
    role: str

    @property
    def tally(self) -> str:
        return f"as_{self.name}"


# Fielding has an empty role label because every player fields. ROLE_SPECS order breaks ties.
FIELDING = RoleSpec("fielder", "bowling_team", "")
BATTING = RoleSpec("batsman", "batting_team", "BATSMAN")
BOWLING = RoleSpec("bowler", "bowling_team", "BOWLER")
ROLE_SPECS = (FIELDING, BATTING, BOWLING)
UMPIRE_ROLE = "UMPIRE"

RAW_NAME_KEY = ("team_name", "original_player_name")


def explode_appearances(
    deliveries: DataFrame,
    *passthrough_columns: str,
    role_specs: Sequence[RoleSpec] = ROLE_SPECS,
) -> DataFrame:
    """Explode each delivery into ``team_name``, ``original_player_name`` and ``role`` per player."""
    role_structs = [
        struct(
            col(spec.team).alias("team_name"),
            col(spec.name).alias("original_player_name"),
            lit(spec.role).alias("role"),
        )
        for spec in role_specs
    ]
    appearances = deliveries.select(*passthrough_columns, inline(array(*role_structs)))
    return appearances.filter(isnotnull("original_player_name"))


def with_player_name(raw_names: DataFrame) -> DataFrame:
    return raw_names.withColumn("player_name", without_marker("original_player_name"))


def with_match_keys(names: DataFrame) -> DataFrame:
    """Add the join keys used to match ``team_name`` and ``player_name`` to profiles."""
    normalized_name = match_key("player_name")
    keys = {
        "team_key": match_key("team_name"),
        "form": normalized_name,
        "code": soundex(normalized_name),
    }
    return names.withColumns(keys)


def get_scoresheet_names(deliveries: DataFrame) -> DataFrame:
    """Return distinct ``team_name`` and ``player_name`` pairs, excluding null teams."""
    raw_names = (
        explode_appearances(deliveries)
        .filter(isnotnull("team_name"))
        .select(*RAW_NAME_KEY)
    )
    return (
        with_player_name(raw_names.distinct())
        .select("team_name", "player_name")
        .distinct()
    )


def role_counts(deliveries: DataFrame, *group_columns: str) -> DataFrame:
    """Count the distinct deliveries in which each raw name appears as batsman, bowler and fielder."""
    columns = {column: None for spec in ROLE_SPECS for column in (spec.team, spec.name)}
    deduplicated = deduplicate_deliveries(deliveries, *group_columns, *columns)
    counts = [
        count_if(col("role") == spec.role).alias(spec.tally) for spec in ROLE_SPECS
    ]
    return (
        explode_appearances(deduplicated, *group_columns)
        .groupBy(*group_columns, *RAW_NAME_KEY)
        .agg(*counts)
    )


def sum_role_counts() -> list[Column]:
    """Return aggregate expressions that sum the count columns of ``role_counts``."""
    return [
        F.sum(spec.tally).alias(spec.tally) for spec in (BATTING, BOWLING, FIELDING)
    ]


def get_dominant_roles(counts: DataFrame) -> DataFrame:
    """Return the most frequent ``role`` and its ``cnt`` for each raw name in ``role_counts``."""
    max_count = greatest(*(spec.tally for spec in ROLE_SPECS))
    role = coalesce(
        *(when(col(spec.tally) == max_count, spec.role) for spec in ROLE_SPECS)
    )
    return with_player_name(counts).select(
        *RAW_NAME_KEY,
        "player_name",
        after_last_space("player_name").alias("player_last_name"),
        role.alias("role"),
        max_count.alias("cnt"),
    )


def get_fielding_only_players(deliveries: DataFrame) -> DataFrame:
    """Return ``team_name`` and ``player_name`` for raw names that appear only as fielders."""
    is_fielding_only = bool_and(col("role") == FIELDING.role).alias("only_fields")
    raw_names = (
        explode_appearances(deliveries)
        .groupBy(*RAW_NAME_KEY)
        .agg(is_fielding_only)
        .filter("only_fields")
    )
    return with_player_name(raw_names).select("team_name", "player_name")


def get_umpire_names(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null ``umpire`` names across all matches."""
    return distinct_values(
        matches, ["umpire1", "umpire2", "umpire3"], "umpire"
    ).dropna()
