"""Build the roster of players and umpires who resolve to a profile, with team and dominant role."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from matchmart.functions.names import match_key
from matchmart.operators.joins import (
    join_skewed,
    left_join_many_to_many,
    union_by_name,
    semi_join,
)
from matchmart.operators.renames import CanonicalNames
from matchmart.people.profiles import (
    drop_null_ids,
    build_squad_index,
    get_umpire_name_variants,
)
from matchmart.people.resolution import (
    NAME,
    PHONETIC_JOIN_KEY,
    EXACT_JOIN_KEY,
    get_distinct_people,
)
from matchmart.people.scoresheets import (
    BATTING,
    BOWLING,
    FIELDING,
    UMPIRE_ROLE,
    RAW_NAME_KEY,
    get_dominant_roles,
    get_fielding_only_players,
    role_counts,
    sum_role_counts,
    get_umpire_names,
    with_match_keys,
)
from matchmart.storage.scratch import materialize

ROSTER_COLUMNS = ("person_id", "team_name", "player_name", "full_name", "role")


def _with_profile_role(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each person's distinct profile roles, inferred from the first non-null style column."""
    role = (
        when(isnotnull("batting_style"), BATTING.role)
        .when(isnotnull("bowling_style"), BOWLING.role)
        .otherwise(FIELDING.role)
    )
    roles = profiles.select(
        col("id").alias("person_id"), role.alias("profile_role")
    ).distinct()
    return join_skewed(people, roles, ["person_id"])


def infer_fielder_roles(deliveries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Infer roles from profiles for players who appear only as fielders for a team."""
    names = with_match_keys(get_fielding_only_players(deliveries))
    people = get_distinct_people(
        build_squad_index(drop_null_ids(profiles)), EXACT_JOIN_KEY
    )
    return (
        _with_profile_role(names.join(people, EXACT_JOIN_KEY), profiles)
        .select(*NAME, "person_id", col("profile_role").alias("role"))
        .distinct()
    )


def get_roles_with_keys(counts: DataFrame) -> DataFrame:
    """Materialize the distinct names from ``role_counts`` with their dominant role and join keys."""
    return materialize(
        with_match_keys(get_dominant_roles(counts).select(*NAME, "role").distinct())
    )


def build_player_rows(
    names: DataFrame, squads: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build player roster rows by joining the output of ``get_roles_with_keys`` to a squad index.

    An exact match with both an id and a full name resolves a name. Only the remaining rows
    fall back to phonetic matching, where each match fills in whichever of the two is null.
    """
    squad_index = materialize(squads.distinct())
    exact_matches = left_join_many_to_many(
        names, squad_index.drop("code"), EXACT_JOIN_KEY
    )
    is_resolved = isnotnull("person_id") & isnotnull("full_name")

    phonetic_lookup = squad_index.select(
        *PHONETIC_JOIN_KEY, struct("person_id", "full_name").alias("alike")
    ).distinct()
    coalesced_columns = {
        column: coalesce(column, f"alike.{column}")
        for column in ("person_id", "full_name")
    }
    phonetic_matches = (
        exact_matches.filter(~is_resolved)
        .join(phonetic_lookup, PHONETIC_JOIN_KEY)
        .withColumns(coalesced_columns)
    )

    role = when(col("role") == FIELDING.role, col("profile_role")).otherwise(
        col("role")
    )
    return (
        _with_profile_role(
            union_by_name(exact_matches.filter(is_resolved), phonetic_matches), profiles
        )
        .withColumn("role", role)
        .select(*ROSTER_COLUMNS)
        .distinct()
    )


def build_umpire_rows(names: DataFrame, name_variants: DataFrame) -> DataFrame:
    """Build umpire roster rows, which have a null team.

    Joins distinct ``umpire`` names to the output of ``get_umpire_name_variants``.
    """
    matched = names.join(name_variants, match_key("umpire") == col("form"))
    columns = {
        "team_name": lit(None).cast("string"),
        "player_name": col("umpire"),
        "role": lit(UMPIRE_ROLE),
    }
    return matched.withColumns(columns).select(*ROSTER_COLUMNS).distinct()


def build_roster(
    deliveries: DataFrame,
    matches: DataFrame,
    profiles: DataFrame,
    teams: DataFrame,
    renames: DataFrame | None = None,
) -> DataFrame:
    """Build the full roster, with one row per person, team, scoresheet name, full name and role.

    ``teams`` lists renamed teams under their old name, so players who appear only under the new
    name are dropped. To keep them, pass ``renames``, which maps scoresheets, profiles and teams
    to each team's original name.
    """
    counts = role_counts(deliveries)
    canonical_names = None
    if renames is not None:
        canonical_names = CanonicalNames(renames, match_key)
        counts = (
            canonical_names.of_names(counts, "team_name")
            .groupBy(*RAW_NAME_KEY)
            .agg(*sum_role_counts())
        )
        teams = canonical_names.of_names(teams, "team_name")
    names = get_roles_with_keys(counts)
    referenced_teams = semi_join(
        teams.withColumn("team_key", match_key("team_name")), names, ["team_key"]
    )
    players = build_player_rows(
        names, build_squad_index(profiles, referenced_teams, canonical_names), profiles
    )
    return union_by_name(
        players,
        build_umpire_rows(
            get_umpire_names(matches), get_umpire_name_variants(drop_null_ids(profiles))
        ),
    )
