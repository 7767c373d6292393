"""Index profiles by the team and name keys used for name resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, isnotnull, soundex

from matchmart.functions.names import (
    initials_form,
    last_word,
    list_items,
    match_key,
    name_match_keys,
    replace_hyphens,
)
from matchmart.operators.joins import explode_join_keys, semi_join
from matchmart.operators.renames import CanonicalNames


def _person_id() -> Column:
    return col("id").alias("person_id")


def explode_major_teams(
    df: DataFrame,
    teams: DataFrame | None = None,
    canonical_names: CanonicalNames | None = None,
) -> DataFrame:
    """Explode ``major_teams`` into one row per team, with ``listed_name`` and ``team_key``.

    If ``canonical_names`` is given, renamed teams are mapped to their original name. If ``teams``
    is given, only entries that match one of its ``team_name`` values are kept.
    """
    exploded_df = df.withColumn(
        "listed_name", explode(array_distinct(list_items("major_teams")))
    )
    if canonical_names:
        exploded_df = canonical_names.of_names(exploded_df, "listed_name")
    exploded_df = exploded_df.withColumn("team_key", match_key("listed_name")).drop(
        "major_teams"
    )
    if teams is None:
        return exploded_df
    team_keys = teams.select(match_key("team_name").alias("team_key"))
    return semi_join(exploded_df, team_keys, ["team_key"])


def get_team_memberships(profiles: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the distinct (``person_id``, ``listed_name``) pairs for the given teams."""
    memberships = explode_major_teams(
        profiles.select(_person_id(), "major_teams"), teams
    )
    return memberships.select("person_id", "listed_name").distinct()


def get_abbreviated_names(profiles: DataFrame) -> DataFrame:
    """Return each full name's initials forms. Hyphens separate words for players, not umpires."""
    dehyphenated_name = replace_hyphens("full_name")
    return (
        profiles.select(_person_id(), "full_name")
        .distinct()
        .withColumns(
            {
                "player_form": initials_form(dehyphenated_name),
                "last_name": last_word(dehyphenated_name),
                "umpire_form": initials_form("full_name"),
            }
        )
    )


def get_umpire_name_variants(profiles: DataFrame) -> DataFrame:
    """Return ``person_id`` and ``full_name`` for each name variant (``form``) of each profile."""
    variants = explode_join_keys(profiles, name_match_keys("name", "full_name"), "form")
    return variants.select("form", _person_id(), "full_name")


def _normalize_player_full_names(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("full_name", replace_hyphens("full_name"))


def get_player_name_variants(profiles: DataFrame) -> DataFrame:
    """Like ``get_umpire_name_variants``, but first replace hyphens in ``full_name`` with spaces."""
    return get_umpire_name_variants(_normalize_player_full_names(profiles))


def build_squad_index(
    profiles: DataFrame,
    teams: DataFrame | None = None,
    canonical_names: CanonicalNames | None = None,
) -> DataFrame:
    """Build an index of player name variants per ``team_key``, each with its Soundex ``code``.

    Duplicate profiles are preserved, since each caller aggregates the index differently.
    """
    name_variants = name_match_keys("name", "full_name").alias("forms")
    players = _normalize_player_full_names(profiles).select(
        _person_id(), "full_name", name_variants, "major_teams"
    )
    entries = explode_join_keys(
        explode_major_teams(players, teams, canonical_names), col("forms"), "form"
    )
    soundex_code = soundex("form").alias("code")
    return entries.select("team_key", "form", "person_id", "full_name", soundex_code)


def drop_null_ids(profiles: DataFrame) -> DataFrame:
    """Drop profiles with a null id."""
    return profiles.filter(isnotnull("id"))
