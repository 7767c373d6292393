"""Name resolution queries over a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.models import dimensions
from matchmart.people import (
    careers,
    duplicates,
    profiles,
    resolution,
    roster,
    scoresheets,
)
from matchmart.sources.extracts import read_extract, read_extracts


def _read_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    return dimensions.teams(
        *read_extracts(spark, input_dir, "match_info", "team_renames")
    )


def _read_deliveries_and_profiles(
    spark: SparkSession, input_dir: str
) -> list[DataFrame]:
    return read_extracts(spark, input_dir, "deliveries", "players_info")


def player_team_memberships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the competition teams listed in each profile."""
    profiles_df = read_extract(spark, input_dir, "players_info")
    return profiles.get_team_memberships(profiles_df, _read_teams(spark, input_dir))


def player_name_forms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each full name in the initials forms that scoresheets use for players and umpires."""
    return profiles.get_abbreviated_names(
        read_extract(spark, input_dir, "players_info")
    )


def dominant_player_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each scoresheet name's main role per team from batting, bowling and fielding counts."""
    counts = scoresheets.role_counts(read_extract(spark, input_dir, "deliveries"))
    return scoresheets.get_dominant_roles(counts)


def exact_name_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match scoresheet names to profiles in the same team on any of three name variants."""
    teams = _read_teams(spark, input_dir)
    return resolution.find_exact_matches(
        *_read_deliveries_and_profiles(spark, input_dir), teams
    )


def phonetic_name_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match scoresheet names phonetically to profiles in the same team."""
    teams = _read_teams(spark, input_dir)
    return resolution.find_phonetic_matches(
        *_read_deliveries_and_profiles(spark, input_dir), teams
    )


def resolve_names_with_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve scoresheet names by exact match, falling back to phonetic matching."""
    teams = _read_teams(spark, input_dir)
    return resolution.resolve_names(
        *_read_deliveries_and_profiles(spark, input_dir), teams
    )


def profile_role_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer roles from profiles for players who appear on scoresheets only as fielders."""
    return roster.infer_fielder_roles(*_read_deliveries_and_profiles(spark, input_dir))


def umpire_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the umpires of all matches to their profiles."""
    return resolution.resolve_umpires(
        *read_extracts(spark, input_dir, "match_info", "players_info")
    )


def name_resolution_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count uniquely matched, ambiguous and unmatched scoresheet names per team."""
    return resolution.compute_resolution_coverage(
        *_read_deliveries_and_profiles(spark, input_dir)
    )


def similar_name_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest profiles at edit distance one for scoresheet names with no exact match."""
    return resolution.suggest_profiles(*_read_deliveries_and_profiles(spark, input_dir))


def match_lineups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the players who appeared in each match, with their role counts."""
    return careers.build_lineups(*_read_deliveries_and_profiles(spark, input_dir))


def person_career_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return batting totals per person, across teams and name variants."""
    return careers.compute_batting_totals(
        *_read_deliveries_and_profiles(spark, input_dir)
    )


def person_bowling_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return bowling totals per person, across teams and name variants."""
    return careers.compute_bowling_totals(
        *_read_deliveries_and_profiles(spark, input_dir)
    )


def player_of_match_awards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count player-of-the-match awards per person, resolving names against both teams."""
    return careers.count_match_awards(
        *read_extracts(spark, input_dir, "match_info", "players_info")
    )


def duplicate_profile_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster duplicate profile ids, linked transitively by shared names and birthdates."""
    return duplicates.cluster_duplicate_profiles(
        read_extract(spark, input_dir, "players_info")
    )
