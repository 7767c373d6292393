"""Lineups and career statistics, aggregated by profile id across name variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, count_distinct, explode, isnotnull

from matchmart.functions.names import without_marker
from matchmart.functions.scoring import (
    BOWLER_RUNS,
    balls_faced,
    bowling_analysis,
    runs_per_over,
    total,
)
from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.people.resolution import join_name_lookup, with_unique_person
from matchmart.people.scoresheets import (
    BATTING,
    BOWLING,
    RAW_NAME_KEY,
    RoleSpec,
    role_counts,
    sum_role_counts,
    with_player_name,
)


def build_lineups(deliveries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the players who appeared for each match and team, with their role counts."""
    counts = role_counts(deliveries.filter(isnotnull("match_id")), "match_id")
    resolved_df = with_unique_person(with_player_name(counts), profiles)
    return resolved_df.groupBy("match_id", "team_name", "person_id").agg(
        *sum_role_counts()
    )


def _aggregate_career_stats(
    deliveries: DataFrame,
    profiles: DataFrame,
    role: RoleSpec,
    input_cols: Sequence[str],
    metrics: dict[str, Column],
) -> DataFrame:
    """Compute ``metrics`` from ``input_cols`` per match, then sum them per person."""
    group_cols = ["match_id", role.team, role.name]
    match_stats = (
        deduplicate_deliveries(deliveries, *group_cols, *input_cols)
        .groupBy(*group_cols)
        .agg(*metrics.values())
        .toDF("match_id", *RAW_NAME_KEY, *metrics)
    )
    return (
        with_unique_person(with_player_name(match_stats), profiles)
        .groupBy("person_id")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            count_distinct("match_id").alias("matches"),
            count_distinct("team_name").alias("teams"),
            count_distinct("original_player_name").alias("spellings"),
        )
    )


def compute_batting_totals(deliveries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return runs and balls faced per person, with distinct match, team and spelling counts."""
    metrics = {"runs": total("batsman_runs"), "balls_faced": balls_faced()}
    return _aggregate_career_stats(
        deliveries, profiles, BATTING, ["batsman_runs", "wide_runs"], metrics
    )


def compute_bowling_totals(deliveries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like ``compute_batting_totals``, but for balls bowled, runs conceded, wickets and economy."""
    input_cols = [*BOWLER_RUNS, "dismissal_kind"]
    totals = _aggregate_career_stats(
        deliveries, profiles, BOWLING, input_cols, bowling_analysis()
    )
    return totals.withColumn("economy", runs_per_over("runs_conceded", "balls"))


def count_match_awards(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count player-of-the-match awards per person, with the first and last award seasons.

    Match records don't include the player's team, so an award is counted only if the name matches
    exactly one person across both teams.
    """
    candidates = matches.filter(isnotnull("id")).select(
        "id",
        "season",
        explode(array("team1", "team2")).alias("team_name"),
        without_marker("player_of_match").alias("player_name"),
    )
    is_unique = bool_and("is_unique") & (F.min("person_id") == F.max("person_id"))
    return (
        join_name_lookup(candidates, profiles)
        .groupBy("id", "season", "player_name")
        .agg(F.min("person_id").alias("person_id"), is_unique.alias("is_unique"))
        .filter("is_unique")
        .groupBy("person_id")
        .agg(
            count_distinct("id").alias("awards"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
