"""Entry points that build reports from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.reports import innings, players, ratings, seasons, teams
from matchmart.sources.extracts import read_extract, read_extracts


def _read_deliveries_and_matches(
    spark: SparkSession, extract_dir: str
) -> list[DataFrame]:
    return read_extracts(spark, extract_dir, "deliveries", "match_info")


def _read_matches_and_renames(spark: SparkSession, extract_dir: str) -> list[DataFrame]:
    return read_extracts(spark, extract_dir, "match_info", "team_renames")


def franchise_points_table(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the full points table, with team renames applied and winless teams included."""
    return teams.build_franchise_points_table(
        *_read_matches_and_renames(spark, extract_dir)
    )


def head_to_head_records(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the head-to-head record of each pair of teams across all seasons."""
    return teams.compute_head_to_head(*_read_matches_and_renames(spark, extract_dir))


def team_strength_ratings(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return team ratings based on win rate, adjusted for strength of schedule."""
    return ratings.compute_strength_ratings(
        *_read_matches_and_renames(spark, extract_dir)
    )


def net_run_rates(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each team's net run rate per season, the tiebreaker for teams level on points."""
    return teams.compute_net_run_rates(
        *_read_deliveries_and_matches(spark, extract_dir)
    )


def venue_toss_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the toss winner's win rate and mean first-innings total by venue and toss decision."""
    return teams.summarize_toss_outcomes(
        *read_extracts(spark, extract_dir, "match_info", "deliveries")
    )


def batting_season_leaders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the top ten run scorers of each season, with balls faced and strike rate."""
    return players.get_batting_leaders(
        *_read_deliveries_and_matches(spark, extract_dir)
    )


def bowling_season_figures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each bowler's balls, runs conceded, wickets and economy per season."""
    return players.compute_bowling_figures(
        *_read_deliveries_and_matches(spark, extract_dir)
    )


def innings_progress(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the over-by-over score of each innings."""
    return innings.progress(read_extract(spark, extract_dir, "deliveries"))


def batting_partnerships(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the runs and balls of each batting partnership in each innings."""
    return innings.partnerships(read_extract(spark, extract_dir, "deliveries"))


def approx_distinct_players(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return approximate distinct counts of players and batsman-bowler pairings per season."""
    return seasons.estimate_distinct_players(
        *_read_deliveries_and_matches(spark, extract_dir)
    )


def approx_innings_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the approximate p10, p50 and p90 of innings totals per season and inning."""
    return seasons.estimate_innings_quantiles(
        *_read_deliveries_and_matches(spark, extract_dir)
    )
