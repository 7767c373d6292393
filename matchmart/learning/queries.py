"""Queries that train and apply each model on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.learning.innings import chase_chances, forecast_totals
from matchmart.learning.linear import is_held_out
from matchmart.learning.name_matcher import score_reviews
from matchmart.learning.roster import resolve_roster
from matchmart.sources.extracts import read_extract, read_extracts


def learned_name_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability of each manually reviewed (scoresheet name, profile) pair."""
    return score_reviews(*read_extracts(spark, folder, "name_reviews", "players_info"))


def learned_roster_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each scoresheet name to at most one person, with a confidence score.

    One fifth of the reviews is held out for evaluation.
    """
    table_names = "deliveries", "players_info", "name_reviews", "team_renames"
    deliveries, profiles, reviews, renames = read_extracts(spark, folder, *table_names)
    return resolve_roster(
        deliveries, profiles, reviews.filter(~is_held_out("review_id")), renames
    )


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, after each over, the probability that the second innings outscores the first."""
    return chase_chances(read_extract(spark, folder, "deliveries"))


def first_innings_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the final total of each first innings from its first ten overs."""
    return forecast_totals(read_extract(spark, folder, "deliveries"))
