"""Team ratings adjusted for opponent strength.

A rating is half the team's win rate plus half the mean rating of its opponents. This forms a
sparse linear system, solved here with one join and one aggregation per iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnotnull, lit, when

from matchmart.operators.broadcasts import fits_broadcast
from matchmart.operators.joins import join_skewed, union_by_name
from matchmart.reports.teams import get_distinct_matches, expand_to_team_rows
from matchmart.storage.scratch import materialize

OPPONENT_WEIGHT = 0.5
CHECKPOINT_INTERVAL = 5


def compute_step_sizes(tolerance: float) -> list[float]:
    """Compute the Chebyshev step sizes that reduce any initial error by the factor ``tolerance``.

    The opponent relation is symmetric, so the system's eigenvalues are real and within
    ``OPPONENT_WEIGHT`` of 1. Using these bounds takes half as many steps as fixed-point iteration
    and needs no convergence check.
    """
    num_iterations = math.ceil(
        math.acosh(1 / tolerance) / math.acosh(1 / OPPONENT_WEIGHT)
    )
    angles = (math.pi * (i + 0.5) / num_iterations for i in range(num_iterations))
    return [1 / (1 + OPPONENT_WEIGHT * math.cos(angle)) for angle in angles]


def compute_strength_ratings(
    matches: DataFrame, renames: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``games``, ``wins`` and ``rating`` for each team with at least one decided match."""
    decided_matches = get_distinct_matches(matches, renames).filter(
        col("winner").isin(col("team1"), col("team2"))
    )
    matchups = materialize(
        expand_to_team_rows(decided_matches)
        .groupBy("team_name", "opponent")
        .agg(
            count("*").alias("met"),
            count_if(col("winner") == col("team_name")).alias("won"),
        )
    )
    team_totals = matchups.groupBy("team_name").agg(
        F.sum("met").alias("games"), F.sum("won").alias("wins")
    )

    # Store each team's equation as rows: one term per opponent, plus one that holds the team's
    # win-rate constant and joins to its own rating.
    opponent_terms = join_skewed(matchups, team_totals, ["team_name"]).select(
        "team_name",
        col("opponent").alias("rated"),
        (OPPONENT_WEIGHT * col("met") / col("games")).alias("weight"),
    )
    self_terms = team_totals.select(
        "team_name",
        col("team_name").alias("rated"),
        ((1 - OPPONENT_WEIGHT) * col("wins") / col("games")).alias("earned"),
    )
    terms = materialize(union_by_name(opponent_terms, self_terms))

    current_rating = F.sum(when(isnotnull("earned"), col("rating")))
    implied_rating = F.sum("earned") + F.sum(col("weight") * col("rating"))
    ratings = team_totals.select("team_name", lit(0.5).alias("rating"))
    # The ratings are no larger than the team totals. If those fit, broadcast the ratings to avoid
    # shuffling the terms.
    can_broadcast = fits_broadcast(team_totals)
    for iteration, step_size in enumerate(compute_step_sizes(tolerance), start=1):
        rating_lookup = ratings.toDF("rated", "rating")
        ratings = (
            join_skewed(
                terms,
                broadcast(rating_lookup) if can_broadcast else rating_lookup,
                ["rated"],
            )
            .groupBy("team_name")
            .agg(
                (current_rating + step_size * (implied_rating - current_rating)).alias(
                    "rating"
                )
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            ratings = materialize(ratings)
    return team_totals.join(ratings, "team_name")
