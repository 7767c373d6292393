"""Batting and bowling stats per season. Player names are used as recorded, not normalized.

Deliveries are pre-aggregated to one row per player and match before the join to seasons.
Counting those rows gives the number of matches without a distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from matchmart.functions.keys import filled
from matchmart.functions.scoring import (
    BOWLER_RUNS,
    balls_faced,
    bowling_analysis,
    runs_per_over,
    total,
)
from matchmart.operators.ranking import top_k_per_group
from matchmart.reports.seasons import get_regular_deliveries, with_season

BATTER_KEY = ("batting_team", "batsman")
BOWLER = ("bowling_team", "bowler")


def _aggregate_by_season(
    deliveries: DataFrame,
    matches: DataFrame,
    player_key: Sequence[str],
    agg_exprs: dict[str, Column],
) -> DataFrame:
    per_match = (
        deliveries.filter(filled(player_key))
        .groupBy("match_id", *player_key)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    sum_exprs = [F.sum(name).alias(name) for name in agg_exprs]
    per_player = with_season(per_match, matches).groupBy("season", *player_key)
    return per_player.agg(count("*").alias("matches"), *sum_exprs)


def get_batting_leaders(
    deliveries: DataFrame, matches: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each season's top run scorers, breaking ties by fewest balls faced."""
    agg_exprs = {
        "runs": total("batsman_runs"),
        "balls_faced": balls_faced(),
        "fours": count_if(col("batsman_runs") == 4),
        "sixes": count_if(col("batsman_runs") == 6),
    }
    regular_deliveries = get_regular_deliveries(
        deliveries, *BATTER_KEY, "batsman_runs", "wide_runs"
    )
    batters = _aggregate_by_season(regular_deliveries, matches, BATTER_KEY, agg_exprs)
    leaders = top_k_per_group(
        batters, ["season"], [desc("runs"), "balls_faced", *BATTER_KEY], top_k
    )
    strike_rate = try_divide(100 * col("runs"), "balls_faced").alias("strike_rate")
    return leaders.select(
        "season", "rnk", *BATTER_KEY, *agg_exprs, "matches", strike_rate
    )


def compute_bowling_figures(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each bowler's matches, balls, runs conceded, wickets and economy per season."""
    regular_deliveries = get_regular_deliveries(
        deliveries, *BOWLER, *BOWLER_RUNS, "dismissal_kind"
    )
    bowlers = _aggregate_by_season(
        regular_deliveries, matches, BOWLER, bowling_analysis()
    )
    return bowlers.withColumn("economy", runs_per_over("runs_conceded", "balls"))
