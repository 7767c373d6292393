"""Season-level stats.

Season is a low-cardinality key with very large groups, so only sketches are shuffled by season.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from matchmart.functions.scoring import REGULAR_INNINGS, total
from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.operators.joins import join_null_safe

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def get_regular_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return ``match_id`` and ``columns`` of deduplicated deliveries, excluding super overs."""
    regular_deliveries = deliveries.filter(col("inning").isin(*REGULAR_INNINGS))
    return deduplicate_deliveries(regular_deliveries, "match_id", *columns)


def with_season(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``season`` by an inner join on ``match_id``, with a row per distinct season matched."""
    seasons = matches.select(col("id").alias("match_id"), "season").dropna().distinct()
    return df.join(seasons, "match_id")


def estimate_distinct_players(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the number of distinct ``players`` and batsman-bowler ``pairings`` per season."""

    def hash_pair(first_col: str, second_col: str, is_player: bool) -> Column:
        pair_hash = when(
            isnotnull(first_col) & isnotnull(second_col),
            xxhash64(first_col, second_col),
        )
        return struct(lit(is_player).alias("is_player"), pair_hash.alias("code"))

    def estimate_distinct(condition: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(condition, col("code")), SKETCH_BITS)
        )

    hashed_pairs = array(
        hash_pair("batting_team", "batsman", True),
        hash_pair("batting_team", "non_striker", True),
        hash_pair("bowling_team", "bowler", True),
        hash_pair("bowling_team", "fielder", True),
        hash_pair("batsman", "bowler", False),
    )
    # The sketches ignore duplicates, but deduplicating first shrinks the input to the season join.
    per_match = deliveries.select("match_id", inline(hashed_pairs)).distinct()
    is_player = col("is_player")
    return (
        with_season(per_match, matches)
        .groupBy("season")
        .agg(
            estimate_distinct(is_player).alias("players"),
            estimate_distinct(~is_player).alias("pairings"),
        )
    )


def estimate_innings_quantiles(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of innings totals per season and inning."""
    regular_deliveries = get_regular_deliveries(deliveries, "inning", "total_runs")
    innings_totals = regular_deliveries.groupBy("match_id", "inning").agg(
        total("total_runs").alias("runs")
    )
    quantiles = percentile_approx("runs", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_season(innings_totals, matches)
        .groupBy("season", "inning")
        .agg(
            count("*").alias("innings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_season_summary(
    game: DataFrame, points_table: DataFrame, scorecard: DataFrame
) -> DataFrame:
    """Summarize each season's game count, points leader and total runs from the mart tables."""
    game_counts = game.groupBy("season").agg(count("*").alias("games"))
    leaders = points_table.filter(col("rnk") == 1).select(
        "season",
        col("team_name").alias("leader"),
        col("total_points").alias("leader_points"),
    )
    run_totals = scorecard.groupBy("season").agg(F.sum("runs").alias("runs"))
    counts_with_leaders = join_null_safe(game_counts, leaders, ["season"], "left")
    return join_null_safe(counts_with_leaders, run_totals, ["season"], "left").fillna(
        {"runs": 0}
    )
