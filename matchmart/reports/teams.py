"""Team reports: standings, head-to-head records, net run rates and toss outcomes by venue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lower,
    struct,
    when,
)

from matchmart.functions.keys import filled
from matchmart.functions.scoring import (
    POINTS_PER_WIN,
    legal_balls,
    runs_per_over,
    total,
)
from matchmart.models.deliveries import TEAM_COLUMNS
from matchmart.models.points import with_season_rank
from matchmart.operators.joins import join_skewed
from matchmart.operators.renames import apply_renames
from matchmart.reports.seasons import get_regular_deliveries, with_season


def get_distinct_matches(
    matches: DataFrame, renames: DataFrame, *extra_cols: str
) -> DataFrame:
    """Apply team renames and return the distinct matches with an id and two different teams."""
    team_cols = ["team1", "team2", "winner"]
    renamed_df = apply_renames(
        matches.select("id", *extra_cols, *team_cols), team_cols, renames
    )
    return renamed_df.filter(
        isnotnull("id") & (col("team1") != col("team2"))
    ).distinct()


def expand_to_team_rows(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, one per ``team_name`` with its ``opponent``."""
    team_structs = [
        struct(col(team).alias("team_name"), col(opponent).alias("opponent"))
        for team, opponent in (("team1", "team2"), ("team2", "team1"))
    ]
    return matches.select("*", inline(array(*team_structs)))


def build_franchise_points_table(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Build a points table with renames applied, duplicates removed and winless teams included."""
    distinct_matches = get_distinct_matches(
        matches.filter(isnotnull("season")), renames, "season"
    )
    team_totals = (
        expand_to_team_rows(distinct_matches)
        .groupBy("season", "team_name")
        .agg(
            count("*").alias("played"),
            count_if(col("winner") == col("team_name")).alias("won"),
            count_if(isnull("winner")).alias("no_result"),
        )
    )
    return with_season_rank(
        team_totals.withColumn("total_points", col("won") * POINTS_PER_WIN)
    )


def compute_head_to_head(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Compute the record of each pair of teams that played each other, across all seasons."""
    team_pair = {
        "team_a": least("team1", "team2"),
        "team_b": greatest("team1", "team2"),
    }
    return (
        get_distinct_matches(matches, renames)
        .withColumns(team_pair)
        .groupBy(*team_pair)
        .agg(
            count("*").alias("played"),
            count_if(col("winner") == col("team_a")).alias("wins_a"),
            count_if(col("winner") == col("team_b")).alias("wins_b"),
        )
        .withColumn("undecided", col("played") - col("wins_a") - col("wins_b"))
    )


def compute_net_run_rates(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each team's runs scored per over minus runs conceded per over, by season."""
    innings_totals = (
        get_regular_deliveries(
            deliveries, *TEAM_COLUMNS, "total_runs", "wide_runs", "noball_runs"
        )
        .filter(filled(TEAM_COLUMNS))
        .groupBy("match_id", *TEAM_COLUMNS)
        .agg(total("total_runs").alias("runs"), legal_balls().alias("balls"))
    )

    def sum_for_side(side: str, stat_col: str) -> Column:
        return total(when(col("side") == side, col(stat_col)))

    run_rate_for = runs_per_over("runs_for", "balls_faced")
    run_rate_against = runs_per_over("runs_against", "balls_bowled")
    return (
        with_season(innings_totals, matches)
        .unpivot(["season", "runs", "balls"], TEAM_COLUMNS, "side", "team_name")
        .groupBy("season", "team_name")
        .agg(
            sum_for_side("batting_team", "runs").alias("runs_for"),
            sum_for_side("batting_team", "balls").alias("balls_faced"),
            sum_for_side("bowling_team", "runs").alias("runs_against"),
            sum_for_side("bowling_team", "balls").alias("balls_bowled"),
        )
        .withColumn("net_run_rate", run_rate_for - run_rate_against)
    )


def summarize_toss_outcomes(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the toss winner's win rate and mean first-innings total by venue and toss decision."""
    decision = lower("toss_decision").alias("decision")
    match_id = col("id").alias("match_id")
    tosses = matches.select(
        match_id, "venue", decision, "toss_winner", "winner"
    ).dropna()
    first_innings = (
        get_regular_deliveries(deliveries.filter(col("inning") == 1), "total_runs")
        .groupBy("match_id")
        .agg(total("total_runs").alias("runs"))
    )
    toss_wins = count_if(col("winner") == col("toss_winner"))
    return (
        join_skewed(tosses.distinct(), first_innings, ["match_id"], "left")
        .groupBy("venue", "decision")
        .agg(
            count("*").alias("matches"),
            toss_wins.alias("toss_wins"),
            (toss_wins / count("*")).alias("toss_win_rate"),
            avg("runs").alias("avg_first_innings"),
        )
    )
