"""Aggregate expressions that compute cricket scoring statistics from deliveries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
POINTS_PER_WIN = 2
# Innings 3 and 4 are super overs.
REGULAR_INNINGS = (1, 2)
# Dismissal types credited to the bowler.
BOWLER_DISMISSALS = (
    "bowled",
    "caught",
    "caught and bowled",
    "hit wicket",
    "lbw",
    "stumped",
)
# Runs charged to the bowler. Excludes byes, leg byes and penalties.
BOWLER_RUNS = ("batsman_runs", "wide_runs", "noball_runs")


def total(runs: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(runs), lit(0))


def legal_balls() -> Column:
    """Count legal deliveries: those known to be neither a wide nor a no-ball."""
    return count_if((col("wide_runs") == 0) & (col("noball_runs") == 0))


def balls_faced() -> Column:
    """Count deliveries faced by the batsman, including no-balls but excluding wides."""
    return count_if(col("wide_runs") == 0)


def wickets() -> Column:
    """Count deliveries with a dismissal."""
    return count("dismissal_kind")


def bowling_analysis() -> dict[str, Column]:
    """Return bowling aggregates keyed by name, based on ``BOWLER_RUNS`` and ``dismissal_kind``."""
    return {
        "balls": legal_balls(),
        "runs_conceded": sum(map(total, BOWLER_RUNS)),
        "wickets": count_if(col("dismissal_kind").isin(*BOWLER_DISMISSALS)),
    }


def runs_per_over(runs: str, balls: str) -> Column:
    """Return the run rate or economy rate, or null if no balls were bowled."""
    return try_divide(BALLS_PER_OVER * col(runs), col(balls))
