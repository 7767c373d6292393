"""The points table. Teams keep their raw names from the match records; null counts as a team."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from matchmart.functions.scoring import POINTS_PER_WIN
from matchmart.operators.ranking import rank_in_group


def compute_season_points(matches: DataFrame) -> DataFrame:
    """Compute ``total_points`` per season and winner. Teams without a win have no row."""
    wins = matches.groupBy("season", col("winner").alias("team_name"))
    return wins.agg((count("*") * POINTS_PER_WIN).alias("total_points"))


def with_season_rank(points: DataFrame) -> DataFrame:
    """Add a unique ``rnk`` within each season: points descending, with ties broken by name."""
    order = [desc("total_points"), asc_nulls_last("team_name")]
    return rank_in_group(points, ["season"], order)


def compute_points_table(matches: DataFrame) -> DataFrame:
    return with_season_rank(compute_season_points(matches))


def get_top_teams(points_table: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` teams of each season from a ranked points table."""
    return points_table.filter(col("rnk") <= top_n)
