"""Queries for inspecting the player profile files in an extract directory before loading."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.sources.career_figures import unpivot_career_stats
from matchmart.sources.csv_records import explode_header_fields
from matchmart.sources.extracts import read_extract


def csv_column_names(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the sanitized column names from each CSV header, flagging name collisions."""
    return explode_header_fields(read_extract(spark, extract_dir, "player_lines"))


def player_career_figures(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unpivot the profile files' string-typed career columns into one typed row per statistic."""
    return unpivot_career_stats(read_extract(spark, extract_dir, "player_lines"))
