"""Readers for a directory of Parquet extracts, where each ``<name>.parquet`` is a file or directory.

``*_prev`` is the previous extract of a source; the unsuffixed name is the current one.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart import schemas
from matchmart.sources.file_streams import stream_parquet

EXTRACT_SCHEMAS = {
    "deliveries": schemas.DELIVERY_SCHEMA,
    "deliveries_prev": schemas.DELIVERY_SCHEMA,
    "match_info": schemas.MATCH_SCHEMA,
    "match_info_prev": schemas.MATCH_SCHEMA,
    "players_info": schemas.PROFILE_SCHEMA,
    "players_info_prev": schemas.PROFILE_SCHEMA,
    "match_files": schemas.FILE_BODY_SCHEMA,
    "player_lines": schemas.FILE_LINE_SCHEMA,
    "name_reviews": schemas.NAME_REVIEW_SCHEMA,
    "team_renames": schemas.TEAM_RENAME_SCHEMA,
}


def get_extract_path(extract_dir: str, name: str) -> str:
    return f"{extract_dir}/{name}.parquet"


def read_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        get_extract_path(extract_dir, name)
    )


def read_extracts(
    spark: SparkSession, extract_dir: str, *names: str
) -> list[DataFrame]:
    return [read_extract(spark, extract_dir, name) for name in names]


def stream_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read an extract's files as a streaming DataFrame."""
    # A streaming source path must be a directory or a glob; this glob also matches a single file.
    return stream_parquet(
        spark, f"{extract_dir}/{{{name}.parquet}}", EXTRACT_SCHEMAS[name]
    )
