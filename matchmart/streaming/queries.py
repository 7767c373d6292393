"""Run each streaming job over all available extracts in a folder, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.sources.extracts import read_extract, stream_extract
from matchmart.storage.warehouse import Warehouse
from matchmart.streaming.feed import BATCH_ID_COLUMN
from matchmart.streaming.matches import LivePointsTable, NewestMatches


def stream_match_upsert(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Upsert matches from incoming JSON files and return the latest record for each match."""
    job = NewestMatches(Warehouse.temporary(spark))
    return job.catch_up(stream_extract(spark, extracts_dir, "match_files"))


def stream_points_table(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Return the ranked points table, ignoring duplicate match records."""
    job = LivePointsTable(Warehouse.temporary(spark))
    return job.catch_up(stream_extract(spark, extracts_dir, "match_info"))
