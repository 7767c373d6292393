"""Spark DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, pmod

from matchmart.storage.scratch import create_scratch_dir

# Broadcast up to this many ids to avoid shuffling the document texts.
MAX_BROADCAST_IDS = 500_000


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def integer_id(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(integer_id(), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch directory, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def compute_sum(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def compute_num_partitions(
    df: DataFrame, total_size: int, max_partition_size: int
) -> int:
    """Return enough partitions for each to fit ``max_partition_size``, and at least
    ``spark.sql.shuffle.partitions`` to preserve parallelism.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, -(-total_size // max_partition_size))


def map_shards(
    df: DataFrame,
    key_cols: list[str],
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition by ``key_cols`` and apply ``func`` to each non-empty shard as one Arrow table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            yield from func(pa.Table.from_batches(shard_batches)).to_batches()

    shard_id = pmod(F.hash(*key_cols), lit(num_shards))
    return df.repartitionById(num_shards, shard_id).mapInArrow(
        process_partition, schema
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``ids`` is small. Expects a materialised table of a few numeric columns."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    id_col = unique_column_name(docs, "listed")
    distinct_ids = stored(ids.select(col("doc_id").alias(id_col)).distinct())
    return docs.join(
        broadcast_if_small(distinct_ids), col("doc_id").eqNullSafe(col(id_col)), how
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``ids``, using null-safe equality."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return _join_ids(docs, ids, "left_anti")
