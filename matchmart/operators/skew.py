"""Skew-aware repartitioning by key, with separate handling for keys too large for one task."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.joins import join_null_safe

# A key with more rows than this is treated as a hot key.
MAX_ROWS_PER_KEY = 10_000
# Up to this many hot keys are split off with an IN filter; beyond that, a join is used.
MAX_LISTED_KEYS = 1_000
# Target rows per task, and the maximum allowed when larger tasks avoid a shuffle sort.
ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 1_000_000


def _split(
    df: DataFrame, key: str, max_rows: int, max_listed_keys: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Like ``split_hot_keys``, but also return the non-hot row count from the same aggregation."""
    key_counts = df.groupBy(key).count()
    exceeds_limit = col("count") > max_rows
    # All non-hot keys are summed into a single row, which sorts first.
    grouped = key_counts.groupBy(
        exceeds_limit.alias("is_hot"), when(exceeds_limit, col(key)).alias("value")
    )
    totals = grouped.agg(F.sum("count").alias("size")).orderBy("is_hot", "value")
    key_stats = totals.limit(max_listed_keys + 2).collect()
    hot_keys = [row.value for row in key_stats if row.is_hot]
    normal_count = sum(row.size for row in key_stats if not row.is_hot)
    if not hot_keys:
        return df, None, normal_count
    if len(hot_keys) > max_listed_keys:
        hot_keys_df = broadcast_if_small(key_counts.filter(exceeds_limit).select(key))
        normal_df, hot_df = (
            join_null_safe(df, hot_keys_df, [key], how) for how in ("anti", "semi")
        )
        return normal_df, hot_df, normal_count
    non_null_keys = [value for value in hot_keys if value is not None]
    is_hot = when(isnull(key), None in hot_keys).otherwise(col(key).isin(non_null_keys))
    return df.filter(~is_hot), df.filter(is_hot), normal_count


def split_hot_keys(
    df: DataFrame,
    key: str,
    max_rows: int = MAX_ROWS_PER_KEY,
    max_listed_keys: int = MAX_LISTED_KEYS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot and hot-key rows. The latter is None if no key is hot."""
    return _split(df, key, max_rows, max_listed_keys)[:2]


def estimate_num_partitions(
    spark: SparkSession, row_count: int, max_task_rows: int = MAX_ROWS_PER_TASK
) -> int:
    """Estimate the number of shuffle partitions for ``row_count`` rows.

    AQE sizes partitions by compressed bytes, which understate memory use by tens of times, and
    never adds partitions. Above the bypass merge threshold Spark also sorts and spills shuffle
    output, so partitions may grow to ``max_task_rows`` if that keeps their number within the
    threshold. If the input is too large for that, the default partition size is used instead.
    """
    sc = spark.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_partitions = ceil(row_count / ROWS_PER_TASK)
    min_partitions = ceil(row_count / max_task_rows)
    if min_partitions <= bypass_threshold:
        target_partitions = min(target_partitions, bypass_threshold)
    return max(target_partitions, min_partitions, sc.defaultParallelism)


def aggregate_colocated(
    df: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    max_rows: int = MAX_ROWS_PER_KEY,
    max_listed_keys: int = MAX_LISTED_KEYS,
    max_task_rows: int = MAX_ROWS_PER_TASK,
    reduce_hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition by ``key`` and apply ``reduce_fn``, whose groups must not span multiple keys.

    By default Spark would spread these small groups across all partitions, and any later per-key
    operation would shuffle every row again. Partitioning by the key serves both steps and keeps
    related rows adjacent in the output files.

    Hot keys are detected first by counting rows per key. They skip the repartition and use a
    regular aggregation: partial before the shuffle, then distributed across all tasks. The same
    count sets the number of partitions, so larger inputs produce more tasks, not larger ones.

    If ``reduce_fn`` needs each whole group in one task, pass ``reduce_hot`` to use for hot keys.
    """
    normal_df, hot_df, normal_count = _split(df, key, max_rows, max_listed_keys)
    if normal_count <= ROWS_PER_TASK:
        aggregated_df = reduce_fn(normal_df.repartition(key))
    else:
        aggregated_df = reduce_fn(
            normal_df.repartition(
                estimate_num_partitions(df.sparkSession, normal_count, max_task_rows),
                key,
            )
        )
    return (
        aggregated_df
        if hot_df is None
        else aggregated_df.unionByName((reduce_hot or reduce_fn)(hot_df))
    )
