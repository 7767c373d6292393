"""Per-group ranks and running sums that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from matchmart.operators.joins import join_null_safe
from matchmart.storage.scratch import materialize

# Groups known to have at most this many rows can be processed in a single task.
MAX_WINDOW_ROWS = 100_000


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "rnk",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so each input partition
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return top_k_per_group(df, key_cols, order_by, 1, "_position").drop("_position")


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a running sum within each group for each of the non-null ``values``.

    A window processes each group in one task, so it is used only if ``max_group_size`` is known
    and small. Otherwise the rows are range-partitioned, and each row's sum within its partition
    is offset by its group's totals from earlier partitions. Only those totals go to a single task.
    """

    def build_running_sums(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: F.sum(value).over(frame) for name, value in values.items()}

    if max_group_size is not None and max_group_size <= MAX_WINDOW_ROWS:
        return df.withColumns(build_running_sums(*group_cols))

    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    partition_cols = [*group_cols, "_slice"]
    totals = (
        materialized_df.groupBy(*partition_cols)
        .agg(*map(F.sum, values.values()))
        .toDF(*partition_cols, *values)
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    prior_totals = struct(
        *((F.sum(name).over(offset_window) - col(name)).alias(name) for name in values)
    )
    sums = [
        (col("_before")[name] + local_sum).alias(name)
        for name, local_sum in build_running_sums(*partition_cols).items()
    ]
    offsets = totals.select(*partition_cols, prior_totals.alias("_before"))
    return join_null_safe(materialized_df, offsets, partition_cols).select(
        *df.columns, *sums
    )


def rank_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "rnk",
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. Scales to groups of any size."""
    ranked_df = with_running_sums(df, group_cols, order_by, {output_col: lit(1)})
    return ranked_df.withColumn(output_col, col(output_col).cast("int"))
