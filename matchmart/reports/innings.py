"""Over-by-over progress and batting partnerships for each innings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchmart.functions.keys import filled
from matchmart.functions.scoring import legal_balls, runs_per_over, total, wickets
from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.operators.ranking import with_running_sums
from matchmart.operators.skew import MAX_ROWS_PER_KEY, split_hot_keys

INNINGS_KEY = ("match_id", "inning")
STAT_COLUMNS = ("runs", "balls", "wickets")


def aggregate_innings_stats(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``runs``, legal ``balls`` and ``wickets`` by innings and ``group_cols``."""
    scoring_cols = ["total_runs", "wide_runs", "noball_runs", "dismissal_kind"]
    return (
        deduplicate_deliveries(deliveries, *INNINGS_KEY, *group_cols, *scoring_cols)
        .groupBy(*INNINGS_KEY, *group_cols)
        .agg(
            total("total_runs").alias("runs"),
            legal_balls().alias("balls"),
            wickets().alias("wickets"),
        )
    )


def _compute_cumulative_stats(
    deliveries: DataFrame, order_cols: Sequence[str], sum_exprs: dict[str, Column]
) -> DataFrame:
    """Aggregate each innings by ``order_cols`` and add running sums of ``sum_exprs``.

    Each match is aggregated and summed in a single task. Only skewed matches are split further.
    """

    def accumulate_stats(df: DataFrame, max_group_size: int | None) -> DataFrame:
        return with_running_sums(
            aggregate_innings_stats(df, *order_cols),
            INNINGS_KEY,
            order_cols,
            sum_exprs,
            max_group_size,
        )

    normal_df, skewed_df = split_hot_keys(
        deliveries.filter(filled([*INNINGS_KEY, *order_cols])), "match_id"
    )
    normal_stats = accumulate_stats(normal_df, MAX_ROWS_PER_KEY)
    return (
        normal_stats
        if skewed_df is None
        else normal_stats.unionByName(accumulate_stats(skewed_df, None))
    )


def progress(deliveries: DataFrame) -> DataFrame:
    """Return per-over stats with the cumulative score and run rate at the end of each over."""
    over_stats = _compute_cumulative_stats(
        deliveries, ["over"], {f"{name}_so_far": col(name) for name in STAT_COLUMNS}
    )
    renamed_df = over_stats.toDF(
        *INNINGS_KEY, "over", *(f"over_{name}" for name in STAT_COLUMNS), *STAT_COLUMNS
    )
    return renamed_df.withColumn("run_rate", runs_per_over("runs", "balls"))


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Return stats per batting partnership. A wicket ball counts toward the partnership it ends."""
    wicket_flag = (col("wickets") > 0).cast("int")
    return (
        _compute_cumulative_stats(deliveries, ["over", "ball"], {"fallen": wicket_flag})
        .withColumn("wicket_no", (col("fallen") - wicket_flag + 1).cast("int"))
        .groupBy(*INNINGS_KEY, "wicket_no")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("balls").alias("balls"),
            F.min("over").alias("first_over"),
            F.max("over").alias("last_over"),
            (F.sum("wickets") == 0).alias("unbroken"),
        )
    )
