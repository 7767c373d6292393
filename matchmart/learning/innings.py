"""In-play innings forecasts. Features use only the overs bowled so far."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, sqrt, when

from matchmart.functions.scoring import OVERS_PER_INNINGS, REGULAR_INNINGS, total
from matchmart.learning.linear import (
    Features,
    fit_log_odds,
    fit_mean,
    is_held_out,
    sigmoid,
)
from matchmart.reports.innings import aggregate_innings_stats
from matchmart.storage.scratch import materialize

FORECAST_OVER = 10
WICKETS_PER_INNINGS = 10


def _build_chase_features() -> Features:
    """Build chase features. Remaining runs are roughly normal: the mean grows with overs left and the
    standard deviation with its square root, so dividing by that root makes the log-odds near linear.
    """
    sqrt_overs_left = sqrt(OVERS_PER_INNINGS - col("over"))
    wickets_lost = least("wickets", lit(WICKETS_PER_INNINGS))
    return {
        "runs needed": col("runs_needed") / sqrt_overs_left,
        "overs left": sqrt_overs_left,
        "overs gone": sqrt_overs_left * col("over"),
        "runs so far": sqrt_overs_left * col("runs"),
        "wickets lost": sqrt_overs_left * wickets_lost,
        "tail exposed": sqrt_overs_left * wickets_lost * wickets_lost,
    }


def chase_chances(deliveries: DataFrame) -> DataFrame:
    """Predict, after each over, the probability that the second innings outscores the first."""
    inning, over = col("inning"), col("over")
    regular_deliveries = deliveries.filter(
        isnotnull("match_id") & inning.isin(*REGULAR_INNINGS)
    )
    match_window = Window.partitionBy("match_id")

    def sum_innings_runs(inning_number: int) -> Column:
        return F.sum(when(inning == inning_number, col("runs"))).over(match_window)

    def chase_running_total(metric: str) -> Column:
        chase_value = when((inning == 2) & over.isNotNull(), col(metric))
        return F.sum(chase_value).over(match_window.orderBy("over"))

    # Clamp out-of-range over numbers to keep the window partitions small.
    clamped_over = (
        when(over < 0, 0)
        .when(over > OVERS_PER_INNINGS, OVERS_PER_INNINGS)
        .otherwise(over)
    )
    chase_states = materialize(
        aggregate_innings_stats(regular_deliveries, "over")
        .groupBy("match_id", "inning", clamped_over.alias("over"))
        .agg(F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
        .select(
            "match_id",
            "inning",
            "over",
            is_held_out("match_id").alias("held_out"),
            (sum_innings_runs(1) + 1 - chase_running_total("runs")).alias(
                "runs_needed"
            ),
            chase_running_total("wickets").alias("wickets"),
            chase_running_total("runs").alias("runs"),
            (sum_innings_runs(2) > sum_innings_runs(1)).alias("succeeded"),
        )
        .filter(
            (inning == 2)
            & over.between(1, OVERS_PER_INNINGS - 1)
            & isnotnull("succeeded")
        )
    )
    train_df = chase_states.filter(~col("held_out"))
    log_odds = fit_log_odds(
        train_df, _build_chase_features(), col("succeeded"), OVERS_PER_INNINGS - 1
    )
    probability = sigmoid(log_odds).alias("win_probability")
    return chase_states.select(
        "match_id", "over", "held_out", "runs_needed", "wickets", probability
    )


def _build_forecast_features() -> Features:
    runs = col("runs_at_10")
    wickets = col("wickets_at_10")
    return {
        "runs": runs,
        "wickets": wickets,
        "collapse": wickets * wickets,
        "balls": col("balls_at_10"),
    }


def forecast_totals(deliveries: DataFrame) -> DataFrame:
    """Forecast the final total of each first innings from its first ten overs."""
    first_innings = deliveries.filter(isnotnull("match_id") & (col("inning") == 1))
    totals_at_10 = [
        total(when(col("over") <= FORECAST_OVER, col(metric))).alias(f"{metric}_at_10")
        for metric in ("runs", "wickets", "balls")
    ]
    innings = materialize(
        aggregate_innings_stats(first_innings, "over")
        .groupBy("match_id")
        .agg(
            *totals_at_10,
            total("runs").alias("final_runs"),
            F.max("over").alias("last_over"),
        )
        .filter(col("last_over") > FORECAST_OVER)
        .withColumn("held_out", is_held_out("match_id"))
    )
    runs_at_10 = col("runs_at_10")
    train_df = innings.filter(~col("held_out"))
    remaining_runs = fit_mean(
        train_df,
        _build_forecast_features(),
        col("final_runs") - runs_at_10,
        default=runs_at_10,
    )
    forecast = (runs_at_10 + greatest(remaining_runs, lit(0.0))).alias("predicted_runs")
    return innings.select(
        "match_id", "held_out", runs_at_10, "wickets_at_10", "final_runs", forecast
    )
