"""Detect missing deliveries: sequence gaps and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lit,
    posexplode,
    try_add,
    when,
)

from matchmart.functions.keys import filled, wall_clock
from matchmart.operators.changes import get_high_watermark
from matchmart.operators.joins import union_by_name
from matchmart.operators.skew import aggregate_colocated
from matchmart.schemas import BALL_SCHEMA, BALL_POSITION_COLUMNS, UPDATE_TS_COLUMN


def find_numbering_gaps(deliveries: DataFrame) -> DataFrame:
    """Return overs that have missing ball numbers or follow a missing over.

    Overs and balls are numbered from 1 with no known upper bound, so trailing gaps are undetectable.
    """
    over = col("over")
    innings_key = ["match_id", "inning"]
    numbered_deliveries = deliveries.filter(
        filled(BALL_POSITION_COLUMNS) & (over >= 1) & (col("ball") >= 1)
    )
    # Also emit each over under the next over number, to mark that over's predecessor as present.
    current_and_next_over = posexplode(array(over, try_add(over, lit(1)))).alias(
        "ahead", "over"
    )
    return (
        aggregate_colocated(
            numbered_deliveries.select(*BALL_POSITION_COLUMNS),
            "match_id",
            lambda df: df.distinct(),
        )
        .groupBy(*innings_key, over)
        .agg((F.max("ball") - count("*")).alias("skipped"))
        .select(*innings_key, "skipped", current_and_next_over)
        .groupBy(*innings_key, over)
        .agg(
            F.max(when(col("ahead") == 0, col("skipped"))).alias("missing_balls"),
            ((over > 1) & (F.max("ahead") == 0)).alias("follows_missing_over"),
        )
        .filter((col("missing_balls") > 0) | col("follows_missing_over"))
    )


def find_late_arriving_deliveries(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct deliveries that the target would still be missing after an incremental load.

    These arrived in the source with a timestamp at or before the target's high watermark.
    """

    def get_missed_rows(df: DataFrame) -> DataFrame:
        aggregates = F.max(UPDATE_TS_COLUMN).alias(UPDATE_TS_COLUMN), bool_or(
            "taken"
        ).alias("taken")
        return (
            df.groupBy(*BALL_SCHEMA.names)
            .agg(*aggregates)
            .filter("NOT taken")
            .drop("taken")
        )

    is_after_watermark = col(UPDATE_TS_COLUMN) > wall_clock(
        get_high_watermark(target, UPDATE_TS_COLUMN)
    )
    combined_df = union_by_name(
        source.withColumn("taken", is_after_watermark),
        target.withColumn("taken", lit(True)),
    )
    return aggregate_colocated(combined_df, "match_id", get_missed_rows)
