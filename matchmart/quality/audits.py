"""Audit the source data against the mart's implicit assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, when

from matchmart.functions.keys import filled
from matchmart.functions.scoring import REGULAR_INNINGS, total
from matchmart.models.deliveries import deduplicate_deliveries
from matchmart.operators.dedup import deduplicate_with_counts
from matchmart.operators.joins import join_skewed, union_by_name
from matchmart.schemas import (
    BALL_SCHEMA,
    BALL_POSITION_COLUMNS,
    MATCH_SCHEMA,
    PROFILE_SCHEMA,
)


def audit_keys(
    df: DataFrame,
    key_columns: Sequence[str],
    table_name: str,
    gather: str | None = None,
) -> DataFrame:
    """Return one row counting a table's duplicate rows and its null, distinct and conflicting keys.

    ``gather`` optionally names a high-cardinality key column to partition by, saving a shuffle.
    """
    # There are nearly as many keys as rows, so the per-key aggregation builds its own large hash tables.
    grouped = deduplicate_with_counts(df, key_columns, gather, by_sort=True).groupBy(
        *key_columns
    )
    key_counts = grouped.agg(
        F.sum("copies").alias("rows"), count("*").alias("versions")
    )
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        total("rows").alias("row_count"),
        total(col("rows") - col("versions")).alias("repeated_rows"),
        total(when(~filled(key_columns), col("rows"))).alias("null_key_rows"),
        count_if(filled(key_columns)).alias("distinct_keys"),
        count_if(filled(key_columns) & (col("versions") > 1)).alias("conflicting_keys"),
    )


def audit_sources(
    deliveries: DataFrame, matches: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Run ``audit_keys`` on the three raw tables."""
    return union_by_name(
        audit_keys(
            deliveries.select(*BALL_SCHEMA.names),
            BALL_POSITION_COLUMNS,
            "deliveries",
            gather="match_id",
        ),
        audit_keys(matches.select(*MATCH_SCHEMA.names), ["id"], "match_info"),
        audit_keys(profiles.select(*PROFILE_SCHEMA.names), ["id"], "players_info"),
    )


def compute_match_coverage(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return record, delivery and innings counts and a ``status`` per match id in either table."""
    delivery_counts = (
        deduplicate_deliveries(deliveries, "match_id", "inning")
        .groupBy("match_id", "inning")
        .agg(count("*").alias("deliveries"))
    )
    match_records = matches.select(
        col("id").alias("match_id"), lit(1).alias("match_rows")
    )
    status = (
        when(col("match_rows") == 0, "NO_MATCH")
        .when(col("deliveries") == 0, "NO_DELIVERIES")
        .when(col("match_rows") > 1, "REPEATED_MATCH")
        .otherwise("OK")
    )
    return (
        union_by_name(delivery_counts, match_records)
        .filter(isnotnull("match_id"))
        .groupBy("match_id")
        .agg(
            total("match_rows").alias("match_rows"),
            total("deliveries").alias("deliveries"),
            count("inning").alias("innings"),
        )
        .withColumn("status", status)
    )


def reconcile_margins(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile each recorded run margin with the margin computed from the deliveries.

    Only normal results without a rain-adjusted target can be checked.
    """
    inning = col("inning")
    runs = col("total_runs")
    innings_totals = (
        deduplicate_deliveries(deliveries, "match_id", "inning", "total_runs")
        .filter(inning.isin(*REGULAR_INNINGS))
        .groupBy("match_id")
        .agg(
            total(when(inning == 1, runs)).alias("first_runs"),
            total(when(inning == 2, runs)).alias("second_runs"),
            (F.min(inning) < F.max(inning)).alias("both_batted"),
        )
    )
    recorded_margins = (
        matches.filter((col("result") == "normal") & (col("dl_applied") == 0))
        .select(col("id").alias("match_id"), "win_by_runs")
        .distinct()
    )
    expected_margin = greatest(col("first_runs") - col("second_runs"), lit(0))
    return (
        join_skewed(
            recorded_margins,
            innings_totals.filter("both_batted").drop("both_batted"),
            ["match_id"],
        )
        .withColumn("expected_margin", expected_margin)
        .withColumn("agrees", expected_margin.eqNullSafe(col("win_by_runs")))
    )
