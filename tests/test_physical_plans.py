"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from matchmart.catalog import get_all_queries
from matchmart.operators.broadcasts import broadcast_if_small, get_broadcast_threshold
from matchmart.operators.changes import get_incremental_rows
from matchmart.operators.joins import join_skewed
from matchmart.reports.innings import partnerships, progress
from matchmart.schemas import DELIVERY_SCHEMA
from matchmart.sources.extracts import read_extracts
from tests.support import (
    NO_BROADCAST_CONF,
    ball,
    get_executed_plan,
    create_df,
    settings,
)

LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, sample_folder):
    def get_plan(query_name: str) -> str:
        with settings(
            spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            return get_executed_plan(
                get_all_queries()[query_name](spark, sample_folder)
            )

    return get_plan


@pytest.mark.parametrize(
    "name",
    ["resolve_names_with_fallback", "umpire_identities", "similar_name_suggestions"],
)
def test_name_matching_uses_equi_joins_without_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["innings_progress", "batting_partnerships", "latest_delivery_versions"]
)
def test_per_match_queries_use_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


@pytest.mark.parametrize("report", [partnerships, progress])
def test_innings_reports_use_single_shuffle_with_outlier_over(
    spark, sample_folder, report
):
    [deliveries_df] = read_extracts(spark, sample_folder, "deliveries")
    with_outlier_df = deliveries_df.union(
        create_df(spark, DELIVERY_SCHEMA, ball(over=2_000_000))
    )
    assert get_executed_plan(report(with_outlier_df)).count("Exchange") == 1


def test_season_leaders_push_down_group_limit_and_filter(plan_of):
    plan = plan_of("batting_season_leaders")
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert re.search(r"PushedFilters: \[[^]]*In\(inning", plan)


def test_name_matching_prunes_to_name_and_team_columns(plan_of):
    columns = ("batting_team", "bowling_team", "batsman", "bowler", "fielder")
    fields = ",".join(f"{name}:string" for name in columns)
    assert f"ReadSchema: struct<{fields}>" in plan_of("name_resolution_coverage")


def test_skew_join_splits_hot_key_between_aggregations(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").max("value", "count")
        )


@pytest.mark.parametrize(
    "limit, is_broadcast", [("1m", True), ("1k", False), ("-1", False)]
)
def test_broadcasts_only_within_threshold(spark, limit, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = spark.range(200_000).join(
            broadcast_if_small(spark.range(5000)), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "setting, size", [("10485760b", 10 * 2**20), ("2GB", 2**31), ("-1", -1)]
)
def test_parses_broadcast_threshold_units(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size
