"""Tests for task size and shuffle volume when processing deliveries. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from matchmart.models import deliveries, facts
from matchmart.operators import skew
from matchmart.quality import audits, corrections, gaps, queries
from matchmart.reports import innings
from matchmart.schemas import (
    BALL_POSITION_COLUMNS,
    DELIVERY_SCHEMA,
    MATCH_SCHEMA,
    PROFILE_SCHEMA,
)
from tests import support
from tests.support import (
    DAY2,
    DAY3,
    NO_BROADCAST_CONF,
    to_multiset,
    ball,
    create_df,
    match,
    profile,
    settings,
)

MANY, FEW, BALLS_PER_MATCH = 300_000, 24_000, 120
SINGLE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "1"}


def replicate_row(spark, size, template_df, **overrides):
    """Return ``size`` copies of a row, overriding columns with SQL expressions of the row index ``n``."""
    template_row = template_df.first()
    columns = {
        name: lit(template_row[name]).cast(dtype) for name, dtype in template_df.dtypes
    }
    columns |= {name: expr(expression) for name, expression in overrides.items()}
    return spark.range(size).toDF("n").select(*columns.values()).toDF(*columns)


def generate_full_innings(spark, size, **overrides):
    position_exprs = {
        "match_id": f"n div {BALLS_PER_MATCH}",
        "over": f"int(n % {BALLS_PER_MATCH} div 6 + 1)",
        "ball": "int(n % 6 + 1)",
    }
    return replicate_row(
        spark,
        size,
        create_df(spark, DELIVERY_SCHEMA, ball(total_runs=1)),
        **position_exprs | overrides,
    )


def collect_and_assert_small_tasks(spark, build_df, *columns):
    """Collect ``build_df()`` and assert it splits its input across tasks despite too few shuffle partitions."""
    with settings(spark, SINGLE_PARTITION_CONF), support.track_rows_per_task(
        spark
    ) as rows_per_task:
        rows = to_multiset(build_df(), *columns)
    assert 0 < max(rows_per_task) <= MANY * 2 / 3
    return rows


def test_change_capture_sorts_by_numeric_ball_key_and_keeps_matches_contiguous(spark):
    new_deliveries_df = deliveries.get_new_deliveries(
        generate_full_innings(spark, 10 * BALLS_PER_MATCH), None
    )
    assert "Sort [_lead" in support.get_executed_plan(new_deliveries_df)
    match_ids = [row.match_id for row in new_deliveries_df.collect()]
    assert len(match_ids) == 10 * BALLS_PER_MATCH
    assert (
        sum(
            current_id != next_id
            for current_id, next_id in zip(match_ids, match_ids[1:])
        )
        == 9
    )


@pytest.mark.parametrize("rows", [10**6, 10**8, 10**10])
def test_partition_estimate_respects_max_rows_per_task(spark, rows):
    assert rows / skew.estimate_num_partitions(spark, rows) <= skew.MAX_ROWS_PER_TASK


def test_numbering_gap_detection_uses_small_tasks(spark):
    balls_df = generate_full_innings(spark, MANY).filter(
        "NOT (match_id = 7 AND over = 2 AND ball = 3)"
    )
    assert collect_and_assert_small_tasks(
        spark, lambda: gaps.find_numbering_gaps(balls_df)
    ) == to_multiset([(7, 1, 2, 1, False)])


def test_partnership_aggregation_uses_small_tasks(spark):
    balls_df = generate_full_innings(spark, MANY)
    partnerships = collect_and_assert_small_tasks(
        spark, lambda: innings.partnerships(balls_df), "runs", "unbroken"
    )
    assert partnerships == {(BALLS_PER_MATCH, True): MANY // BALLS_PER_MATCH}


def test_facts_shuffle_each_ball_once_with_broadcast_disabled(spark):
    balls_df = generate_full_innings(spark, FEW)
    matches_df = create_df(spark, MATCH_SCHEMA, match())
    profiles_df = create_df(spark, PROFILE_SCHEMA, profile(id=7, full_name="Al Bat"))
    with settings(spark, NO_BROADCAST_CONF), support.track_rows_shuffled(
        spark
    ) as rows_shuffled:
        actual = to_multiset(
            facts.delivery_facts(balls_df, matches_df, profiles_df),
            "season",
            "batsman_id",
        )
    assert actual == {(2020, 7): BALLS_PER_MATCH, (None, 7): FEW - BALLS_PER_MATCH}
    assert FEW <= sum(rows_shuffled) < 1.5 * FEW


def test_facts_include_skewed_null_and_unknown_match_ids(spark):
    match_id_expr = "CASE n WHEN 0 THEN NULL WHEN 1 THEN 2L ELSE 1L END"
    balls_df = generate_full_innings(spark, FEW, match_id=match_id_expr, ball="int(n)")
    profiles_df = create_df(spark, PROFILE_SCHEMA, profile(id=7, full_name="Al Bat"))
    facts_df = facts.delivery_facts(
        balls_df.union(balls_df), create_df(spark, MATCH_SCHEMA, match()), profiles_df
    )
    expected = {(None, None, 7): 1, (2, None, 7): 1, (1, 2020, 7): FEW - 2}
    assert to_multiset(facts_df, "match_id", "season", "batsman_id") == expected


def test_delivery_audit_uses_small_tasks(spark):
    source_dfs = (
        generate_full_innings(spark, MANY),
        create_df(spark, MATCH_SCHEMA, match()),
        create_df(spark, PROFILE_SCHEMA),
    )
    key_counts = collect_and_assert_small_tasks(
        spark, lambda: audits.audit_sources(*source_dfs), "distinct_keys"
    )
    assert key_counts == to_multiset(zip([MANY, 1, 0]))


def test_latest_version_selection_uses_small_tasks(spark):
    def count_balls_by_version_count():
        return (
            corrections.get_latest_versions(generate_full_innings(spark, MANY))
            .groupBy("versions")
            .count()
        )

    assert collect_and_assert_small_tasks(
        spark, count_balls_by_version_count
    ) == to_multiset([(1, MANY)])


def test_delivery_change_classification_uses_small_tasks(spark, tmp_path):
    balls_df = generate_full_innings(spark, MANY)
    balls_df.filter("match_id != 0").write.parquet(
        f"{tmp_path}/deliveries_prev.parquet"
    )
    balls_df.filter("match_id != 1").write.parquet(f"{tmp_path}/deliveries.parquet")

    def summarize_by_change_indicator():
        changes_df = queries.classify_delivery_changes(spark, str(tmp_path))
        return changes_df.groupBy("change_indicator").agg(count("*"), F.min("match_id"))

    expected_changes = [
        ("INSERT", BALLS_PER_MATCH, 0),
        ("DELETE", BALLS_PER_MATCH, None),
    ]
    expected = [*expected_changes, ("NO_CHANGE", MANY - 2 * BALLS_PER_MATCH, 2)]
    assert collect_and_assert_small_tasks(
        spark, summarize_by_change_indicator
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [4 * 10**8, 10**10])
def test_partition_estimate_uses_default_task_size_when_larger_tasks_cannot_avoid_sort(
    spark, rows
):
    assert rows / skew.estimate_num_partitions(spark, rows) <= skew.ROWS_PER_TASK


def test_audit_counts_colocated_duplicates_without_hash_aggregate(spark):
    rows = [ball(), ball(), ball(fielder=""), ball(ball=2), *[ball(match_id=None)] * 3]
    audit_df = audits.audit_keys(
        create_df(spark, DELIVERY_SCHEMA, *rows),
        BALL_POSITION_COLUMNS,
        "balls",
        "match_id",
    )
    assert to_multiset(audit_df) == to_multiset([("balls", 7, 3, 3, 2, 1)])
    assert not re.search(
        "HashAggregate.*_fingerprint", support.get_executed_plan(audit_df)
    )


def test_audit_aggregates_duplicates_of_skewed_match_before_shuffle(spark):
    balls_df = generate_full_innings(spark, FEW, match_id="1L")
    with support.track_rows_shuffled(spark) as rows_shuffled:
        actual = to_multiset(
            audits.audit_keys(balls_df, BALL_POSITION_COLUMNS, "balls", "match_id")
        )
    assert actual == to_multiset(
        [("balls", FEW, FEW - BALLS_PER_MATCH, 0, BALLS_PER_MATCH, 0)]
    )
    assert sum(rows_shuffled) < FEW


def test_latest_version_selection_uses_single_sort(spark):
    plan = support.get_executed_plan(
        corrections.get_latest_versions(generate_full_innings(spark, BALLS_PER_MATCH))
    )
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize(
    "copies", [2, skew.MAX_ROWS_PER_KEY], ids=["gathered", "oversized"]
)
def test_latest_version_selection_is_unaffected_by_skew(spark, copies):
    latest = [
        ball(total_runs=4, elt_update_ts=DAY3),
        ball(ball=2, fielder="Z"),
        ball(ball=3),
    ]
    older = [ball(total_runs=4), ball(elt_update_ts=DAY2)]
    tied = [ball(ball=2), ball(ball=2, fielder="a")]
    balls_df = create_df(spark, DELIVERY_SCHEMA, *(older + tied + latest) * copies)
    expected = [
        (*row.values(), version_count) for row, version_count in zip(latest, [2, 3, 1])
    ]
    assert to_multiset(corrections.get_latest_versions(balls_df)) == to_multiset(
        expected
    )


def test_change_capture_uses_small_integer_lookup_without_changing_row_hashes(spark):
    run_values = [None, -(2**31), -1, 0, 7, 99, 100, 2**31 - 1]
    balls_df = create_df(
        spark, DELIVERY_SCHEMA, *(ball(total_runs=runs) for runs in run_values)
    )
    new_deliveries_df = deliveries.get_new_deliveries(balls_df, None)
    assert to_multiset(new_deliveries_df) == to_multiset(
        deliveries.with_row_hash(balls_df)
    )
    assert re.search(
        r"\]\[total_runs#\d+\]", support.get_executed_plan(new_deliveries_df)
    )
