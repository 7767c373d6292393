"""Test each operator against a plain Spark or brute-force reference implementation."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from matchmart.operators import changes, joins
from matchmart.operators.broadcasts import IdSet
from matchmart.operators.components import connected_components
from matchmart.operators.dedup import deduplicate_with_counts, drop_conflicting_keys
from matchmart.operators.edits import join_one_edit_apart
from matchmart.operators.merge import apply_scd2, merge_rows
from matchmart.operators.ranking import (
    rank_in_group,
    with_running_sums,
    top_k_per_group,
)
from matchmart.operators.renames import apply_renames
from matchmart.operators.skew import aggregate_colocated
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    NO_BROADCAST_CONF,
    to_multiset,
    settings,
    create_df_from_tuples,
)

KEYS = [1, 1, 1, 2, 3, 4, 5, None]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_random_rows(
    seed: int, num_rows: int, *column_choices: list
) -> list[tuple]:
    rng = Random(seed)
    return [tuple(map(rng.choice, column_choices)) for _ in range(num_rows)]


@pytest.fixture(scope="module")
def left(spark):
    return create_df_from_tuples(
        spark,
        "key long, a string",
        generate_random_rows(1, 60, KEYS, ["x", "y", "", None]),
    )


@pytest.fixture(scope="module")
def right(spark):
    return create_df_from_tuples(
        spark,
        "key long, b int",
        generate_random_rows(2, 12, [1, 2, 9, None], [1, 2, None]),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_plain_join(left, right, how):
    assert to_multiset(joins.join_skewed(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_many_to_many_left_join_matches_plain_join(left, right):
    assert to_multiset(
        joins.left_join_many_to_many(left, right, ["key"])
    ) == to_multiset(left.join(right, "key", "left"))


def test_join_on_exploded_keys_matches_or_join(left, right):
    keys_df = left.select(col("key").alias("wanted"))
    exploded_df = joins.explode_join_keys(right, array("key", "b"), "wanted")
    expected_df = keys_df.join(right, col("wanted").isin(col("key"), col("b")))
    assert to_multiset(keys_df.join(exploded_df, "wanted")) == to_multiset(expected_df)


def test_fallback_tier_joins_only_unmatched_rows(spark):
    names_df = create_df_from_tuples(
        spark, "name string, code int", [("Roe", 1), ("Row", 1), ("Day", 2)]
    )
    exact_df = create_df_from_tuples(spark, "name string, id int", [("Roe", 10)])
    fallback_df = create_df_from_tuples(spark, "code int, id int", [(1, 10), (1, 11)])
    result_df = joins.join_with_fallback(
        names_df, {"exact": (exact_df, ["name"]), "loose": (fallback_df, ["code"])}
    )
    assert to_multiset(result_df, "name", "id", "tier") == to_multiset(
        [
            ("Roe", 10, "exact"),
            ("Row", 10, "loose"),
            ("Row", 11, "loose"),
            ("Day", None, None),
        ]
    )


@pytest.mark.parametrize("ids", [[], [None], [2, 4], [1, 1, 5, None]])
@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_id_set_filters_to_matching_rows(spark, left, ids, limits):
    with settings(spark, limits):
        actual = to_multiset(
            IdSet(create_df_from_tuples(spark, "key long", zip(ids)), "key").pick(left)
        )
    assert actual == to_multiset(row for row in left.collect() if row.key in ids)


@pytest.mark.parametrize(
    "max_rows, max_listed",
    [(100, 9), (10, 9), (1, 9), (1, 2)],
    ids=["none", "one", "all", "many"],
)
def test_colocated_aggregation_matches_group_by_for_any_hot_key_count(
    left, max_rows, max_listed
):
    def count_by_group(df):
        return df.groupBy("key", "a").count()

    assert to_multiset(
        aggregate_colocated(left, "key", count_by_group, max_rows, max_listed)
    ) == to_multiset(count_by_group(left))


def test_hot_key_spans_partitions_while_other_keys_are_colocated(spark):
    df = spark.range(3000).select("id", greatest(col("id") % 30, lit(9)).alias("key"))
    with settings(spark, NO_COALESCE_CONF):
        aggregated_df = aggregate_colocated(
            df, "key", lambda subset_df: subset_df.distinct(), max_rows=100
        )
        key_partitions = set(
            aggregated_df.select("key", spark_partition_id()).collect()
        )
    partitions_per_key = Counter(key for key, _ in key_partitions)
    assert partitions_per_key.pop(9) == 8
    assert set(partitions_per_key.values()) == {1}


@pytest.mark.parametrize("gather", [None, "key"])
def test_counts_duplicates_across_all_columns(left, gather):
    expected = [(a, count) for (_, a), count in to_multiset(left).items()]
    assert to_multiset(deduplicate_with_counts(left, ["a"], gather)) == to_multiset(
        expected
    )


def test_drops_conflicting_and_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, None), (3, None), (None, "a")]
    result_df = drop_conflicting_keys(
        create_df_from_tuples(spark, "id int, value string", rows), ["id"]
    )
    assert to_multiset(result_df) == to_multiset([(1, "a"), (3, None)])


def test_distributed_ranking_matches_window_row_number(spark):
    rows = generate_random_rows(3, 500, [1, 1, 1, 2, None], [*range(20), None])
    df = create_df_from_tuples(
        spark,
        "id int, season int, points int",
        [(i, *row) for i, row in enumerate(rows)],
    )
    order_by = [desc("points"), "id"]
    expected_df = df.withColumn(
        "rnk", row_number().over(Window.partitionBy("season").orderBy(order_by))
    )
    with settings(spark, NO_COALESCE_CONF):
        assert to_multiset(rank_in_group(df, ["season"], order_by)) == to_multiset(
            expected_df
        )
    assert to_multiset(top_k_per_group(df, ["season"], order_by, 3)) == to_multiset(
        expected_df.filter("rnk <= 3")
    )


@pytest.mark.parametrize("largest_group", [500, None], ids=["window", "slices"])
def test_running_sums_match_python_reference(spark, largest_group):
    indexed_rows = list(
        enumerate(generate_random_rows(6, 500, [1, 1, 1, 2, None], range(-3, 9)))
    )
    df = create_df_from_tuples(
        spark, "id int, key int, runs int", [(i, *row) for i, row in indexed_rows[::-1]]
    )
    running_totals, expected = Counter(), []
    for row_id, (key, runs) in indexed_rows:
        running_totals[key] += runs
        expected.append((row_id, key, runs, running_totals[key]))
    with settings(spark, NO_COALESCE_CONF):
        result_df = with_running_sums(
            df, ["key"], ["id"], {"sum": col("runs")}, largest_group
        )
        assert to_multiset(result_df) == to_multiset(expected)


def test_connected_components_match_python_reference(spark):
    chain = Random(4).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *generate_random_rows(5, 40, range(-30, 30), range(-30, 30)),
        (7, 7),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_df_from_tuples(spark, "a long, b long", [*edges, (1, None)]), "a", "b"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(20_000).select("id", (col("id") + 1).alias("next"))
    result_df = connected_components(edges_df, "id", "next")
    assert to_multiset(result_df.groupBy("component").count()) == to_multiset(
        [(0, 20_000)]
    )


def test_edit_distance_join_matches_brute_force(spark):
    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("aé𝒟", repeat=length)
    ]

    def is_one_edit_apart(left_text: str, right_text: str) -> bool:
        shorter, longer = sorted([left_text, right_text], key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left_text, right_text)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    df = create_df_from_tuples(spark, "one string", zip([*texts, None]))
    result_df = join_one_edit_apart(df, df.toDF("other"), "one", "other")
    assert to_multiset(result_df) == to_multiset(
        pair for pair in product(texts, texts) if is_one_edit_apart(*pair)
    )


def test_renames_are_non_transitive_and_case_sensitive(spark):
    renames_df = create_df_from_tuples(
        spark, "new_name string, old_name string", [("C", "B"), ("B", "A")]
    )
    df = create_df_from_tuples(
        spark, "home string, away string", [("C", "B"), ("c", None)]
    )
    assert to_multiset(apply_renames(df, df.columns, renames_df)) == to_multiset(
        [("B", "A"), ("c", None)]
    )


def test_get_new_rows_keeps_duplicate_keys_and_is_null_safe(spark):
    source_df = create_df_from_tuples(
        spark, "id int, value string", [(2, "x"), (3, "y"), (3, "z"), (None, "n")]
    )
    new_df = changes.get_new_rows(
        source_df, create_df_from_tuples(spark, "id int", [(1,), (2,)]), ["id"]
    )
    assert to_multiset(new_df) == to_multiset([(3, "y"), (3, "z"), (None, "n")])
    assert changes.get_new_rows(source_df, source_df, ["id"]).isEmpty()


def test_deduplicates_rows_with_colliding_hashes(spark):
    schema = "id int, one string, other string"
    colliding_df = create_df_from_tuples(
        spark, schema, [(1, "a-b", "c"), (1, "a", "b-c")]
    )
    new_df = changes.get_new_rows_by_hash(colliding_df, None, "hash", gather="id")
    assert new_df.count() == 1
    assert changes.get_new_rows_by_hash(
        colliding_df, new_df, "hash", gather="id"
    ).isEmpty()


def test_incremental_rows_are_strictly_after_watermark(spark):
    source_df = create_df_from_tuples(
        spark, "id int, at timestamp_ntz", [(1, DAY1), (2, DAY2), (3, DAY3)]
    )

    def get_new_ids(target_df, **options) -> set[int]:
        incremental_df = changes.get_incremental_rows(
            source_df, target_df, "at", "at", **options
        )
        return {row.id for row in incremental_df.collect()}

    assert get_new_ids(source_df.filter("id < 3")) == {3}
    assert get_new_ids(source_df) == set()
    assert (
        get_new_ids(source_df.limit(0))
        == get_new_ids(None)
        == get_new_ids(source_df, full_refresh=True)
        == {1, 2, 3}
    )


def test_classify_rows_matches_full_outer_join(left, right):
    old_df = left.select(col("key").alias("old"))
    new_df = right.withColumnRenamed("key", "new")
    change_type_expr = (
        "if(old IS NULL, 'INSERT', if(new IS NULL, 'DELETE', 'NO_CHANGE'))"
    )
    expected_df = old_df.join(new_df, expr("old = new"), "full").selectExpr(
        "*", change_type_expr
    )
    assert to_multiset(changes.classify_rows(left, right, "key", ["b"])) == to_multiset(
        expected_df
    )


def test_merge_overwrites_with_nulls_and_keeps_duplicates(spark):
    target_df = create_df_from_tuples(
        spark, "id int, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    source_df = create_df_from_tuples(
        spark, "id int, value string", [(1, None), (3, "e")]
    )
    assert to_multiset(merge_rows(target_df, source_df, ["id"])) == to_multiset(
        [(1, None, "UPDATE")] * 2
        + [(2, "c", "KEEP"), (None, "d", "KEEP"), (3, "e", "INSERT")]
    )


def test_scd2_opens_new_validity_period_for_reappearing_row(spark):
    history_df = None
    for run_time, values in [(DAY1, "ab"), (DAY2, "bb"), (DAY3, "ab"), (DAY3, "ab")]:
        history_df = apply_scd2(
            history_df,
            create_df_from_tuples(spark, "value string", zip(values)),
            run_time,
        )
    assert to_multiset(history_df) == to_multiset(
        [("a", DAY1, DAY2), ("a", DAY3, None), ("b", DAY1, None)]
    )
