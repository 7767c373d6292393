"""Equi-join helpers that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step
relies on the join's partitioning. It therefore can't split a plain join whose input was just
aggregated on the key, or one that feeds an aggregation on it. A null-safe comparison uses its own
partitioning expressions, so it meets both conditions regardless of the surrounding plan.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, explode, expr, lit

from matchmart.functions.keys import filled, quoted


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """UNION ALL by column name, filling missing columns with null and skipping None inputs."""
    input_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    keys_match = expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(aliases[name])}" for name in join_keys
        )
    )
    condition = keys_match if also is None else keys_match & also
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join that AQE can split on skew. Null keys never match."""
    return join_null_safe(left, right.filter(filled(join_keys)), join_keys, how)


def explode_join_keys(df: DataFrame, key_array: Column, output_col: str) -> DataFrame:
    """Explode the distinct non-null elements of ``key_array`` into ``output_col``.

    This turns ``ON a = x OR a = y OR a = z``, which Spark runs as a nested loop join, into an
    equi-join on ``output_col``.
    """
    return df.withColumn(output_col, explode(array_except(key_array, array(lit(None)))))


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the left rows that have a match on ``join_keys``."""
    return join_skewed(
        left, right.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the left rows that have no match on ``join_keys``. Null keys never match."""
    return join_skewed(
        left, right.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a left join that handles hot keys on either side.

    Spark splits only the left side of a skewed left join, but both sides of an inner join, so
    matched and unmatched rows are computed separately. Both inputs are read twice.
    """
    return union_by_name(
        join_skewed(left, right, join_keys), anti_join(left, right, join_keys)
    )


def join_with_fallback(
    left: DataFrame, tiers: dict[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Join each left row to the first matching tier, given as (right DataFrame, join keys).

    The ``tier`` column holds that tier's name, or null for unmatched rows. Each tier only sees
    rows that are still unmatched, so a looser key never fans out a row that already matched.
    """
    matched_dfs = []
    for name, (right, join_keys) in tiers.items():
        matched_dfs.append(
            join_skewed(left, right, join_keys).withColumn("tier", lit(name))
        )
        left = anti_join(left, right, join_keys)
    return union_by_name(*matched_dfs, left)
