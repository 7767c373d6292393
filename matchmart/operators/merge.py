"""Merge an extract into a target table, as an upsert or as SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from matchmart.functions.keys import filled, wall_clock
from matchmart.operators.joins import join_skewed, union_by_name, anti_join


def find_unmergeable_rows(
    source: DataFrame, mergeable_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct source rows excluded from ``mergeable_df``, with the ``reason``."""
    reason = when(filled(key_cols), "conflicting key").otherwise("null key")
    return (
        anti_join(source, mergeable_df, key_cols)
        .distinct()
        .withColumn("reason", reason)
    )


def merge_rows(
    target: DataFrame | None, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the target after upserting (SQL MERGE) the source, whose keys must be unique.

    ``merge_action`` is UPDATE for target rows overwritten by the source, INSERT for source rows
    with a new key and KEEP otherwise. Duplicate target rows are preserved.
    """
    inserts = source if target is None else anti_join(source, target, key_cols)
    inserts = inserts.select(*source.columns, lit("INSERT").alias("merge_action"))
    if target is None:
        return inserts
    updates = source.select(*key_cols, struct(*source.columns).alias("_update"))
    is_updated = isnotnull("_update")
    existing_df = join_skewed(target, updates, key_cols, "left").select(
        coalesce("_update", struct(*source.columns)).alias("_row"),
        when(is_updated, "UPDATE").otherwise("KEEP").alias("merge_action"),
    )
    return union_by_name(existing_df.select("_row.*", "merge_action"), inserts)


def apply_scd2(
    history: DataFrame | None, snapshot: DataFrame, effective_time: datetime
) -> DataFrame:
    """Apply a full snapshot to a slowly changing dimension (SCD Type 2) history.

    Each distinct row is a version. Snapshot rows with no open version get ``valid_from`` set to
    ``effective_time``; open versions missing from the snapshot get ``valid_to``. Open versions
    and the snapshot are aggregated together, so duplicates are combined before the shuffle.
    """
    effective_ts = wall_clock(effective_time)
    versions = snapshot.withColumns({"valid_from": effective_ts, "_present": lit(True)})
    closed_dfs = []
    if history is not None:
        open_df = history.filter(isnull("valid_to")).withColumn("_present", lit(False))
        versions = union_by_name(versions, open_df)
        closed_dfs.append(history.filter(isnotnull("valid_to")))
    current_df = versions.groupBy(*snapshot.columns).agg(
        F.min("valid_from").alias("valid_from"),
        when(~bool_or("_present"), effective_ts).alias("valid_to"),
    )
    return union_by_name(current_df, *closed_dfs)
