"""Change detection between a source and a target. A target of None doesn't exist yet."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    unhex,
    when,
)

from matchmart.functions.keys import quoted, row_key, wall_clock
from matchmart.operators.dedup import drop_conflicting_keys
from matchmart.operators.joins import (
    join_null_safe,
    left_join_many_to_many,
    union_by_name,
    anti_join,
)
from matchmart.operators.ranking import first_per_key
from matchmart.operators.skew import aggregate_colocated

# High watermark used when the target is empty.
INITIAL_WATERMARK = datetime(1900, 1, 1)
# Row limit per task for hash comparisons, which need little memory per row.
MAX_COMPARED_ROWS = 4_000_000


def get_new_rows(
    source: DataFrame, target: DataFrame | None, key_cols: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target (null-safe), including duplicates."""
    if target is None:
        return source
    return join_null_safe(
        source, target.select(*key_cols).distinct(), key_cols, "left_anti"
    )


def get_new_rows_by_hash(
    source: DataFrame, target: DataFrame | None, key: str, gather: str
) -> DataFrame:
    """Return deduplicated source rows whose surrogate ``key`` (row hash) is not in the target.

    Target keys are unioned with the source rows and ranked first, so a single shuffle handles both
    deduplication and the anti-join. Rows are partitioned by the leading integer column ``gather``.
    Hashes don't compress, so target hashes are shuffled as 16-byte binary values and source hashes
    are computed after the shuffle.
    """

    def filter_new_rows(df: DataFrame) -> DataFrame:
        row_hash = coalesce(lower(F.hex(key)), row_key(source))
        hash_cols = {"_is_new": isnull(key), key: row_hash}
        # Sorting is fastest with few ties in the first column, so pack bits of both keys into it.
        sort_prefix = expr(
            f"shiftleft(bigint({quoted(gather)}), 24) | (hash({quoted(key)}) & 16777215)"
        )
        hashed_df = df.withColumns(hash_cols).withColumn("_lead", sort_prefix)
        return first_per_key(hashed_df, ["_lead", gather, key], ["_is_new"]).filter(
            "_is_new"
        )

    combined_df = source.withColumn(key, lit(None).cast("binary"))
    if target is not None:
        combined_df = union_by_name(
            combined_df, target.select(gather, unhex(key).alias(key))
        )
    new_df = aggregate_colocated(
        combined_df, gather, filter_new_rows, max_task_rows=MAX_COMPARED_ROWS
    )
    return new_df.select(key, *source.columns)


def get_new_hashes(
    source: DataFrame, target: DataFrame, key: str, gather: str
) -> DataFrame:
    """Like ``get_new_rows_by_hash``, but return only ``key`` to avoid shuffling full rows."""

    def select_hashes(df: DataFrame, hash_col: Column | str, is_new: bool) -> DataFrame:
        return df.select(
            gather, unhex(hash_col).alias(key), lit(is_new).alias("_is_new")
        )

    def filter_new_hashes(df: DataFrame) -> DataFrame:
        hashes_df = df.groupBy(gather, key).agg(bool_and("_is_new").alias("_is_new"))
        return hashes_df.filter("_is_new")

    combined_df = union_by_name(
        select_hashes(source, row_key(source), True), select_hashes(target, key, False)
    )
    new_df = aggregate_colocated(
        combined_df, gather, filter_new_hashes, max_task_rows=MAX_COMPARED_ROWS
    )
    return new_df.select(lower(F.hex(key)).alias(key))


def get_high_watermarks(target: DataFrame, *columns: str) -> dict[str, datetime]:
    """Return the latest timestamp in each of the given target columns."""
    latest = target.agg(*map(F.max, columns)).first()
    return {
        name: timestamp or INITIAL_WATERMARK for name, timestamp in zip(columns, latest)
    }


def get_high_watermark(target: DataFrame, column: str) -> datetime:
    return get_high_watermarks(target, column)[column]


def get_incremental_rows(
    source: DataFrame,
    target: DataFrame | None,
    timestamp_col: str,
    mark: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Return source rows whose ``timestamp_col`` is after the target's high watermark in ``mark``.

    Returns all rows if there is no target or on a full refresh. Rows exactly at the watermark
    are excluded, so each batch needs a distinct timestamp. The watermark enters the plan as a
    literal, which enables partition pruning if the source is partitioned by ``timestamp_col``.
    """
    if target is None or full_refresh:
        return source
    return source.filter(
        col(timestamp_col) > wall_clock(get_high_watermark(target, mark))
    )


def _change_indicator(in_target: Column, in_source: Column) -> Column:
    change_type = (
        when(~in_target, "INSERT").when(~in_source, "DELETE").otherwise("NO_CHANGE")
    )
    return change_type.alias("change_indicator")


def classify_keys(
    target: DataFrame,
    source: DataFrame,
    key: str,
    passthrough_cols: Sequence[str] = (),
    gather: str | None = None,
) -> DataFrame:
    """Classify each distinct key in the source or target as INSERT, DELETE or NO_CHANGE.

    ``passthrough_cols`` must be functionally dependent on the key. They come from the source, so
    they are null for DELETE. ``gather`` is an optional partition column, present on both sides and
    also determined by the key. It bounds the size of the aggregation tasks and saves each scan
    task from holding all the keys of its files in memory.
    """
    partition_cols = {"_together": col(gather)} if gather else {}

    def tag_origin(df: DataFrame, in_source: bool, *columns: str) -> DataFrame:
        tag_cols = partition_cols | {"_in_source": lit(in_source)}
        return df.withColumns(tag_cols).select(key, *columns, *tag_cols)

    def classify(df: DataFrame) -> DataFrame:
        return df.groupBy(key, *partition_cols).agg(
            *(F.max(name).alias(name) for name in passthrough_cols),
            _change_indicator(~bool_and("_in_source"), bool_or("_in_source")),
        )

    combined_df = union_by_name(
        tag_origin(source, True, *passthrough_cols), tag_origin(target, False)
    )
    if gather is None:
        return classify(combined_df)
    return aggregate_colocated(combined_df, "_together", classify).drop("_together")


def classify_rows(
    target: DataFrame, source: DataFrame, key: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Full outer join source and target on ``key``, classifying rows by which side has the key.

    Duplicate keys fan out. Null keys never match and are classified as INSERT on either side.
    Implemented as an inner join and two anti-joins, since Spark can't split a skewed outer join.
    """
    target_key = f"target_{key}"
    source_key = f"source_{key}"
    old_df = target.select(key, col(key).alias(target_key))
    new_df = source.select(key, col(key).alias(source_key), *passthrough_cols)
    joined_df = union_by_name(
        left_join_many_to_many(new_df, old_df, [key]), anti_join(old_df, new_df, [key])
    )
    change_type = _change_indicator(isnotnull(target_key), isnotnull(source_key))
    return joined_df.select(target_key, source_key, *passthrough_cols, change_type)


def find_changed_fields(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed column, with the old and new values as strings.

    Keys with conflicting rows on either side can't be compared and are excluded.
    """
    value_cols = [name for name in new_df.columns if name not in key_cols]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        casts = ", ".join(f"string({quoted(column)})" for column in value_cols)
        return drop_conflicting_keys(df, key_cols).select(
            *key_cols, expr(f"array({casts})").alias(name)
        )

    fields = arrays_zip(lit(value_cols).alias("column_name"), "old_value", "new_value")
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    changed_df = (
        pack_values(old_df, "old_value")
        .join(pack_values(new_df, "new_value"), list(key_cols))
        .filter(is_changed)
    )
    return changed_df.select(*key_cols, inline(fields)).filter(is_changed)
