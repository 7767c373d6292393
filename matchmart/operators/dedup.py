"""Deduplication and duplicate counts. Any number of duplicates are combined before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, row_number, struct

from matchmart.functions.keys import filled, fingerprint
from matchmart.operators.skew import aggregate_colocated


def deduplicate_with_counts(
    df: DataFrame,
    output_cols: Sequence[str],
    gather: str | None = None,
    by_sort: bool = False,
) -> DataFrame:
    """Deduplicate on all columns, returning ``output_cols`` and each row's count in ``copies``.

    The other columns are shuffled as a 16-byte fingerprint, which for a wide table is a fraction
    of what ``distinct()`` would shuffle. Rows are colocated by the ``gather`` column, so later
    steps on that column need no further shuffle. ``by_sort`` counts colocated rows with a single
    sort, which is somewhat slower but holds each row once instead of in two hash tables.
    """

    def count_grouped(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*subset_df.columns).agg(count("*").alias("copies"))

    def count_sorted(subset_df: DataFrame) -> DataFrame:
        other_cols = (name for name in subset_df.columns if name != gather)
        window = Window.partitionBy(gather, *other_cols).orderBy(gather)
        window_cols = {
            "copies": count("*").over(window),
            "_copy": row_number().over(window),
        }
        return (
            subset_df.withColumns(window_cols).filter(col("_copy") == 1).drop("_copy")
        )

    unhashed_cols = [
        name for name in df.columns if name in output_cols or name == gather
    ]
    narrow_df = df.select(
        *unhashed_cols,
        *fingerprint([name for name in df.columns if name not in unhashed_cols])
    )
    count_fn = count_sorted if by_sort else count_grouped
    counts = (
        aggregate_colocated(narrow_df, gather, count_fn, reduce_hot=count_grouped)
        if gather
        else count_grouped(narrow_df)
    )
    return counts.select(*output_cols, "copies")


def distinct_values(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct values across ``columns``, including null, in a single scan."""
    return df.select(explode(array(*columns)).alias(output_col)).distinct()


def drop_conflicting_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, dropping null keys and keys with conflicting rows."""
    values = struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.filter(filled(key_cols))
        .groupBy(*key_cols)
        .agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))
        .filter(col("_least") == col("_greatest"))
        .select(*key_cols, "_least.*")
        .select(*df.columns)
    )
