"""Map renamed entities back to their former names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct

from matchmart.operators.broadcasts import broadcast_if_small
from matchmart.operators.components import connected_components


def apply_renames(
    df: DataFrame, columns: Sequence[str], renames: DataFrame | None
) -> DataFrame:
    """Replace each ``new_name`` value with its ``old_name``, without following rename chains.

    ``renames`` must be unique on ``new_name``; None means there are no known renames. No join hint
    is set, so Spark broadcasts the lookup table if its files are small and shuffles it otherwise.
    """
    if renames is None:
        return df
    lookup_df = renames.select(
        col("new_name").alias("_new"), col("old_name").alias("_old")
    )
    for column in columns:
        df = (
            df.join(lookup_df, col(column) == col("_new"), "left")
            .withColumn(column, coalesce("_old", column))
            .drop("_new", "_old")
        )
    return df


class CanonicalNames:
    """Resolve each renamed entity to its original name across any number of renames.

    Names are compared by ``key``. If renames form a cycle, the name that sorts first is canonical.
    """

    def __init__(self, renames: DataFrame, key: Callable[[str], Column]):
        self._key = key
        edges = renames.select(
            key("new_name").alias("new"), key("old_name").alias("old")
        )
        names = renames.unpivot([], ["old_name", "new_name"], "side", "name")
        nodes = names.groupBy(key("name").alias("node")).agg(
            bool_or(col("side") == "new_name").alias("is_new"),
            F.min("name").alias("name"),
        )
        joined_df = nodes.join(
            connected_components(edges, "new", "old"), "node", "left"
        )
        members = joined_df.withColumn("component", coalesce("component", "node"))
        canonical_names = members.groupBy("component").agg(
            F.min(struct("is_new", "name")).alias("first")
        )
        lookup_df = members.join(canonical_names, "component").select(
            "node", "first.name"
        )
        self._by_key = broadcast_if_small(lookup_df.toDF("_key", "_first"))

    def of_names(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each name in ``column`` with its canonical name."""
        joined_df = df.join(self._by_key, self._key(column) == col("_key"), "left")
        return joined_df.withColumn(column, coalesce("_first", column)).drop(
            "_key", "_first"
        )
