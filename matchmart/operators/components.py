"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and
no step increases the edge count. Neighbours are aggregated to their minimum and never collected
into a list, so a giant component stays distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from matchmart.operators.joins import join_skewed
from matchmart.storage.scratch import materialize_via_parquet


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, backward)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return join_skewed(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).select(
        explode(array("node", "other")).alias("node"), col("least").alias("other")
    )
    return new_edges.filter(col("node") != col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        count("*").alias("degree"), F.min("other").alias("least")
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum reachable node.

    The minimum node of each component is omitted from the result.
    """
    edges = materialize_via_parquet(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_via_parquet(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")
