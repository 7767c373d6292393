"""Connected components by union-find, with a bounded number of edges per task."""

import pyarrow as pa
from pyspark.sql import DataFrame

from matchmart.llm.frames import map_shards, stored
from matchmart.operators.components import connected_components

EDGES_PER_TASK = 250_000


def _run_union_find(links: pa.Table) -> pa.Table:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for edge in zip(links["node"].to_pylist(), links["component"].to_pylist()):
        min_root, max_root = sorted(map(find, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    columns = list(parents), list(map(find, list(parents)))
    return pa.table(
        [pa.array(column, pa.int64()) for column in columns], ["node", "component"]
    )


def find_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest id reachable from it.

    ``links`` should be materialized pairs of ids. Each task reduces its edges to a forest. With
    multiple shards, Spark then merges the forests, so no task holds an entire large component.
    The smallest id of a component has no row.
    """
    num_shards = 1 + links.count() // edges_per_task
    edges = links.toDF("node", "component")
    forests = stored(
        map_shards(
            edges,
            edges.columns,
            num_shards,
            _run_union_find,
            "node long, component long",
        )
    )
    return (
        forests
        if num_shards == 1
        else connected_components(forests, "node", "component")
    )
