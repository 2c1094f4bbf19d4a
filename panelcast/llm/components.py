"""Connected components, computed over an edge DataFrame or locally within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from panelcast.llm.tables import materialize_to_storage
from panelcast.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    In each iteration, every node selects its smallest neighbour as its parent. Its other neighbours are
    hooked to that parent, and each edge is then shortcut to its target's parent (pointer jumping). This
    halves long chains until only stars remain. Nodes can be of any orderable type. The smallest node of
    each component has no output row.
    """
    while True:
        neighbour_bounds = edges.groupBy("node").agg(
            F.min("root").alias("pick"), F.max("root").alias("last")
        )
        neighbour_bounds = materialize_to_storage(neighbour_bounds, "component-picks")
        parents = neighbour_bounds.drop("last")
        conflicts = neighbour_bounds.filter(col("pick") != col("last"))
        next_hops = parents.select(col("node").alias("root"), "pick")
        non_root_parents = (
            parents.select(col("pick").alias("root"))
            .distinct()
            .join(next_hops.hint("merge"), "root", "left_semi")
        )
        if conflicts.isEmpty() and non_root_parents.isEmpty():
            return parents.withColumnRenamed("pick", "root")

        source = when(col("root") == col("pick"), col("node")).otherwise(col("root"))
        hooked_edges = join_lookup(edges, parents, ["node"], "inner").select(
            source.alias("node"), col("pick").alias("root")
        )
        shortcut_edges = join_lookup(hooked_edges, next_hops, ["root"]).select(
            "node", coalesce("pick", "root").alias("root")
        )
        edges = materialize_to_storage(shortcut_edges.distinct(), "component-links")


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given undirected edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
