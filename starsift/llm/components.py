"""Connected components of a document graph, each labeled by its smallest node."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_measure,
    release,
)


@keeps_only_result
def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``links`` to its component ``root``. Root nodes are omitted.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., 2014), so long paths converge
    in few iterations. Both sides of each join are materialized, which lets Spark split skewed root keys.
    """
    src, dst = map(F.col, links.columns)
    edges = links.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        min_roots, root_metrics = _find_min_roots(edges)
        # Large star: reattach each node to the minimum root of its current root.
        large_star_edges, step_metrics = materialize_and_measure(
            edges.join(
                min_roots.select(F.col("node").alias("root"), "lowest"), "root", "left"
            ).select(
                "node",
                F.coalesce("lowest", "root").alias("root"),
                F.isnotnull("lowest").alias("moved"),
            ),
            n_moved=F.count_if("moved"),
        )
        if not root_metrics["n_undecided"] and not step_metrics["n_moved"]:
            return min_roots.select("node", F.col("lowest").alias("root"))
        release(edges, min_roots)
        # Small star: attach each node and all of its roots to the minimum of those roots.
        min_roots, _ = _find_min_roots(large_star_edges)
        root_edges = (
            large_star_edges.join(min_roots, "node")
            .filter(F.col("root") != F.col("lowest"))
            .select("root", "lowest")
        )
        edges = materialize(
            min_roots.select("node", "lowest")
            .union(root_edges)
            .distinct()
            .toDF("node", "root")
        )
        release(large_star_edges, min_roots)


def local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node of a task-local graph with zero-based node IDs."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_min_roots(edges: DataFrame) -> tuple[DataFrame, dict]:
    min_roots = edges.groupBy("node").agg(
        F.min("root").alias("lowest"),
        (F.min("root") != F.max("root")).alias("undecided"),
    )
    return materialize_and_measure(min_roots, n_undecided=F.count_if("undecided"))
