"""Centrality measures for users and businesses in the review graph: PageRank and k-core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.graph.links import Links, iterate
from starsift.graph.review_graph import ReviewGraph
from starsift.operators.lookup import MAX_BROADCAST_KEYS
from starsift.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_measure,
    release,
)


@keeps_only_result
def influence(
    reviews: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's ``degree`` and PageRank ``score`` after a fixed number of iterations. Scores sum to 1."""
    graph = ReviewGraph.of_reviews(reviews)
    uniform_score = 1 / max(graph.n_nodes, 1)
    score = (1 - damping) * uniform_score + damping * F.sum("per_edge")
    per_edge = (score / F.count("*")).alias("per_edge")

    with graph.links().gathering() as gather:

        def step(contributions: DataFrame) -> DataFrame:
            return gather(contributions).groupBy("node").agg(per_edge)

        initial_contributions = graph.nodes.select(
            "node", (uniform_score / F.col("degree")).alias("per_edge")
        )
        contributions = iterate(initial_contributions, [step] * iterations)
    nodes_with_ids = graph.named(contributions, "degree", "per_edge")
    return nodes_with_ids.withColumn("score", F.col("per_edge") * F.col("degree")).drop(
        "per_edge"
    )


@keeps_only_result
def dense_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the k-core: the largest subgraph in which each node's degree (``core_degree``) is at least ``k``.

    Nodes with too few neighbours are pruned until convergence, with no iteration limit. Each iteration shuffles
    only the edges of the nodes it removes. Stale edges are dropped whenever they make up the majority.
    """
    graph = ReviewGraph.of_reviews(reviews)
    links = graph.links(min_degree=k)
    is_below_k = F.col("core_degree") < k
    nodes = links.rows.groupBy("node").agg(F.count("*").alias("core_degree"))
    checkpoints = []
    while True:
        nodes, metrics = materialize_and_measure(
            nodes,
            n_links=F.zeroifnull(F.sum("core_degree")),
            n_lost=F.zeroifnull(F.sum(F.when(is_below_k, F.col("core_degree")))),
        )
        release(*checkpoints)
        if not metrics["n_lost"]:
            return graph.named(nodes.filter(~is_below_k), "degree", "core_degree")
        if 2 * metrics["n_links"] < links.n_rows:
            previous_edges = links.rows
            active_nodes = nodes.select("node")
            links = Links(
                materialize(
                    links.with_values(node=active_nodes, neighbour=active_nodes)
                ),
                links.salt,
                metrics["n_links"],
            )
            release(previous_edges)
        checkpoints = [nodes]
        nodes = _decrement_degrees(
            nodes.filter(~is_below_k),
            nodes.filter(is_below_k & (F.col("core_degree") > 0)),
            links,
            metrics["n_lost"],
        )


def _decrement_degrees(
    remaining_nodes: DataFrame,
    removed_nodes: DataFrame,
    links: Links,
    n_removed_links: int,
) -> DataFrame:
    """Subtract removed neighbours from node degrees. Both lookup tables have at most ``n_removed_links`` rows."""

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_removed_links <= MAX_BROADCAST_KEYS else df

    removed_edges = links.rows.join(
        broadcast_if_small(removed_nodes.select(F.col("node").alias("neighbour"))),
        "neighbour",
        "left_semi",
    )
    return remaining_nodes.join(
        broadcast_if_small(removed_edges.groupBy("node").count()), "node", "left"
    ).select(
        "node", (F.col("core_degree") - F.zeroifnull("count")).alias("core_degree")
    )
