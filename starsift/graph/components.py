"""Find the connected components of the review graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.graph.links import Links, resolve_final_labels, iterate
from starsift.graph.review_graph import BUSINESS, USER, ReviewGraph
from starsift.operators.salting import salted_join
from starsift.sources.scratch import keeps_only_result, materialize

_HOPS_PER_LEVEL = 5


@keeps_only_result
def connected_components(reviews: DataFrame) -> DataFrame:
    """Return each node's ``component``, identified by its smallest business ID, and that component's size."""
    graph = ReviewGraph.of_reviews(reviews)
    members = materialize(graph.nodes.join(component_labels(graph.links()), "node"))
    is_business = F.col("node_type") == BUSINESS
    components = members.groupBy("label").agg(
        F.min(F.when(is_business, F.col("node_id"))).alias("component"),
        F.count_if(F.col("node_type") == USER).alias("n_users"),
        F.count_if(is_business).alias("n_businesses"),
    )
    assignments = salted_join(members, components, "label", spread_by="node")
    return assignments.select(
        "node_type", "node_id", "component", "n_users", "n_businesses"
    )


def component_labels(links: Links) -> DataFrame:
    """Assign a ``label`` to each ``node``. Two nodes share a label if and only if a path connects them.

    Nodes with the same minimum random label in their neighbourhood are merged, and this repeats on the contracted
    graph until no edges remain (randomized contraction). The number of levels is logarithmic in the size of the
    graph, regardless of its diameter.
    """
    levels = []
    while not levels or not links.rows.isEmpty():
        levels.append(_propagate_min_hash_labels(links, seed=len(levels)))
        links = links.contract(levels[-1], keep_loops=False)
    return resolve_final_labels(levels)


def _propagate_min_hash_labels(links: Links, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node within ``_HOPS_PER_LEVEL`` hops, including itself."""
    node_hash = F.xxhash64(F.lit(seed), "node")
    label_hash = F.xxhash64(F.lit(seed), "label")
    candidate_label = F.when(node_hash < label_hash, F.col("node")).otherwise(
        F.col("label")
    )
    min_hash_label = F.min_by(candidate_label, F.least(node_hash, label_hash)).alias(
        "label"
    )

    with links.gathering() as gather:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return gather(labels).groupBy("node").agg(min_hash_label)

        first_hop_labels = (
            links.rows.withColumnRenamed("neighbour", "label")
            .groupBy("node")
            .agg(min_hash_label)
        )
        return iterate(first_hop_labels, [propagate_labels] * (_HOPS_PER_LEVEL - 1))
