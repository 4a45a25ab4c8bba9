"""For each business, find the other businesses with the most reviewers in common.

The result is exact and counts every user. :mod:`starsift.operators.fanout` treats an account that has reviewed
a large fraction of all businesses as a hub, so its business pairs are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.graph.review_graph import BUSINESS, USER, ReviewGraph
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import ranking_order, top_k
from starsift.sources.scratch import keeps_only_result


@keeps_only_result
def co_reviewed_businesses(
    reviews: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each business's top ``k`` co-reviewed businesses by ``n_shared`` users, with their Jaccard similarity."""
    graph = ReviewGraph.of_reviews(reviews)
    businesses = graph.side(BUSINESS).select("node", "node_id", "degree")
    source_businesses = businesses.toDF(BUSINESS, "business_id", "degree")
    other_businesses = businesses.toDF("other", "other_business_id", "other_degree")
    jaccard = F.col("n_shared") / (
        F.col("degree") + F.col("other_degree") - F.col("n_shared")
    )
    return (
        graph.salt.on("other")
        .join(
            top_co_reviewed_businesses(graph, k, min_shared).join(
                source_businesses, BUSINESS
            ),
            other_businesses,
            spread_by=BUSINESS,
        )
        .select(
            "business_id",
            "position",
            "other_business_id",
            "n_shared",
            jaccard.alias("jaccard"),
        )
    )


def top_co_reviewed_businesses(
    graph: ReviewGraph, k: int, min_shared: int = 2
) -> DataFrame:
    """Return the top ``k`` pairs per business: ``business``, ``other`` (node indices), ``n_shared``, ``position``."""
    is_candidate_edge = (F.col("user_degree") > 1) & (
        F.col("business_degree") >= min_shared
    )
    edges = graph.edges.filter(is_candidate_edge).select(USER, BUSINESS)
    shared_user_counts = (
        FanOut.measure(edges, edges, USER)
        .contenders(
            edges, edges.toDF(USER, "other"), BUSINESS, "other", k, mirrored=True
        )
        .select(BUSINESS, "other", F.col("n").alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
    )
    return top_k(
        shared_user_counts, k, ranking_order("n_shared", "other"), within=[BUSINESS]
    )
