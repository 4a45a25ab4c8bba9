"""Find accounts that review nearly the same businesses, a sign of a review ring.

This is an exact set-similarity join using prefix filtering (Bayardo et al. 2007; Xiao et al. 2008). With each
user's businesses sorted by ascending frequency, the prefixes of two similar users must overlap. Popular
businesses sort last, which avoids generating candidate pairs from their many reviewers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.graph.review_graph import BUSINESS, USER, ReviewGraph
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import with_position
from starsift.operators.salting import Salt
from starsift.sources.scratch import materialize

# Tolerance so that floating-point error never filters out a valid candidate.
_EPSILON = 1e-6


def similar_users(
    reviews: DataFrame, min_jaccard: float = 0.5, min_businesses: int = 5
) -> DataFrame:
    """Return all pairs ``user_a`` < ``user_b`` whose business sets have at least the given Jaccard similarity."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    graph = ReviewGraph.of_reviews(reviews)
    edges = graph.edges.filter(
        F.col("user_degree") >= min_businesses
    ).withColumnRenamed("user_degree", "size")
    ranked_edges = materialize(
        with_position(edges, ["business_degree", BUSINESS], within=[USER]).drop(
            "business_degree"
        )
    )
    overlaps = _count_overlaps(
        _generate_candidate_pairs(ranked_edges, min_jaccard, min_businesses),
        ranked_edges,
        graph.salt,
    )

    jaccard = F.col("n_shared") / (F.col("both_sizes") - F.col("n_shared"))
    user_ids = graph.ids(USER)
    return (
        overlaps.filter(jaccard >= min_jaccard)
        .join(user_ids.toDF("small", "small_id"), "small")
        .join(user_ids.toDF("large", "large_id"), "large")
        .select(
            F.least("small_id", "large_id").alias("user_a"),
            F.greatest("small_id", "large_id").alias("user_b"),
            "n_shared",
            jaccard.alias("jaccard"),
        )
    )


def _generate_candidate_pairs(
    ranked_edges: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return the (``small``, ``large``) user pairs that pass the prefix and positional filters."""

    def min_overlap(combined_size: Column) -> Column:
        return combined_size * (min_jaccard / (1 + min_jaccard)) - _EPSILON

    def select_prefix(side: str, min_partner_size: Column) -> DataFrame:
        prefix = ranked_edges.filter(
            remaining >= min_overlap(size + min_partner_size)
        ).select(BUSINESS, USER, size, remaining)
        return prefix.toDF(BUSINESS, side, f"{side}_size", f"{side}_remaining")

    size = F.col("size")
    remaining = size - F.col("position") + 1
    small = select_prefix("small", size)
    large = select_prefix("large", F.greatest(F.lit(min_size), size * min_jaccard))
    combined_size = F.col("small_size") + F.col("large_size")
    return (
        FanOut.measure(large, small, BUSINESS)
        .join(large, small, "large", "small")
        .filter(F.array("small_size", "small") < F.array("large_size", "large"))
        .filter(
            F.least("small_remaining", "large_remaining") >= min_overlap(combined_size)
        )
        .select("small", "large", combined_size.alias("both_sizes"))
        .distinct()
    )


def _count_overlaps(
    candidates: DataFrame, ranked_edges: DataFrame, salt: Salt
) -> DataFrame:
    """Count shared businesses using joins, so that no user's business set has to fit in a single row."""
    edges = ranked_edges.select(USER, BUSINESS)
    return (
        salt.on("small")
        .join(edges.toDF("small", BUSINESS), candidates, spread_by=BUSINESS)
        .join(edges.toDF("large", BUSINESS), ["large", BUSINESS], "left_semi")
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
    )
