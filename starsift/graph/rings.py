"""Group similar accounts into review rings and measure their effect on ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.graph.components import component_labels
from starsift.graph.links import Links
from starsift.graph.similar_users import similar_users
from starsift.operators.categories import star_totals
from starsift.operators.salting import Salt, salted_join
from starsift.operators.visits import distinct_pairs
from starsift.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def review_rings(
    reviews: DataFrame,
    min_members: int = 3,
    min_jaccard: float = 0.5,
    min_businesses: int = 5,
) -> DataFrame:
    """Return the ``ring`` and its ``n_members`` for every user who belongs to a ring.

    A ring is a connected component of the user similarity graph, identified by its smallest user id.
    Users with identical business sets share one representative, which avoids comparing them pairwise.
    """
    pairs = materialize(distinct_pairs(reviews))
    # Order-independent 128-bit fingerprint of each user's business set.
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "business_id")) for seed in (1, 2))
    users = materialize(
        pairs.groupBy("user_id")
        .agg(
            F.concat_ws(" ", *hashes).alias("businesses"),
            F.count("*").alias("n_businesses"),
        )
        .filter(F.col("n_businesses") >= min_businesses)
    )
    business_sets = materialize(
        users.groupBy("businesses").agg(
            F.min("user_id").alias("node"), F.count("*").alias("n_users")
        )
    )
    representative_pairs = Salt.of_sizes(users, "user_id", "n_businesses").join(
        pairs,
        business_sets.select(F.col("node").alias("user_id")),
        spread_by="business_id",
    )

    symmetric_edges = F.stack(F.lit(2), "user_a", "user_b", "user_b", "user_a").alias(
        "node", "neighbour"
    )
    similar_pairs = similar_users(representative_pairs, min_jaccard, min_businesses)
    labels = component_labels(
        Links.of_rows(similar_pairs.select(symmetric_edges, F.lit(1).alias("weight")))
    )
    labelled = materialize(
        business_sets.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    rings = labelled.groupBy("label").agg(
        F.min("node").alias("ring"), F.sum("n_users").alias("n_members")
    )
    ring_nodes = salted_join(
        labelled,
        rings.filter(F.col("n_members") >= min_members),
        "label",
        spread_by="node",
    )
    members = Salt.of_sizes(business_sets, "businesses", "n_users").join(
        users, ring_nodes, spread_by="user_id"
    )
    return members.select("user_id", "ring", "n_members")


def rating_effects(reviews: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the mean stars with and without the users in ``suspects``, for each business they rated.

    ``mean_stars_without`` is null if only suspects rated the business.
    """
    suspect_flags = (
        suspects.select("user_id").distinct().withColumn("is_suspect", F.lit(True))
    )
    totals = star_totals(reviews.filter(F.isnotnull("business_id")), "user_id")
    n_non_suspect, non_suspect_stars = (
        F.sum(F.when(F.isnull("is_suspect"), F.col(name)))
        for name in ("n_ratings", "star_sum")
    )
    return (
        Salt.measure(reviews, "user_id")
        .join(totals, suspect_flags, spread_by="business_id", how="left")
        .groupBy("business_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("n_ratings") - F.zeroifnull(n_non_suspect)).alias("n_suspect"),
            (F.sum("star_sum") / F.sum("n_ratings")).alias("mean_stars"),
            (non_suspect_stars / n_non_suspect).alias("mean_stars_without"),
        )
        .filter(F.col("n_suspect") > 0)
    )
