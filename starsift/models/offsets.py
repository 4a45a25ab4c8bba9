"""Model each rating as the global mean plus a business offset and a user offset (bias terms).

The offsets are fitted by alternating least squares with shrinkage, which acts like a few extra ratings
equal to the mean and keeps offsets based on few ratings close to zero.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import MIDDLE_STARS, clip_to_scale, is_on_scale
from starsift.graph.links import Step, iterate
from starsift.graph.review_graph import BUSINESS, USER, ReviewGraph
from starsift.operators.salting import Salt
from starsift.operators.visits import PAIR_KEYS, filter_non_null_ids
from starsift.sources.scratch import materialize


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean``, and the ID, ``n_ratings``, ``mean_stars`` and ``offset`` of each user and business."""

    mean: float
    users: DataFrame
    businesses: DataFrame


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null user and business IDs and a rating from 1 to 5."""
    return filter_non_null_ids(reviews).filter(is_on_scale("stars"))


def fit_bias_model(reviews: DataFrame, iterations: int, shrinkage: float) -> BiasModel:
    """Fit the offsets from an initial value of zero, updating all businesses and then all users in each iteration."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    pairs = (
        filter_valid_ratings(reviews)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("n"), F.sum("stars").alias("star_sum"))
    )
    graph = ReviewGraph.of_pairs(pairs)
    n, star_sum = F.sum("n"), F.sum("star_sum")
    mean = graph.edges.agg(star_sum / n).first()[0] or MIDDLE_STARS
    agg_exprs = [
        n.alias("n_ratings"),
        (star_sum / n).alias("mean_stars"),
        (
            F.sum(F.col("star_sum") - F.col("n") * (mean + F.col("offset")))
            / (n + shrinkage)
        ).alias("offset"),
    ]

    def refit(gather: Step) -> Step:
        return (
            lambda fixed_offsets: gather(fixed_offsets.select("node", "offset"))
            .groupBy("node")
            .agg(*agg_exprs)
        )

    def restore_ids(offsets: DataFrame, id_column: str) -> DataFrame:
        with_ids = graph.named(offsets, "n_ratings", "mean_stars", "offset").drop(
            "node_type"
        )
        return with_ids.withColumnRenamed("node_id", id_column)

    user_links = graph.links_of(USER)
    with graph.links_of(
        BUSINESS
    ).gathering() as from_users, user_links.gathering() as from_businesses:
        initial_offsets = graph.side(USER).withColumn("offset", F.lit(0.0))
        businesses = iterate(
            initial_offsets,
            ([refit(from_users), refit(from_businesses)] * iterations)[:-1],
        )
    # Keep the final user update lazy, since not every caller needs it.
    users = refit(lambda offsets: user_links.with_values(neighbour=offsets))(businesses)
    return BiasModel(
        mean, restore_ids(users, "user_id"), restore_ids(businesses, "business_id")
    )


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Return each business's raw mean rating and ``adjusted_stars``, its expected rating from an average user."""
    model = fit_bias_model(reviews, iterations, shrinkage)
    return model.businesses.withColumn(
        "adjusted_stars", model.mean + F.col("offset")
    ).drop("offset")


def predict_ratings(model: BiasModel, pairs: DataFrame) -> DataFrame:
    """Add ``is_cold`` and ``predicted_stars`` to distinct pairs of ``user_id`` and ``business_id``.

    ``is_cold`` flags cold-start pairs, whose user or business was not seen in training. Missing offsets default to zero.
    """
    pairs = scored = materialize(pairs)
    for join_key, other_key, offsets in zip(
        PAIR_KEYS, reversed(PAIR_KEYS), (model.users, model.businesses)
    ):
        lookup = offsets.select(join_key, F.col("offset").alias(f"{join_key}_offset"))
        scored = Salt.measure(pairs, join_key).join(
            scored, lookup, spread_by=other_key, how="left"
        )
    user_offset = F.col("user_id_offset")
    business_offset = F.col("business_id_offset")
    return scored.select(
        *pairs.columns,
        (user_offset.isNull() | business_offset.isNull()).alias("is_cold"),
        clip_to_scale(
            model.mean + F.zeroifnull(user_offset) + F.zeroifnull(business_offset)
        ).alias("predicted_stars"),
    )


def predict_held_out_ratings(
    reviews: DataFrame, held_out: Column, iterations: int = 3, shrinkage: float = 3.0
) -> DataFrame:
    """Return predictions and ``actual_stars`` for held-out user-business pairs, training on the remaining rows."""
    held_out = held_out.eqNullSafe(True)
    actual = (
        filter_valid_ratings(reviews)
        .filter(held_out)
        .groupBy(PAIR_KEYS)
        .agg(F.avg("stars").alias("actual_stars"))
    )
    return predict_ratings(
        fit_bias_model(reviews.filter(~held_out), iterations, shrinkage), actual
    )
