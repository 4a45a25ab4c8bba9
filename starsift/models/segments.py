"""Cluster users by rating distribution, such as mostly low, mostly high or polarized."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import WHOLE_STARS, is_whole
from starsift.sources.scratch import materialize, materialize_and_measure


def rating_segments(
    reviews: DataFrame, n_segments: int = 5, min_ratings: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each active user a ``segment`` using k-means on their distribution of whole-star ratings.

    Segments are numbered from 0 in ascending order of mean rating. Many users have the same distribution, so
    the model is fitted on the distinct profiles, weighted by user count.
    """
    distribution = F.array(
        *(F.count_if(F.col("stars") == stars) / F.count("*") for stars in WHOLE_STARS)
    )
    users = materialize(
        reviews.filter(F.isnotnull("user_id") & is_whole("stars"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), distribution.alias("profile"))
        .filter(F.col("n_ratings") >= min_ratings)
    )
    profiles, metrics = materialize_and_measure(
        users.groupBy("profile").count(), n=F.count("*")
    )
    if metrics["n"] < 2:
        return users.select("user_id", "n_ratings", F.lit(0).alias("segment"))

    features = array_to_vector(F.col("profile"))
    # MLlib fails with fewer than k distinct initial centers. With few profiles, each init step finds at least one.
    k = min(n_segments, metrics["n"])
    k_means = KMeans(k=k, initSteps=k, weightCol="count", seed=seed, tol=1e-3)
    model = k_means.fit(profiles.withColumn("features", features))
    mean_rating_rank = (
        (np.array(model.clusterCenters()) @ WHOLE_STARS).argsort().argsort()
    )
    segment = F.lit(mean_rating_rank.tolist())[F.col("prediction")].alias("segment")
    return model.transform(users.withColumn("features", features)).select(
        "user_id", "n_ratings", segment
    )
