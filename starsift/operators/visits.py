"""Aggregate reviews into user-business pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["user_id", "business_id"]


def filter_non_null_ids(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null ``user_id`` and ``business_id``. Empty strings are valid IDs."""
    return reviews.filter(F.isnotnull("user_id") & F.isnotnull("business_id"))


def count_reviews_per_pair(reviews: DataFrame) -> DataFrame:
    """Count reviews per user-business pair as ``n_reviews``, excluding null IDs."""
    return (
        filter_non_null_ids(reviews)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("n_reviews"))
    )


def distinct_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs in ``reviews``, excluding null IDs."""
    return filter_non_null_ids(reviews).select(PAIR_KEYS).distinct()
