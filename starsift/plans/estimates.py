"""Approximate queries that trade a small, stated error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import estimates
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import Tables


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one compact sketch per year, then use the sketches to estimate distinct users for any year range."""
    sketch_path = scratch_path(spark, "user-sketches")
    estimates.store_yearly_user_sketches(Tables(spark, data_dir).reviews, sketch_path)
    return estimates.reviewers_per_year_span(spark, sketch_path)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category."""
    tables = Tables(spark, data_dir)
    return estimates.category_reach(tables.reviews, tables.businesses)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.2% of all occurrences, using bounded memory."""
    tables = Tables(spark, data_dir)
    return estimates.frequent_words(tables.spread_reviews, tables.stopwords)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles for each star rating."""
    return estimates.review_length_quantiles(Tables(spark, data_dir).spread_reviews)


def approx_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category ratings from a 10% random sample of reviews."""
    tables = Tables(spark, data_dir)
    return estimates.sampled_category_ratings(
        tables.reviews, tables.businesses, fraction=0.1, seed=1
    )
