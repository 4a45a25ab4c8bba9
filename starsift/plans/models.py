"""Queries that train a model. Predictive queries use a holdout set so their accuracy can be evaluated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import in_year
from starsift.models import category_suggestions, offsets, recommend, word_similarity
from starsift.models.segments import rating_segments
from starsift.models.text_rating import predict_held_out_stars
from starsift.models.topics import business_topics
from starsift.sources.tables import Tables

HELD_OUT_YEAR = 2019


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business ratings adjusted for user bias and low review counts."""
    return offsets.bias_adjusted_ratings(Tables(spark, data_dir).reviews)


def predict_stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on review text and predict stars for the held-out 2019 reviews and unrated reviews."""
    tables = Tables(spark, data_dir)
    return predict_held_out_stars(
        tables.spread_reviews, tables.stopwords, in_year("date", HELD_OUT_YEAR)
    )


def predict_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating for each user-business pair reviewed in 2019, training on the other years."""
    return offsets.predict_held_out_ratings(
        Tables(spark, data_dir).reviews, in_year("date", HELD_OUT_YEAR)
    )


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new businesses per user, excluding the 2019 reviews from training."""
    is_held_out = in_year("date", HELD_OUT_YEAR).eqNullSafe(True)
    return recommend.recommend_businesses(
        Tables(spark, data_dir).reviews.filter(~is_held_out)
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorized business and for a holdout set (IDs starting with a digit)."""
    tables = Tables(spark, data_dir)
    is_held_out = F.col("business_id").rlike(r"\A\d")
    return category_suggestions.suggest_categories(
        tables.spread_reviews, tables.businesses, is_held_out
    )


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into five segments by rating behaviour, ordered from lowest to highest ratings."""
    return rating_segments(Tables(spark, data_dir).reviews)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the reviews and return each topic's top terms and its weight per business."""
    tables = Tables(spark, data_dir)
    return business_topics(tables.spread_reviews, tables.stopwords)


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent words that appear in similar contexts into groups of near-synonyms."""
    tables = Tables(spark, data_dir)
    return word_similarity.related_words(tables.spread_reviews, tables.stopwords)
