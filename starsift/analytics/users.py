"""Reviewer rankings, profiles and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.functions.ratings import finite_or_null
from starsift.operators.categories import business_categories
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import ranking_order, top_k, with_position
from starsift.operators.visits import count_reviews_per_pair
from starsift.sources.scratch import materialize


def user_review_counts(reviews: DataFrame) -> DataFrame:
    """Return ``n_reviews`` per ``user_id``. Null ids form a single group."""
    return reviews.groupBy("user_id").agg(F.count("*").alias("n_reviews"))


def reviewer_ranking(reviews: DataFrame) -> DataFrame:
    """Rank all users by review count. ``running_reviews`` is the cumulative review count in rank order."""
    ranked = with_position(
        user_review_counts(reviews),
        ranking_order("n_reviews", "user_id"),
        running={"running_reviews": "n_reviews"},
    )
    return ranked.select("position", "user_id", "n_reviews", "running_reviews")


def top_businesses_per_user(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` businesses per user by review count."""
    top = top_k(
        count_reviews_per_pair(reviews),
        k,
        ranking_order("n_reviews", "business_id"),
        within=["user_id"],
    )
    return top.select("user_id", "position", "business_id", "n_reviews")


def reviewer_profiles(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per non-null user id with activity counts, mean rating and most-reviewed category."""
    stars = finite_or_null("stars")
    user_business_totals = materialize(
        reviews.dropna(subset=["user_id"])
        .groupBy("user_id", "business_id")
        .agg(
            F.count("*").alias("n"),
            F.count(stars).alias("n_ratings"),
            F.sum(stars).alias("star_sum"),
        )
    )
    activity = user_business_totals.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.count("business_id").alias("n_businesses"),
        F.try_divide(F.sum("star_sum"), F.sum("n_ratings")).alias("mean_stars"),
    )
    categories = business_categories(businesses)
    category_stats = (
        FanOut.measure(user_business_totals, categories, "business_id")
        .contenders(user_business_totals, categories, "user_id", "category", k=1)
        .groupBy("user_id")
        .agg(
            F.sum("n_items").alias("n_categories"),
            F.min_by("category", F.struct(-F.col("n"), "category")).alias(
                "top_category"
            ),
            F.max("n").alias("top_category_reviews"),
        )
    )
    return activity.join(category_stats, "user_id", "left").fillna(
        0, ["n_categories", "top_category_reviews"]
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute yearly active users and retention, with users grouped into cohorts by first review year.

    Partitions of both windows contain at most one row per four-digit year.
    """
    active_years = (
        reviews.select("user_id", review_year("date").alias("review_year"))
        .dropna()
        .groupBy("user_id", "review_year")
        .agg(F.count("*").alias("n"))
    )
    cohort_size = F.max("n_reviewers").over(Window.partitionBy("cohort_year"))
    return (
        active_years.withColumn(
            "cohort_year", F.min("review_year").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_year", "review_year")
        .agg(F.count("*").alias("n_reviewers"), F.sum("n").alias("n_reviews"))
        .withColumn("retention", F.col("n_reviewers") / cohort_size)
    )
