"""Join reviews to the categories of their businesses.

There are two views of a business's categories. Ratings use :func:`explode_categories`, which keeps duplicate and
empty items. Rankings and models use :func:`business_categories`, which drops both.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName
from starsift.functions.categories import split_categories
from starsift.functions.ratings import is_finite


def explode_categories(
    businesses: DataFrame,
    *extra_columns: ColumnOrName,
    split: Callable[[str], Column] = split_categories
) -> DataFrame:
    """Return one row per listing and item, with ``business_id``, a 1-based ``position`` and ``category``.

    Listings with null categories are dropped.
    """
    exploded = businesses.filter(F.col("categories").isNotNull()).select(
        "business_id",
        *extra_columns,
        F.posexplode(split("categories")).alias("position", "category")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def business_categories(businesses: DataFrame) -> DataFrame:
    """Return the distinct non-empty categories of each non-null ``business_id`` across all its listings."""
    exploded = explode_categories(businesses.filter(F.col("business_id").isNotNull()))
    return (
        exploded.filter(F.col("category") != "")
        .select("business_id", "category")
        .distinct()
    )


def star_totals(reviews: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate finite star ratings into ``n_ratings`` and ``star_sum`` per business and any extra grouping keys."""
    return (
        reviews.filter(is_finite("stars"))
        .groupBy("business_id", *by)
        .agg(F.count("*").alias("n_ratings"), F.sum("stars").alias("star_sum"))
    )


def join_categories(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Join :func:`star_totals` to :func:`explode_categories` on business ID, using null-safe equality.

    A business's totals are multiplied by the number of times it lists the category, which accounts for every
    review-category pair without materializing them. Both sides are pre-aggregated to avoid skew, so a business
    with a third of all reviews or listings costs no more than any other.
    """
    keys = [column for column in categories.columns if column != "position"]
    category_counts = (
        categories.groupBy(keys)
        .agg(F.count("*").alias("times"))
        .withColumnRenamed("business_id", "listed_id")
    )
    return (
        totals.join(
            category_counts, F.col("business_id").eqNullSafe(F.col("listed_id"))
        )
        .withColumns(
            {name: F.col(name) * F.col("times") for name in ("n_ratings", "star_sum")}
        )
        .drop("listed_id", "times")
    )


def category_means(
    totals: DataFrame, categories: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_ratings`` and unrounded ``mean_stars`` per category, weighting all review-category pairs equally."""
    return (
        join_categories(totals, categories)
        .groupBy(*by, "category")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("star_sum") / F.sum("n_ratings")).alias("mean_stars"),
        )
    )
