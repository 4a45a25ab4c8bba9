"""Ratings and rankings by category."""

import math
from statistics import NormalDist

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.functions.ratings import is_finite
from starsift.functions.text import strip_white_space
from starsift.operators.categories import (
    business_categories,
    explode_categories,
    category_means,
    join_categories,
    star_totals,
)
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import ranking_order, top_k, with_position
from starsift.operators.salting import salted_join
from starsift.operators.visits import count_reviews_per_pair
from starsift.sources.scratch import materialize, materialize_and_measure

_Z_95 = NormalDist().inv_cdf(0.975)
# The 97.5% quantile of Student's t: tabulated for 1 to 3 degrees of freedom, then a series expansion in 1 / dof.
_T_95 = (12.706204736, 4.302652730, 3.182446305)
_T_95_SERIES = (_Z_95, 2.3723, 2.8225, 2.5558, 1.5895)


def category_rating_weights(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each category's mean over ratings and over businesses, and its largest business's share of ratings.

    If the two means differ and that share is high, a single business dominates the category's rating.
    """
    totals = star_totals(reviews).withColumn(
        "own_mean", F.col("star_sum") / F.col("n_ratings")
    )
    n_ratings = F.sum("n_ratings")
    return (
        join_categories(totals, explode_categories(businesses))
        .groupBy("category")
        .agg(
            n_ratings.alias("n_ratings"),
            F.count("*").alias("n_businesses"),
            (F.sum("star_sum") / n_ratings).alias("mean_stars"),
            F.avg("own_mean").alias("business_mean_stars"),
            (F.max("n_ratings") / n_ratings).alias("largest_share"),
        )
    )


def category_rating_margins(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each category's mean rating and 95% margin of error, to distinguish real differences from noise.

    Ratings of one business are not independent, so the standard error is clustered by business and multiplied by the t
    critical value for the business count. A few businesses can agree by chance, so ``margin`` has a lower bound based
    on the pooled within-business variance. It is rounded to three decimals, and is null for a single business.
    """
    stars = F.col("stars")
    totals, pooled = materialize_and_measure(
        reviews.filter(is_finite(stars))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum(stars).alias("star_sum"),
            F.var_pop(stars).alias("variance"),
        ),
        variance=F.try_divide(
            F.sum(F.col("variance") * F.col("n_ratings")), F.sum(F.col("n_ratings") - 1)
        ),
    )
    min_margin = _Z_95 * F.sqrt((pooled["variance"] or 0.0) / F.sum("n_ratings"))
    mean = F.sum("star_sum") / F.sum("n_ratings")
    # Variance of star_sum - mean * n_ratings across businesses, expanded so it can be computed in a single pass.
    covariance = F.covar_samp("star_sum", "n_ratings")
    residual_variance = (
        F.variance("star_sum")
        - 2 * mean * covariance
        + mean**2 * F.variance("n_ratings")
    )
    standard_error = F.sqrt(F.count("*") * F.abs(residual_variance)) / F.sum(
        "n_ratings"
    )
    margin = F.when(
        F.count("*") > 1,
        F.greatest(_t_critical_95(F.count("*") - 1) * standard_error, min_margin),
    )
    return (
        join_categories(totals.drop("variance"), explode_categories(businesses))
        .groupBy("category")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count("*").alias("n_businesses"),
            mean.alias("mean_stars"),
            F.round(margin, 3).alias("margin"),
        )
    )


def _t_critical_95(dof: Column) -> Column:
    series = sum(
        coefficient / dof**power for power, coefficient in enumerate(_T_95_SERIES)
    )
    return F.when(dof > len(_T_95), series).otherwise(
        F.get(F.lit(list(_T_95)), (dof - 1).cast("int"))
    )


def category_ratings_by_year(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each category's mean rating and rank per year, with its mean for the previous calendar year."""
    with_year = reviews.withColumn("review_year", review_year("date")).dropna(
        subset=["review_year"]
    )
    means = category_means(
        star_totals(with_year, "review_year"),
        explode_categories(businesses),
        by=["review_year"],
    )
    ranked = with_position(
        means, ranking_order("mean_stars", "category"), within=["review_year"]
    )
    prev_year_window = (
        Window.partitionBy("category")
        .orderBy(F.col("review_year").cast("int"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            "position": F.col("position").cast("int"),
            "previous_mean_stars": F.max("mean_stars").over(prev_year_window),
        }
    )


def top_categories_per_city(
    reviews: DataFrame, businesses: DataFrame, k: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the top ``k`` categories per city by mean rating. City names are trimmed and lowercased."""
    with_city = businesses.withColumn(
        "city", F.lower(strip_white_space("city"))
    ).filter(F.col("city") != "")
    means = category_means(
        star_totals(reviews), explode_categories(with_city, "city"), by=["city"]
    )
    top = top_k(
        means.filter(F.col("n_ratings") >= min_ratings),
        k,
        ranking_order("mean_stars", "category"),
        within=["city"],
    )
    return top.select("city", "position", "category", "n_ratings", "mean_stars")


def top_businesses_per_category(
    reviews: DataFrame, businesses: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the top ``k`` businesses per category by mean rating, among those with at least ``min_ratings``."""
    ratings = (
        star_totals(reviews)
        .filter(F.col("n_ratings") >= min_ratings)
        .withColumn("mean_stars", F.col("star_sum") / F.col("n_ratings"))
        .join(business_categories(businesses), "business_id")
    )
    top = top_k(
        ratings, k, ranking_order("mean_stars", "business_id"), within=["category"]
    )
    return top.select("category", "position", "business_id", "n_ratings", "mean_stars")


def top_reviewers_per_category(
    reviews: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` users per category by review count, with the number of its businesses they reviewed."""
    categories = business_categories(businesses)
    counts = count_reviews_per_pair(reviews).withColumnRenamed("n_reviews", "n")
    candidates = FanOut.measure(categories, reviews, "business_id").contenders(
        categories, counts, "category", "user_id", k
    )
    top = top_k(candidates, k, ranking_order("n", "user_id"), within=["category"])
    return top.select(
        "category",
        "position",
        "user_id",
        F.col("n").alias("n_reviews"),
        F.col("n_keys").alias("n_businesses"),
    )


def frequent_category_itemsets(
    businesses: DataFrame, min_businesses: int = 4, support_divisor: int = 500
) -> DataFrame:
    """Mine frequent category itemsets of any size using parallel FP-growth.

    An itemset is frequent if it occurs in at least ``min_businesses`` businesses and has a support of at least
    ``1 / support_divisor`` among businesses with any category.
    """
    categories = materialize(business_categories(businesses))
    n_businesses = categories.select("business_id").distinct().count()
    min_count = max(min_businesses, math.ceil(n_businesses / support_divisor))

    # Pruning infrequent categories bounds the basket size, regardless of how many listings a business has.
    frequent_categories = (
        categories.groupBy("category").count().filter(F.col("count") >= min_count)
    )
    pruned = salted_join(
        categories, frequent_categories, "category", spread_by="business_id"
    )
    baskets, metrics = materialize_and_measure(
        pruned.groupBy("business_id").agg(F.collect_list("category").alias("items")),
        n=F.count("*"),
    )
    # MLlib converts support back to a count with ceil(); subtracting 0.5 guards against floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(metrics["n"], 1))
    parallelism = businesses.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=parallelism)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        F.array_join(F.sort_array("items"), ", ").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_businesses"),
        F.try_divide("freq", F.lit(n_businesses)).alias("support"),
    )
