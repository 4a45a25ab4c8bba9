"""Approximate aggregations using sketches and sampling, for queries whose exact result needs a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.functions.ratings import is_whole
from starsift.functions.text import count_words
from starsift.operators.categories import (
    business_categories,
    explode_categories,
    category_means,
    star_totals,
)
from starsift.operators.visits import filter_non_null_ids
from starsift.operators.words import explode_filtered_words
from starsift.sources.versions import VersionedOutput

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 1_024
_YEAR_SKETCH_SCHEMA = "review_year string, n_reviews bigint, users binary"


def store_yearly_user_sketches(reviews: DataFrame, output_path: str) -> None:
    """Publish a review count and a HyperLogLog sketch of non-null user ids for each year."""
    user_years = reviews.select(
        review_year("date").alias("review_year"), "user_id"
    ).dropna()
    sketches = (
        _with_merge_group(user_years)
        .groupBy("review_year", "merge_group")
        .agg(F.count("*").alias("n_reviews"), _user_sketch().alias("users"))
        .groupBy("review_year")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_union_agg("users").alias("users"),
        )
    )
    with VersionedOutput(reviews.sparkSession, output_path).publish() as version_dir:
        sketches.write.parquet(f"{version_dir}/sketches")


def reviewers_per_year_span(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Return exact review counts and approximate distinct users per year range, using only the stored sketches."""
    sketches = VersionedOutput(spark, sketch_path).read("sketches", _YEAR_SKETCH_SCHEMA)
    # The list is bounded: there are at most 10,000 four-digit years.
    years = sketches.agg(F.collect_list("review_year")).scalar()
    span_window = Window.partitionBy("from_year").orderBy("to_year")
    return (
        sketches.select(
            F.explode(years).alias("from_year"),
            F.col("review_year").alias("to_year"),
            "*",
        )
        .filter(F.col("from_year") <= F.col("to_year"))
        .select(
            "from_year",
            "to_year",
            F.sum("n_reviews").over(span_window).alias("n_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("users").over(span_window)).alias(
                "n_reviewers"
            ),
        )
    )


def category_reach(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count reviewed businesses and estimate distinct reviewers per category.

    One sketch is built per business and then merged, which avoids duplicating reviews for each category.
    """
    sketches = (
        filter_non_null_ids(reviews)
        .groupBy("business_id")
        .agg(_user_sketch().alias("users"))
    )
    return (
        sketches.join(business_categories(businesses), "business_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_businesses"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_reviewers"),
        )
    )


def frequent_words(
    reviews: DataFrame, stopwords: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find words that make up at least ``min_share`` of all words, using fixed-size frequent-items sketches.

    Words below half that share are never returned. The sketch error is at most 2.7 / max_tracked of the total,
    under a tenth of ``min_share``, and the threshold is set halfway between the two bounds.
    """
    threshold = 0.75 * min_share
    max_results = math.ceil(2 / min_share)
    max_tracked = math.ceil(32 / min_share)
    merged_sketch = (
        _with_merge_group(explode_filtered_words(reviews, stopwords))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # The combiner fails on empty partitions. Grouping by a constant ensures it never receives one.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("n").alias("total_words"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
    )
    candidates = merged_sketch.select(F.inline("top").alias("word", "n"), "total_words")
    return candidates.filter(F.col("n") >= threshold * F.col("total_words"))


def review_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of review length in words for each whole-star rating.

    Lengths are small integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        reviews.filter(is_whole("stars") & F.isnotnull("text"))
        .groupBy(
            F.col("stars").cast("int").alias("stars"),
            count_words("text").alias("n_words"),
        )
        .count()
    )
    rating_window = Window.partitionBy("stars")
    return (
        histogram.withColumn("n_reviews", F.sum("count").over(rating_window))
        .withColumn(
            "n_no_longer", F.sum("count").over(rating_window.orderBy("n_words"))
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("n_no_longer") >= F.col("pct") * F.col("n_reviews"))
        .groupBy("stars", "pct", "n_reviews")
        .agg(F.min("n_words").alias("n_words"))
    )


def sampled_category_ratings(
    reviews: DataFrame, businesses: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Estimate category ratings from a Bernoulli sample that includes each review with probability ``fraction``."""
    sample = reviews.select("business_id", "stars").sample(fraction, seed)
    return category_means(
        star_totals(sample), explode_categories(businesses)
    ).withColumnRenamed("n_ratings", "n_sampled")


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a key for two-stage merging, since large inputs yield too many per-task sketches for one task to merge."""
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _user_sketch() -> Column:
    # Hash the ids first: the sketch ignores the empty string, which is a valid user id.
    return F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS)
