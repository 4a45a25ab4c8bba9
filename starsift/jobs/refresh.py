"""Incrementally update category ratings from new review files, without reprocessing old reviews.

The stored state is a running sum and count per category. Processed file names are published atomically
with the totals that include them, so an interrupted run neither skips nor double-counts a file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.ratings import finite_or_null
from starsift.operators.categories import (
    explode_categories,
    join_categories,
    star_totals,
)
from starsift.sources.records import parse_reviews
from starsift.sources.scratch import materialize, release
from starsift.sources.tables import create_small_table
from starsift.sources.versions import VersionedOutput

_TOTALS = ("n_ratings", "n_new", "star_sum")
_TOTALS_SCHEMA = "category string, n_ratings bigint, n_new bigint, star_sum double"
_APPLIED_SCHEMA = "file_name string"


def store_category_ratings(
    reviews: DataFrame, businesses: DataFrame, ratings_path: str
) -> None:
    """Rebuild the stored ratings from typed reviews, with no files marked as processed."""
    spark = reviews.sparkSession
    joined_df = join_categories(star_totals(reviews), explode_categories(businesses))
    empty_files_df = create_small_table(spark, _APPLIED_SCHEMA, [])
    _publish_totals(
        VersionedOutput(spark, ratings_path),
        joined_df.withColumn("n_new", F.lit(0)),
        empty_files_df,
    )


def add_review_files(
    lines: DataFrame, businesses: DataFrame, ratings_path: str
) -> None:
    """Merge raw review lines into the stored ratings, reading each new file once and skipping processed files.

    Processed file names (one per file, as in Spark's own file listing) become a filter pushed down to the scan.
    It prunes text files from the listing, or enables row group skipping when the lines come from a table.
    """
    output = VersionedOutput(lines.sparkSession, ratings_path)
    processed_files = output.read("applied_files", _APPLIED_SCHEMA)
    new_lines = lines.filter(
        ~F.col("file_name").isin([name for (name,) in processed_files.collect()])
    )

    stars = finite_or_null("stars")
    is_file_row = F.isnotnull("file_name")
    aggregated_df = materialize(
        parse_reviews(new_lines, ["business_id", "stars"])
        .groupingSets([["file_name"], ["business_id"]], "file_name", "business_id")
        .agg(F.count(stars).alias("n_ratings"), F.sum(stars).alias("star_sum"))
    )
    joined_df = join_categories(
        aggregated_df.filter(~is_file_row & (F.col("n_ratings") > 0)),
        explode_categories(businesses),
    )
    increments = joined_df.withColumn("n_new", F.col("n_ratings")).select(
        "category", *_TOTALS
    )
    totals = output.read("totals", _TOTALS_SCHEMA).unionByName(increments)
    _publish_totals(
        output,
        totals,
        processed_files.union(aggregated_df.filter(is_file_row).select("file_name")),
    )
    release(aggregated_df)


def read_category_ratings(spark: SparkSession, ratings_path: str) -> DataFrame:
    """Return ``n_ratings``, ``mean_stars`` and ``n_new`` (the number of incrementally added ratings) per category."""
    totals = VersionedOutput(spark, ratings_path).read("totals", _TOTALS_SCHEMA)
    return totals.select(
        "category",
        "n_ratings",
        "n_new",
        (F.col("star_sum") / F.col("n_ratings")).alias("mean_stars"),
    )


def _publish_totals(
    output: VersionedOutput, totals: DataFrame, processed_files: DataFrame
) -> None:
    with output.publish() as version_dir:
        totals.groupBy("category").agg(
            *(F.sum(name).alias(name) for name in _TOTALS)
        ).write.parquet(f"{version_dir}/totals")
        processed_files.write.parquet(f"{version_dir}/applied_files")
