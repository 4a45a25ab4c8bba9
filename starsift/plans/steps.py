"""Queries that expose the intermediate results of the three reports, for tracing how a metric is computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics.businesses import business_review_counts
from starsift.functions import text
from starsift.functions.hashing import middle_char_hash
from starsift.operators import categories, partitions, words
from starsift.plans import sql_terms as sql
from starsift.sources.lines import read_numbered_lines
from starsift.sources.records import parse_businesses, parse_reviews
from starsift.sources.tables import Tables


def scan_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields and parse status for each line of the review dump."""
    return parse_reviews(
        read_numbered_lines(spark, Tables(spark, data_dir).path("review_lines"))
    ).drop("line")


SCAN_REVIEWS_JSONL_SQL = f"""
SELECT line_id, file_name, status, review_id, user_id, business_id, stars, date, text FROM {sql.REVIEW_RECORDS}"""


def scan_businesses_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields and parse status for each line of the business dump."""
    return parse_businesses(
        read_numbered_lines(spark, Tables(spark, data_dir).path("business_lines"))
    ).drop("line")


SCAN_BUSINESSES_JSONL_SQL = f"SELECT * FROM {sql.BUSINESS_RECORDS}"


def scrub_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each non-letter character in the review text with a space."""
    return Tables(spark, data_dir).reviews.select(
        "review_id", text.replace_non_letters("text").alias("letters")
    )


SCRUB_NON_LETTERS_SQL = (
    r"SELECT review_id, regexp_replace(text, '\PL', ' ', 'g') AS letters FROM reviews"
)


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token counted by the review summary, with its review ID."""
    tables = Tables(spark, data_dir)
    return words.explode_filtered_words(
        tables.spread_reviews, tables.stopwords, "review_id"
    )


EXPLODE_WORDS_SQL = f"SELECT word, review_id FROM {sql.filtered_words()}"


def join_reviews_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and star sum per business and category."""
    tables = Tables(spark, data_dir)
    totals = categories.star_totals(tables.reviews)
    category_items = categories.explode_categories(tables.businesses)
    return categories.join_categories(totals, category_items).select(
        "business_id", "category", "n_ratings", "star_sum"
    )


JOIN_REVIEWS_CATEGORIES_SQL = f"""
SELECT business_id, category, count(*) AS n_ratings, sum(stars) AS star_sum FROM {sql.rating_pairs()} GROUP BY ALL"""


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's review count, custom hash and Spark partition ID, using 30 partitions."""
    counts = partitions.partition_by_key(
        business_review_counts(Tables(spark, data_dir).reviews), "business_id", 30
    )
    return counts.withColumns(
        {
            "hash": middle_char_hash("business_id"),
            "partition_id": F.spark_partition_id(),
        }
    )


PARTITION_BY_KEY_SQL = f"""
SELECT business_id, count(*) AS n_reviews, {sql.CUSTOM_HASH} AS hash, hash % 30 AS partition_id
FROM reviews GROUP BY business_id"""
