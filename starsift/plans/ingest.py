"""Queries for ingestion, data quality checks, merges, exports and table layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics import deliveries, quality
from starsift.jobs import balanced_layout, export, load, merge, refresh
from starsift.plans import sql_terms as sql
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import Tables

_FIELDS = "review_id, user_id, business_id, stars, date, text"


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review dump into a typed table partitioned by year, quarantining malformed lines."""
    return load.load_reviews(
        Tables(spark, data_dir).review_lines, scratch_path(spark, "reviews")
    ).table


LOAD_REVIEWS_SQL = f"SELECT line_id, {_FIELDS}, {sql.REVIEW_YEAR} AS review_year FROM {sql.DUMP_REVIEWS}"


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business dump into a typed table, quarantining malformed lines."""
    return load.load_businesses(
        Tables(spark, data_dir).business_lines, scratch_path(spark, "businesses")
    ).table


LOAD_BUSINESSES_SQL = (
    f"SELECT line_id, business_id, name, city, categories FROM {sql.DUMP_BUSINESSES}"
)


def audit_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file of both dumps for malformed lines and missing required fields."""
    tables = Tables(spark, data_dir)
    review_audit = quality.audit_review_lines(tables.review_lines).select(
        F.lit("review_lines").alias("source"), "*"
    )
    return review_audit.union(
        quality.audit_business_lines(tables.business_lines).select(
            F.lit("business_lines"), "*"
        )
    )


AUDIT_INPUT_LINES_SQL = f"""
WITH checked AS (
    SELECT 'review_lines' AS source, file_name, line_id, status,
           [if(coalesce(business_id, '') = '', 'no_business_id', NULL), if(user_id IS NULL, 'no_user_id', NULL),
            if(date IS NULL, 'no_date', NULL), if(text IS NULL, 'no_text', NULL),
            if(stars IS NULL, 'bad_stars', NULL)] AS checks
    FROM {sql.REVIEW_RECORDS}
    UNION ALL
    SELECT 'business_lines', file_name, line_id, status,
           [if(coalesce(business_id, '') = '', 'no_business_id', NULL), if(categories IS NULL, 'no_categories', NULL)]
    FROM {sql.BUSINESS_RECORDS})
SELECT source, file_name, finding, count(*) AS n_lines, min(line_id) AS first_line_id
FROM (SELECT *, unnest(CASE WHEN status <> 'parsed' THEN [status] WHEN list_count(checks) = 0 THEN ['ok']
                            ELSE list_distinct(checks) END) AS finding FROM checked)
GROUP BY ALL"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviews dropped or duplicated by the category join, and businesses with no reviews."""
    tables = Tables(spark, data_dir)
    return quality.join_coverage(tables.reviews, tables.businesses)


JOIN_COVERAGE_SQL = f"""
WITH counts AS (
    SELECT id AS business_id,
           (SELECT count(*) FROM reviews r WHERE r.business_id IS NOT DISTINCT FROM id) AS n_reviews,
           (SELECT count(*) FROM businesses b WHERE b.business_id IS NOT DISTINCT FROM id) AS n_listings,
           (SELECT count(*) FROM {sql.items()} i WHERE i.business_id IS NOT DISTINCT FROM id) AS n_items
    FROM (SELECT business_id AS id FROM reviews UNION SELECT business_id FROM businesses))
SELECT *, n_reviews * n_items AS n_pairs,
       CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_reviews = 0 THEN 'unreviewed'
            WHEN n_items = 0 THEN 'uncategorized' WHEN n_listings > 1 THEN 'listed_repeatedly' ELSE 'ok' END AS status
FROM counts"""


def business_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map padded, lowercased or truncated business IDs to listed businesses to recover unmatched reviews."""
    tables = Tables(spark, data_dir)
    return quality.business_id_repairs(tables.reviews, tables.businesses)


BUSINESS_ID_REPAIRS_SQL = f"""
WITH unlisted AS (SELECT business_id, {sql.lowercase(sql.strip_whitespace("business_id"))} AS plain, count(*) AS n_reviews
                  FROM reviews ANTI JOIN businesses USING (business_id) GROUP BY ALL),
     listed AS (SELECT DISTINCT business_id AS id, {sql.lowercase(sql.strip_whitespace("id"))} AS whole FROM businesses)
SELECT business_id, min(id) AS listed_id, n_reviews
FROM unlisted JOIN listed ON starts_with(whole, plain) WHERE length(plain) >= 8 GROUP BY ALL HAVING count(*) = 1"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving reviews at each delay threshold, from one hour to one year after they were written."""
    return deliveries.arrival_delays(Tables(spark, data_dir).reviews)


ARRIVAL_DELAYS_SQL = f"""
WITH dated AS (SELECT received_at, {sql.WRITTEN_AT} AS written_at FROM reviews WHERE written_at IS NOT NULL)
SELECT limit_hours, (SELECT count(*) FROM dated WHERE received_at > written_at + to_hours(limit_hours)) AS n_late,
       (SELECT avg((received_at > written_at + to_hours(limit_hours))::INT) FROM dated) AS late_share
FROM unnest([1, 6, 24, 168, 720, 8760]) limits(limit_hours)"""


def review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edited reviews by original and current rating, including how many changed text or business."""
    return deliveries.review_edits(Tables(spark, data_dir).reviews)


REVIEW_EDITS_SQL = f"""
WITH originals AS (
    FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {sql.LATEST_FIRST_ORDER})
                         = count(*) OVER (PARTITION BY review_id))
SELECT if(isfinite(o.stars), o.stars, NULL) AS first_stars, if(isfinite(c.stars), c.stars, NULL) AS current_stars,
       count(*) AS n_reviews, count(*) FILTER (o.text IS DISTINCT FROM c.text) AS n_rewritten,
       count(*) FILTER (o.business_id IS DISTINCT FROM c.business_id) AS n_moved
FROM originals o JOIN {sql.CURRENT_REVIEWS} c USING (review_id)
WHERE (o.stars, o.text, o.business_id) IS DISTINCT FROM (c.stars, c.text, c.business_id) GROUP BY ALL"""


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews and store the latest version of each, so reports don't double-count them."""
    return merge.store_current_reviews(
        Tables(spark, data_dir).reviews, scratch_path(spark, "current-reviews")
    )


CURRENT_REVIEWS_SQL = (
    f"SELECT {_FIELDS}, received_at, n_deliveries FROM {sql.CURRENT_REVIEWS}"
)


def merge_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current reviews, then upsert the newer dump into that table."""
    tables = Tables(spark, data_dir)
    table_path = scratch_path(spark, "current-reviews")
    merge.store_current_reviews(tables.reviews, table_path)
    return merge.merge_review_dump(tables.review_lines, table_path)


MERGE_REVIEW_DUMP_SQL = f"""
WITH stored AS (SELECT {_FIELDS} FROM {sql.CURRENT_REVIEWS}),
     dump AS (SELECT DISTINCT ON (review_id) {_FIELDS} FROM {sql.DUMP_REVIEWS}
              WHERE review_id IS NOT NULL ORDER BY line_id DESC)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN dump USING (review_id)
UNION ALL SELECT *, 'inserted' FROM dump ANTI JOIN stored USING (review_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM dump INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM dump EXCEPT FROM stored) SEMI JOIN stored USING (review_id)"""


def merge_business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the categories of each business, merge the newer dump and report the changes."""
    tables = Tables(spark, data_dir)
    table_path = scratch_path(spark, "business-categories")
    merge.store_business_categories(tables.businesses, table_path)
    return merge.merge_business_dump(tables.business_lines, table_path)


MERGE_BUSINESS_CATEGORIES_SQL = f"""
WITH earlier AS {sql.category_sets()},
     later AS (FROM earlier ANTI JOIN {sql.DUMP_BUSINESSES} USING (business_id)
               UNION FROM {sql.category_sets(sql.DUMP_BUSINESSES)})
SELECT *, 'kept' AS outcome FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""


def refresh_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store category ratings for the existing reviews, then refresh them incrementally from the dump files."""
    tables = Tables(spark, data_dir)
    ratings_path = scratch_path(spark, "category-ratings")
    refresh.store_category_ratings(tables.reviews, tables.businesses, ratings_path)
    refresh.add_review_files(tables.review_lines, tables.businesses, ratings_path)
    return refresh.read_category_ratings(spark, ratings_path)


REFRESH_CATEGORY_RATINGS_SQL = f"""
WITH all_reviews AS (SELECT business_id, stars, false AS is_new FROM reviews
                     UNION ALL SELECT business_id, stars, true FROM {sql.DUMP_REVIEWS})
SELECT category, count(*) AS n_ratings, count(*) FILTER (is_new) AS n_new, avg(stars) AS mean_stars
FROM {sql.rating_pairs("all_reviews")} GROUP BY ALL"""


def export_year_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2018 reviews as JSON Lines files and read them back."""
    output_path = scratch_path(spark, "export")
    export.export_year(Tables(spark, data_dir).reviews_of_year(2018), 2018, output_path)
    return export.read_export(spark, output_path)


EXPORT_YEAR_REVIEWS_SQL = f"SELECT {_FIELDS} FROM reviews WHERE left(date, 4) = '2018'"


def balanced_review_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews to 30 balanced partitions and return each business's partition assignments."""
    layout = balanced_layout.write_balanced_layout(
        Tables(spark, data_dir).reviews, scratch_path(spark, "layout"), 30
    )
    return balanced_layout.describe_layout(layout)
