"""Queries on user activity, business ratings and review volume."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import businesses, users, volumes
from starsift.plans import sql_terms as sql
from starsift.sources.tables import Tables

_PAIR_COUNTS = """(
    SELECT user_id, business_id, count(*) AS n_reviews FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL)"""


def top_users_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users per business by review count."""
    return businesses.top_users_per_business(Tables(spark, data_dir).reviews)


TOP_USERS_PER_BUSINESS_SQL = f"""
SELECT business_id, {sql.position("n_reviews", "user_id", "business_id")}, user_id, n_reviews
FROM {_PAIR_COUNTS} QUALIFY position <= 10"""


def top_businesses_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 businesses per user by review count."""
    return users.top_businesses_per_user(Tables(spark, data_dir).reviews)


TOP_BUSINESSES_PER_USER_SQL = f"""
SELECT user_id, {sql.position("n_reviews", "business_id", "user_id")}, business_id, n_reviews
FROM {_PAIR_COUNTS} QUALIFY position <= 10"""


def review_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of reviews, distinct users and distinct reviewed businesses, per year and overall."""
    return volumes.review_counts_by_year(Tables(spark, data_dir).reviews)


REVIEW_COUNTS_BY_YEAR_SQL = """
SELECT grouping(year_prefix) = 1 AS is_total, year_prefix, count(*) AS n_reviews,
       count(DISTINCT [user_id]) AS n_reviewers, count(DISTINCT [business_id]) AS n_businesses
FROM (SELECT *, left(date, 4) AS year_prefix FROM reviews) GROUP BY ROLLUP (year_prefix)"""


def reviewer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by review count, with a running total for deriving the review share of any top m users."""
    return users.reviewer_ranking(Tables(spark, data_dir).reviews)


REVIEWER_RANKING_SQL = """
SELECT row_number() OVER ranking AS position, *, sum(n_reviews) OVER ranking::BIGINT AS running_reviews
FROM (SELECT user_id, count(*) AS n_reviews FROM reviews GROUP BY ALL)
WINDOW ranking AS (ORDER BY n_reviews DESC, user_id NULLS FIRST)"""


def businesses_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all businesses with more than 35 reviews."""
    return businesses.businesses_above_threshold(Tables(spark, data_dir).reviews, 35)


BUSINESSES_ABOVE_THRESHOLD_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY ALL HAVING n_reviews > 35"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses and users above each review-count threshold, along with their total reviews."""
    return volumes.threshold_sweep(Tables(spark, data_dir).reviews)


THRESHOLD_SWEEP_SQL = """
WITH sizes AS (SELECT 'business' AS kind, count(*) AS n FROM reviews GROUP BY business_id
               UNION ALL SELECT 'user', count(*) FROM reviews GROUP BY user_id)
SELECT kind, threshold, count(*) FILTER (n = threshold) AS n_equal, count(*) FILTER (n > threshold) AS n_above,
       sum(if(n > threshold, n, 0))::BIGINT AS reviews_above
FROM (SELECT DISTINCT kind, n AS threshold FROM sizes) JOIN sizes USING (kind) GROUP BY ALL"""


def partition_skew_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skew of reviews under the custom hash for 8, 30, 64, 200 and 1000 partitions."""
    return volumes.partition_skew(
        Tables(spark, data_dir).reviews, [8, 30, 64, 200, 1000]
    )


PARTITION_SKEW_COMPARISON_SQL = f"""
WITH slots AS (SELECT n_partitions, unnest(range(n_partitions))::INT AS slot
               FROM unnest([8, 30, 64, 200, 1000]) counts(n_partitions)),
     placed AS (SELECT n_partitions, hash % n_partitions AS slot, 1 AS review
                FROM (SELECT {sql.CUSTOM_HASH} AS hash, unnest([8, 30, 64, 200, 1000]) AS n_partitions FROM reviews))
SELECT n_partitions, count(*) FILTER (n = 0)::INT AS n_empty, min(n) AS min_items, max(n) AS max_items,
       first(slot ORDER BY n DESC, slot) AS fullest_partition, max(n) * n_partitions / nullif(sum(n), 0) AS skew
FROM (SELECT n_partitions, slot, count(review) AS n FROM slots LEFT JOIN placed USING (n_partitions, slot) GROUP BY ALL)
GROUP BY n_partitions"""


def business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's review count, distinct users and mean rating, with half-even and half-up rounding."""
    return businesses.business_ratings(Tables(spark, data_dir).reviews)


BUSINESS_RATINGS_SQL = f"""
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
       count(*) FILTER (isfinite(stars)) AS n_ratings, avg(stars) FILTER (isfinite(stars)) AS mean_stars,
       {sql.round_half_even("mean_stars")} AS stars_half_even, {sql.round_half_up("mean_stars")} AS stars_half_up
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id"""


def business_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly, trailing 12-month and cumulative mean ratings."""
    return businesses.business_rating_history(Tables(spark, data_dir).reviews)


BUSINESS_RATING_HISTORY_SQL = f"""
SELECT DISTINCT business_id, left(date, 7) AS review_month,
       count(*) OVER this_month AS n_ratings, avg(stars) OVER this_month AS mean_stars,
       avg(stars) OVER (to_date RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_mean_stars,
       count(*) OVER to_date AS n_to_date, avg(stars) OVER to_date AS mean_to_date
FROM (SELECT *, date_trunc('month', {sql.WRITTEN_AT}) AS month FROM reviews)
WHERE business_id IS NOT NULL AND isfinite(stars) AND month IS NOT NULL
WINDOW this_month AS (PARTITION BY business_id, month), to_date AS (PARTITION BY business_id ORDER BY month)"""


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points where a sustained shift in a business's rating makes its overall mean misleading."""
    return businesses.rating_shifts(Tables(spark, data_dir).reviews)


RATING_SHIFTS_SQL = f"""
WITH rated AS (SELECT business_id, left(date, 7) AS month, stars FROM reviews
               WHERE isfinite(stars) AND {sql.WRITTEN_AT} IS NOT NULL),
splits AS (
    SELECT business_id, from_month,
           count(*) FILTER (month < from_month) AS n_before, avg(stars) FILTER (month < from_month) AS mean_before,
           count(*) FILTER (month >= from_month) AS n_after, avg(stars) FILTER (month >= from_month) AS mean_after,
           round((mean_after - mean_before) ** 2 * n_before * n_after / count(*), 6) AS explained,
           var_pop(stars) AS variance
    FROM (SELECT DISTINCT business_id, month AS from_month FROM rated) JOIN rated USING (business_id)
    GROUP BY business_id, from_month HAVING n_before >= 10 AND n_after >= 10),
best AS (
    SELECT *, count(*) OVER whole AS n_tried, arg_min(mean_before, from_month) OVER whole AS at_first,
           arg_max(mean_after, from_month) OVER whole AS at_last
    FROM splits WINDOW whole AS (PARTITION BY business_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY business_id ORDER BY explained DESC, from_month))
SELECT business_id, from_month, n_before, mean_before, n_after, mean_after FROM best
WHERE abs(mean_after - mean_before) >= 0.75 AND explained >= variance * 2 * ln(n_tried / 0.05)
  AND abs(at_last - mean_after) + 1e-9 < abs(at_last - mean_before)
  AND abs(at_first - mean_before) + 1e-9 < abs(at_first - mean_after)"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a business's daily review count, which may indicate a review campaign."""
    return businesses.review_bursts(Tables(spark, data_dir).reviews)


REVIEW_BURSTS_SQL = f"""
WITH days AS (
    SELECT business_id, ({sql.WRITTEN_AT})::DATE AS review_day,
           count(DISTINCT review_id) AS n_reviews, count(DISTINCT user_id) AS n_reviewers
    FROM reviews WHERE business_id IS NOT NULL AND review_day IS NOT NULL GROUP BY ALL)
SELECT d.business_id, d.review_day, d.n_reviews, coalesce(sum(e.n_reviews), 0)::BIGINT AS n_before, d.n_reviewers
FROM days d LEFT JOIN days e ON d.business_id = e.business_id AND d.review_day - e.review_day BETWEEN 1 AND 28
WHERE d.n_reviews >= 5 GROUP BY d.business_id, d.review_day, d.n_reviews, d.n_reviewers
HAVING 28 * d.n_reviews >= 5 * n_before"""


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user with review activity, mean rating and most reviewed category."""
    tables = Tables(spark, data_dir)
    return users.reviewer_profiles(tables.reviews, tables.businesses)


REVIEWER_PROFILES_SQL = f"""
WITH activity AS (
    SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
           avg(stars) FILTER (isfinite(stars)) AS mean_stars
    FROM reviews WHERE user_id IS NOT NULL GROUP BY ALL),
tastes AS (SELECT user_id, category, count(*) AS n FROM reviews JOIN {sql.category_sets()} USING (business_id)
           GROUP BY ALL)
SELECT activity.*, count(category) AS n_categories, first(category ORDER BY n DESC, category) AS top_category,
       coalesce(max(n), 0) AS top_category_reviews
FROM activity LEFT JOIN tastes USING (user_id) GROUP BY ALL"""


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for user cohorts defined by the year of their first review."""
    return users.reviewer_cohorts(Tables(spark, data_dir).reviews)


REVIEWER_COHORTS_SQL = f"""
WITH dated AS (SELECT user_id, {sql.REVIEW_YEAR} AS review_year FROM reviews
               WHERE user_id IS NOT NULL AND review_year IS NOT NULL),
     cohorts AS (SELECT user_id, min(review_year) AS cohort_year, count(*) OVER (PARTITION BY cohort_year) AS size
                 FROM dated GROUP BY user_id)
SELECT cohort_year, review_year, count(DISTINCT user_id) AS n_reviewers, count(*) AS n_reviews,
       n_reviewers / max(size) AS retention
FROM dated JOIN cohorts USING (user_id) GROUP BY cohort_year, review_year"""
