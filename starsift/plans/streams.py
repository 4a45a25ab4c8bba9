"""Queries that replay stored tables through the streaming jobs in batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import to_epoch_micros
from starsift.plans import sql_terms as sql
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import Tables
from starsift.streaming.alerts import ThresholdAlerts
from starsift.streaming.current import CurrentBusinessRatings, CurrentCategoryRatings
from starsift.streaming.job import StreamJob
from starsift.streaming.load import ReviewLoader
from starsift.streaming.ratings import CategoryRatings, DailyReviews
from starsift.streaming.replay import replay
from starsift.streaming.sessions import ReviewerSessions
from starsift.streaming.summary import ReviewSummary


def stream_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review lines exactly once as they arrive, quarantining malformed lines."""
    job = ReviewLoader(spark, scratch_path(spark, "reviews"))
    return replay([Tables(spark, data_dir).review_lines], "line_id", job)


STREAM_LOAD_REVIEWS_SQL = f"""
SELECT line_id, if(r.status = 'parsed', 'loaded', 'quarantined') AS status,
       review_id, user_id, business_id, stars, date, text
FROM {sql.REVIEW_RECORDS} r WHERE r.status <> 'blank'"""


def stream_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the review summary incrementally as reviews arrive."""
    tables = Tables(spark, data_dir)
    job = ReviewSummary(
        spark,
        scratch_path(spark, "summary"),
        tables.stopwords,
        year=2018,
        top_m=10,
        top_n=10,
    )
    return _replay_in_arrival_order(tables, job)


STREAM_REVIEW_SUMMARY_SQL = sql.summary("reviews", sql.filtered_words())


def stream_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category ratings as reviews arrive, joining against a static business table."""
    tables = Tables(spark, data_dir)
    return _replay_in_arrival_order(
        tables,
        CategoryRatings(spark, scratch_path(spark, "categories"), tables.businesses),
    )


STREAM_CATEGORY_RATINGS_SQL = f"""
SELECT category, count(*) AS n_ratings, avg(stars) AS mean_stars, {sql.position("mean_stars", "category")}
FROM {sql.rating_pairs()} GROUP BY category"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per threshold when a business first exceeds 10, 100 and 1000 reviews."""
    return _replay_in_arrival_order(
        Tables(spark, data_dir), ThresholdAlerts(spark, scratch_path(spark, "alerts"))
    )


STREAM_THRESHOLD_ALERTS_SQL = """
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY received_at)::INT - 1 AS threshold,
       received_at AS crossed_at
FROM reviews QUALIFY threshold IN (10, 100, 1000)"""


def stream_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts and mean stars by event date, counting late arrivals separately."""
    return _replay_in_arrival_order(
        Tables(spark, data_dir), DailyReviews(spark, scratch_path(spark, "days"))
    )


STREAM_DAILY_REVIEWS_SQL = f"""
SELECT written_at::DATE AS review_day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg(stars) FILTER (NOT late AND isfinite(stars)) AS mean_stars
FROM (SELECT stars, {sql.WRITTEN_AT} AS written_at, received_at > written_at + INTERVAL 168 HOURS AS late FROM reviews)
WHERE written_at IS NOT NULL GROUP BY ALL"""


def stream_current_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update business ratings from the latest version of each review as edits and duplicates arrive."""
    return _replay_in_arrival_order(
        Tables(spark, data_dir),
        CurrentBusinessRatings(spark, scratch_path(spark, "ratings")),
    )


STREAM_CURRENT_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (isfinite(stars)) AS n_ratings,
       avg(stars) FILTER (isfinite(stars)) AS mean_stars
FROM {sql.CURRENT_REVIEWS} WHERE business_id IS NOT NULL GROUP BY ALL"""


def stream_current_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category ratings as both review edits and listing updates arrive."""
    tables = Tables(spark, data_dir)
    job = CurrentCategoryRatings(spark, scratch_path(spark, "categories"))
    return replay(
        [tables.reviews, tables.business_updates], to_epoch_micros("received_at"), job
    )


_CURRENT_LISTINGS = """(
    FROM business_updates
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY received_at DESC, update_id DESC) = 1
        AND is_removed IS NOT TRUE)"""
STREAM_CURRENT_CATEGORY_RATINGS_SQL = f"""
SELECT category, count(*) AS n_ratings, avg(stars) AS mean_stars, {sql.position("mean_stars", "category")}
FROM {sql.rating_pairs(sql.CURRENT_REVIEWS, sql.items(_CURRENT_LISTINGS))} GROUP BY category"""


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming reviews to detect accounts that post in bursts."""
    return _replay_in_arrival_order(
        Tables(spark, data_dir),
        ReviewerSessions(spark, scratch_path(spark, "sessions")),
    )


STREAM_REVIEWER_SESSIONS_SQL = """
WITH gaps AS (SELECT *, received_at - lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS gap
              FROM reviews WHERE user_id IS NOT NULL)
SELECT user_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY received_at) AS sitting
      FROM gaps)
GROUP BY user_id, sitting"""


def _replay_in_arrival_order(tables: Tables, job: StreamJob) -> DataFrame:
    return replay([tables.reviews], to_epoch_micros("received_at"), job)
