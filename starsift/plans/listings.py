"""Queries on the change history of business listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import listings
from starsift.plans import sql_terms as sql
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import Tables


def attach_listing_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each review joined to its listing as of arrival time, so later updates don't alter historical rows."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "listed-reviews")
    listings.write_listed_reviews(tables.reviews, tables.business_updates, output_path)
    return listings.read_listed_reviews(spark, output_path).drop(
        "user_id", "date", "text"
    )


ATTACH_LISTING_AT_ARRIVAL_SQL = """
WITH in_force AS (
    SELECT review_id, business_id, stars, received_at,
           (SELECT arg_max(u.update_id, (u.received_at, u.update_id)) FROM business_updates u
            WHERE u.business_id IS NOT DISTINCT FROM r.business_id AND u.received_at <= r.received_at) AS update_id,
           EXISTS (FROM business_updates u WHERE u.business_id IS NOT DISTINCT FROM r.business_id) AS is_known
    FROM reviews r)
SELECT review_id, r.business_id, stars, r.received_at,
       CASE WHEN NOT is_known THEN 'unknown' WHEN update_id IS NULL THEN 'not_yet_listed'
            WHEN is_removed THEN 'removed' ELSE 'listed' END AS status,
       update_id, if(is_removed, NULL, name) AS name, if(is_removed, NULL, city) AS city,
       if(is_removed, NULL, categories) AS categories
FROM in_force r LEFT JOIN business_updates USING (update_id)"""


def business_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 category history from half of the updates, then merge the rest as late-arriving data."""
    updates = Tables(spark, data_dir).business_updates
    history_path = scratch_path(spark, "category-history")
    in_first_batch = F.xxhash64("update_id") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        listings.merge_category_history(updates.filter(batch_filter), history_path)
    return listings.read_category_history(spark, history_path)


BUSINESS_CATEGORY_HISTORY_SQL = f"""
WITH states AS (
    SELECT business_id, received_at,
           [{sql.strip_whitespace("item")} FOR item IN split(coalesce(if(is_removed, NULL, categories), ''), ',')] AS held
    FROM business_updates WHERE business_id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY business_id, received_at)),
holdings AS (SELECT DISTINCT business_id, received_at, unnest(held) AS category FROM states),
ended AS (
    SELECT *, (SELECT min(s.received_at) FROM states s
               WHERE s.business_id = h.business_id AND s.received_at > h.received_at
                 AND NOT list_contains(s.held, h.category)) AS valid_to
    FROM holdings h WHERE category <> '')
SELECT business_id, category, min(received_at) AS valid_from, valid_to FROM ended GROUP BY ALL"""
