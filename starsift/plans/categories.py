"""Queries on business categories."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import categories
from starsift.operators.categories import explode_categories
from starsift.plans import sql_terms as sql
from starsift.sources.tables import Tables


def business_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table with one row per listing and category, parsed as in the category report."""
    return explode_categories(Tables(spark, data_dir).businesses)


BUSINESS_CATEGORY_BRIDGE_SQL = (
    f"SELECT business_id, position, category FROM {sql.items()}"
)


def category_rating_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each category's ratings per review and per business to show where one business dominates the mean."""
    tables = Tables(spark, data_dir)
    return categories.category_rating_weights(tables.reviews, tables.businesses)


CATEGORY_RATING_WEIGHTS_SQL = f"""
SELECT category, sum(n)::BIGINT AS n_ratings, count(*) AS n_businesses, sum(total) / sum(n) AS mean_stars,
       avg(total / n) AS business_mean_stars, max(n) / sum(n) AS largest_share
FROM (SELECT category, business_id, count(*) AS n, sum(stars) AS total FROM {sql.rating_pairs()} GROUP BY ALL)
GROUP BY ALL"""


def category_rating_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean rating and margin of error to show which ranking differences are significant."""
    tables = Tables(spark, data_dir)
    return categories.category_rating_margins(tables.reviews, tables.businesses)


CATEGORY_RATING_MARGINS_SQL = f"""
WITH residuals AS (
    SELECT category, count(*) AS n, sum(stars) AS total, sum(stars - mean) AS residual
    FROM (SELECT *, avg(stars) OVER (PARTITION BY category) AS mean FROM {sql.rating_pairs()})
    GROUP BY category, business_id),
pooled AS (
    SELECT coalesce(sum(variance * (n - 1)) / nullif(sum(n - 1), 0), 0) AS variance
    FROM (SELECT count(*) AS n, var_samp(stars) AS variance FROM reviews WHERE isfinite(stars) GROUP BY business_id)),
errors AS (
    SELECT category, sum(n)::BIGINT AS n_ratings, count(*) AS n_businesses, sum(total) / sum(n) AS mean_stars,
           nullif(count(*) - 1, 0) AS df, sqrt(sum(residual ** 2) * count(*) / df) / sum(n) AS standard_error,
           coalesce([12.706204736, 4.302652730, 3.182446305][df],
                    1.959963984540054 + 2.3723 / df + 2.8225 / df ** 2 + 2.5558 / df ** 3 + 1.5895 / df ** 4) AS t
    FROM residuals GROUP BY category)
SELECT category, n_ratings, n_businesses, mean_stars,
       if(df > 0, round(greatest(t * standard_error, 1.959963984540054 * sqrt(variance / n_ratings)), 3), NULL)
           AS margin
FROM errors, pooled"""


def category_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean rating and rank per year, along with its prior-year rating."""
    tables = Tables(spark, data_dir)
    return categories.category_ratings_by_year(tables.reviews, tables.businesses)


CATEGORY_RATINGS_BY_YEAR_SQL = f"""
WITH means AS (SELECT {sql.REVIEW_YEAR} AS review_year, category, count(*) AS n_ratings, avg(stars) AS mean_stars
               FROM {sql.rating_pairs()} WHERE review_year IS NOT NULL GROUP BY ALL)
SELECT m.*, {sql.position("m.mean_stars", "m.category", "m.review_year")}, p.mean_stars AS previous_mean_stars
FROM means m LEFT JOIN means p ON m.category = p.category AND m.review_year::INT = p.review_year::INT + 1"""


def top_categories_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per city by mean rating."""
    tables = Tables(spark, data_dir)
    return categories.top_categories_per_city(tables.reviews, tables.businesses)


TOP_CATEGORIES_PER_CITY_SQL = f"""
SELECT place AS city, {sql.position("mean_stars", "category", "place")}, category, n_ratings, mean_stars
FROM (SELECT {sql.lowercase(sql.strip_whitespace("city"))} AS place, category, count(*) AS n_ratings, avg(stars) AS mean_stars
      FROM {sql.rating_pairs()} GROUP BY ALL)
WHERE place <> '' AND n_ratings >= 10 QUALIFY position <= 10"""


def top_businesses_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 businesses per category by mean rating."""
    tables = Tables(spark, data_dir)
    return categories.top_businesses_per_category(tables.reviews, tables.businesses)


TOP_BUSINESSES_PER_CATEGORY_SQL = f"""
SELECT category, {sql.position("avg(stars)", "business_id", "category")}, business_id,
       count(*) AS n_ratings, avg(stars) AS mean_stars
FROM reviews JOIN {sql.category_sets()} USING (business_id) WHERE isfinite(stars)
GROUP BY category, business_id HAVING n_ratings >= 5 QUALIFY position <= 10"""


def top_reviewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users per category by review count."""
    tables = Tables(spark, data_dir)
    return categories.top_reviewers_per_category(tables.reviews, tables.businesses)


TOP_REVIEWERS_PER_CATEGORY_SQL = f"""
SELECT category, {sql.position("count(*)", "user_id", "category")}, user_id,
       count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses
FROM reviews JOIN {sql.category_sets()} USING (business_id) WHERE user_id IS NOT NULL
GROUP BY category, user_id QUALIFY position <= 10"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among the categories that businesses list together."""
    return categories.frequent_category_itemsets(Tables(spark, data_dir).businesses)


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE listed AS {sql.category_sets()},
total AS (SELECT count(DISTINCT business_id) FROM listed),
holders(business_id, members) AS (
    SELECT DISTINCT business_id, []::VARCHAR[] FROM listed
    UNION ALL
    SELECT business_id, list_append(members, category) FROM holders JOIN listed USING (business_id)
    WHERE members = [] OR category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= greatest(4, (FROM total) / 500))
SELECT array_to_string(members, ', ') AS categories, len(members)::INT AS set_size,
       count(*) AS n_businesses, count(*) / (FROM total) AS support
FROM holders WHERE members <> [] GROUP BY members"""
