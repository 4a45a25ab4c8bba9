"""Queries that run the three report jobs from raw lines to JSON, or compute single metrics from the typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics import users, words
from starsift.functions import ColumnOrName
from starsift.jobs import (
    all_reports,
    backfill,
    category_report,
    export,
    partition_report,
    review_summary,
)
from starsift.operators.categories import star_totals
from starsift.operators.ranking import ranking_order, top_k
from starsift.plans import sql_terms as sql
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import Tables

YEAR = 2018
N_PARTITIONS = 30
HIGH_THRESHOLD, LOW_THRESHOLD = 1000, 10


def review_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dump's review counts, distinct user count, ten most active users and ten most frequent words."""
    return _run_review_summary(Tables(spark, data_dir), review_summary.STANDARD)


REVIEW_SUMMARY_REPORT_SQL = sql.summary(
    sql.DUMP_REVIEWS, sql.filtered_words(sql.DUMP_REVIEWS)
)


def review_summary_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review summary with untrimmed stopwords, counting leading empty tokens."""
    return _run_review_summary(Tables(spark, data_dir), review_summary.LITERAL)


REVIEW_SUMMARY_REPORT_LITERAL_SQL = sql.summary(
    sql.DUMP_REVIEWS,
    rf"""(
    FROM (SELECT unnest(if(plain = '' OR regexp_matches(plain, '^\PL+\pL'), [''], []) || {sql.tokenize("plain")}) AS word
          FROM (SELECT regexp_replace(text, '[^\x00-\x{{FFFF}}]', ' ', 'g') AS plain FROM {sql.DUMP_REVIEWS}))
    ANTI JOIN stopwords USING (word))""",
)


def category_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 1000 categories in a dump, ranked by unrounded mean rating."""
    return _run_category_report(Tables(spark, data_dir), category_report.STANDARD)


CATEGORY_RATINGS_REPORT_SQL = sql.top_categories_by_exact_mean(
    sql.DUMP_REVIEWS, sql.DUMP_BUSINESSES, 1000
)


def category_ratings_report_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category report, rounding means half up before ranking and dropping trailing empty categories."""
    return _run_category_report(Tables(spark, data_dir), category_report.ROUNDED)


CATEGORY_RATINGS_REPORT_ROUNDED_SQL = sql.top_categories_by_rounded_mean(
    sql.DUMP_REVIEWS, sql.DUMP_BUSINESSES, 1000
)


def partition_report_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of 30 custom hash partitions, and the businesses with over 1000 and over 10 reviews."""
    profile = _run_partition_reports(Tables(spark, data_dir), "customized")
    sizes = profile.sizes.selectExpr(
        "'n_items' AS section", "string(partition_id) AS item", "n_reviews AS n"
    )
    layout = sizes.union(sizes.agg(F.lit("n_partitions"), F.lit(""), F.count("*")))
    return _union_threshold_reports(
        layout,
        profile,
        F.col("business_id").alias("item"),
        F.col("n_reviews").alias("n"),
    )


PARTITION_REPORT_CUSTOM_SQL = f"""
WITH entries AS (
    SELECT 'n_partitions' AS section, '' AS item, 30::BIGINT AS n
    UNION ALL SELECT 'n_items', range::VARCHAR, count(line_id)
              FROM range(30) LEFT JOIN {sql.DUMP_REVIEWS} ON range = {sql.CUSTOM_HASH} % 30 GROUP BY ALL
    UNION ALL SELECT 'result', business_id, count(*) FROM {sql.DUMP_REVIEWS} GROUP BY ALL)
FROM (SELECT unnest([1000, 10]) AS threshold, * FROM entries) WHERE section <> 'result' OR n > threshold"""


def partition_report_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dump's input partition sizes, and the businesses with over 1000 and over 10 reviews."""
    profile = _run_partition_reports(Tables(spark, data_dir), "default")
    layout = profile.sizes.agg(
        F.lit("layout").alias("section"),
        F.lit(None).cast("string").alias("business_id"),
        F.zeroifnull(F.sum("n_reviews")).alias("n_reviews"),
        F.count("*").cast("int").alias("n_partitions"),
        F.sort_array(F.collect_list(F.struct("partition_id", "n_reviews")))[
            "n_reviews"
        ].alias("n_items"),
    )
    return _union_threshold_reports(layout, profile, "business_id", "n_reviews")


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored reviews, then publish all three reports from one load of the export and the newer dump."""
    tables = Tables(spark, data_dir)
    export_path = export.export_all_years(tables.reviews, scratch_path(spark, "export"))
    inputs = (
        f"{export_path},{tables.path('review_lines')}",
        tables.path("business_lines"),
        tables.path("stopwords"),
    )
    reports = all_reports.publish_all_reports(
        spark, *inputs, scratch_path(spark, "reports"), year=YEAR
    )
    counts = (
        reports.summary.entries.select("section", "name", "n")
        .union(
            reports.partitions.above(HIGH_THRESHOLD).select(
                F.lit("result"), "business_id", "n_reviews"
            )
        )
        .union(
            reports.partitions.sizes.select(
                F.lit("n_items"), F.col("partition_id").cast("string"), "n_reviews"
            )
        )
    )
    means = reports.categories.entries.selectExpr(
        "'categories' AS section", "category AS name", "mean_stars"
    )
    return counts.unionByName(means, allowMissingColumns=True)


PUBLISH_ALL_REPORTS_SQL = f"""
WITH loaded AS (SELECT user_id, business_id, stars, date, text FROM reviews
                UNION ALL SELECT user_id, business_id, stars, date, text FROM {sql.DUMP_REVIEWS})
SELECT section, name, n, NULL::DOUBLE AS mean_stars FROM ({sql.summary("loaded", sql.filtered_words("loaded"))})
UNION ALL (SELECT 'categories', category, NULL, avg(stars)
           FROM {sql.rating_pairs("loaded", sql.items(sql.DUMP_BUSINESSES))}
           GROUP BY category ORDER BY avg(stars) DESC, category LIMIT 1000)
UNION ALL SELECT 'result', business_id, count(*), NULL FROM loaded GROUP BY business_id HAVING count(*) > 1000
UNION ALL SELECT 'n_items', range::VARCHAR, count(place), NULL
          FROM range(30) LEFT JOIN (SELECT {sql.CUSTOM_HASH} % 30 AS place FROM loaded) ON range = place
          GROUP BY range"""


def backfill_yearly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one review summary per year and read the reports back."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "yearly-summaries")
    backfill.backfill_yearly_summaries(
        tables.spread_reviews, tables.stopwords, output_path
    )
    return backfill.read_yearly_summaries(spark, output_path)


BACKFILL_YEARLY_SUMMARIES_SQL = f"""
WITH dated AS (SELECT *, {sql.REVIEW_YEAR} AS review_year FROM reviews WHERE review_year IS NOT NULL),
     users AS (SELECT review_year, user_id, count(*) AS n FROM dated GROUP BY ALL),
     words AS (SELECT review_year, word, count(*) AS n FROM {sql.filtered_words("dated")} GROUP BY ALL)
SELECT review_year, 'reviews' AS section, 1 AS position, NULL::VARCHAR AS name, count(*) AS n FROM dated GROUP BY ALL
UNION ALL SELECT review_year, 'reviewers', 1, NULL, count(*) FROM users GROUP BY ALL
UNION ALL SELECT review_year, 'top_reviewers', {sql.position("n", "user_id", "review_year")}, user_id, n
          FROM users QUALIFY position <= 10
UNION ALL SELECT review_year, 'top_words', {sql.position("n", "word", "review_year")}, word, n
          FROM words QUALIFY position <= 10"""


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stored reviews."""
    return Tables(spark, data_dir).reviews.agg(F.count("*").alias("n_reviews"))


REVIEW_COUNT_SQL = "SELECT count(*) AS n_reviews FROM reviews"


def review_count_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews from 2018."""
    return (
        Tables(spark, data_dir)
        .reviews_of_year(YEAR)
        .agg(F.count("*").alias("n_reviews_in_year"))
    )


REVIEW_COUNT_IN_YEAR_SQL = (
    "SELECT count(*) AS n_reviews_in_year FROM reviews WHERE left(date, 4) = '2018'"
)


def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users, counting null as one user."""
    return users.user_review_counts(Tables(spark, data_dir).reviews).agg(
        F.count("*").alias("n_reviewers")
    )


DISTINCT_REVIEWERS_SQL = (
    "SELECT count(*) AS n_reviewers FROM (SELECT DISTINCT user_id FROM reviews)"
)


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most stored reviews."""
    top = top_k(
        users.user_review_counts(Tables(spark, data_dir).reviews),
        10,
        ranking_order("n_reviews", "user_id"),
    )
    return top.select("position", "user_id", "n_reviews")


TOP_REVIEWERS_SQL = f"""
SELECT {sql.position("count(*)", "user_id")}, user_id, count(*) AS n_reviews
FROM reviews GROUP BY user_id QUALIFY position <= 10"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the stored reviews, excluding stopwords."""
    tables = Tables(spark, data_dir)
    return words.top_words(tables.spread_reviews, tables.stopwords, 10)


TOP_WORDS_SQL = f"""
SELECT {sql.position("count(*)", "word")}, word, count(*) AS n
FROM {sql.filtered_words()} GROUP BY word QUALIFY position <= 10"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 categories in the stored tables, ranked by unrounded mean rating."""
    tables = Tables(spark, data_dir)
    return category_report.top_rated_categories(
        star_totals(tables.reviews), tables.businesses, 1000
    ).drop("mean_stars")


TOP_CATEGORIES_SQL = sql.top_categories_by_exact_mean("reviews", "businesses", 1000)


def top_categories_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 categories in the stored tables, ranked by mean rating rounded half up."""
    tables = Tables(spark, data_dir)
    totals = star_totals(tables.reviews)
    return category_report.top_rated_categories(
        totals, tables.businesses, 1000, category_report.ROUNDED
    ).drop("mean_stars")


TOP_CATEGORIES_ROUNDED_SQL = sql.top_categories_by_rounded_mean(
    "reviews", "businesses", 1000
)


def _run_review_summary(tables: Tables, rules: review_summary.WordRules) -> DataFrame:
    output_path = f"{scratch_path(tables.spark, 'summary')}.json"
    return review_summary.write_review_summary(
        tables.spark,
        tables.path("review_lines"),
        output_path,
        tables.path("stopwords"),
        YEAR,
        10,
        10,
        rules=rules,
    ).entries


def _run_category_report(
    tables: Tables, rules: category_report.RatingRules
) -> DataFrame:
    output_path = f"{scratch_path(tables.spark, 'categories')}.json"
    return category_report.write_category_report(
        tables.spark,
        tables.path("review_lines"),
        tables.path("business_lines"),
        output_path,
        1000,
        rules=rules,
    ).entries.drop("mean_stars")


def _run_partition_reports(
    tables: Tables, layout: str
) -> partition_report.LayoutProfile:
    """Write the reports for both thresholds from a single scan of the dump."""
    output_path = scratch_path(tables.spark, "partitions")
    profile = partition_report.write_partition_report(
        tables.spark,
        tables.path("review_lines"),
        f"{output_path}/high.json",
        layout,
        N_PARTITIONS,
        HIGH_THRESHOLD,
    )
    profile.write(f"{output_path}/low.json", LOW_THRESHOLD)
    return profile


def _union_threshold_reports(
    layout: DataFrame, profile: partition_report.LayoutProfile, *columns: ColumnOrName
) -> DataFrame:
    def build_report(threshold: int) -> DataFrame:
        result = profile.above(threshold).select(
            F.lit("result").alias("section"), *columns
        )
        return layout.unionByName(result, allowMissingColumns=True).select(
            F.lit(threshold).alias("threshold"), "*"
        )

    return build_report(HIGH_THRESHOLD).union(build_report(LOW_THRESHOLD))
