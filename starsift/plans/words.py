"""Text analytics queries on reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import words
from starsift.plans import sql_terms as sql
from starsift.sources.lines import read_stopwords
from starsift.sources.tables import Tables

_NUMBERED = "(SELECT row_number() OVER () AS row_id, * FROM reviews)"


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review and remove stopwords as the summary does, for reuse by other text jobs."""
    tables = Tables(spark, data_dir)
    return words.review_words(tables.spread_reviews, tables.stopwords)


REVIEW_WORDS_SQL = f"""
SELECT review_id, len(every)::INT AS n_words, len(kept)::INT AS n_kept,
       coalesce(array_to_string(kept, ' '), '') AS words
FROM (SELECT review_id, every, [word FOR word IN every IF NOT list_contains(stop, word)] AS kept
      FROM (SELECT review_id, {sql.tokenize()} AS every, (SELECT coalesce(list(word), []) FROM {sql.STOPWORDS}) AS stop
            FROM reviews))"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, excluding stopwords, to support any top-N query."""
    tables = Tables(spark, data_dir)
    return words.word_frequencies(tables.spread_reviews, tables.stopwords)


WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT row_id) AS n_reviews, row_number() OVER (ORDER BY n DESC, word) AS position
FROM {sql.filtered_words(_NUMBERED)} GROUP BY word"""


def stopword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each stopword, including stopwords that never match."""
    tables = Tables(spark, data_dir)
    return words.stopword_usage(
        tables.spread_reviews, read_stopwords(spark, tables.path("stopwords"))
    )


STOPWORD_USAGE_SQL = f"""
SELECT word, n_lines, count(row_id) AS n_removed, count(DISTINCT row_id) AS n_reviews
FROM (SELECT word, count(*) AS n_lines FROM {sql.STOPWORDS} GROUP BY ALL)
LEFT JOIN (SELECT row_id, unnest({sql.tokenize()}) AS word FROM {_NUMBERED}) USING (word) GROUP BY ALL"""


def top_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each category's reviews."""
    tables = Tables(spark, data_dir)
    return words.top_words_per_category(
        tables.spread_reviews, tables.businesses, tables.stopwords
    )


TOP_WORDS_PER_CATEGORY_SQL = f"""
SELECT category, {sql.position("count(*)", "word", "category")}, word, count(*) AS n
FROM {sql.filtered_words()} JOIN {sql.category_sets()} USING (business_id)
GROUP BY category, word QUALIFY position <= 10"""


def word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word's sentiment as the mean rating of the reviews that contain it."""
    tables = Tables(spark, data_dir)
    return words.word_ratings(tables.spread_reviews, tables.stopwords)


WORD_RATINGS_SQL = f"""
SELECT word, count(*) AS n_reviews, avg(stars) AS mean_stars,
       count(*) FILTER (stars <= 2) AS n_low, count(*) FILTER (stars >= 4) AS n_high
FROM (SELECT DISTINCT row_id, word, stars FROM {sql.filtered_words(_NUMBERED)} WHERE isfinite(stars))
GROUP BY word HAVING n_reviews >= 5"""


def distinctive_words_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per business by TF-IDF score."""
    tables = Tables(spark, data_dir)
    return words.distinctive_words_per_business(tables.spread_reviews, tables.stopwords)


DISTINCTIVE_WORDS_PER_BUSINESS_SQL = f"""
WITH counts AS (SELECT business_id, word, count(*) AS n FROM {sql.filtered_words()}
                WHERE business_id IS NOT NULL GROUP BY ALL)
SELECT business_id, {sql.position("round(score, 6)", "word", "business_id")}, word, n, score
FROM (SELECT *, n * ln((SELECT count(DISTINCT business_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
      FROM counts)
QUALIFY position <= 10"""


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams for each star rating."""
    tables = Tables(spark, data_dir)
    return words.top_bigrams(tables.spread_reviews, tables.stopwords)


TOP_WORD_PAIRS_SQL = f"""
WITH neighbours AS (SELECT stars::INT AS stars, unnest(every) AS first, unnest(every[2:]) AS second
                    FROM (SELECT stars, {sql.tokenize()} AS every FROM reviews WHERE stars IN (1, 2, 3, 4, 5)))
SELECT stars, {sql.position("n", "phrase", "stars")}, phrase, n
FROM (SELECT stars, first || ' ' || second AS phrase, count(*) AS n FROM neighbours
      WHERE second IS NOT NULL AND first NOT IN {sql.STOPWORDS} AND second NOT IN {sql.STOPWORDS} GROUP BY ALL)
QUALIFY position <= 100"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 words whose relative frequency grew most from 2017 to 2018."""
    tables = Tables(spark, data_dir)
    return words.trending_words(tables.spread_reviews, tables.stopwords, 2018)


TRENDING_WORDS_SQL = f"""
WITH counts AS (SELECT word, count(*) FILTER (date LIKE '2018%') AS n, count(*) FILTER (date LIKE '2017%') AS n_before
                FROM {sql.filtered_words()} GROUP BY word)
SELECT {sql.position("n / (n_before + 1)", "word")}, *,
       n / (n_before + 1) * (SELECT (sum(n_before) + 1) / sum(n) FROM counts) AS growth
FROM counts WHERE n >= 5 QUALIFY position <= 100"""
