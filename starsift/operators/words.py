"""Tokenize review text into rows or arrays of words, with optional stopword removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName
from starsift.functions.text import split_words, strip_white_space
from starsift.operators.lookup import broadcast_if_small
from starsift.operators.salting import salted_join
from starsift.sources.scratch import materialize

# Stopword lists up to this size are inlined in the query plan as a hash set. Larger lists use a join.
MAX_INLINE_STOPWORDS = 5_000


def strip_stopword_lines(lines: DataFrame) -> DataFrame:
    """Strip whitespace from each line of a stopword list. Case is preserved, so "The" never matches a token."""
    return lines.select(strip_white_space("word").alias("word"))


def remove_stopwords(
    counts: DataFrame, stopwords: DataFrame, *, strip: bool = True
) -> DataFrame:
    """Remove stopwords with an anti join. ``counts`` should have few rows per ``word``."""
    return counts.join(
        strip_stopword_lines(stopwords) if strip else stopwords, "word", "left_anti"
    )


def explode_words(reviews: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Explode ``text`` into one row per ``word`` occurrence, retaining ``keep_cols``."""
    return (
        reviews.select(*keep_cols, "text")
        .withColumn("word", F.explode(split_words("text")))
        .drop("text")
    )


def explode_filtered_words(
    reviews: DataFrame, stopwords: DataFrame, *keep_cols: ColumnOrName
) -> DataFrame:
    """Apply :func:`explode_words` and remove stopwords, broadcasting the list if it fits to avoid a shuffle."""
    return remove_stopwords(
        explode_words(reviews, *keep_cols), broadcast_if_small(stopwords, "word")
    )


def with_masked_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add a ``words`` array with the tokens of ``text`` in order, replacing each stopword with null."""
    clean_stopwords = strip_stopword_lines(stopwords).dropna()
    stopword_list = [
        row.word for row in clean_stopwords.limit(MAX_INLINE_STOPWORDS + 1).collect()
    ]
    if len(stopword_list) <= MAX_INLINE_STOPWORDS:
        masked = F.transform(
            split_words("text"),
            lambda word: _mask_stopword(word, word.isin(stopword_list)),
        )
        return reviews.withColumn("words", masked)

    indexed = materialize(
        reviews.withColumns(
            {"words": split_words("text"), "_row": F.monotonically_increasing_id()}
        )
    )
    row_words = indexed.select(
        "_row", F.explode(F.array_distinct("words")).alias("word")
    )
    matched_stopwords = (
        salted_join(row_words, clean_stopwords.distinct(), "word", spread_by="_row")
        .groupBy("_row")
        .agg(F.collect_list("word").alias("_found"))
    )
    masked = F.transform(
        "words", lambda word: _mask_stopword(word, F.array_contains("_found", word))
    )
    return (
        indexed.join(matched_stopwords, "_row", "left")
        .withColumn("words", masked)
        .drop("_row", "_found")
    )


def with_filtered_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add a ``words`` array with the tokens of ``text`` in order, excluding stopwords."""
    return with_masked_words(reviews, stopwords).withColumn(
        "words", F.array_compact("words")
    )


def _mask_stopword(word: Column, is_stopword: Column) -> Column:
    return F.when(is_stopword, None).otherwise(word)
