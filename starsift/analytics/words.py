"""Word-level analytics on review text. A word is a maximal run of letters, lowercased."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import in_year
from starsift.functions.ratings import is_finite, is_whole
from starsift.functions.text import split_words
from starsift.operators.categories import business_categories
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import ranking_order, top_k, with_position
from starsift.operators.salting import salted_join
from starsift.operators.words import (
    explode_filtered_words,
    explode_words,
    strip_stopword_lines,
    with_masked_words,
    remove_stopwords,
)
from starsift.sources.scratch import materialize


def review_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each review's non-stopwords joined by spaces, with word counts before and after stopword removal."""
    return (
        with_masked_words(reviews, stopwords)
        .select(
            "review_id",
            F.size("words").alias("n_words"),
            F.array_compact("words").alias("kept"),
        )
        .select(
            "review_id",
            "n_words",
            F.size("kept").alias("n_kept"),
            F.array_join("kept", " ").alias("words"),
        )
    )


def word_counts(reviews: DataFrame, stopwords: DataFrame, *by: str) -> DataFrame:
    """Count the occurrences ``n`` of each word, overall or per group, excluding stopwords."""
    return (
        explode_filtered_words(reviews, stopwords, *by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("n"))
    )


def top_words(reviews: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words in rank order, excluding stopwords."""
    return top_k(word_counts(reviews, stopwords), k, ranking_order("n", "word")).select(
        "position", "word", "n"
    )


def word_frequencies(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Rank all non-stopwords by frequency, with the number of reviews containing each word."""
    return with_position(
        remove_stopwords(_word_usage(reviews), stopwords), ranking_order("n", "word")
    )


def stopword_usage(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the occurrences removed and the reviews affected by each stopword. Both are 0 if it never matches."""
    entries = (
        strip_stopword_lines(stopwords)
        .groupBy("word")
        .agg(F.count("*").alias("n_lines"))
    )
    removed = (
        _word_usage(reviews)
        .join(entries, "word", "left_semi")
        .withColumnRenamed("n", "n_removed")
    )
    return entries.join(removed, "word", "left").fillna(0)


def top_words_per_category(
    reviews: DataFrame, businesses: DataFrame, stopwords: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words in each category's reviews.

    Counts are pre-aggregated per business, so each text is tokenized once regardless of its number of categories.
    """
    categories = business_categories(businesses)
    counts = word_counts(reviews, stopwords, "business_id")
    totals = FanOut.measure(categories, reviews, "business_id").contenders(
        categories, counts, "category", "word", k
    )
    return top_k(totals, k, ranking_order("n", "word"), within=["category"]).select(
        "category", "position", "word", "n"
    )


def word_ratings(
    reviews: DataFrame, stopwords: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Compute the mean rating of reviews containing each word, with counts of low (<= 2) and high (>= 4) ratings."""
    rated_reviews = reviews.filter(is_finite("stars"))
    ratings = (
        rated_reviews.select(
            "stars", F.explode(F.array_distinct(split_words("text"))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("stars").alias("mean_stars"),
            F.count_if(F.col("stars") <= 2).alias("n_low"),
            F.count_if(F.col("stars") >= 4).alias("n_high"),
        )
    )
    return remove_stopwords(
        ratings.filter(F.col("n_reviews") >= min_reviews), stopwords
    )


def distinctive_words_per_business(
    reviews: DataFrame, stopwords: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words per business by TF-IDF, treating each business's reviews as one document.

    Scores are rounded to six decimals for ranking, so floating-point error in the logarithm doesn't break ties.
    """
    counts = materialize(
        word_counts(
            reviews.filter(F.isnotnull("business_id")), stopwords, "business_id"
        )
    )
    n_businesses = counts.agg(F.count_distinct("business_id")).scalar()
    doc_frequencies = counts.groupBy("word").agg(F.count("*").alias("n_using"))
    score = F.col("n") * F.log(n_businesses / F.col("n_using"))
    scored = salted_join(
        counts, doc_frequencies, "word", spread_by="business_id"
    ).withColumn("score", score)
    top = top_k(
        scored, k, ranking_order(F.round("score", 6), "word"), within=["business_id"]
    )
    return top.select("business_id", "position", "word", "n", "score")


def top_bigrams(reviews: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent bigrams for each whole-star rating.

    Stopwords act as boundaries: the words on either side of one don't form a bigram.
    """
    words = F.col("words")
    # concat returns null if either word is masked, and for the last word, which has no successor.
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    counts = (
        with_masked_words(reviews.filter(is_whole("stars")), stopwords)
        .select(F.col("stars").cast("int"), F.explode(bigrams).alias("phrase"))
        .filter(F.isnotnull("phrase"))
        .groupBy("stars", "phrase")
        .agg(F.count("*").alias("n"))
    )
    return top_k(counts, k, ranking_order("n", "phrase"), within=["stars"]).select(
        "stars", "position", "phrase", "n"
    )


def trending_words(
    reviews: DataFrame,
    stopwords: DataFrame,
    year: int,
    k: int = 100,
    min_count: int = 5,
) -> DataFrame:
    """Return the ``k`` words with the highest year-over-year growth in relative frequency in ``year``.

    ``growth`` is the ratio of the two frequencies. Add-one smoothing of the prior year keeps it finite for new words.
    """
    is_target_year = in_year("date", f"{year:04d}")
    is_previous_year = in_year("date", f"{year - 1:04d}")
    words = explode_words(
        reviews.filter(is_target_year | is_previous_year), is_target_year.alias("now")
    )
    yearly_counts = words.groupBy("word").agg(
        F.count_if("now").alias("n"), F.count_if(~F.col("now")).alias("n_before")
    )
    counts = materialize(remove_stopwords(yearly_counts, stopwords))

    ratio = F.col("n") / (F.col("n_before") + 1)
    volume_ratio = counts.agg(F.try_divide(F.sum("n_before") + 1, F.sum("n"))).scalar()
    top = top_k(counts.filter(F.col("n") >= min_count), k, ranking_order(ratio, "word"))
    return top.select(
        "position", "word", "n", "n_before", (ratio * volume_ratio).alias("growth")
    )


def _word_usage(reviews: DataFrame) -> DataFrame:
    """Compute each word's total count ``n`` and document frequency ``n_reviews``, without needing review ids."""
    # Sorting makes duplicates adjacent, so a first occurrence is a word that differs from the previous element.
    is_first_occurrence = ~F.get("words", F.col("index") - 1).eqNullSafe(F.col("word"))
    # The outer explode prevents Catalyst from tokenizing each text again to check for an empty array.
    return (
        reviews.select(F.sort_array(split_words("text")).alias("words"))
        .select("words", F.posexplode_outer("words").alias("index", "word"))
        .filter(F.isnotnull("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("n"), F.count_if(is_first_occurrence).alias("n_reviews")
        )
    )
