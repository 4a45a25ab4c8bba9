"""Suggest a category for a business from its review text.

Each word maps to the most common category among the training businesses whose reviews contain it. Its weight
increases with its confidence and inverse document frequency, and each business is assigned its highest-scoring
category. The model is a DataFrame with one row per word, so the vocabulary size needs no limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.categories import business_categories
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import ranking_order, top_k
from starsift.operators.salting import Salt, salted_join
from starsift.operators.words import explode_words
from starsift.sources.scratch import materialize, materialize_and_measure

# Pseudocount of businesses without the category, so a word seen only once does not get full confidence.
_SHRINKAGE = 2


def suggest_categories(
    reviews: DataFrame, businesses: DataFrame, held_out: Column
) -> DataFrame:
    """Return a ``suggested_category`` for each non-training business in ``businesses`` that has review text.

    This covers businesses without categories (``role`` uncategorized) and those whose ``business_id``
    satisfies ``held_out``, which are used to evaluate accuracy. Businesses with no predictive words fall back
    to the most common category.
    """
    categories = business_categories(businesses)
    is_training = F.col("role") == "training"
    roles, metrics = materialize_and_measure(
        _assign_business_roles(reviews, businesses, categories, held_out),
        n=F.count_if(is_training),
    )
    targets = roles.filter(~is_training)
    labels = materialize(
        categories.join(roles.filter(is_training), "business_id", "left_semi")
    )

    word_counts = (
        explode_words(reviews, "business_id").groupBy("business_id", "word").count()
    )
    words = materialize(
        Salt.measure(reviews, "business_id").join(word_counts, roles, spread_by="word")
    )
    model = _word_category_weights(
        words.filter(is_training), labels, n_training=metrics["n"]
    )
    predictions = (
        salted_join(words.filter(~is_training), model, "word", spread_by="business_id")
        .groupBy("business_id", "category")
        .agg(F.round(F.sum(F.col("weight") * F.log1p("count")), 9).alias("score"))
        .groupBy("business_id")
        .agg(
            F.min_by("category", F.struct(-F.col("score"), "category")).alias(
                "category"
            )
        )
    )
    most_common = (
        labels.groupBy("category")
        .count()
        .orderBy(ranking_order("count", "category"))
        .limit(1)
        .select("category")
    )
    suggestion = F.coalesce("category", most_common.scalar()).alias(
        "suggested_category"
    )
    return targets.join(predictions, "business_id", "left").select(
        "business_id", "role", suggestion
    )


def _assign_business_roles(
    reviews: DataFrame, businesses: DataFrame, categories: DataFrame, held_out: Column
) -> DataFrame:
    ids_with_text = reviews.filter(F.isnotnull("text")).select("business_id").distinct()
    role = (
        F.when(F.isnull("count"), "uncategorized")
        .when(held_out, "held_out")
        .otherwise("training")
    )
    return (
        ids_with_text.join(businesses.select("business_id").distinct(), "business_id")
        .join(categories.groupBy("business_id").count(), "business_id", "left")
        .select("business_id", role.alias("role"))
    )


def _word_category_weights(
    words: DataFrame, labels: DataFrame, n_training: int
) -> DataFrame:
    """Return the most common ``category`` and the ``weight`` for each ``word`` in the training set."""
    cooccurrences = FanOut.measure(words, labels, "business_id").contenders(
        words, labels, "word", "category", k=1
    )
    doc_freq = F.col("count")
    confidence = F.col("n") / (doc_freq + _SHRINKAGE)
    return (
        top_k(cooccurrences, 1, ranking_order("n", "category"), within=["word"])
        .join(words.groupBy("word").count(), "word")
        .select(
            "word",
            "category",
            (confidence**2 * F.log1p(n_training / doc_freq)).alias("weight"),
        )
    )
