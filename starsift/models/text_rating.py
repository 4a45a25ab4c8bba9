"""Predict a review's star rating using ridge regression on bag-of-words features."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import MIDDLE_STARS, clip_to_scale, is_on_scale
from starsift.operators.words import with_filtered_words
from starsift.sources.scratch import cached


def predict_stars(
    training: DataFrame,
    texts: DataFrame,
    stopwords: DataFrame,
    n_features: int = 1 << 18,
    shrinkage: float = 20.0,
) -> DataFrame:
    """Train on the ``text`` and ``stars`` columns of ``training`` and add ``predicted_stars`` to ``texts``.

    All words except stopwords are hashed into ``n_features`` features. Each weight is regularized towards zero as
    if its word had been seen ``shrinkage`` more times with no effect on the rating.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features, binary=True
    )
    with cached(
        with_filtered_words(training, stopwords).select("stars", "words")
    ) as examples:
        n, mean, stddev, max_words = examples.agg(
            F.count("*"), F.avg("stars"), F.stddev_pop("stars"), F.max(F.size("words"))
        ).first()
        if not max_words or not stddev:
            return texts.withColumn("predicted_stars", F.lit(mean or MIDDLE_STARS))
        regression = LinearRegression(
            labelCol="stars",
            regParam=shrinkage * stddev / n,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        model = regression.fit(hashing_tf.transform(examples))
    scored = model.transform(
        hashing_tf.transform(with_filtered_words(texts, stopwords))
    )
    return scored.select(
        *texts.columns, clip_to_scale("prediction").alias("predicted_stars")
    )


def predict_held_out_stars(
    reviews: DataFrame, stopwords: DataFrame, held_out: Column
) -> DataFrame:
    """Predict ratings for held-out reviews (``role`` held_out) and reviews with null stars (``role`` unrated).

    The model is trained on the remaining reviews. Reviews with null text or out-of-range ratings are excluded.
    """
    is_rated = is_on_scale("stars")
    role = (
        F.when(F.isnull("stars"), "unrated")
        .when(is_rated & held_out, "held_out")
        .when(is_rated, "training")
    )
    reviews = reviews.filter(F.isnotnull("text")).select(
        "review_id", role.alias("role"), "stars", "text"
    )
    is_training = F.col("role") == "training"
    return predict_stars(
        reviews.filter(is_training), reviews.filter(~is_training), stopwords
    ).drop("text")
