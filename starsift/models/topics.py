"""Extract topics from reviews: groups of words whose frequencies are correlated across businesses.

A single review is too short to reveal a topic, so all reviews of a business are combined into one TF-IDF vector. The
vectors are L2-normalized, so even a business with a third of all reviews cannot dominate the topics.

Topics come from non-negative matrix factorization (NMF) of that business-word matrix, fitted by alternating least
squares (ALS). Each topic is initialized from an anchor word, an extreme point in the matrix's leading subspace (Gillis
and Vavasis 2014). The matrix and both factors cover all businesses and all words. The matrix stays on the executors,
and each iteration transfers only word vectors. Only topic-by-topic matrices are collected to the driver. Iteration
continues until convergence.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.analytics.words import word_counts
from starsift.models.word_matrix import BUSINESS, WORD, WordMatrix, word_matrix
from starsift.operators.ranking import ranking_order, top_k
from starsift.sources.scratch import (
    dropping_shuffle_files,
    keeps_only_result,
    materialize,
    materialize_and_measure,
    release,
)

_SUBSPACE_STEPS = 4
_EPSILON = 1e-10

# The solvers run on executors, so pickle them by value to ship them with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@keeps_only_result
def business_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_topics: int = 10,
    *,
    n_top_words: int = 8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return ``top_words`` and ``weight`` per ``topic`` for each business with at least one word left after filtering.

    Each business's weights sum to 1, and are uniform if none of its words belongs to any topic. Fitting stops
    when an iteration's relative improvement in fit is at most ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    counts = word_counts(reviews.filter(F.isnotnull(BUSINESS)), stopwords, BUSINESS)
    random_vector = F.array(
        *(F.xxhash64(BUSINESS, F.lit(topic)) / 2.0**63 for topic in range(n_topics))
    )
    with word_matrix(counts, n_topics) as matrix, dropping_shuffle_files(
        reviews.sparkSession
    ):
        subspace = materialize(matrix.words_from(random_vector, _orthonormalize))
        for _ in range(_SUBSPACE_STEPS - 1):
            subspace = materialize(matrix.round_trip(subspace, _orthonormalize))

        initial_factor = materialize(
            matrix.packed(
                _initialize_from_anchors(
                    _Factor.store(matrix.unpacked(subspace), n_topics)
                )
            )
        )
        word_factor = _normalize_topics(
            _Factor.store(
                matrix.unpacked(
                    _fit_until_converged(matrix, initial_factor, tolerance)
                ),
                n_topics,
            )
        )
        business_factor = materialize(
            matrix.businesses_from(
                materialize(matrix.packed(word_factor.rows)), _solve_als_step
            )
        )
    top_words = _top_words(word_factor, n_top_words)
    return business_factor.select(
        BUSINESS,
        _vector_sum().alias("total"),
        F.posexplode("vector").alias("topic", "score"),
    ).select(
        BUSINESS,
        "topic",
        F.lit(top_words)[F.col("topic")].alias("top_words"),
        F.coalesce(F.try_divide("score", "total"), F.lit(1 / n_topics)).alias("weight"),
    )


@dataclass(frozen=True)
class _Factor:
    """A materialized factor matrix with one ``vector`` per word, and its Gram matrix."""

    rows: DataFrame
    gram: np.ndarray

    @classmethod
    def store(cls, df: DataFrame, n_topics: int) -> "_Factor":
        upper_indices = np.triu_indices(n_topics)
        sums_sql = ", ".join(
            f"coalesce(sum(vector[{i}] * vector[{j}]), 0)"
            for i, j in zip(*upper_indices)
        )
        materialized, metrics = materialize_and_measure(
            df, products=F.expr(f"concat_ws(' ', {sums_sql})")
        )
        gram = np.zeros((n_topics, n_topics))
        gram[upper_indices] = gram.T[upper_indices] = np.array(
            metrics["products"].split(), float
        )
        return cls(materialized, gram)


def _orthonormalize(product: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Transform ``product`` as if the factor's columns were orthonormalized, dropping linearly dependent directions."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    # Rotating back by the eigenvectors cancels their arbitrary signs, so all tasks compute the same basis.
    return product @ (
        eigvecs
        / np.sqrt(np.where(eigvals > _EPSILON * eigvals.max(), eigvals, np.inf))
        @ eigvecs.T
    )


def _solve_als_step(product: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve one alternating least squares step, clipping negative weights to zero."""
    return np.maximum(product @ np.linalg.pinv(gram, _EPSILON, hermitian=True), 0)


def _vector_sum() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)


def _vector_matrix_product(matrix: np.ndarray, clip: bool = False) -> Column:
    dot_products = (
        " + ".join(f"vector[{i}] * {weight:.17e}" for i, weight in enumerate(column))
        for column in matrix.T
    )
    return F.expr(
        f"array({', '.join(f'greatest({expr}, 0)' if clip else expr for expr in dot_products)})"
    )


def _initialize_from_anchors(word_factor: _Factor) -> DataFrame:
    """Express each word as a non-negative combination of anchor words, chosen greedily by largest residual norm."""
    n_topics = len(word_factor.gram)
    anchors = np.zeros((n_topics, n_topics))
    for topic in range(np.linalg.matrix_rank(word_factor.gram, rtol=_EPSILON)):
        residual = _vector_matrix_product(
            np.eye(n_topics) - np.linalg.pinv(anchors) @ anchors
        )
        squared_norm = F.aggregate(residual, F.lit(0.0), lambda acc, x: acc + x * x)
        anchors[topic] = (
            word_factor.rows.withColumn("length", squared_norm)
            .orderBy(ranking_order("length", WORD))
            .first()
            .vector
        )
    return word_factor.rows.withColumn(
        "vector", _vector_matrix_product(np.linalg.pinv(anchors), clip=True)
    )


def _fit_until_converged(
    matrix: WordMatrix, word_factor: DataFrame, tolerance: float
) -> DataFrame:
    """Alternately update both factors until a step without momentum no longer improves the fit.

    Plain ALS converges slowly when words shift between topics, so each step extrapolates along the previous update. A
    step that does not improve the fit is discarded and momentum is reset (adaptive restart, O'Donoghue and Candès 2015).
    """
    previous, best_score, n_accepted = None, 0.0, 0
    while True:
        momentum = max(n_accepted - 1, 0) / (n_accepted + 2)
        extrapolated = (
            _apply_momentum(word_factor, previous, momentum)
            if momentum
            else word_factor
        )
        fitted, metrics = materialize_and_measure(
            matrix.round_trip(extrapolated, _solve_als_step),
            explained=F.zeroifnull(F.sum("explained")),
        )
        if metrics["explained"] > best_score * (1 + tolerance):
            if previous:
                release(previous)
            previous = word_factor
            word_factor = fitted
            best_score = metrics["explained"]
            n_accepted = n_accepted + 1
        elif momentum:
            release(fitted)
            n_accepted = 0
        else:
            return word_factor


def _apply_momentum(
    current: DataFrame, previous: DataFrame, momentum: float
) -> DataFrame:
    """Extrapolate each word vector by ``momentum`` times its change since ``previous``."""
    return current.withColumn("share", F.lit(1 + momentum)).union(
        previous.withColumn("share", F.lit(-momentum))
    )


def _normalize_topics(word_factor: _Factor) -> _Factor:
    """L2-normalize each topic to make weights comparable, since its scale is arbitrary and drifts during fitting."""
    norms = np.sqrt(np.maximum(np.diag(word_factor.gram), _EPSILON))
    return _Factor.store(
        word_factor.rows.withColumn(
            "vector", _vector_matrix_product(np.diag(1 / norms))
        ),
        len(norms),
    )


def _top_words(word_factor: _Factor, n: int) -> list[str]:
    """Return each topic's top ``n`` words by weight and exclusivity, so words shared across topics rank lower."""
    loadings = (
        word_factor.rows.select(
            WORD,
            _vector_sum().alias("total"),
            F.posexplode("vector").alias("topic", "own"),
        )
        .filter(F.col("own") > 0)
        .withColumn("loading", F.col("own") ** 2 / F.col("total"))
    )
    top_rows = sorted(
        top_k(loadings, n, ranking_order("loading", WORD), ["topic"]).collect(),
        key=lambda row: row.position,
    )
    return [
        " ".join(row.word for row in top_rows if row.topic == topic)
        for topic in range(len(word_factor.gram))
    ]
