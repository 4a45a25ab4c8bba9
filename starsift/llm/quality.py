"""Train a text quality classifier from trusted examples only, using positive-unlabelled (PU) learning.

If a fraction ``prior`` of the corpus is positive (good text), the loss on the negatives equals the loss on the whole
corpus minus ``prior`` times the loss on the positives, so no negative labels are needed. This estimate is unbiased but
can go negative, which leads to overfitting, so it is clamped at zero (Kiryo et al., 2017). The class prior is estimated
during training as the ratio of corpus density to positive density among the highest scores (Garg et al., 2021).

The model is a logistic regression on :mod:`~starsift.llm.quality_features`. Each step aggregates over all documents,
and only the aggregates are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.quality_features import FEATURES, text_features
from starsift.llm.words import as_bytes, iter_chunk_slices
from starsift.sources.scratch import materialize, release

_N_WEIGHTS = len(FEATURES) + 1
_RIDGE, _RIDGE_OF_ONE_POSITIVE = 2e-5, 2e-2
_INITIAL_PRIOR = 0.5
_N_BINS = 200
# Confidence level for the prior estimate, which guards against bins that look pure by chance.
_PRIOR_CONFIDENCE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Feature weights (intercept last) and the estimated fraction of good documents in the corpus."""

    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid((_build_design_matrix(texts) * weights).sum(axis=1))
            )

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, n_steps: int = 8
) -> QualityModel:
    """Fit the model with all ``docs`` as unlabelled data and those whose ``doc_id`` is in ``trusted`` as positives.

    Text is the only model input, and null is treated as empty. Duplicate rows in ``docs`` each count, ids in
    ``trusted`` are deduplicated, and a null id is never trusted. Other columns are ignored. If no document is trusted,
    training is skipped and every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def quality_features(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _N_WEIGHTS, _build_design_matrix(texts).ravel()
        )

    positives = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    examples = materialize(
        docs.select("doc_id", quality_features("text").alias("features"))
        .join(positives, "doc_id", "left")
        .select("features", F.isnotnull("trusted").alias("trusted"))
    )
    model = minimize_risk(partial(_compute_means, examples), n_steps)
    release(examples)
    return model


@dataclass(frozen=True)
class Means:
    """Statistics for one optimization step, averaged over the ``n`` documents of the corpus or the positives.

    ``loss`` is the logistic loss against the negative label; ``gradient`` and ``hessian`` are its derivatives.
    """

    n: float
    loss: float
    features: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    score_histogram: np.ndarray

    @staticmethod
    def sums(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute partial sums for a batch of documents, packed into one vector that can be summed across tasks."""
        margins = design @ weights
        scores = _sigmoid(margins)
        return np.concatenate(
            [
                [len(design), np.logaddexp(0, margins).sum()],
                design.sum(axis=0),
                scores @ design,
                ((design.T * (scores * (1 - scores))) @ design).ravel(),
                np.histogram(scores, _N_BINS, (0, 1))[0],
            ]
        )

    @classmethod
    def of_sums(cls, sums: np.ndarray) -> "Means":
        """Unpack the aggregated output of :meth:`sums` into means."""
        offsets = np.cumsum([1, _N_WEIGHTS, _N_WEIGHTS, _N_WEIGHTS**2])
        (loss,), features, gradient, hessian, histogram = np.split(
            sums[1:] / max(sums[0], 1), offsets
        )
        return cls(
            sums[0],
            loss,
            features,
            gradient,
            hessian.reshape(_N_WEIGHTS, -1),
            histogram,
        )


@dataclass(frozen=True)
class _WeightEvaluation:
    """A weight vector and its statistics on the corpus and on the positives."""

    weights: np.ndarray
    corpus: Means
    positives: Means

    @property
    def ridge(self) -> np.ndarray:
        """The L2 penalty per weight. It is stronger with fewer positives, and close to zero for the intercept."""
        return (_RIDGE + _RIDGE_OF_ONE_POSITIVE / self.positives.n) * np.append(
            np.ones(len(FEATURES)), 0.01
        )

    def loss_on_bad(self, prior: float) -> float:
        return self.corpus.loss - prior * self.positives.loss

    def risk(self, prior: float) -> float:
        pos_loss = prior * (
            self.positives.loss - self.positives.features @ self.weights
        )
        return (
            pos_loss
            + max(0.0, self.loss_on_bad(prior))
            + self.ridge @ self.weights**2 / 2
        )

    def newton_step(self, prior: float) -> np.ndarray:
        """Return the step that minimizes the risk's local approximation, reducing negative-class loss only to zero."""
        pos_grad = (
            prior * (self.positives.gradient - self.positives.features)
            + self.ridge * self.weights
        )
        neg_grad = self.corpus.gradient - prior * self.positives.gradient
        hessian = self.corpus.hessian + np.diag(self.ridge)
        pos_step = np.linalg.solve(hessian, pos_grad)
        neg_step = np.linalg.solve(hessian, neg_grad)
        remaining_neg_loss = self.loss_on_bad(prior) - neg_grad @ pos_step
        return (
            -pos_step
            - np.clip(remaining_neg_loss / max(neg_grad @ neg_step, 1e-12), 0, 1)
            * neg_step
        )

    def best_bin(self) -> tuple[float, float]:
        """Return the lowest upper confidence bound on the prior over all score thresholds, and its point estimate."""
        groups = (self.corpus, self.positives)
        corpus_tail, pos_tail = (
            np.cumsum(group.score_histogram[::-1]) for group in groups
        )
        slack = sum(
            np.sqrt(np.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * group.n))
            for group in groups
        )
        return min(
            ((p_all + slack) / p_pos, p_all / p_pos)
            for p_all, p_pos in zip(corpus_tail, pos_tail)
            if p_pos
        )


def minimize_risk(
    evaluate: Callable[[np.ndarray], tuple[Means, Means]], n_steps: int
) -> QualityModel:
    """Minimize the non-negative PU risk with Newton's method. ``evaluate`` returns the corpus and positive means."""
    best = _WeightEvaluation(np.zeros(_N_WEIGHTS), *evaluate(np.zeros(_N_WEIGHTS)))
    trials = [best]
    prior = _INITIAL_PRIOR
    step_size = 1.0
    for _ in range(n_steps if best.positives.n else 0):
        weights = best.weights + step_size * best.newton_step(prior)
        trials.append(_WeightEvaluation(weights, *evaluate(weights)))
        prior = min(1.0, float(min(trial.best_bin() for trial in trials)[1]))
        best = min(trials, key=partial(_WeightEvaluation.risk, prior=prior))
        step_size = min(1.0, 2 * step_size) if best is trials[-1] else step_size / 2
    # Round off floating-point noise caused by the order in which partial sums are aggregated.
    return QualityModel(tuple(best.weights.round(6).tolist()), round(prior, 6))


def _compute_means(examples: DataFrame, weights: np.ndarray) -> tuple[Means, Means]:
    partial_sums = examples.mapInArrow(
        partial(_sum_partition, weights), "place bigint, value double"
    )
    totals = _corpus_and_positive_sums(
        np.zeros((0, _N_WEIGHTS)), np.zeros(0, bool), weights
    )
    for index, total in partial_sums.groupBy("place").sum("value").collect():
        totals[index] = total
    corpus, positives = map(Means.of_sums, np.split(totals, 2))
    return corpus, positives


def _sum_partition(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = _corpus_and_positive_sums(
        np.zeros((0, _N_WEIGHTS)), np.zeros(0, bool), weights
    )
    for batch in batches:
        design = batch["features"].flatten().to_numpy().reshape(-1, _N_WEIGHTS)
        totals += _corpus_and_positive_sums(
            design, batch["trusted"].to_numpy(zero_copy_only=False), weights
        )
    yield pa.record_batch({"place": np.arange(len(totals)), "value": totals})


def _corpus_and_positive_sums(
    design: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [Means.sums(design, weights), Means.sums(design[is_trusted], weights)]
    )


def _build_design_matrix(texts: pa.Array) -> np.ndarray:
    design = np.ones((len(texts), _N_WEIGHTS))
    for chunk in iter_chunk_slices(texts):
        design[chunk, :-1] = text_features(as_bytes(texts[chunk]))
    return design


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
