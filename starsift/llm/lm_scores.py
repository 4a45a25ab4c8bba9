"""Score how typical each document is with a stupid-backoff n-gram model of the corpus (Brants et al., 2007).

A word's score is ``count(context, word) / count(context)`` for the longest context it was observed with, multiplied
by ``backoff`` for each context word dropped. Scores are not normalized, so they can rank texts but are not
probabilities.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus_counts import Blocks
from starsift.llm.documents import PLAIN_WORD
from starsift.llm.words import Words, as_bytes, sort_hashes, is_run_start
from starsift.sources.scratch import keeps_only_result


@keeps_only_result
def stupid_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    train_on: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``n_full_order``, ``log10_score`` and ``perplexity`` for each
    row of ``docs``.

    The model counts every n-gram of up to ``order`` words in the rows where ``train_on`` is true (all rows by
    default). Scoring is leave-one-out: a row's own n-grams are subtracted from the counts, since otherwise no word
    would ever back off. A duplicated row is still predicted by its copies. Words at the start of a text use the
    available context with no backoff penalty. A word that appears in no other training row is ``unseen`` and gets a
    pseudo-count of ``backoff``. ``n_full_order`` counts the words matched with all ``order - 1`` context words.

    Text that is null or has no words gets a score of 0 and a null perplexity. ``doc_id`` is only passed through, so it
    may be null or duplicated. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            f"order must be positive and backoff in (0, 1], got {order} and {backoff}"
        )
    is_train = F.lit(True) if train_on is None else train_on.eqNullSafe(True)
    blocks = Blocks.of(
        docs.select(F.col("doc_id").cast("bigint"), "text", is_train.alias("trains"))
    )
    count_tables = [
        blocks.count(partial(_local_counts, n)) for n in range(1, order + 1)
    ]
    scores = blocks.map_with_counts(
        count_tables,
        partial(_score_block, backoff, count_tables[0].total),
        "doc_id bigint, n_words bigint, n_unseen bigint, n_full_order bigint, log10_score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _local_counts(n: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(as_bytes(block["text"]), PLAIN_WORD)
    is_complete = words.positions() >= n - 1
    is_train = np.repeat(block["trains"].to_numpy(), words.counts)
    hashes = words.ngram_hashes(n)[-1]
    ngrams, counts = np.unique(hashes[is_complete], return_counts=True)
    held_out_ngrams, held_out_counts = np.unique(
        hashes[is_complete & ~is_train], return_counts=True
    )
    counts[np.searchsorted(ngrams, held_out_ngrams)] -= held_out_counts
    return ngrams, counts


def _score_block(
    backoff: float,
    n_corpus_words: int,
    block: pa.Table,
    corpus_counts: list[np.ndarray],
) -> pa.Table:
    words = Words.split(as_bytes(block["text"]), PLAIN_WORD)
    order = len(corpus_counts)
    is_train = block["trains"].to_numpy()
    doc_indices = words.owners().astype(np.min_scalar_type(block.num_rows))
    available_order = np.minimum(words.positions() + 1, order).astype(np.int16)

    numerator = np.full(len(doc_indices), backoff)
    denominator = context_count = np.repeat(
        np.maximum(n_corpus_words - words.counts * is_train, 1), words.counts
    )
    matched_order = np.zeros_like(available_order)
    for n, (ngrams, counts) in enumerate(
        zip(words.ngram_hashes(order), corpus_counts), start=1
    ):
        is_complete = available_order >= n
        count = np.zeros(len(doc_indices), np.int64)
        count[is_complete] = _leave_one_out_counts(
            ngrams[is_complete], doc_indices[is_complete], counts, is_train
        )
        is_seen = (count > 0) & (context_count > 0)
        numerator = np.where(is_seen, count, numerator)
        denominator = np.where(is_seen, context_count, denominator)
        matched_order = np.maximum(matched_order, is_seen * np.int16(n))
        context_count = np.roll(count, 1)

    def sum_by_document(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        sums = np.zeros(block.num_rows, dtype)
        has_words = words.counts > 0
        sums[has_words] = np.add.reduceat(
            values, (np.cumsum(words.counts) - words.counts)[has_words], dtype=dtype
        )
        return sums

    n_backoffs = sum_by_document(available_order - np.maximum(matched_order, 1))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_unseen": sum_by_document(matched_order == 0),
            "n_full_order": sum_by_document(matched_order == order),
            "log10_score": sum_by_document(
                np.log10(numerator / denominator), np.float64
            )
            + n_backoffs * np.log10(backoff),
        }
    )


def _leave_one_out_counts(
    ngrams: np.ndarray,
    doc_indices: np.ndarray,
    counts: np.ndarray,
    is_train: np.ndarray,
) -> np.ndarray:
    """Return the corpus count for each n-gram occurrence, excluding its own document's contribution."""
    sort_order, is_new_ngram = sort_hashes(ngrams)
    doc_indices = doc_indices[sort_order]
    # The sort is stable, so an n-gram's occurrences within one document are contiguous.
    run_starts = np.flatnonzero(is_new_ngram | is_run_start(doc_indices))
    in_doc_counts = np.diff(run_starts, append=len(sort_order))
    other_counts = np.empty(len(sort_order), np.int64)
    other_counts[sort_order] = np.repeat(
        counts[np.cumsum(is_new_ngram[run_starts]) - 1]
        - in_doc_counts * is_train[doc_indices[run_starts]],
        in_doc_counts,
    )
    return other_counts
