import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm import corpus_counts
from starsift.llm.lm_scores import stupid_backoff_scores
from starsift.llm.queries import language_model_scores
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    ngrams,
    reference_tokenize,
    random_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)


def brute_force(docs, order=3, backoff=0.4, trains=lambda doc_id: True):
    def count_ngrams(words):
        return Counter({(): len(words)}) + Counter(
            gram for n in range(1, order + 1) for gram in ngrams(words, n)
        )

    total_counts = Counter()
    for doc_id, text in docs:
        total_counts.update(
            count_ngrams(reference_tokenize(text)) if trains(doc_id) else {}
        )
    for doc_id, text in docs:
        words = reference_tokenize(text)
        doc_counts = count_ngrams(words if trains(doc_id) else [])
        score, matches_by_order = 0.0, Counter()
        for end in range(1, len(words) + 1):
            gram, factor = tuple(words[max(0, end - order) : end]), 1.0
            while len(gram) > 1 and total_counts[gram] == doc_counts[gram]:
                gram, factor = gram[1:], factor * backoff
            n = total_counts[gram] - doc_counts[gram]
            score += math.log10(
                factor
                * (n or backoff)
                / max(1, total_counts[gram[:-1]] - doc_counts[gram[:-1]])
            )
            matches_by_order[len(gram) if n else 0] += 1
        yield doc_id, len(words), matches_by_order[0], matches_by_order[order], score, (
            10 ** (-score / len(words)) if words else None
        )


def test_score_matches_manual_calculation(spark):
    docs_df = table(spark, DOC_SCHEMA, [(1, "a b c"), (2, "a b d"), (3, "a b c b z")])
    row = stupid_backoff_scores(docs_df).filter("doc_id = 3").first()
    a = 2 / 6
    b_given_a = 2 / 2
    c_given_a_b = 1 / 2
    b_unigram = 0.4**2 * 2 / 6
    unseen_z = 0.4**3 / 6
    assert row.log10_score == pytest.approx(
        math.log10(a * b_given_a * c_given_a_b * b_unigram * unseen_z)
    )
    assert (row.n_words, row.n_unseen, row.n_full_order) == (5, 1, 1)


def test_edge_cases_match_brute_force_across_blocks_and_shards(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 2_000)
    rng = random.Random(1)
    docs = [
        *((n, random_text(rng, rng.randrange(60), 12)) for n in range(150)),
        (500, random_text(rng, 60_000, 40)),
        *EDGE_CASE_DOCS,
    ]
    docs_df = with_clashing_columns(
        table(spark, DOC_SCHEMA, docs), "trains", "block", "n_words"
    )
    assert_same_rows(
        stupid_backoff_scores(docs_df, order=4), brute_force(docs, order=4)
    )
    expected = brute_force(
        docs, trains=lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    assert_same_rows(
        stupid_backoff_scores(docs_df, train_on=F.col("doc_id") % 2 == 0), expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")], [(1, "all alone here")]])
def test_handles_empty_and_single_document_corpora(spark, docs):
    assert_same_rows(
        stupid_backoff_scores(table(spark, DOC_SCHEMA, docs)), brute_force(docs)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(language_model_scores(spark, sample_dir), brute_force(docs))
