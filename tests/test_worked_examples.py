"""Tests against hand-computed results for a few synthetic reviews, to catch bugs shared by a query and its SQL."""

import math
from datetime import datetime

import pytest

from starsift.analytics.businesses import business_rating_history
from starsift.analytics.deliveries import arrival_delays, review_edits
from starsift.analytics.users import reviewer_cohorts
from starsift.analytics.words import (
    distinctive_words_per_business,
    top_bigrams,
    trending_words,
)
from starsift.graph.centrality import influence
from starsift.sources.tables import DELIVERY_SCHEMA, STOPWORD_SCHEMA
from tests.helpers import assert_same_rows, make_df, rows


@pytest.fixture(scope="module")
def reviews(spark):
    deliveries = [
        ("r1", "ann", "cafe", 2.0, "2017-01-10", "Cold tea", datetime(2017, 1, 10, 1)),
        (
            "r2",
            "bob",
            "cafe",
            4.0,
            "2017-12-10",
            "hot tea and cake",
            datetime(2017, 12, 10, 2),
        ),
        ("r3", "ann", "cafe", 5.0, "2018-01-10", "cake", datetime(2018, 1, 10)),
        (
            "r3",
            "ann",
            "bar",
            4.0,
            "2018-01-10",
            "Hot tea, hot cake!",
            datetime(2018, 1, 13),
        ),
    ]
    return make_df(spark, DELIVERY_SCHEMA, deliveries)


@pytest.fixture(scope="module")
def stopwords(spark):
    return make_df(spark, STOPWORD_SCHEMA, [("and",)])


def test_trending_words(reviews, stopwords):
    """Each year has five non-stopword tokens. Add-one smoothing applies to the prior year's counts and total."""
    expected = [
        (1, "cake", 2, 1, (2 / 5) / (2 / 6)),
        (2, "hot", 2, 1, (2 / 5) / (2 / 6)),
        (3, "tea", 1, 2, 6 / 15),
    ]
    assert_same_rows(trending_words(reviews, stopwords, 2018, min_count=1), expected)


def test_bigrams_do_not_span_stopwords(reviews, stopwords):
    expected = [
        (2, 1, "cold tea", 1),
        (4, 1, "hot tea", 2),
        (4, 2, "hot cake", 1),
        (4, 3, "tea hot", 1),
    ]
    assert rows(top_bigrams(reviews, stopwords)) == expected


def test_distinctive_words(reviews, stopwords):
    result_df = distinctive_words_per_business(reviews, stopwords, k=1)
    assert_same_rows(
        result_df, [("bar", 1, "cake", 1, 0.0), ("cafe", 1, "cold", 1, math.log(2))]
    )


def test_trailing_year_window_excludes_same_month_of_prior_year(reviews):
    assert_same_rows(
        business_rating_history(reviews),
        [
            ("bar", "2018-01", 1, 4.0, 4.0, 1, 4.0),
            ("cafe", "2017-01", 1, 2.0, 2.0, 1, 2.0),
            ("cafe", "2017-12", 1, 4.0, 3.0, 2, 3.0),
            ("cafe", "2018-01", 1, 5.0, 4.5, 3, 11 / 3),
        ],
    )


def test_cohorts(reviews):
    assert rows(reviewer_cohorts(reviews)) == [
        ("2017", "2017", 2, 2, 1.0),
        ("2017", "2018", 1, 2, 0.5),
    ]


def test_influence_after_two_iterations(reviews):
    """The graph is the path bob - cafe - ann - bar. After one iteration, leaves score 3/16 and inner nodes 5/16."""
    leaf_score = 1 / 8 + 5 / 64
    inner_score = 1 / 8 + 5 / 64 + 3 / 32
    result_df = influence(reviews, iterations=2, damping=0.5).select("node_id", "score")
    assert_same_rows(
        result_df,
        [
            ("bob", leaf_score),
            ("cafe", inner_score),
            ("ann", inner_score),
            ("bar", leaf_score),
        ],
    )


def test_edits(reviews):
    assert rows(review_edits(reviews)) == [(5.0, 4.0, 1, 1, 1)]


def test_row_exactly_at_delay_threshold_is_not_late(reviews):
    assert rows(arrival_delays(reviews, [1, 24, 72])) == [
        (1, 2, 0.5),
        (24, 1, 0.25),
        (72, 0, 0.0),
    ]
