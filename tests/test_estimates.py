"""Check approximate queries against exact results and their stated error bounds."""

import math
import statistics
from collections import Counter

import pytest

from starsift.analytics.estimates import sampled_category_ratings
from starsift.sources.tables import Tables
from tests import plain
from tests.helpers import rows


@pytest.mark.query("approx_distinct_reviewers")
def test_distinct_reviewers_per_year_range_within_tolerance(data_dir, result):
    reviews = [
        row
        for row in plain.table(data_dir, "reviews")
        if row.user_id is not None and plain.year(row.date)
    ]
    users = plain.group_by_key((plain.year(row.date), row.user_id) for row in reviews)

    actual = rows(result)

    assert [row[:2] for row in actual] == sorted(
        (start, end) for start in users for end in users if start <= end
    )
    for start, end, n_reviews, n_users in actual:
        users_in_range = [
            user for year in users if start <= year <= end for user in users[year]
        ]
        assert n_reviews == len(users_in_range)
        assert abs(n_users - len(set(users_in_range))) <= max(
            2, 0.05 * len(set(users_in_range))
        )


@pytest.mark.query("approx_category_reach")
def test_category_reach_within_tolerance(data_dir, result):
    categories = plain.category_sets(data_dir)
    reviews = plain.read_reviews_with_ids(data_dir)
    exact = plain.group_by_key(
        (category, row)
        for row in reviews
        for category in categories.get(row.business_id, ())
    )

    actual = rows(result)

    assert [row[0] for row in actual] == sorted(exact)
    for category, n_businesses, n_users in actual:
        exact_users = len({row.user_id for row in exact[category]})
        assert n_businesses == len({row.business_id for row in exact[category]})
        assert abs(n_users - exact_users) <= max(2, 0.05 * exact_users)


@pytest.mark.query("approx_frequent_words")
def test_frequent_words_include_all_heavy_hitters_and_exclude_rare_words(
    data_dir, result
):
    stopwords = plain.stopwords(data_dir)
    texts = (row.text for row in plain.table(data_dir, "reviews"))
    exact = Counter(
        word for text in texts for word in plain.tokenize(text) if word not in stopwords
    )
    total = exact.total()

    actual = rows(result)

    assert {word for word, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for word, n, total_words in actual:
        assert total_words == total
        assert exact[word] >= 0.001 * total >= abs(n - exact[word])


@pytest.mark.query("approx_review_length_quantiles")
def test_length_quantiles_within_rank_error(data_dir, result):
    rated = [
        row
        for row in plain.table(data_dir, "reviews")
        if row.text is not None and row.stars in (1, 2, 3, 4, 5)
    ]
    lengths = plain.group_by_key(
        (int(row.stars), len(plain.tokenize(row.text))) for row in rated
    )

    actual = rows(result)

    assert [row[:2] for row in actual] == [
        (stars, pct) for stars in sorted(lengths) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for stars, pct, n_reviews, n_words in actual:
        assert n_reviews == len(lengths[stars])
        assert n_words in lengths[stars]
        assert (
            sum(length < n_words for length in lengths[stars])
            <= (pct + 0.5) / 100 * n_reviews + 1
        )
        assert (
            sum(length <= n_words for length in lengths[stars])
            >= (pct - 0.5) / 100 * n_reviews - 1
        )


@pytest.mark.query("approx_category_ratings")
def test_sampled_ratings_within_four_standard_errors(data_dir, result):
    listings = plain.table(data_dir, "businesses")
    categories = plain.group_by_key(
        (row.business_id, item)
        for row in listings
        for item in plain.items(row.categories)
    )
    rated = [
        row for row in plain.table(data_dir, "reviews") if plain.is_finite(row.stars)
    ]
    exact = plain.group_by_key(
        (category, row.stars)
        for row in rated
        for category in categories.get(row.business_id, ())
    )

    actual = {category: (n, mean) for category, n, mean in rows(result)}

    assert set(actual) <= set(exact)
    for category, stars in exact.items():
        if len(stars) >= 300:
            n_sampled, mean = actual[category]
            assert abs(n_sampled - len(stars) / 10) <= 4 * math.sqrt(len(stars) / 10)
            assert abs(mean - statistics.fmean(stars)) <= 4 * statistics.pstdev(
                stars
            ) / math.sqrt(n_sampled)


def test_sampling_is_deterministic_per_seed(spark, odd_dir):
    tables = Tables(spark, odd_dir)

    def sample_ratings(seed: int) -> list[tuple]:
        return rows(
            sampled_category_ratings(tables.reviews, tables.businesses, 0.1, seed)
        )

    assert sample_ratings(1) == sample_ratings(1) != sample_ratings(2)
