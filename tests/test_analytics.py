"""Analytics tests with known expected results, covering patterns that are rare in generated data."""

import numpy as np
import pytest

from starsift.analytics.businesses import rating_shifts, review_bursts
from starsift.analytics.categories import (
    category_rating_margins,
    frequent_category_itemsets,
)
from starsift.analytics.quality import business_id_repairs
from starsift.graph.rings import rating_effects, review_rings
from tests.helpers import make_df, rows

LISTING_SCHEMA = "business_id string, categories string"


def test_repairs_only_ids_matching_exactly_one_business(spark):
    known_ids = ["Abcdefgh-1", "Abcdefgh-1", "Abcdefgh-2", "Zyxwvuts-9", None]
    repairable_ids = [" Abcdefgh-1\t", "abcdefgh-2", "abcdefgh-2", "Zyxwvuts"]
    unrepairable_ids = ["Abcdefgh-", "Zyxw", "Zyxwvuts-99", "", None]
    reviews_df = make_df(
        spark,
        "business_id string",
        zip(["Zyxwvuts-9", *repairable_ids, *unrepairable_ids]),
    )

    assert rows(
        business_id_repairs(
            reviews_df, make_df(spark, "business_id string", zip(known_ids))
        )
    ) == [
        (" Abcdefgh-1\t", "Abcdefgh-1", 1),
        ("Zyxwvuts", "Zyxwvuts-9", 1),
        ("abcdefgh-2", "Abcdefgh-2", 2),
    ]


def test_detects_sustained_but_not_transient_rating_shifts(spark):
    monthly_stars = {
        "fell": [5.0, 5.0, 2.0, 2.0, 2.0],
        "dipped": [4.0, 4.0, 3.0, 4.0, 4.0],
    }
    monthly_stars |= {
        "recovered": [5.0] * 4 + [1.0] * 3 + [5.0] * 3,
        "long recovered": [5.0] * 2 + [1.0] * 3 + [5.0] * 7,
    }
    ratings = [
        (business_id, stars, f"2018-{n + 1:02d}-15")
        for business_id, series in monthly_stars.items()
        for n, stars in enumerate(series)
    ]
    reviews_df = make_df(
        spark, "business_id string, stars double, date string", 5 * ratings
    )

    assert rows(rating_shifts(reviews_df)) == [("fell", "2018-03", 10, 5.0, 15, 2.0)]


def test_rating_shift_false_positive_rate_is_low_on_random_ratings(spark):
    stars = np.random.default_rng(0).choice([1.0, 2.0, 4.0, 5.0, 5.0], (500, 48))
    ratings = [
        (f"b{n}", value, f"{2010 + month // 12}-{month % 12 + 1:02d}-01")
        for (n, month), value in np.ndenumerate(stars)
    ]
    assert (
        rating_shifts(
            make_df(spark, "business_id string, stars double, date string", ratings)
        ).count()
        <= 0.05 * 500
    )


def test_duplicate_deliveries_do_not_count_as_burst(spark):
    burst_reviews = [(f"r{n}", f"u{n % 2}", "storm", "2018-05-01") for n in range(5)]
    duplicate_reviews = [("r9", "u", "echo", "2018-05-01")] * 50
    reviews_df = make_df(
        spark,
        "review_id string, user_id string, business_id string, date string",
        burst_reviews + duplicate_reviews,
    )

    assert rows(review_bursts(reviews_df).drop("review_day")) == [("storm", 5, 0, 2)]


@pytest.mark.parametrize("copies", [1, 1_000])
def test_repeated_ratings_of_same_businesses_do_not_reduce_margin_of_error(
    spark, copies
):
    reviews_df = make_df(
        spark, "business_id string, stars double", copies * [("a", 2.0), ("b", 4.0)]
    )
    businesses_df = make_df(spark, LISTING_SCHEMA, [("a", "Tea, Solo"), ("b", "Tea")])

    margins_df = category_rating_margins(reviews_df, businesses_df).select(
        "category", "mean_stars", "margin"
    )

    assert rows(margins_df) == [("Solo", 2.0, None), ("Tea", 3.0, 12.706)]


def test_confidence_intervals_cover_true_mean_across_category_sizes(spark):
    rng = np.random.default_rng(0)
    listings = [
        (f"{size}-{n}-{b}", f"{size}-{n}")
        for size in (2, 5, 50)
        for n in range(600)
        for b in range(size)
    ]
    stars = (
        3
        + rng.normal(0, 0.6, (len(listings), 1))
        + rng.normal(0, 1, (len(listings), 4))
    )
    ratings = [
        (business_id, value)
        for (business_id, _), business_stars in zip(listings, stars.tolist())
        for value in business_stars
    ]
    reviews_df = make_df(spark, "business_id string, stars double", ratings)

    margins_df = category_rating_margins(
        reviews_df, make_df(spark, LISTING_SCHEMA, listings)
    )

    coverage_by_size = margins_df.selectExpr(
        "n_businesses", "int(abs(mean_stars - 3) <= margin) AS hit"
    ).groupBy("n_businesses")
    assert dict(rows(coverage_by_size.avg("hit"))) == pytest.approx(
        {2: 0.96, 5: 0.96, 50: 0.96}, abs=0.035
    )
    assert margins_df.filter("margin < 0.1").isEmpty()


def test_itemset_minimum_support_is_inclusive(spark):
    category_lists = ["a, b"] * 7 + ["a, c"] * 6 + ["z"] * 87
    businesses_df = make_df(
        spark,
        LISTING_SCHEMA,
        [(f"b{n}", categories) for n, categories in enumerate(category_lists)],
    )

    itemsets_df = frequent_category_itemsets(businesses_df, min_businesses=7).select(
        "categories", "n_businesses"
    )

    assert rows(itemsets_df) == [("a", 13), ("a, b", 7), ("b", 7), ("z", 87)]


def test_transitively_similar_accounts_form_one_ring_and_inflate_ratings(spark):
    businesses_by_user = {
        "r1": "abcdef",
        "r2": "cdefgh",
        "r3": "efghij",
        "p1": "vwxyz",
        "p2": "vwxyz",
    }
    five_star_reviews = [
        (user, business, 5.0)
        for user, businesses in businesses_by_user.items()
        for business in businesses
    ]
    reviews_df = make_df(
        spark,
        "user_id string, business_id string, stars double",
        [*five_star_reviews, (None, "e", 1.0)],
    )

    rings_df = review_rings(reviews_df)
    effects = {row[0]: row[1:] for row in rows(rating_effects(reviews_df, rings_df))}

    assert rows(rings_df) == [("r1", "r1", 3), ("r2", "r1", 3), ("r3", "r1", 3)]
    assert set(effects) == set("abcdefghij")
    assert (effects["a"], effects["e"]) == ((1, 1, 5.0, None), (4, 3, 4.0, 1.0))
