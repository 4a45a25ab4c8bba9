"""Test that each model returns the expected rows on any input and beats a naive baseline on held-out data."""

import math
from collections import Counter
from itertools import islice, permutations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.models import word_matrix, word_similarity
from starsift.models.category_suggestions import suggest_categories
from starsift.models.recommend import recommend_businesses
from starsift.models.segments import rating_segments
from starsift.models.text_rating import predict_stars
from starsift.models.topics import business_topics
from starsift.models.word_similarity import related_words
from starsift.plans import sql_terms as sql
from starsift.sources.tables import STOPWORD_SCHEMA
from tests import plain
from tests.helpers import assert_same_rows, make_df, rows, run_sql, work_done

MIN_TRAINING_ROWS = 5_000


def make_synthetic_words(prefix: str, n: int) -> list[str]:
    return [
        prefix + f"{number:04d}".translate(str.maketrans("0123456789", "abcdefghij"))
        for number in range(n)
    ]


def split_by_year(reviews: list) -> tuple[list, list]:
    """Split reviews into training and held-out sets, holding out those from 2019."""
    splits = plain.group_by_key(
        ((row.date or "").startswith("2019"), row) for row in reviews
    )
    return splits.get(False, []), splits.get(True, [])


@pytest.mark.query("bias_adjusted_ratings")
def test_adjusted_ratings_match_reference_implementation(data_dir, result):
    rated = [
        row
        for row in plain.read_reviews_with_ids(data_dir)
        if plain.is_in_rating_range(row.stars)
    ]
    mean = fmean(row.stars for row in rated) if rated else 0
    by_business = plain.group_by_key((row.business_id, row) for row in rated)
    by_user = plain.group_by_key((row.user_id, row) for row in rated)
    business_bias, user_bias = Counter(), Counter()
    for _ in range(10):
        for business, reviews in by_business.items():
            business_bias[business] = sum(
                row.stars - mean - user_bias[row.user_id] for row in reviews
            ) / (len(reviews) + 5)
        for user, reviews in by_user.items():
            user_bias[user] = sum(
                row.stars - mean - business_bias[row.business_id] for row in reviews
            ) / (len(reviews) + 5)

    assert_same_rows(
        result,
        [
            (
                business,
                len(reviews),
                fmean(row.stars for row in reviews),
                mean + business_bias[business],
            )
            for business, reviews in by_business.items()
        ],
    )


@pytest.mark.query("predict_stars_from_text")
def test_stars_are_predicted_from_text(data_dir, result):
    with_text = [
        row for row in plain.table(data_dir, "reviews") if row.text is not None
    ]
    training, held_out = split_by_year(
        [row for row in with_text if plain.is_in_rating_range(row.stars)]
    )
    expected = [(row.review_id, "held_out", row.stars) for row in held_out]
    expected += [
        (row.review_id, "unrated", None) for row in with_text if row.stars is None
    ]

    actual = rows(result)

    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(1 <= row[3] <= 5 for row in actual)
    if len(training) >= MIN_TRAINING_ROWS:
        mean = fmean(row.stars for row in training)
        model_rmse = plain.rmse(row[2:] for row in actual if row[1] == "held_out")
        assert model_rmse <= 0.8 * plain.rmse((row.stars, mean) for row in held_out)


def test_predict_stars_uses_words_outside_top_1000(spark):
    rng = np.random.default_rng(0)
    noise_words = np.array(make_synthetic_words("any", 1_100))
    signal_words = make_synthetic_words("tell", 100)
    texts = [
        (" ".join([*rng.choice(noise_words, 30), signal_words[n % 100]]), 1.0 + n % 5)
        for n in range(6_000)
    ]
    training, held_out = (
        make_df(spark, "text string, stars double", split)
        for split in (texts[:5_000], texts[5_000:])
    )

    predictions_df = predict_stars(
        training, held_out, make_df(spark, STOPWORD_SCHEMA, [])
    )

    assert plain.rmse(row[1:] for row in rows(predictions_df)) <= 0.8 * math.sqrt(2)


@pytest.mark.query("predict_user_ratings")
def test_ratings_are_predicted_from_past_ratings(data_dir, result):
    training, held_out = split_by_year(
        [
            row
            for row in plain.read_reviews_with_ids(data_dir)
            if plain.is_in_rating_range(row.stars)
        ]
    )
    training_graph = plain.build_adjacency(training)
    held_out_stars = plain.group_by_key(
        ((row.user_id, row.business_id), row.stars) for row in held_out
    )

    actual = rows(result)

    assert [row[:2] for row in actual] == sorted(held_out_stars)
    for user, business, actual_stars, is_cold_start, predicted in actual:
        assert actual_stars == pytest.approx(fmean(held_out_stars[user, business]))
        assert is_cold_start == (
            ("user", user) not in training_graph
            or ("business", business) not in training_graph
        )
        assert 1 <= predicted <= 5
    if len(training) >= MIN_TRAINING_ROWS:
        mean = fmean(row.stars for row in training)
        assert plain.rmse((row[2], row[4]) for row in actual) <= 0.92 * plain.rmse(
            (row[2], mean) for row in actual
        )


@pytest.mark.query("recommend_businesses")
def test_recommendations_are_unseen_and_beat_popularity_baseline(data_dir, result):
    training, held_out = split_by_year(plain.read_reviews_with_ids(data_dir))
    seen = {
        user: set(reviewed)
        for user, reviewed in plain.group_by_key(
            (row.user_id, row.business_id) for row in training
        ).items()
    }
    popularity = Counter(
        business for reviewed in seen.values() for business in reviewed
    )

    actual = rows(result)

    recs_by_user = plain.group_by_key((row[0], row[1:]) for row in actual)
    assert set(recs_by_user) == {
        user for user, reviewed in seen.items() if len(reviewed) < len(popularity)
    }
    for user, recs in recs_by_user.items():
        positions, businesses, scores = zip(*recs)
        assert positions == tuple(
            range(1, min(10, len(popularity) - len(seen[user])) + 1)
        )
        assert len(
            {business for business in businesses if business in popularity} - seen[user]
        ) == len(recs)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    if len(training) >= MIN_TRAINING_ROWS:
        held_out_pairs = {(row.user_id, row.business_id) for row in held_out}
        ranking = sorted(
            popularity, key=lambda business: (-popularity[business], business)
        )
        baseline = {
            (user, unseen)
            for user in seen
            for unseen in islice((b for b in ranking if b not in seen[user]), 10)
        }
        assert len(held_out_pairs & {(row[0], row[2]) for row in actual}) > len(
            held_out_pairs & baseline
        )


def test_recommendations_avoid_candidate_shuffle_and_are_independent_of_head_size(
    spark, monkeypatch
):
    interactions = [
        (user, (user // 4 + offset) % 60) for user in range(960) for offset in range(40)
    ]
    pairs = [(f"u{user}", f"b{user % 4}-{business}") for user, business in interactions]
    reviews = make_df(
        spark, "user_id string, business_id string", [*pairs, ("hermit", "remote")]
    )

    with work_done(spark) as metrics:
        recs_df = recommend_businesses(reviews)

    assert recs_df.count() == 961 * 10
    assert metrics.rows_shuffled < 2 * len(pairs)
    monkeypatch.setattr("starsift.models.recommend._PLACES_IN_HEAD", 1)
    assert rows(recs_df) == rows(recommend_businesses(reviews))


def test_small_market_users_fall_back_to_popularity_without_candidate_shuffle(spark):
    pairs = [(f"v{user}", f"inn{user % 20:02d}") for user in range(4_000)]
    reviews = make_df(
        spark, "user_id string, business_id string", [*pairs, ("late", "inn19")]
    )

    with work_done(spark) as metrics:
        recs_df = recommend_businesses(reviews)

    ranking = [("inn19", -1 / 201), *((f"inn{n:02d}", -1 / 200) for n in range(19))]
    expected = {
        user: [rec for rec in ranking if rec[0] != reviewed]
        for user, reviewed in [*pairs, ("late", "inn19")]
    }
    assert_same_rows(
        recs_df,
        [(user, i + 1, *recs[i]) for user, recs in expected.items() for i in range(10)],
    )
    assert metrics.rows_shuffled < 20 * len(pairs)


@pytest.mark.query("suggest_categories")
def test_suggested_categories_meet_accuracy_threshold(data_dir, result):
    with_text = {
        row.business_id
        for row in plain.table(data_dir, "reviews")
        if row.text is not None
    }
    categories = {
        business: labels
        for business, labels in plain.category_sets(data_dir).items()
        if business in with_text
    }
    roles = {
        business: (
            "uncategorized"
            if not labels
            else "held_out" if "0" <= business[:1] <= "9" else "training"
        )
        for business, labels in categories.items()
    }
    training_labels = [
        categories[business] for business, role in roles.items() if role == "training"
    ]

    actual = rows(result)

    assert [row[:2] for row in actual] == sorted(
        item for item in roles.items() if item[1] != "training"
    )
    assert {row[2] for row in actual} <= set().union(*training_labels)
    if len(training_labels) >= 200:
        hits = [
            category in categories[business]
            for business, role, category in actual
            if role == "held_out"
        ]
        assert fmean(hits) >= 0.6


def test_suggested_category_is_null_without_training_data(spark):
    reviews = make_df(spark, "business_id string, text string", [("b1", "fine tea")])
    businesses = make_df(
        spark, "business_id string, categories string", [("b1", " , ")]
    )
    assert rows(suggest_categories(reviews, businesses, F.lit(False))) == [
        ("b1", "uncategorized", None)
    ]


@pytest.mark.query("reviewer_segments")
def test_segments_cluster_similar_rating_distributions(data_dir, result):
    rated = [
        (row.user_id, row.stars)
        for row in plain.table(data_dir, "reviews")
        if row.stars in (1, 2, 3, 4, 5)
    ]
    stars_by_user = {
        user: stars
        for user, stars in plain.group_by_key(rated).items()
        if user is not None and len(stars) >= 5
    }

    actual = rows(result)

    assert [row[:2] for row in actual] == sorted(
        (user, len(stars)) for user, stars in stars_by_user.items()
    )
    profiles = np.array(
        [
            [stars_by_user[user].count(value) / n for value in range(1, 6)]
            for user, n, _ in actual
        ]
    )
    segments = np.array([row[2] for row in actual])
    assert set(segments) <= set(range(5))
    assert len(
        {(*profile, segment) for profile, segment in zip(profiles, segments)}
    ) == len(set(map(tuple, profiles)))
    if len(actual) >= 100:
        centroids = np.array(
            [profiles[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(actual)), segments]
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9
        assert (
            assigned_distances.sum()
            <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )
        assert list(centroids @ range(1, 6)) == sorted(centroids @ range(1, 6))


@pytest.mark.parametrize("n_styles", [1, 2, 4])
def test_one_segment_per_profile_when_fewer_profiles_than_clusters(spark, n_styles):
    ratings = [(f"u{n}", 1.0 + n % n_styles) for n in range(4)] * 5
    segments_df = rating_segments(
        make_df(spark, "user_id string, stars double", ratings)
    )
    assert rows(segments_df) == [(f"u{n}", 5, n % n_styles) for n in range(4)]


@pytest.mark.query("review_topics")
def test_topic_weights_sum_to_one_per_business(data_dir, result):
    actual = rows(result)

    business_ids_sql = f"SELECT DISTINCT business_id FROM {sql.filtered_words()} WHERE business_id IS NOT NULL"
    assert sorted({row[:1] for row in actual}) == rows(
        run_sql(data_dir, business_ids_sql)
    )
    for weights in plain.group_by_key(
        (business, weight) for business, _, _, weight in actual
    ).values():
        assert (
            len(weights) == 10
            and min(weights) >= 0
            and sum(weights) == pytest.approx(1)
        )
    assert len({row[1:3] for row in actual}) == (
        10 if plain.table(data_dir, "reviews") else 0
    )


def test_topic_model_recovers_ground_truth_topics(spark):
    # Synthetic reviews: each business samples words from one of three topics, plus shared noise words.
    topics = [
        ["oven", "crust", "basil", "slice"],
        ["brake", "tyre", "engine", "oil"],
        ["comb", "curl", "dye", "trim"],
    ]
    rng = np.random.default_rng(0)
    texts = [
        (f"b{n}", " ".join(rng.choice([*topics[n % 3], "nice", "place", "the"], 40)))
        for n in range(60)
    ]
    reviews = make_df(
        spark,
        "business_id string, text string",
        [*texts, (None, "oven"), ("mute", None)],
    )

    topics_df = business_topics(
        reviews, make_df(spark, STOPWORD_SCHEMA, [("the",)]), n_topics=3, n_top_words=4
    )

    dominant_topics = {
        business: set(words.split())
        for business, _, words, weight in rows(topics_df)
        if weight > 0.7
    }
    assert dominant_topics == {f"b{n}": set(topics[n % 3]) for n in range(60)}


def test_topic_model_handles_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    topic_names = ["oven", "tyre", "comb", "reef"]
    noise_words = np.array(make_synthetic_words("any", 600))
    topics = {name: np.array(make_synthetic_words(name, 1_000)) for name in topic_names}
    texts = [
        (
            f"{name}{n}",
            " ".join([*rng.choice(topics[name], 80), *rng.choice(noise_words, 200)]),
        )
        for n, name in enumerate(60 * topic_names)
    ]
    reviews = make_df(spark, "business_id string, text string", texts)

    actual = rows(
        business_topics(reviews, make_df(spark, STOPWORD_SCHEMA, []), n_topics=4)
    )

    dominant_topics = {
        business: {word[:4] for word in words.split()}
        for business, _, words, weight in actual
        if weight > 0.7
    }
    assert dominant_topics == {business: {business[:4]} for business, _ in texts}


def test_overlapping_topic_weights_converge(spark):
    # Synthetic reviews: all three topics share a vocabulary, so convergence is slow.
    rng = np.random.default_rng(5)
    words = make_synthetic_words("any", 30)
    topics = rng.dirichlet(np.ones(30), 3)
    counts = np.array(
        [
            rng.multinomial(200, mixture @ topics)
            for mixture in rng.dirichlet(np.full(3, 0.3), 40)
        ]
    )
    texts = [
        (f"b{n:02d}", " ".join(np.repeat(words, word_counts)))
        for n, word_counts in enumerate(counts)
    ]
    reviews = make_df(spark, "business_id string, text string", texts)

    actual = rows(
        business_topics(reviews, make_df(spark, STOPWORD_SCHEMA, []), n_topics=3)
    )

    tfidf = np.log1p(counts) * np.log(41 / (counts > 0).sum(axis=0))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    for _ in range(2_000):
        scores = np.maximum(tfidf @ np.linalg.pinv(topics), 0)
        topics = np.maximum(np.linalg.pinv(scores) @ tfidf, 0)
        topics /= np.linalg.norm(topics, axis=1, keepdims=True)
    converged_weights = scores / scores.sum(axis=1, keepdims=True)
    weights = np.reshape([weight for *_, weight in actual], (40, 3))
    assert (
        min(
            np.abs(weights[:, order] - converged_weights).max()
            for order in permutations(range(3))
        )
        < 0.02
    )


def test_topic_model_avoids_cell_shuffle_and_is_independent_of_block_size(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic reviews: each business uses 80 of the 100 words in one of three topics.
    rng = np.random.default_rng(0)
    topics = [make_synthetic_words(name, 100) for name in ("oven", "tyre", "comb")]
    texts = [
        (f"b{n}", " ".join(rng.choice(topics[n % 3], 80, replace=False)))
        for n in range(150)
    ]
    reviews = make_df(spark, "business_id string, text string", texts)
    stopwords = make_df(spark, STOPWORD_SCHEMA, [])

    with work_done(spark) as metrics:
        single_block_df = business_topics(reviews, stopwords, n_topics=3)

    assert metrics.rows_shuffled < 2 * 150 * 80
    monkeypatch.setattr(word_matrix, "_MAX_CELLS_PER_BLOCK", 2_500)
    assert_same_rows(
        business_topics(reviews, stopwords, n_topics=3), rows(single_block_df)
    )


def test_topic_model_handles_empty_business_or_word_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_matrix, "_MAX_CELLS_PER_BLOCK", 1)
    texts = [("b0", "oven crust"), ("b1", "oven crust"), ("b2", "tyre")]
    reviews = make_df(spark, "business_id string, text string", texts)

    actual = rows(
        business_topics(
            reviews, make_df(spark, STOPWORD_SCHEMA, []), n_topics=2, n_top_words=1
        )
    )

    dominant_topics = {
        business: word for business, _, word, weight in actual if weight > 0.99
    }
    assert all(dominant_topics[business] in text.split() for business, text in texts)


@pytest.mark.query("related_words")
def test_related_words_are_ranked_and_exclude_stopwords(data_dir, result):
    stopwords = plain.stopwords(data_dir)

    actual = rows(result)

    vocabulary = rows(
        run_sql(data_dir, f"SELECT DISTINCT word FROM {sql.filtered_words()}")
    )
    assert sorted({row[:1] for row in actual}) == vocabulary
    matches_by_word = plain.group_by_key((row[0], row[2:]) for row in actual if row[2])
    assert len(matches_by_word) >= len({row[0] for row in actual}) / 2
    for word, matches in matches_by_word.items():
        positions, neighbors, similarities = zip(*matches)
        assert positions == tuple(range(1, len(matches) + 1))
        assert word not in neighbors and not stopwords & {word, *neighbors}
        assert (
            list(similarities) == sorted(similarities, reverse=True)
            and similarities[0] <= 1 + 1e-9
        )


def test_rare_words_with_same_context_are_grouped_separately_from_antonyms(spark):
    positive = ["good", "great", "superb"]
    negative = ["bad", "poor", "vile"]
    food = ["soup", "bread", "cake"]
    # Synthetic sentences in which words from the same list are interchangeable.
    texts = 10 * [
        (
            f"we ate {dish} today and it was very {adjective} indeed",
            5.0 if adjective in positive else 1.0,
        )
        for adjective in positive + negative
        for dish in food
    ]
    # Add frequent noise words to push the synonyms out of the top 600.
    rng = np.random.default_rng(0)
    noise_words = make_synthetic_words("any", 600)
    texts += [(" ".join(rng.permutation(noise_words)), 4.0) for _ in range(70)]
    reviews = make_df(
        spark, "text string, stars double", [*texts, (None, 3.0), ("", None)]
    )
    stopwords = make_df(spark, STOPWORD_SCHEMA, [("and",), ("it",), ("was",)])

    actual = rows(related_words(reviews, stopwords, k=2))

    for synonyms in (positive, negative, food):
        synonym_rows = [row for row in actual if row[0] in synonyms]
        assert len(synonym_rows) == 6 and {row[3] for row in synonym_rows} == set(
            synonyms
        )
        assert {row[1] for row in synonym_rows} == {min(synonyms)}


def nearest_by_brute_force(texts: list[str], k: int) -> dict[tuple, float]:
    """Return each word's top-k cosine similarities, keyed by (word, position, neighbor).

    Uses dense vectors and assumes all texts have the same sentiment.
    """
    cooccurrences = Counter()
    for text in texts:
        padded = [None, *text.split(), None]
        for prev_word, word, next_word in zip(padded, padded[1:], padded[2:]):
            cooccurrences.update([(word, (-1, prev_word)), (word, (1, next_word))])
    words = sorted({word for word, _ in cooccurrences})
    contexts = list(dict.fromkeys(context for _, context in cooccurrences))
    counts = np.array(
        [[cooccurrences[word, context] for context in contexts] for word in words]
    )
    word_totals = counts.sum(axis=1, keepdims=True)
    context_totals = counts.sum(axis=0)
    ppmi = np.log(np.maximum(counts / context_totals * counts.sum() / word_totals, 1))
    vectors = ppmi * np.log1p(counts) * context_totals / (context_totals + 20)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {}
    for word, cosines in zip(words, (vectors @ vectors.T).round(9)):
        ranked = sorted(
            (-cosine, neighbor)
            for neighbor, cosine in zip(words, cosines)
            if neighbor != word and cosine > 0
        )
        nearest |= {
            (word, position, neighbor): -cosine
            for position, (cosine, neighbor) in enumerate(ranked[:k], start=1)
        }
    return nearest


@pytest.mark.parametrize("words_per_block", [25, 1_000])
def test_related_words_match_brute_force(spark, monkeypatch, words_per_block):
    monkeypatch.setattr(word_similarity, "_WORDS_PER_BLOCK", words_per_block)
    # Synthetic reviews: skewed word frequencies, many similarity ties, and a word with no neighbors.
    rng = np.random.default_rng(0)
    zipf_weights = 1 / np.arange(1, 201)
    texts = list(
        map(
            " ".join,
            rng.choice(
                make_synthetic_words("any", 200),
                (500, 6),
                p=zipf_weights / zipf_weights.sum(),
            ),
        )
    )
    texts += [f"quite {word} indeed" for word in make_synthetic_words("tie", 60)] + [
        "most peculiar thing"
    ]
    reviews = make_df(
        spark, "text string, stars double", [(text, 5.0) for text in texts]
    )

    actual = rows(related_words(reviews, make_df(spark, STOPWORD_SCHEMA, [])))

    nearest = {
        (word, position, neighbor): cosine
        for word, _, position, neighbor, cosine in actual
        if neighbor
    }
    assert nearest == pytest.approx(nearest_by_brute_force(texts, k=5), abs=1e-8)
    assert ("peculiar", "peculiar", None, None, None) in actual


def test_duplicate_word_vectors_are_not_replicated_to_every_tile(spark, monkeypatch):
    monkeypatch.setattr(word_similarity, "_WORDS_PER_BLOCK", 25)
    # Synthetic reviews: many rare words share one context, and a few share a similar context.
    texts = [f"quite {word} indeed" for word in make_synthetic_words("tie", 800)]
    texts += [f"quite {word} today" for word in make_synthetic_words("few", 3)]
    reviews = make_df(
        spark, "text string, stars double", [(text, 5.0) for text in texts]
    )

    with work_done(spark) as metrics:
        related_df = related_words(reviews, make_df(spark, STOPWORD_SCHEMA, []))

    nearest = {
        (word, position, neighbor): cosine
        for word, _, position, neighbor, cosine in rows(related_df)
        if neighbor
    }
    assert nearest == pytest.approx(nearest_by_brute_force(texts, k=5), abs=1e-8)
    assert {
        group for word, group, *_ in rows(related_df) if word.startswith("tie")
    } == {"tieaaaa"}
    assert metrics.rows_shuffled < 30 * len(texts)


def test_synonyms_with_very_different_frequencies_are_related_and_grouped(spark):
    # Synthetic reviews: the two synonyms share each context with many words of intermediate frequency.
    texts = (
        300 * ["very tasty food"]
        + 2 * ["very toothsome food"]
        + 5_000 * ["we came back"]
    )
    texts += 10 * [
        f"very {word} {word}ness" for word in make_synthetic_words("kind", 100)
    ]
    texts += 10 * [
        f"{word}ly {word} food" for word in make_synthetic_words("cold", 100)
    ]
    reviews = make_df(
        spark, "text string, stars double", [(text, 5.0) for text in texts]
    )

    actual = rows(related_words(reviews, make_df(spark, STOPWORD_SCHEMA, [])))

    nearest = {
        word: (group, neighbor)
        for word, group, position, neighbor, _ in actual
        if position == 1
    }
    assert nearest["tasty"] == ("tasty", "toothsome")
    assert nearest["toothsome"] == ("tasty", "tasty")
