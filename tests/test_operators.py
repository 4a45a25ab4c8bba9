"""Test that skew-resistant operators return exactly the same results as their naive equivalents."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starsift.operators import fanout, lookup, salting, words
from starsift.operators.fanout import FanOut
from starsift.operators.ranking import ranking_order, top_k, with_position
from starsift.operators.salting import Salt
from starsift.operators.timeline import with_previous
from starsift.sources.tables import Tables
from tests import plain
from tests.helpers import make_df, physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCORE_SCHEMA = "team string, name string, n bigint"
SCORES = [
    (team, f"p{n}", n % 7)
    for team, size in (("big", 200), ("b", 3), (None, 20))
    for n in range(size)
]
SCORES.append(("big", None, 6))


def ranked_teams() -> list[list[tuple]]:
    by_team = plain.group_by_key((row[0], row) for row in SCORES)
    return [
        sorted(team, key=lambda row: (-row[2], row[1] or ""))
        for team in by_team.values()
    ]


@pytest.mark.parametrize("k", [0, 1, 5, 2_000])
def test_top_k_limits_rows_per_group(spark, k):
    actual_df = top_k(
        make_df(spark, SCORE_SCHEMA, SCORES).repartition(4),
        k,
        ranking_order("n", "name"),
        within=["team"],
    )
    expected = [
        (*row, position)
        for team in ranked_teams()
        for position, row in enumerate(team[:k], start=1)
    ]
    assert Counter(rows(actual_df)) == Counter(expected)


def test_top_k_rejects_negative_k(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(1), -1, ["id"])


def test_positions_and_running_sums_continue_across_blocks(spark):
    actual_df = with_position(
        make_df(spark, SCORE_SCHEMA, SCORES),
        ranking_order("n", "name"),
        ["team"],
        running={"so_far": "n"},
    )
    expected = [
        (*row, position, running_sum)
        for team in ranked_teams()
        for position, (row, running_sum) in enumerate(
            zip(team, accumulate(row[2] for row in team)), start=1
        )
    ]
    assert Counter(rows(actual_df)) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    scores = make_df(spark, SCORE_SCHEMA, SCORES)
    colours = make_df(
        spark,
        "team string, colour string",
        [("big", "red"), ("big", "blue"), (None, "tan"), ("x", "")],
    )
    salted = Salt.measure(scores, "team").join(
        scores, colours, spread_by="name", how=how
    )
    assert rows(salted) == rows(scores.join(colours, "team", how))


def test_salt_splits_hot_key_into_small_shards(spark):
    scores = make_df(spark, SCORE_SCHEMA, SCORES)
    salt = Salt.measure(scores, "team")
    shard_sizes = [
        row[-1]
        for row in rows(salt.spread(scores, "name").groupBy(salt.join_keys).count())
    ]
    assert set(dict(rows(salt.shards))) == {"big", None}
    assert max(shard_sizes) <= 2 * salting.ROWS_PER_SHARD


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1_000)
    numbers = spark.range(60_000).withColumn("key", F.col("id") % 2_000)
    salt = Salt.measure(numbers, "key")
    joined = salt.join(numbers, spark.range(2_000).toDF("key"), spread_by="id")
    assert (salt.shards.count(), joined.count()) == (2_000, 60_000)
    assert "Broadcast" not in physical_plan(joined)


def test_previous_value_is_forward_filled_across_blocks(spark):
    timeline = spark.range(300).selectExpr(
        "nullif(id div 200, 0) AS team", "id", "if(id % 120 = 5, id, NULL) AS value"
    )
    expected = list(
        enumerate([None] * 6 + [5] * 120 + [125] * 74 + [None] * 46 + [245] * 54)
    )
    assert (
        rows(
            with_previous(timeline, "value", ["team"], ["id"]).select("id", "previous")
        )
        == expected
    )


def weighted_links(prefix: str, seed: int) -> list[tuple]:
    """Generate weighted edges to 60 names from three high-degree keys, 40 low-degree keys and a null key."""
    rng = random.Random(seed)
    degrees = {
        "hub1": 50,
        "hub2": 40,
        "hub3": 30,
        None: 5,
        **{f"key{n}": rng.randint(1, 5) for n in range(40)},
    }
    return [
        (key, f"{prefix}{name}", rng.randint(1, 3))
        for key in degrees
        for name in rng.sample(range(60), degrees[key])
    ]


@pytest.mark.parametrize(
    ("side", "n_hubs", "mirrored"), [(50, 0, False), (30, 2, False), (2, 3, True)]
)
def test_candidates_include_exact_top_k_pairs(
    spark, monkeypatch, side, n_hubs, mirrored
):
    monkeypatch.setattr(fanout, "MIN_HUB_SIDE", side)
    group_edges = weighted_links("g", seed=1)
    item_edges = group_edges if mirrored else weighted_links("i", seed=2)
    products_by_pair = plain.group_by_key(
        ((group, item), group_weight * item_weight)
        for key, group, group_weight in group_edges
        for item_key, item, item_weight in item_edges
        if key is not None and key == item_key and group != item
    )
    all_pairs = {
        (*pair, sum(products), len(products))
        for pair, products in products_by_pair.items()
    }
    left = make_df(spark, "via string, g string, n bigint", group_edges)
    right = make_df(spark, "via string, i string, n bigint", item_edges)

    plan = FanOut.measure(left, right, "via")
    candidates = rows(plan.contenders(left, right, "g", "i", k=3, mirrored=mirrored))

    assert len(plan.hubs) == n_hubs
    assert {row[:4] for row in candidates} <= all_pairs
    assert (
        len(candidates) < len(all_pairs)
        if n_hubs
        else len(candidates) == len(all_pairs)
    )
    for group, pairs in plain.group_by_key((row[0], row) for row in all_pairs).items():
        group_candidates = [row for row in candidates if row[0] == group]
        assert set(sorted(pairs, key=lambda row: (-row[2], row[1]))[:3]) <= {
            row[:4] for row in group_candidates
        }
        assert sum(row[4] for row in group_candidates) == len(pairs)


def test_billion_pair_hub_avoids_join_explosion(spark):
    hub_edges = spark.range(32_000).select(F.lit("hub").alias("via"), "id")
    left = hub_edges.toDF("via", "g")
    right = hub_edges.toDF("via", "i")

    candidates_df = FanOut.measure(left, right, "via").contenders(
        left, right, "g", "i", k=2
    )

    assert rows(candidates_df.groupBy("i", "n").count()) == [
        (0, 1, 32_000),
        (1, 1, 32_000),
    ]


@pytest.mark.parametrize("fits", [True, False])
def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, fits):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1_000 if fits else 100)
    keys_df = make_df(spark, "team string", [("b",), ("b",), (None,), ("unknown",)])

    filtered_df = lookup.filter_by_keys(
        make_df(spark, SCORE_SCHEMA, SCORES), keys_df, "team"
    )

    assert Counter(rows(filtered_df)) == Counter(
        row for row in SCORES if row[0] != "big"
    )
    assert ("BroadcastHashJoin" in physical_plan(filtered_df)) == fits


def test_stopword_join_fallback_matches_inline_filter(spark, monkeypatch, odd_dir):
    tables = Tables(spark, odd_dir)

    def collect_filtered_words() -> list[tuple]:
        return rows(
            words.with_filtered_words(tables.reviews, tables.stopwords).select(
                "review_id", "words"
            )
        )

    inline_rows = collect_filtered_words()
    monkeypatch.setattr(words, "MAX_INLINE_STOPWORDS", 2)
    assert collect_filtered_words() == inline_rows
