"""Check graph jobs against pure-Python references, including graphs that need many iterations."""

import random
from collections import Counter
from itertools import count

import numpy as np
import pytest

from starsift.graph.centrality import dense_core
from starsift.graph.co_reviews import co_reviewed_businesses
from starsift.graph.communities import _merged_businesses, communities, community_labels
from starsift.graph.components import connected_components
from starsift.graph.review_graph import ReviewGraph
from starsift.graph.rings import review_rings
from starsift.graph.similar_users import similar_users
from starsift.sources.tables import Tables
from tests import plain
from tests.helpers import assert_same_rows, make_df, rows, work_done

PAIR_SCHEMA = "user_id string, business_id string"


@pytest.mark.query("review_graph_core")
def test_k_core_matches_python_reference(data_dir, result):
    graph = plain.build_adjacency(plain.read_reviews_with_ids(data_dir))
    core = set(graph)
    while low_degree_nodes := {node for node in core if len(graph[node] & core) < 5}:
        core -= low_degree_nodes

    expected = [(*node, len(graph[node]), len(graph[node] & core)) for node in core]
    assert_same_rows(result, expected)


def test_k_core_prunes_entire_dangling_path(spark):
    cycle = [("u0", "b0"), ("u0", "hub"), ("other", "b0"), ("other", "hub")]
    tail = [(f"u{n + 1}", f"b{n + step}") for n in range(8) for step in (0, 1)]

    core = dense_core(make_df(spark, PAIR_SCHEMA, cycle + tail), k=2)

    assert rows(core.select("node_id", "core_degree")) == [
        ("b0", 2),
        ("hub", 2),
        ("other", 2),
        ("u0", 2),
    ]


def test_k_core_pruning_shuffles_only_edges_of_removed_nodes(spark):
    core = spark.range(40_000).selectExpr(
        "concat('u', id div 200) AS user_id", "concat('b', id % 200) AS business_id"
    )
    tail = make_df(
        spark,
        PAIR_SCHEMA,
        [(f"u{n + 1}", f"b{n + step}") for n in range(199, 205) for step in (0, 1)],
    )

    with work_done(spark) as baseline_metrics:
        dense_core(core, k=2)
    with work_done(spark) as metrics_with_tail:
        pruned = dense_core(core.union(tail), k=2)

    assert pruned.count() == 400
    assert metrics_with_tail.rows_shuffled < baseline_metrics.rows_shuffled + 1_000


def test_long_path_is_single_component(spark):
    path = [(f"u{n}", f"b{n + step:03d}") for n in range(300) for step in (0, 1)]

    actual = connected_components(
        make_df(spark, PAIR_SCHEMA, [*path, ("b000", "u0"), (None, "u0"), ("u0", None)])
    )

    sizes = Counter(row[2:] for row in rows(actual))
    assert sizes == {("b000", 300, 301): 601, ("u0", 1, 1): 2}


@pytest.mark.query("review_graph_communities")
def test_communities_meet_modularity_threshold_and_stay_within_components(
    data_dir, result
):
    graph = plain.build_adjacency(plain.read_reviews_with_ids(data_dir))
    n_edges = sum(map(len, graph.values())) / 2

    actual = rows(result)

    assert [row[:3] for row in actual] == sorted(
        (*node, len(neighbours)) for node, neighbours in graph.items()
    )
    members = [
        set(nodes)
        for nodes in plain.group_by_key((row[3], row[:2]) for row in actual).values()
    ]
    component = plain.components(graph)
    assert all(len({component[node] for node in nodes}) == 1 for nodes in members)
    if n_edges >= 5_000:
        intra_fraction = sum(
            len(graph[node] & nodes) for nodes in members for node in nodes
        ) / (2 * n_edges)
        expected_fraction = sum(
            (sum(len(graph[node]) for node in nodes) / (2 * n_edges)) ** 2
            for nodes in members
        )
        assert intra_fraction - expected_fraction >= 0.3


def test_shared_hub_does_not_merge_communities(spark):
    edges = [
        (f"{group}-u{user}", f"{group}-b{business}")
        for group in "abc"
        for user in range(12)
        for business in range(5)
    ]
    reviews = make_df(
        spark, PAIR_SCHEMA, edges + [(user, "airport") for user, _ in edges]
    )

    labels = {
        (node_id[0], label)
        for _, node_id, _, label in rows(communities(reviews))
        if node_id != "airport"
    }

    assert sorted(group for group, _ in labels) == ["a", "b", "c"]
    assert len({label for _, label in labels}) == 3


def test_detects_large_communities_with_many_inter_community_edges(spark):
    rng = random.Random(0)
    user_groups = (
        (user, rng.randrange(4) if rng.random() < 0.3 else user % 4)
        for user in range(16_000)
        for _ in range(10)
    )
    edges = {
        (f"u{user}", f"b{group}-{rng.randrange(1_000)}") for user, group in user_groups
    }

    labels = {
        node_id: community
        for _, node_id, _, community in rows(
            communities(make_df(spark, PAIR_SCHEMA, edges))
        )
    }

    volumes = Counter(labels[node] for edge in edges for node in edge)
    intra_fraction = sum(
        labels[user] == labels[business] for user, business in edges
    ) / len(edges)
    assert (
        intra_fraction
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        >= 0.45
    )


def test_incremental_label_propagation_limits_shuffle_and_matches_full_recompute(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    edge_probs = np.where(np.arange(600)[:, None] % 3 == np.arange(60) % 3, 0.9, 0.25)
    edge_probs[:60], edge_probs[:, :9] = 0.5, 0.6
    edges = np.argwhere(np.random.default_rng(0).random(edge_probs.shape) < edge_probs)
    graph = ReviewGraph.of_reviews(
        make_df(
            spark,
            PAIR_SCHEMA,
            [(f"u{user}", f"b{business}") for user, business in edges],
        )
    )

    with work_done(spark) as metrics:
        labels = community_labels(graph)

    assert metrics.rows_shuffled < 5 * graph.n_edges
    monkeypatch.setattr("starsift.graph.communities.MAX_BROADCAST_KEYS", 0)
    assert list(map(rows, labels.values())) == list(
        map(rows, community_labels(graph).values())
    )


def reference_label_propagation(
    edges: list[tuple], business_labels: dict
) -> tuple[list[dict], int]:
    """Return user and business labels and the iteration count, fully recomputing one side per iteration."""
    adjacency = [
        plain.group_by_key(edges),
        plain.group_by_key(edge[::-1] for edge in edges),
    ]
    labels = [{}, business_labels]
    previous_gain = -np.inf
    for iteration in count():
        side, other_side = iteration % 2, 1 - iteration % 2
        volumes, best = (
            Counter(labels[other_side][edge[other_side]] for edge in edges),
            {},
        )
        for node, neighbours in adjacency[side].items():
            counts = Counter(labels[other_side][neighbour] for neighbour in neighbours)
            best[node] = max(
                (n * len(edges) - len(neighbours) * volumes[label], label)
                for label, n in counts.items()
            )
        labels[side], gain = {node: label for node, (_, label) in best.items()}, sum(
            g for g, _ in best.values()
        )
        if gain <= previous_gain:
            return labels, iteration + 1
        previous_gain = gain


def test_sparse_label_updates_limit_io_and_match_reference(spark, monkeypatch):
    rng = random.Random(0)
    random_edges = {
        (f"u{user}", f"b{rng.randrange(120)}") for user in range(300) for _ in range(10)
    }
    star_edges = [(f"v{user}", f"inn{user % 3}") for user in range(100_000)]
    graph = ReviewGraph.of_reviews(
        make_df(spark, PAIR_SCHEMA, [*random_edges, *star_edges])
    )
    initial_labels = _merged_businesses(graph, graph.n_edges).selectExpr(
        "node", "degree", "if(degree < 100, node, label) AS label"
    )
    monkeypatch.setattr(
        "starsift.graph.communities._merged_businesses", lambda *_: initial_labels
    )
    expected, n_iterations = reference_label_propagation(
        rows(graph.edges.select("user", "business")),
        dict(rows(initial_labels.drop("degree"))),
    )

    with work_done(spark) as metrics:
        labels = community_labels(graph)

    assert [
        dict(rows(labels[side].select("node", "label")))
        for side in ("user", "business")
    ] == expected
    assert n_iterations >= 7
    assert metrics.rows_written < 3 * graph.n_edges
    assert metrics.rows_shuffled < 5 * graph.n_edges


def test_node_indexing_does_not_shuffle_string_ids_per_edge(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    id_exprs = (
        "sha2(string(id div 50), 256) AS user_id",
        "sha2(string(id * 7 % 1999), 256) AS business_id",
    )

    with work_done(spark) as metrics:
        graph = ReviewGraph.of_reviews(
            spark.range(100_000, numPartitions=4).selectExpr(*id_exprs)
        )

    assert (graph.n_nodes, graph.n_edges) == (3_999, 100_000)
    assert metrics.bytes_moved < 64 * graph.n_edges


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_deduplicates_edges_with_hubs_and_repeated_reviews(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr("starsift.graph.review_graph.MAX_BROADCAST_BYTES", max_bytes)
    pairs = {
        pair
        for n in range(40)
        for pair in [("hub", str(n)), (str(n), "hub"), (str(n), str(n % 7)), ("", "")]
    }
    degrees = [Counter(ids) for ids in zip(*pairs)]

    graph = ReviewGraph.of_reviews(
        make_df(spark, PAIR_SCHEMA, [*pairs, *pairs, (None, "lost"), ("lost", None)])
    )

    nodes = rows(graph.nodes.select("node", "node_type", "node_id", "degree"))
    sides = zip(("user", "business"), degrees)
    assert [node[1:] for node in nodes] == sorted(
        (side, *node) for side, counts in sides for node in counts.items()
    )
    ids = {node: node_id for node, _, node_id, _ in nodes}
    edges = rows(
        graph.edges.select("user", "business", "user_degree", "business_degree")
    )
    assert sorted(
        (ids[user], ids[business], *rest) for user, business, *rest in edges
    ) == sorted(
        (user, business, degrees[0][user], degrees[1][business])
        for user, business in pairs
    )


@pytest.mark.parametrize("n_accounts", [33, 200])
def test_co_reviews_avoid_pair_explosion_for_hub_users(spark, n_accounts):
    n_reviews = n_accounts * 3_000
    id_exprs = (
        "string(id div 3000) AS user_id",
        "string(1000 + id % 3000) AS business_id",
    )
    reviews = spark.range(n_reviews).selectExpr(*id_exprs)

    with work_done(spark) as metrics:
        actual = co_reviewed_businesses(reviews, k=2)

    top_k = {
        n: [other for other in (1000, 1001, 1002) if other != n][:2]
        for n in range(1_000, 4_000)
    }
    assert rows(actual) == [
        (str(n), idx + 1, str(top_k[n][idx]), n_accounts, 1.0)
        for n in top_k
        for idx in (0, 1)
    ]
    assert metrics.rows_shuffled < 10 * n_reviews


@pytest.mark.usefixtures("as_if_large")
def test_co_review_counts_are_exact_for_hubs_with_different_businesses(spark):
    adjacency = (
        np.random.default_rng(0).random((70, 200))
        < np.repeat([0.7, 0.03], [30, 40])[:, None]
    )
    reviews = make_df(
        spark,
        PAIR_SCHEMA,
        [(f"u{user}", f"b{business:03d}") for user, business in np.argwhere(adjacency)],
    )
    shared = (adjacency.T.astype(int) @ adjacency) * (1 - np.eye(200, dtype=int))

    actual = co_reviewed_businesses(reviews, k=3).drop("jaccard")

    top_k = np.ndenumerate(np.argsort(-shared, kind="stable")[:, :3])
    assert rows(actual) == [
        (f"b{n:03d}", idx + 1, f"b{other:03d}", shared[n, other])
        for (n, idx), other in top_k
    ]


def test_review_rings_avoid_pair_explosion_for_identical_users(spark):
    reviews = spark.range(300_000).selectExpr(
        "string(id div 6) AS user_id", "string(id % 6) AS business_id"
    )

    with work_done(spark) as metrics:
        rings = review_rings(reviews.filter("user_id != '7' OR business_id != '0'"))

    assert rows(rings.groupBy("ring", "n_members").count()) == [("0", 50_000, 50_000)]
    assert metrics.rows_shuffled < 1_500_000


@pytest.mark.parametrize("min_jaccard", [0.2, 1 / 3, 1.0])
def test_similar_users_match_brute_force_at_each_threshold(spark, odd_dir, min_jaccard):
    graph = plain.build_adjacency(plain.read_reviews_with_ids(odd_dir))
    sets = {
        node_id: neighbours
        for (node_type, node_id), neighbours in graph.items()
        if node_type == "user" and len(neighbours) >= 2
    }
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a in sets
        for b in sets
        if a < b
    ]

    assert_same_rows(
        similar_users(Tables(spark, odd_dir).reviews, min_jaccard, min_businesses=2),
        [
            (a, b, shared, shared / union)
            for a, b, shared, union in overlaps
            if shared / union >= min_jaccard
        ],
    )
