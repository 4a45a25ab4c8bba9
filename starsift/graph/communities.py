"""Detect local markets: communities of users and the businesses that they mostly review.

The algorithm greedily optimizes modularity in three phases. Each user is first assigned to their least-reviewed
business, the strongest signal of where they live. Communities are then merged level by level on a coarsened graph
until no merge improves modularity. Finally, users and businesses are alternately reassigned to their best community
until modularity stops improving. Labels propagate only along edges, so no community spans multiple components.
"""

import math
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.graph.links import resolve_final_labels
from starsift.graph.review_graph import BUSINESS, USER, ReviewGraph
from starsift.graph.tally import Tally, modularity_gain
from starsift.operators.lookup import MAX_BROADCAST_KEYS, broadcast_if_few_rows
from starsift.operators.salting import Salt, salted_join
from starsift.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_measure,
    release,
)

_ROUNDING_ERROR = 1e-12


@keeps_only_result
def communities(reviews: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and ``community``, identified by the ID of the community's seed business."""
    graph = ReviewGraph.of_reviews(reviews)
    labels = community_labels(graph)
    community_ids = graph.side(BUSINESS).select(
        F.col("node").alias("label"), F.col("node_id").alias("community")
    )
    assignments = salted_join(
        labels[USER].union(labels[BUSINESS]).drop("degree"),
        community_ids,
        "label",
        spread_by="node",
    )
    return graph.named(assignments, "degree", "community")


def community_labels(graph: ReviewGraph) -> dict[str, DataFrame]:
    """Return the ``degree`` and ``label`` of each ``node``, keyed by node type."""
    tallies, _ = _run_label_propagation(graph)
    return {
        node_type: _materialize_labels(tally) for node_type, tally in tallies.items()
    }


def user_communities(graph: ReviewGraph) -> tuple[DataFrame, DataFrame]:
    """Return the users' :func:`community_labels` and the user ``count`` per ``business`` and ``label``."""
    tallies, last_updated_type = _run_label_propagation(graph)
    counts = tallies[BUSINESS].counts
    if last_updated_type == USER and tallies[USER].n_moved_edges:
        labelled_edges = _neighbour_label_counts(graph, BUSINESS, tallies[USER].labels)
        counts = labelled_edges.groupBy("node", "label").agg(
            F.sum("count").alias("count")
        )
    counts = materialize(counts.withColumnRenamed("node", BUSINESS))
    tallies[BUSINESS].release()
    return _materialize_labels(tallies[USER]), counts


def _materialize_labels(tally: Tally) -> DataFrame:
    """Materialize a tally's node labels and release the tally."""
    labels = materialize(tally.labels.drop("count"))
    tally.release()
    return labels


def _run_label_propagation(graph: ReviewGraph) -> tuple[dict[str, Tally], str]:
    """Propagate labels until modularity stops improving. Return the tallies by node type and the last type updated."""
    n_edges = max(graph.n_edges, 1)
    initial_labels = _merged_businesses(graph, n_edges)
    volumes, metrics = materialize_and_measure(
        initial_labels.groupBy("label").agg(_volume()), n_labels=F.count("*")
    )
    neighbour_labels = initial_labels
    tallies = {}
    best_modularity = -math.inf
    for node_type, other_type in cycle([(USER, BUSINESS), (BUSINESS, USER)]):
        other_volumes = broadcast_if_few_rows(
            volumes.select("label", "volume"), metrics["n_labels"]
        )
        if node_type not in tallies:
            previous_labels = initial_labels if node_type == BUSINESS else None
            tally = Tally.of_counts(
                _neighbour_label_counts(graph, node_type, neighbour_labels),
                previous_labels,
                other_volumes,
                n_edges,
            )
        elif tallies[other_type].n_moved_edges > MAX_BROADCAST_KEYS:
            tally = Tally.of_counts(
                _neighbour_label_counts(graph, node_type, neighbour_labels),
                tallies[node_type].labels,
                other_volumes,
                n_edges,
            )
            tallies[node_type].release()
        else:
            tally = tallies[node_type].corrected(
                _label_count_deltas(graph, node_type, tallies[other_type].moves),
                other_volumes,
                n_edges,
            )
        tallies[node_type], neighbour_labels, previous_volumes = (
            tally,
            tally.labels,
            volumes,
        )
        volumes, metrics = _community_volumes(neighbour_labels, other_volumes, n_edges)
        release(previous_volumes)
        if metrics["modularity"] <= best_modularity + _ROUNDING_ERROR:
            break
        best_modularity = metrics["modularity"]
    release(initial_labels, volumes)
    return tallies, node_type


@keeps_only_result
def _merged_businesses(graph: ReviewGraph, n_edges: int) -> DataFrame:
    """Merge communities until no merge improves modularity, and return each business's ``degree`` and ``label``."""
    businesses = graph.side(BUSINESS).select("node", "degree")
    least_reviewed_business = F.min_by(
        BUSINESS, F.struct("business_degree", BUSINESS)
    ).alias("own")
    edges = graph.edges.select(
        USER, F.col(BUSINESS).alias("other"), F.lit(1).alias("weight")
    )
    links = _sum_edge_weights(
        graph.salt.on(USER).join(
            edges,
            graph.edges.groupBy(USER).agg(least_reviewed_business),
            spread_by="other",
        )
    )
    levels = [businesses.select("node", F.col("node").alias("label"))]
    while True:
        endpoints = links.select(
            F.explode(F.array("low", "high")).alias("node"), "weight"
        )
        sizes, level_metrics = materialize_and_measure(
            endpoints.groupBy("node").agg(
                F.sum("weight").alias("volume"), F.count("*").alias("n_links")
            ),
            n_nodes=F.count("*"),
        )
        salt = Salt.of_sizes(sizes, "node", "n_links")
        volumes = sizes.select("node", F.col("volume").cast("double"))
        can_broadcast = level_metrics["n_nodes"] <= MAX_BROADCAST_KEYS
        labels, merge_metrics = materialize_and_measure(
            _best_merges(
                _join_endpoint_values(links, volumes, salt, can_broadcast), n_edges
            ),
            n_merges=F.count_if(F.col("label") != F.col("node")),
        )
        if not merge_metrics["n_merges"]:
            return businesses.join(resolve_final_labels(levels), "node")
        levels.append(labels)
        previous_links = links
        links = _sum_edge_weights(
            _join_endpoint_values(links, labels, salt, can_broadcast)
        )
        release(previous_links, sizes)


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    """Sum ``weight`` per unordered pair of communities ``own`` and ``other``, materialized as ``low`` and ``high``."""
    endpoints = F.least("own", "other").alias("low"), F.greatest("own", "other").alias(
        "high"
    )
    return materialize(links.groupBy(*endpoints).agg(F.sum("weight").alias("weight")))


def _join_endpoint_values(
    links: DataFrame, node_values: DataFrame, salt: Salt, can_broadcast: bool
) -> DataFrame:
    """Join one value per node to both endpoints, as ``own`` for ``low`` and ``other`` for ``high``."""
    links = salt.on("low").look_up(
        links, node_values.toDF("low", "own"), spread_by="high", is_small=can_broadcast
    )
    return salt.on("high").look_up(
        links,
        node_values.toDF("high", "other"),
        spread_by="low",
        is_small=can_broadcast,
    )


def _best_merges(links: DataFrame, n_edges: int) -> DataFrame:
    """Assign each community the label of the neighbour with the highest modularity gain, if that neighbour is larger.

    ``links`` must hold the volumes of both endpoints. Merging only into the larger community prevents label swaps.
    """
    gain = modularity_gain(F.col("weight"), F.col("own") * F.col("other") / 2, n_edges)
    high_is_larger = F.col("other") >= F.col("own")
    both_directions = F.stack(
        F.lit(2), "low", high_is_larger, "high", "high", ~high_is_larger, "low"
    )
    candidates = links.select(
        gain.alias("gain"), both_directions.alias("node", "is_larger", "neighbour")
    )
    candidate = F.struct("gain", "is_larger", "neighbour")
    best_candidates = candidates.groupBy("node").agg(
        F.max(F.when(F.col("node") != F.col("neighbour"), candidate)).alias("best")
    )
    should_merge = (F.col("best.gain") > 0) & F.col("best.is_larger")
    return best_candidates.select(
        "node",
        F.when(should_merge, F.col("best.neighbour"))
        .otherwise(F.col("node"))
        .alias("label"),
    )


def _neighbour_label_counts(
    graph: ReviewGraph, node_type: str, neighbour_labels: DataFrame
) -> DataFrame:
    """Return one row per edge: the given type's ``node``, its ``degree``, the neighbour's ``label`` and ``count`` 1."""
    labels = neighbour_labels.selectExpr("node AS neighbour", "label")
    can_broadcast = node_type == USER and graph.has_few_businesses
    labelled_edges = graph.salt.on("neighbour").look_up(
        graph.links_of(node_type).rows, labels, spread_by="node", is_small=can_broadcast
    )
    return labelled_edges.selectExpr("node", "degree", "label", "1L AS count")


def _label_count_deltas(
    graph: ReviewGraph, node_type: str, label_changes: DataFrame
) -> DataFrame:
    """Return one node type's count deltas from its neighbours' label changes, which must fit in a broadcast."""
    changed_edges = graph.links_of(node_type).rows.join(
        F.broadcast(label_changes.withColumnRenamed("node", "neighbour")), "neighbour"
    )
    return changed_edges.selectExpr(
        "node", "degree", "stack(2, label, 1L, previous, -1L) AS (label, count)"
    )


def _community_volumes(
    labels: DataFrame, other_volumes: DataFrame, n_edges: int
) -> tuple[DataFrame, dict]:
    """Return the ``volume`` per ``label`` for one node type, with the ``n_labels`` and ``modularity`` metrics."""
    volumes = labels.groupBy("label").agg(_volume(), F.sum("count").alias("inside"))
    gain = modularity_gain(
        F.col("inside"), F.col("volume") * F.col("other_volume"), n_edges
    )
    return materialize_and_measure(
        volumes.join(other_volumes.toDF("label", "other_volume"), "label"),
        n_labels=F.count("*"),
        modularity=F.zeroifnull(F.sum(gain)),
    )


def _volume() -> Column:
    return F.sum("degree").cast("double").alias("volume")
