"""Recommend businesses by their popularity in each user's community.

Communities in the review graph represent local markets. A business's score is the fraction of the community's users who
reviewed it. Businesses with no reviews in the community get negative scores, ordered by global popularity. All users in
a community share one ranking, so a user who reviewed d businesses has their top k unseen ones within its first k + d.
This gives an exact ranking for every user, at a cost linear in the number of reviews and without business pairs.

Most users need only the top of their community's ranking, which is joined as a single array and padded from the global
ranking if the community is small. Only users who need more positions are joined to the rankings by position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.graph.communities import user_communities
from starsift.graph.review_graph import BUSINESS, USER, ReviewGraph
from starsift.operators.lookup import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_KEYS,
    estimate_broadcast_bytes,
    broadcast_if_small,
)
from starsift.operators.ranking import ranking_order, top_k, with_position
from starsift.operators.salting import Salt, salted_join
from starsift.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_measure,
)

_PLACES_IN_HEAD = 200
_POSITIONS_PER_BLOCK = 10_000
# Node IDs are non-negative, so the global ranking's label cannot collide with a community label.
_GLOBAL_LABEL = -1


@keeps_only_result
def recommend_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` top-scoring businesses for each known user, excluding those they already reviewed."""
    graph = ReviewGraph.of_reviews(reviews)
    users, counts = user_communities(graph)
    users = users.withColumnRenamed("node", USER)
    fits_top_list = F.col("degree") + k <= _PLACES_IN_HEAD
    depth = (F.max("degree") + k).alias("depth")
    communities = materialize(
        users.groupBy("label").agg(F.count("*").alias("n_users"), depth)
    )
    rankings = materialize(_build_rankings(graph, counts, communities))
    top_list_recs = _recommend_from_top_lists(
        graph,
        users.filter(fits_top_list),
        rankings,
        Salt.of_sizes(communities, "label", "n_users"),
        k,
    )
    return top_list_recs.union(
        _recommend_from_positions(
            graph, materialize(users.filter(~fits_top_list)), rankings, k
        )
    )


def _build_top_lists(graph: ReviewGraph, rankings: DataFrame) -> tuple[DataFrame, bool]:
    """Return each ranking's top entries as a sorted ``head`` array, and whether the result can be broadcast."""
    top_entries = salted_join(
        rankings.filter(F.col("position") <= _PLACES_IN_HEAD),
        graph.ids(BUSINESS),
        BUSINESS,
        "label",
    )
    top_list = F.sort_array(
        F.collect_list(F.struct("position", BUSINESS, "business_id", "score"))
    )
    top_lists, metrics = materialize_and_measure(
        top_entries.groupBy("label").agg(
            top_list.alias("head"),
            estimate_broadcast_bytes("business_id").alias("n_bytes"),
        ),
        n_bytes=F.zeroifnull(F.sum("n_bytes")),
    )
    return top_lists.drop("n_bytes"), metrics["n_bytes"] <= MAX_BROADCAST_BYTES


def _recommend_from_top_lists(
    graph: ReviewGraph, users: DataFrame, rankings: DataFrame, salt: Salt, k: int
) -> DataFrame:
    """Build recommendations for users whose degree plus ``k`` is within the top list size limit."""
    top_lists, can_broadcast = _build_top_lists(graph, rankings)
    global_top_list = top_lists.filter(F.col("label") == _GLOBAL_LABEL).select(
        F.col("head").alias("overall")
    )
    low_degree_edges = graph.edges.filter(F.col("user_degree") + k <= _PLACES_IN_HEAD)
    user_histories = (
        low_degree_edges.groupBy(USER)
        .agg(F.collect_list(BUSINESS).alias("seen"))
        .join(users, USER)
        .join(graph.ids(USER), USER)
    )
    depth = (F.col("degree") + k).cast("int")
    fallback = _exclude_businesses(
        F.slice("overall", 1, depth), F.col("head")[BUSINESS]
    )
    candidates = F.when(depth <= F.size("head"), F.slice("head", 1, depth)).otherwise(
        F.concat("head", fallback)
    )
    return (
        salt.look_up(user_histories, top_lists, spread_by=USER, is_small=can_broadcast)
        .crossJoin(F.broadcast(global_top_list))
        .select(
            "user_id",
            F.posexplode(
                F.slice(_exclude_businesses(candidates, F.col("seen")), 1, k)
            ).alias("index", "offer"),
        )
        .select(
            "user_id",
            (F.col("index") + 1).alias("position"),
            "offer.business_id",
            "offer.score",
        )
    )


def _exclude_businesses(candidates: Column, businesses: Column) -> Column:
    return F.filter(
        candidates, lambda candidate: ~F.array_contains(businesses, candidate[BUSINESS])
    )


def _recommend_from_positions(
    graph: ReviewGraph, users: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Build recommendations by joining on ranking position, which works for any user degree or community size."""
    keyed_rankings = rankings.select(
        F.concat_ws(":", "label", "position").alias("place"), BUSINESS, "score"
    )
    candidates = salted_join(
        _candidate_positions(users, k), keyed_rankings, "place", spread_by=USER
    ).drop("place")
    reviewed = graph.edges.join(
        broadcast_if_small(users.select(USER), USER), USER, "left_semi"
    )
    scores = (
        candidates.unionByName(
            reviewed.select(USER, BUSINESS, F.lit(True).alias("seen")),
            allowMissingColumns=True,
        )
        .groupBy(USER, BUSINESS)
        .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        .filter(F.isnull("seen"))
    )
    top_scores = materialize(
        top_k(scores, k, ranking_order("score", BUSINESS), within=[USER]).join(
            graph.ids(USER), USER
        )
    )
    with_ids = salted_join(top_scores, graph.ids(BUSINESS), BUSINESS, spread_by=USER)
    return with_ids.select("user_id", "position", "business_id", "score")


def _build_rankings(
    graph: ReviewGraph, counts: DataFrame, communities: DataFrame
) -> DataFrame:
    """Rank businesses per community ``label`` and globally, with a ``business`` and ``score`` at each ``position``.

    No user needs positions beyond their community's ``depth``. A histogram of the counts gives the minimum count
    needed to rank within that depth, so the long tail is filtered out before sorting.
    """
    counts = counts.select("label", BUSINESS, "count").union(
        graph.side(BUSINESS).select(F.lit(_GLOBAL_LABEL), "node", "degree")
    )
    communities = communities.union(
        communities.select(F.lit(_GLOBAL_LABEL), F.sum("n_users"), F.max("depth"))
    )
    preceding_window = (
        Window.partitionBy("label")
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = materialize(
        counts.groupBy("label", "count")
        .agg(F.count("*").alias("n_businesses"))
        .withColumn(
            "n_ahead", F.zeroifnull(F.sum("n_businesses").over(preceding_window))
        )
        .join(communities, "label")
        .groupBy("label", "n_users")
        .agg(
            F.expr("min(count) FILTER (WHERE n_ahead < depth) AS least"),
            F.sum("n_businesses").alias("size"),
        )
    )
    can_broadcast = thresholds.count() <= MAX_BROADCAST_KEYS
    with_thresholds = Salt.of_sizes(thresholds, "label", "size").look_up(
        counts, thresholds, spread_by=BUSINESS, is_small=can_broadcast
    )
    score = F.when(F.col("label") == _GLOBAL_LABEL, -1 / F.col("count")).otherwise(
        F.col("count") / F.col("n_users")
    )
    scores = with_thresholds.filter(F.col("count") >= F.col("least")).select(
        "label", BUSINESS, score.alias("score")
    )
    return with_position(scores, ranking_order("score", BUSINESS), within=["label"])


def _candidate_positions(users: DataFrame, k: int) -> DataFrame:
    """Generate each user's join keys for the first ``k`` + degree positions of the community and global rankings."""
    block_start = F.col("first")
    depth = F.col("degree") + k
    return (
        users.withColumn(
            "first", F.explode(F.sequence(F.lit(1), depth, F.lit(_POSITIONS_PER_BLOCK)))
        )
        .repartition(USER, "first")
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + _POSITIONS_PER_BLOCK - 1, depth)
                )
            ),
        )
        .withColumn("label", F.explode(F.array("label", F.lit(_GLOBAL_LABEL))))
        .select(USER, F.concat_ws(":", "label", "position").alias("place"))
    )
