"""Index the users and businesses so that graph jobs shuffle and compare integers instead of string IDs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.graph.links import Links
from starsift.operators.lookup import MAX_BROADCAST_BYTES, estimate_broadcast_bytes
from starsift.operators.salting import Salt
from starsift.operators.visits import PAIR_KEYS, filter_non_null_ids
from starsift.sources.scratch import materialize, materialize_and_measure, release

USER, BUSINESS = "user", "business"

# Number of hash buckets used to detect skewed users. Counting by bucket avoids shuffling user IDs.
_USER_BUCKETS = 16_384


@dataclass(frozen=True)
class ReviewGraph:
    """A bipartite graph in which users and businesses are separate nodes, even if their IDs match.

    ``nodes`` has ``node``, ``node_type``, ``node_id`` and ``degree``. Node indices preserve ID order, with
    all businesses before all users. ``edges`` has ``user``, ``business``, ``user_degree``,
    ``business_degree`` and any attributes of the input pairs.
    ``has_few_businesses`` is true if a table with one row per business is estimated to be small enough to broadcast.
    """

    nodes: DataFrame
    edges: DataFrame
    salt: Salt
    n_nodes: int
    n_edges: int
    has_few_businesses: bool

    @classmethod
    def of_reviews(cls, reviews: DataFrame) -> "ReviewGraph":
        """Build a graph with one edge per distinct, non-null user-business pair. Scans the ID columns three times."""
        return cls._of_rows(filter_non_null_ids(reviews).select(PAIR_KEYS))

    @classmethod
    def of_pairs(cls, pairs: DataFrame) -> "ReviewGraph":
        """Build a graph with one edge per row. Expects distinct, non-null ``user_id`` and ``business_id`` pairs."""
        materialized_pairs = materialize(pairs)
        graph = cls._of_rows(materialized_pairs)
        release(materialized_pairs)
        return graph

    @classmethod
    def _of_rows(cls, pairs: DataFrame) -> "ReviewGraph":
        """Build a graph with one edge per distinct row.

        IDs are long and compress poorly, so businesses are indexed first. Each user ID is then shuffled with an
        adjacency list of those indices instead of once per edge.
        """
        business_indices, index_metrics = materialize_and_measure(
            _assign_node_indices(
                pairs.groupBy("business_id").count(), BUSINESS, first=0
            ),
            n_bytes=estimate_broadcast_bytes("business_id"),
            last=F.zeroifnull(F.max(BUSINESS)),
        )
        can_broadcast = index_metrics["n_bytes"] <= MAX_BROADCAST_BYTES
        adjacency_lists = materialize(
            _build_adjacency_lists(pairs, business_indices, can_broadcast)
        )
        user_degrees = adjacency_lists.groupBy("user_id").agg(
            F.sum(F.size("visits")).alias("degree")
        )
        users = _assign_node_indices(
            user_degrees, USER, first=index_metrics["last"] + 1
        )
        businesses = (
            adjacency_lists.select(F.inline("visits"))
            .groupBy(BUSINESS)
            .agg(F.count("*").alias("degree"))
        )
        nodes, totals = materialize_and_measure(
            _as_nodes(businesses.join(business_indices, BUSINESS), BUSINESS).union(
                _as_nodes(users, USER)
            ),
            n_nodes=F.count("*"),
            n_edges=F.zeroifnull(
                F.sum(F.when(F.col("node_type") == USER, F.col("degree")))
            ),
        )
        salt = Salt.of_sizes(nodes, "node", "degree")
        edges = materialize(_build_edges(adjacency_lists, nodes, salt, can_broadcast))
        release(business_indices, adjacency_lists)
        return cls(nodes, edges, salt, **totals, has_few_businesses=can_broadcast)

    def side(self, node_type: str) -> DataFrame:
        """Return the nodes of the given type."""
        return self.nodes.filter(F.col("node_type") == node_type)

    def ids(self, node_type: str) -> DataFrame:
        """Return the index-to-ID mapping: ``user`` and ``user_id``, or ``business`` and ``business_id``."""
        return (
            self.side(node_type)
            .select("node", "node_id")
            .toDF(node_type, f"{node_type}_id")
        )

    def links(self, min_degree: int = 1) -> Links:
        """Return both directions, each with ``weight`` 1, of every edge whose endpoints both meet ``min_degree``."""
        edges = self.edges.filter(
            F.least("user_degree", "business_degree") >= min_degree
        )
        both_directions = F.stack(F.lit(2), USER, BUSINESS, BUSINESS, USER).alias(
            "node", "neighbour"
        )
        return Links(
            edges.select(both_directions, F.lit(1).alias("weight")),
            self.salt,
            2 * self.n_edges,
        )

    def links_of(self, node_type: str) -> Links:
        """Return the outgoing edges of one node type, with the source node's ``degree`` and all edge attributes."""
        other_type = BUSINESS if node_type == USER else USER
        column_mapping = {
            node_type: "node",
            other_type: "neighbour",
            f"{node_type}_degree": "degree",
        }
        return Links(
            self.edges.withColumnsRenamed(column_mapping).drop(f"{other_type}_degree"),
            self.salt,
            self.n_edges,
        )

    def named(self, node_values: DataFrame, *columns: str) -> DataFrame:
        """Replace the ``node`` index with ``node_type`` and ``node_id``. Expects one row per node."""
        return self.nodes.join(node_values, "node").select(
            "node_type", "node_id", *columns
        )


def _assign_node_indices(ids: DataFrame, node_type: str, first: int) -> DataFrame:
    """Assign order-preserving indices, offset by ``first``, to the distinct IDs of one node type."""
    return ids.orderBy(f"{node_type}_id").withColumn(
        node_type, F.monotonically_increasing_id() + first
    )


def _as_nodes(indexed_ids: DataFrame, node_type: str) -> DataFrame:
    nodes = indexed_ids.select(F.lit(node_type), f"{node_type}_id", "degree", node_type)
    return nodes.toDF("node_type", "node_id", "degree", "node")


def _build_adjacency_lists(
    pairs: DataFrame, business_indices: DataFrame, broadcast_businesses: bool
) -> DataFrame:
    """Collect distinct ``visits`` (``business`` plus attributes) per ``user_id``. Skewed users span several rows."""
    visit = F.struct(
        BUSINESS, *(column for column in pairs.columns if column not in PAIR_KEYS)
    )
    pairs = pairs.withColumn("_bucket", F.pmod(F.hash("user_id"), F.lit(_USER_BUCKETS)))
    visits = Salt.of_sizes(business_indices, "business_id", "count").look_up(
        pairs,
        business_indices.drop("count"),
        spread_by="user_id",
        is_small=broadcast_businesses,
    )
    salt = Salt.measure(pairs, "_bucket")
    by_user = salt.spread(visits, by=BUSINESS).groupBy("user_id", *salt.join_keys[1:])
    return by_user.agg(F.collect_set(visit).alias("visits")).select("user_id", "visits")


def _build_edges(
    adjacency_lists: DataFrame, nodes: DataFrame, salt: Salt, broadcast_businesses: bool
) -> DataFrame:
    """Explode the adjacency lists into edges with the index and degree of both endpoints."""
    users, businesses = (
        nodes.filter(F.col("node_type") == node_type).selectExpr(
            "node_id", f"node AS `{node_type}`", f"degree AS {node_type}_degree"
        )
        for node_type in (USER, BUSINESS)
    )
    edges = adjacency_lists.join(users, F.col("user_id") == F.col("node_id")).select(
        USER, "user_degree", F.inline("visits")
    )
    return salt.on(BUSINESS).look_up(
        edges, businesses.drop("node_id"), spread_by=USER, is_small=broadcast_businesses
    )
