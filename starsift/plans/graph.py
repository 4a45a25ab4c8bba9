"""Queries on the bipartite user-business review graph."""

from pyspark.sql import DataFrame, SparkSession

from starsift.graph import centrality, co_reviews, rings
from starsift.graph.communities import communities
from starsift.graph.components import connected_components
from starsift.graph.similar_users import similar_users
from starsift.plans import sql_terms as sql
from starsift.sources.tables import Tables

_LINKS = f"""
ends AS (SELECT {{'node_type': 'user', 'node_id': user_id}} AS one,
                {{'node_type': 'business', 'node_id': business_id}} AS other FROM {sql.EDGES}),
links(node, neighbour) AS (SELECT one, other FROM ends UNION ALL SELECT other, one FROM ends),
degrees AS (SELECT node, count(*) AS degree FROM links GROUP BY node)"""


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top 10 co-reviewed businesses by number of shared reviewers."""
    return co_reviews.co_reviewed_businesses(Tables(spark, data_dir).reviews)


CO_REVIEWED_BUSINESSES_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM {sql.EDGES})
SELECT a.business_id, {sql.position("count(*)", "b.business_id", "a.business_id")},
       b.business_id AS other_business_id, count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, a.size, b.business_id, b.size HAVING n_shared >= 2 QUALIFY position <= 10"""


def similar_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs whose reviewed businesses have high Jaccard similarity, a sign of a review ring."""
    return similar_users(Tables(spark, data_dir).reviews)


SIMILAR_REVIEWERS_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {sql.EDGES} QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY a.user_id, a.size, b.user_id, b.size HAVING jaccard >= 0.5"""


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect review rings: groups of three or more users who review nearly the same businesses."""
    return rings.review_rings(Tables(spark, data_dir).reviews)


REVIEW_RINGS_SQL = f"""
WITH RECURSIVE pairs AS ({SIMILAR_REVIEWERS_SQL}),
links(one, other) AS (SELECT user_a, user_b FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
reach(user_id, member) AS (SELECT one, one FROM links UNION SELECT user_id, other FROM reach JOIN links ON member = one)
SELECT user_id, min(member) AS ring, count(*) AS n_members FROM reach GROUP BY user_id HAVING n_members >= 3"""


def ring_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean ratings with and without ring members for each business rated by a review ring."""
    reviews = Tables(spark, data_dir).reviews
    return rings.rating_effects(reviews, suspects=rings.review_rings(reviews))


RING_RATING_EFFECTS_SQL = f"""
SELECT business_id, count(*) AS n_ratings, count(ring) AS n_suspect, avg(stars) AS mean_stars,
       avg(stars) FILTER (ring IS NULL) AS mean_stars_without
FROM reviews LEFT JOIN ({REVIEW_RINGS_SQL}) USING (user_id)
WHERE business_id IS NOT NULL AND isfinite(stars) GROUP BY business_id HAVING n_suspect > 0"""


def review_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components to find users and businesses disconnected from the largest component."""
    return connected_components(Tables(spark, data_dir).reviews)


REVIEW_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS},
reach(node, business_id) AS (
    SELECT node, node.node_id FROM degrees WHERE node.node_type = 'business'
    UNION SELECT links.node, business_id FROM reach JOIN links ON neighbour = reach.node
          WHERE links.node.node_type = 'user' OR business_id < links.node.node_id)
SELECT *, count(*) FILTER (node_type = 'user') OVER whole AS n_users,
       count(*) FILTER (node_type = 'business') OVER whole AS n_businesses
FROM (SELECT node.node_type, node.node_id, min(business_id) AS component FROM reach GROUP BY ALL)
WINDOW whole AS (PARTITION BY component)"""


def review_graph_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and businesses by PageRank on the review graph rather than by raw counts."""
    return centrality.influence(Tables(spark, data_dir).reviews)


REVIEW_GRAPH_INFLUENCE_SQL = f"""
WITH RECURSIVE {_LINKS},
scores(step, node, degree, score) AS (
    SELECT 0, node, degree, 1 / count(*) OVER () FROM degrees
    UNION ALL
    SELECT step + 1, links.node, count(*), 0.15 / (SELECT count(*) FROM degrees) + 0.85 * sum(score / degree)
    FROM scores JOIN links ON neighbour = scores.node WHERE step < 20 GROUP BY step, links.node)
SELECT node.node_type, node.node_id, degree, score FROM scores WHERE step = 20"""


def review_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k=5): the subgraph in which every user and business has at least five neighbours."""
    return centrality.dense_core(Tables(spark, data_dir).reviews)


def review_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users and the businesses they mostly review to identify local markets."""
    return communities(Tables(spark, data_dir).reviews)
