"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH and exact re-ranking.

Each vector is hashed to one cell (bucket) per table, and each query probes its nearest cells. The number of probes
required depends on the data, so it is calibrated on a sample of the queries against brute-force ground truth.
Spark groups vectors and queries by cell. Skewed cells are split into tiles along both the query and the item side.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.cross_polytope import CrossPolytopes
from starsift.operators.ranking import top_k
from starsift.sources.scratch import (
    dropping_shuffle_files,
    keeps_only_result,
    materialize,
    materialize_and_measure,
)
from starsift.sources.tables import create_small_table

VECTORS_PER_CELL = 512
ROWS_PER_TILE_SIDE = 1024
# Limits the number of elements in a task's intermediate arrays.
_NUMBERS_PER_STEP = 1 << 21
# Well above the rounding error of a cosine. All candidates within this margin of the k-th are rescored exactly.
_TIE_MARGIN = 1e-9
_PAIRS = "query_id bigint, vec_id bigint, score double"


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_tables: int = 4,
    recall: float = 0.97,
    n_sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    are broken by the smaller id. The number of probes is calibrated to reach the target ``recall`` on a sample of at
    most ``n_sample_queries`` queries. A query with fewer than ``k`` results is retried with more probes until it has
    ``k`` or the candidates are exhausted.

    Rows are dropped if their id or vector is null, or the vector is zero or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows with the same id are treated as one item, which gets their highest score.
    """
    if min(k, n_tables, n_sample_queries) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and the numbers of tables and sample queries must be positive, and recall in (0, 1]"
        )
    # Among identical vectors, only the k + 1 smallest ids can appear in a result, so drop the rest.
    items, item_stats = _materialize_embeddings(
        top_k(_filter_valid_embeddings(vectors), k + 1, ["vec_id"], ["embedding"]).drop(
            "position"
        )
    )
    pending, query_stats = _materialize_embeddings(_filter_valid_embeddings(queries))
    results = create_small_table(
        vectors.sparkSession, f"{_PAIRS}, position int", [], [], [], []
    )
    if item_stats["n"] and query_stats["n"]:
        dimension = max(item_stats["dimension"], query_stats["dimension"])
        tables = CrossPolytopes.draw(
            dimension, n_tables, item_stats["n"] / VECTORS_PER_CELL, seed
        )
        sample = top_k(
            pending, n_sample_queries, [F.xxhash64(F.lit(seed), "vec_id", "embedding")]
        ).toArrow()
        n_probes = _probes_for_recall(items, sample, tables, dimension, k, recall)
        item_cells = _with_cells(items, tables, dimension, 1)
        while True:
            neighbours = _search_top_k(
                item_cells,
                _with_cells(pending, tables, dimension, n_probes),
                dimension,
                k,
            )
            if n_probes >= tables.cells_per_table:
                results = results.union(neighbours)
                break
            done_ids = neighbours.filter(F.col("position") == k).select("query_id")
            results = results.union(neighbours.join(done_ids, "query_id", "left_semi"))
            pending, query_stats = _materialize_embeddings(
                pending.join(done_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            if not query_stats["n"]:
                break
            n_probes *= 4
    return results.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return (F.abs(value) < math.inf).eqNullSafe(True)

    is_finite_nonzero = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_rows = rows.filter(F.isnotnull("vec_id") & is_finite_nonzero)
    return valid_rows.select(F.col("vec_id").cast("bigint"), "embedding").distinct()


def _materialize_embeddings(rows: DataFrame) -> tuple[DataFrame, dict]:
    with dropping_shuffle_files(rows.sparkSession):
        return materialize_and_measure(
            rows, n=F.count("*"), dimension=F.max(F.size("embedding"))
        )


def _probes_for_recall(
    items: DataFrame,
    sample: pa.Table,
    tables: CrossPolytopes,
    dimension: int,
    k: int,
    recall: float,
) -> int:
    """Return the number of probes per table needed to reach the target recall on the sample.

    Each task compares the sample with its own partition, and only the top ``k`` per query are collected.
    """
    schema = f"query bigint, vec_id bigint, score double, embedding {items.schema['embedding'].dataType.simpleString()}"
    scored_pairs = items.mapInArrow(
        partial(_compare_with_sample, sample, dimension, k), schema
    )
    ground_truth = top_k(
        scored_pairs, k, [F.desc("score"), "vec_id"], ["query"]
    ).toArrow()
    # Count one extra neighbour as missed so that the recall target also holds for out-of-sample queries.
    n_required = math.ceil(recall * (ground_truth.num_rows + 1))
    if n_required > ground_truth.num_rows:
        return tables.cells_per_table
    true_cells = tables.cells(_to_scaled_matrix(ground_truth["embedding"], dimension))
    query_idx = ground_truth["query"].to_numpy()
    n_probes = 1
    while True:
        n_probes = min(8 * n_probes, tables.cells_per_table)
        n_found = np.zeros(n_probes)
        for i, probes in enumerate(
            _iter_cells_batched(
                tables, _to_scaled_matrix(sample["embedding"], dimension), n_probes
            )
        ):
            n_found += np.logical_or.accumulate(
                (true_cells[query_idx == i] == probes).any(axis=1), axis=1
            ).sum(axis=0)
        if n_found[-1] >= n_required:
            return int(np.searchsorted(n_found, n_required)) + 1


def _compare_with_sample(
    sample: pa.Table, dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_idx, item_idx, scores = _find_nearest_neighbours(
            sample, batch, dimension, k
        )
        vec_id = batch["vec_id"].take(item_idx)
        embedding = batch["embedding"].take(item_idx)
        yield pa.record_batch(
            {
                "query": query_idx,
                "vec_id": vec_id,
                "score": scores,
                "embedding": embedding,
            }
        )


def _with_cells(
    rows: DataFrame, tables: CrossPolytopes, dimension: int, n_probes: int
) -> DataFrame:
    """Hash each vector and explode it into one row per probed ``cell``."""

    @F.arrow_udf("array<bigint>")
    def probed_cells(embeddings: pa.Array) -> pa.Array:
        cells = _iter_cells_batched(
            tables, _to_scaled_matrix(embeddings, dimension), n_probes
        )
        return pa.array(
            [vector_cells.ravel() for vector_cells in cells], pa.list_(pa.int64())
        )

    hashed = materialize(rows.withColumn("cells", probed_cells("embedding")))
    return hashed.select("vec_id", "embedding", F.explode("cells").alias("cell"))


def _iter_cells_batched(
    tables: CrossPolytopes, vectors: np.ndarray, n_probes: int
) -> Iterator[np.ndarray]:
    batch_size = max(1, _NUMBERS_PER_STEP // (2 * max(tables.n_axes) * n_probes))
    for start in range(0, len(vectors), batch_size):
        yield from tables.cells(vectors[start : start + batch_size], n_probes)


def _search_top_k(
    item_cells: DataFrame, probes: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Return the top ``k`` candidates for each query, with their rank in ``position``."""
    combined = item_cells.withColumn("is_query", F.lit(False)).unionByName(
        probes.withColumn("is_query", F.lit(True))
    )
    is_query = F.col("is_query")

    def count_parts(is_on_side: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(is_on_side) / ROWS_PER_TILE_SIDE), F.lit(1))

    skewed_cells = materialize(
        combined.groupBy("cell")
        .agg(
            count_parts(is_query).alias("n_query_parts"),
            count_parts(~is_query).alias("n_item_parts"),
        )
        .filter(F.col("n_query_parts") * F.col("n_item_parts") > 1)
    )

    def assign_parts(count_col: str, is_on_side: Column) -> Column:
        """Salt a row into one part on its own side, and replicate it across all parts of the other side."""
        n_parts = F.coalesce(count_col, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("vec_id", "embedding"), n_parts))
        return F.explode(
            F.when(is_on_side & (n_parts > 1), salt).otherwise(
                F.sequence(F.lit(0), n_parts - 1)
            )
        )

    def rank_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.field("is_query"))
        items = tile.filter(~pc.field("is_query"))
        query_idx, item_idx, scores = _find_nearest_neighbours(
            queries, items, dimension, k
        )
        query_id = queries["vec_id"].take(query_idx)
        vec_id = items["vec_id"].take(item_idx)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": scores})

    candidates = (
        combined.join(skewed_cells, "cell", "left")
        .withColumn("query_part", assign_parts("n_query_parts", is_query))
        .withColumn("item_part", assign_parts("n_item_parts", ~is_query))
        .drop("n_query_parts", "n_item_parts")
        .groupBy("cell", "query_part", "item_part")
        .applyInArrow(rank_tile, _PAIRS)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    with dropping_shuffle_files(item_cells.sparkSession):
        return materialize(
            top_k(candidates, k, [F.desc("score"), "vec_id"], ["query_id"])
        )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which is exact and avoids overflow and underflow when squaring.
    """
    matrix = np.zeros((len(embeddings), dimension))
    matrix[
        np.arange(dimension) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = pc.list_flatten(embeddings)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_nearest_neighbours(
    queries: pa.Table, items: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, item indices and cosine similarities for each query's ``k`` nearest distinct items.

    Candidates are shortlisted by matrix multiplication. Its rounding depends on row position, so the shortlisted pairs
    are rescored individually to give identical vectors identical scores in every task.
    """
    query_ids = queries["vec_id"].to_numpy()
    item_ids = items["vec_id"].to_numpy()
    if not len(query_ids) or not len(item_ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    query_vecs = _to_scaled_matrix(queries["embedding"], dimension)
    item_vecs = _to_scaled_matrix(items["embedding"], dimension)
    query_norms = np.linalg.norm(query_vecs, axis=1)
    item_norms = np.linalg.norm(item_vecs, axis=1)

    approx_scores = (query_vecs / query_norms[:, None]) @ (
        item_vecs / item_norms[:, None]
    ).T
    ids_differ = query_ids[:, None] != item_ids
    approx_scores[~ids_differ] = -np.inf
    shortlist_size = min(len(item_ids), k + len(item_ids) - len(np.unique(item_ids)))
    cutoff = np.partition(approx_scores, -shortlist_size, axis=1)[:, [-shortlist_size]]
    query_idx, item_idx = np.nonzero(
        ids_differ & (approx_scores >= cutoff - _TIE_MARGIN)
    )

    chunks = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * dimension // _NUMBERS_PER_STEP + 1
    )
    dots = np.concatenate(
        [
            (query_vecs[query_idx[chunk]] * item_vecs[item_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    scores = dots / (query_norms[query_idx] * item_norms[item_idx])

    order = np.lexsort((item_ids[item_idx], -scores, query_idx))
    _, unique_idx = np.unique(
        np.column_stack([query_idx, item_ids[item_idx]])[order],
        axis=0,
        return_index=True,
    )
    order = order[np.sort(unique_idx)]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_idx], item_idx[top_idx], scores[top_idx]
