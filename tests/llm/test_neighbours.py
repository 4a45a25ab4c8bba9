import math

import numpy as np
import pytest

from starsift.llm import neighbours
from starsift.llm.cross_polytope import CrossPolytopes, hadamard
from starsift.llm.neighbours import nearest_neighbours
from starsift.llm.queries import embedding_neighbours
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import read_sample_rows, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_recall(results, matrix, query_ids):
    """Assert correct cosine scores and recall@5 of at least 90%. Vector IDs must be row indices of the matrix."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    results, n_hits = rows(results), 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for query_id, _, vec_id, score in results:
        cosines = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(cosines[vec_id], abs=1e-12)
        n_hits += cosines[vec_id] >= np.sort(np.delete(cosines, query_id))[-5]
    assert n_hits >= 0.9 * len(results)


def test_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard(np.eye(8)) * math.sqrt(8) == pytest.approx(
        np.kron(h2, np.kron(h2, h2))
    )


def test_probes_start_at_query_cell_and_visit_each_cell_once():
    tables = CrossPolytopes.draw(dimension=10, n_tables=3, min_cells=100, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 10))
    probed_cells = tables.cells(vectors, tables.cells_per_table)
    assert (probed_cells[:, :, :1] == tables.cells(7 * vectors)).all()
    assert (probed_cells[:, :, :9] == tables.cells(vectors, 9)).all()
    assert (
        np.sort(probed_cells.reshape(20, -1)) == np.arange(3 * tables.cells_per_table)
    ).all()


def test_recall_with_skewed_cell_and_few_probes(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_TILE_SIDE", 60)
    monkeypatch.setattr(neighbours, "VECTORS_PER_CELL", 16)
    probe_counts = []
    original_fn = neighbours._probes_for_recall
    monkeypatch.setattr(
        neighbours,
        "_probes_for_recall",
        lambda *args: probe_counts.append(original_fn(*args)) or probe_counts[0],
    )
    rng = np.random.default_rng(15)
    centres = rng.normal(size=(80, 24))[np.maximum(0, rng.integers(-40, 80, 3_000))]
    matrix = centres + 0.3 * rng.normal(size=centres.shape)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), n_sample_queries=100
    )
    assert_recall(result_df, matrix, range(0, 3_000, 10))
    assert probe_counts[0] <= 10


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    data = [
        *((n, [3.0, 4.0]) for n in range(40)),
        *enumerate(invalid_vectors, start=40),
        *[
            (50, [1e300, 0.0]),
            (50, [1e300, 0.0]),
            (51, [1e-300]),
            (51, [0.0, 1.0]),
            (None, [1.0, 0.0]),
        ],
    ]
    vectors_df = with_clashing_columns(
        table(spark, VECTOR_SCHEMA, data), "cell", "score", "rank"
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id in (1, 39, 50) or vec_id between 40 and 49"),
        k=3,
    )
    assert_same_rows(
        result_df,
        [
            *((1, rank, vec_id, 1.0) for rank, vec_id in enumerate((0, 2, 3), start=1)),
            *(
                (39, rank, vec_id, 1.0)
                for rank, vec_id in enumerate((0, 1, 2), start=1)
            ),
            *[(50, 1, 51, 1.0), (50, 2, 0, 0.6), (50, 3, 1, 0.6)],
        ],
    )


def test_probing_finds_all_candidates_when_fewer_than_k_exist(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_probes_for_recall", lambda *_: 8)
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])]
    )
    assert rows(nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"))) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
    ]
    assert not rows(nearest_neighbours(vectors_df.limit(0), vectors_df))
    assert not rows(nearest_neighbours(vectors_df, vectors_df.limit(0)))


def test_recall_on_sample_embeddings(spark, sample_dir):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_recall(
        embedding_neighbours(spark, sample_dir), matrix, range(0, len(matrix), 50)
    )
