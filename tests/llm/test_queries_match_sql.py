import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCS, read_sample_rows

# Synthetic benchmark items: short texts, texts without words, duplicates and a null ID.
EDGE_CASE_ITEMS = [
    (9, "ONE"),
    (10, "one"),
    (10, "lost its id"),
    (None, "same row"),
    (11, None),
    (12, "..."),
    (9, "ONE"),
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, sample_dir) -> str:
    """Write the sample corpus and benchmark, plus edge-case rows, to a temporary directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_docs = [
        (-index, text) for index, (_, text) in enumerate(EDGE_CASE_DOCS, start=1)
    ]
    for name, id_col, extra_rows in (
        ("documents", "doc_id", edge_case_docs),
        ("benchmark", "item_id", EDGE_CASE_ITEMS),
    ):
        ids, texts = zip(
            *read_sample_rows(sample_dir, name, id_col, "text"), *extra_rows
        )
        pq.write_table(
            pa.table({id_col: ids, "text": texts}), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicate_components,
            queries.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.contamination_report,
            queries.CONTAMINATION_REPORT_SQL,
            id="contamination",
        ),
        pytest.param(
            queries.language_model_scores,
            queries.LANGUAGE_MODEL_SCORES_SQL,
            id="language model",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    actual = query(spark, corpus_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, rows(expected))
