import random
from collections import Counter

import pytest

import corpus_pipeline
from starsift.llm.tables import CorpusTables
from starsift.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    read_sample_rows,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_its_injected_defects(spark, sample_dir):
    rng = random.Random(16)
    benchmark_texts = [
        text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    word_pool = " ".join(benchmark_texts).split()
    first, second, third, fourth = (
        " ".join(rng.choices(word_pool, k=200)) for _ in range(4)
    )
    # Synthetic documents built from the benchmark vocabulary, with deliberate defects.
    injected_texts = {
        5001: first,
        5002: "buy### now$$$ " * 100,
        5003: f"{second}\n{first}",
        5004: first,
        5005: f"{first} indeed.",
        5006: f"{third} {benchmark_texts[0]}",
        5007: fourth,
    }
    injected_rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs = CorpusTables(spark, sample_dir).documents.union(
        table(spark, DOCUMENT_SCHEMA, injected_rows)
    )
    schema, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == schema
        remaining_ids.append(
            {
                doc_id - 5000
                for (doc_id,) in rows(
                    docs.filter("source = 'planted'").select("doc_id")
                )
            }
        )
    assert remaining_ids == [
        {1, 3, 4, 5, 6, 7},
        {1, 3, 5, 6, 7},
        {1, 3, 6, 7},
        {1, 3, 7},
    ]
    assert rows(docs.filter("doc_id = 5003").select("text", "n_chars")) == [
        (second, len(second))
    ]

    mixed = corpus_pipeline.mix_to_targets(spark, docs, sample_dir).filter(
        "source = 'planted'"
    )
    assert rows(mixed.groupBy("doc_id").sum("n_words")) == [
        (5001, 400),
        (5003, 400),
        (5007, 400),
    ]


@pytest.mark.parametrize(
    ("stage", "removed"),
    [
        (corpus_pipeline.keep_good_documents, []),
        (corpus_pipeline.cut_repeated_lines, []),
        (corpus_pipeline.keep_one_of_each_group, [905, 906, None]),
        (corpus_pipeline.drop_benchmark_leaks, [906, 906]),
    ],
)
def test_each_filter_leaves_retained_edge_case_rows_unchanged(
    spark, tmp_path, stage, removed
):
    table(spark, "doc_id bigint, quality int", [(905, None), (None, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items = [(None, "same row twice"), (1, None)]
    table(spark, "item_id bigint, text string", items).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    edge_cases = table(
        spark, DOCUMENT_SCHEMA, [(*doc, None, None, None) for doc in EDGE_CASE_DOCS]
    )
    docs = with_clashing_columns(
        edge_cases, "rest", "deleted_runs", "score", "found", "root"
    )

    filtered = stage(spark, docs, str(tmp_path))

    assert filtered.dtypes == docs.dtypes
    before = Counter(rows(docs))
    after = Counter(rows(filtered))
    assert after <= before
    assert Counter(row[0] for row in (before - after).elements()) == Counter(removed)


def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path):
    edge_cases = [
        (*doc, None, None, None) for doc in (*EDGE_CASE_DOCS, (1, "long " * 100_000))
    ]
    for input_dir, docs in ((tmp_path / "odd", edge_cases), (tmp_path / "empty", [])):
        df = with_clashing_columns(
            table(spark, DOCUMENT_SCHEMA, docs), "rest", "deleted_runs", "score"
        )
        df.write.parquet(f"{input_dir}/documents.parquet")
        table(spark, "doc_id bigint, quality int", []).write.parquet(
            f"{input_dir}/labels.parquet"
        )
        table(spark, "item_id bigint, text string", [(1, "lost its id")]).write.parquet(
            f"{input_dir}/benchmark.parquet"
        )
        output_ids = rows(
            corpus_pipeline.run(spark, str(input_dir)).select("doc_id").distinct()
        )
        assert output_ids == ([(1,), (903,), (904,), (905,), (906,)] if docs else [])
