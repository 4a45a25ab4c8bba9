import random
import zlib

import pytest
from pyspark.sql import functions as F

from starsift.llm.quality import fit_quality_model
from starsift.llm.queries import quality_scores, fit_default_quality_model
from starsift.llm.tables import CorpusTables
from tests.helpers import rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    read_sample_rows,
    table,
    with_clashing_columns,
)


def random_sentence(rng):
    words = (
        "".join(rng.choices("aeinrst", k=rng.randrange(2, 9)))
        for _ in range(rng.randrange(6, 20))
    )
    return " ".join(words).capitalize() + "."


def make_synthetic_text(rng, is_good):
    """Generate synthetic prose, deliberately corrupting it if `is_good` is false."""
    words = " ".join(random_sentence(rng) for _ in range(rng.randrange(5, 15))).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        words[:3] * 40,
        [word.upper() for word in words],
    ]
    return " ".join(words if is_good else rng.choice(corrupted_variants))


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_learns_classifier_and_prior_from_positive_labels_only(spark, prior):
    rng = random.Random(13)
    labels = [rng.random() < prior for _ in range(2_000)]
    docs_df = table(
        spark,
        DOC_SCHEMA,
        [(n, make_synthetic_text(rng, is_good)) for n, is_good in enumerate(labels)],
    )
    model = fit_quality_model(
        docs_df, table(spark, "doc_id bigint", [(n,) for n in range(800) if labels[n]])
    )
    unlabelled = rows(
        docs_df.filter("doc_id >= 800").select("doc_id", model.score("text"))
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert sum((score >= 0.5) == labels[n] for n, score in unlabelled) >= 0.98 * len(
        unlabelled
    )


def test_scores_edge_case_documents(spark):
    docs_df = with_clashing_columns(
        table(spark, DOC_SCHEMA, [*EDGE_CASE_DOCS, (1, "word " * 400_000)]),
        "features",
        "trusted",
    )
    trusted_df = table(spark, "doc_id bigint", [(906,), (906,), (None,), (77,)])
    scored = rows(
        docs_df.select("doc_id", fit_quality_model(docs_df, trusted_df).score("text"))
    )
    assert len(scored) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[900] == dict(scored)[901]
    for model in (
        fit_quality_model(docs_df, trusted_df.limit(0)),
        fit_quality_model(docs_df.limit(0), trusted_df),
    ):
        assert rows(docs_df.select(model.score("text")).distinct()) == [(0.5,)]


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = rows(quality_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions and predictions.count(label) >= 0.85 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    tables = CorpusTables(spark, sample_dir)
    flipped_labels_df = tables.labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    assert fit_default_quality_model(
        tables.documents, flipped_labels_df
    ) == fit_default_quality_model(tables.documents, tables.labels)
