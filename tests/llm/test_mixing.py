import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm.mixing import mix_sources, join_mix_texts
from starsift.llm.queries import source_mix, build_default_mix
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    random_text,
    read_sample_rows,
    spaced_words,
    table,
    with_clashing_columns,
)

DOC_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(spaced_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


def assert_meets_targets(mix_rows, docs, slack):
    sizes, targets = compute_expected_targets(docs)
    sampled_words = Counter()
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    expected_doc_sizes = Counter(
        (doc_id, len(spaced_words(text))) for doc_id, text, _ in docs
    )
    assert Counter((row.doc_id, row.size) for row in mix_rows) == expected_doc_sizes
    assert sampled_words == pytest.approx(targets, abs=slack)


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    source_weights = {"a": 53, "b": 24, "c": 23, "d": 0}
    docs_df = table(
        spark,
        DOC_WITH_SOURCE_SCHEMA,
        [(n, "w " * 50, name) for name in source_weights for n in range(20)],
    )
    weight_map = F.create_map(
        *(F.lit(value) for pair in source_weights.items() for value in pair)
    )
    mix = mix_sources(
        docs_df,
        lambda source, _: weight_map[source],
        total_share=0.1,
        block_words=10,
        blocks_per_shard=7,
    )
    block_counts, expected = Counter(), Counter()
    for block in range(40):
        next_source = max(
            source_weights,
            key=lambda name: source_weights[name] / (2 * block_counts[name] + 1),
        )
        block_counts[next_source] += 1
        expected[block // 7, next_source] += 1
    assert [expected[0, name] for name in "abc"] == [3, 2, 2]
    assert rows(mix.quotas) == sorted((*key, n) for key, n in expected.items())
    word_counts_df = mix.pieces.groupBy("shard", "source").sum("n_words")
    assert rows(word_counts_df) == sorted((*key, 10 * n) for key, n in expected.items())


def test_handles_edge_cases_and_skewed_sources(spark, as_if_large):
    rng = random.Random(11)
    sources = ["hot"] * 6 + ["B", "a", "é", "", None]
    docs = [
        (n, f" {random_text(rng, rng.randrange(90))}\n", rng.choice(sources))
        for n in range(400)
    ]
    docs += [
        (500, random_text(rng, 30_000), "long"),
        (501, None, "wordless"),
        *((*doc, "odd") for doc in EDGE_CASE_DOCS),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOC_WITH_SOURCE_SCHEMA, docs), "rank", "target", "block", "taken"
    )
    mix = build_default_mix(docs_df)
    mix_rows = mix.documents.collect()
    assert_meets_targets(mix_rows, docs, slack=2 * mix.block_words)
    assert rows(
        build_default_mix(
            table(spark, DOC_WITH_SOURCE_SCHEMA, reversed(docs)).repartition(3)
        ).documents
    ) == rows(mix.documents)


def test_full_epoch_pieces_reconstruct_original_texts(spark):
    rng = random.Random(12)
    docs = [
        (n, f"\t{random_text(rng, rng.randrange(1, 60))}  é\n", f"s{n % 3}")
        for n in range(60)
    ]
    docs_df = with_clashing_columns(
        table(spark, DOC_WITH_SOURCE_SCHEMA, docs), "pieces", "words"
    )
    mix = mix_sources(
        docs_df,
        lambda *_: F.lit(1),
        total_share=9,
        max_epochs=2,
        block_words=16,
        blocks_per_shard=10,
    )
    texts = defaultdict(str)
    for piece in join_mix_texts(docs_df, mix).orderBy("first_word").collect():
        assert len(spaced_words(piece.text)) == piece.n_words
        texts[piece.doc_id, piece.epoch] += piece.text
    assert texts == {
        (doc_id, epoch): text for doc_id, text, _ in docs for epoch in (0, 1)
    }


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " ", "a")]])
def test_handles_corpora_without_words(spark, docs):
    expected = [(doc_id, source, 0, 0, 0.0, 0) for doc_id, _, source in docs]
    assert (
        rows(build_default_mix(table(spark, DOC_WITH_SOURCE_SCHEMA, docs)).documents)
        == expected
    )


def test_sample_corpus_meets_targets(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, sample_dir).collect(), docs, slack=60)
