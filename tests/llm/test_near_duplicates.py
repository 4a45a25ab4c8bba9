import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import corpus_counts, near_duplicates, signature_tree
from starsift.llm.components import smallest_reachable
from starsift.llm.near_duplicates import drop_near_duplicates, jaccard_components
from starsift.llm.queries import near_duplicate_components
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    ngrams,
    random_text,
    read_sample_rows,
    spaced_words,
    table,
    with_clashing_columns,
)


def brute_force(docs, shingle_size=5, threshold_pct=80):
    shingle_sets = [
        set(ngrams(words, min(shingle_size, len(words))))
        for words in (spaced_words(text) for _, text in docs)
    ]
    components = [{row} for row in range(len(docs))]
    n_links = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                n_links[a] += 1
                n_links[b] += 1
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    for row, (doc_id, _) in enumerate(docs):
        member_ids = (docs[member][0] for member in components[row])
        yield doc_id, len(shingle_sets[row]), min(
            (i for i in member_ids if i is not None), default=None
        ), n_links[row]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1, 6)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of near-threshold duplicates, sliding windows, a shared prefix, two long texts and edge cases."""
    rng = random.Random(2)
    texts = []
    for cluster_size in (2, 3, 10, 90):
        original = random_text(rng, rng.randrange(60, 160))
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(cluster_size)
        ]
    words = random_text(rng, 400).split()
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 40_000)
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(14))}" for _ in range(60)
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 100), *["so short"] * 5]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def test_links_and_components_are_exact_across_blocks_and_tiles(
    spark, corpus, as_if_large, monkeypatch
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_PART", 9_000)
    docs_df = with_clashing_columns(
        table(spark, DOC_SCHEMA, corpus), "digest", "root", "n_links"
    )
    assert_same_rows(jaccard_components(docs_df), brute_force(corpus))


def test_custom_shingle_size_and_threshold(spark):
    rng = random.Random(3)
    docs = [(n, random_text(rng, rng.randrange(1, 12), 25)) for n in range(300)]
    assert_same_rows(
        jaccard_components(table(spark, DOC_SCHEMA, docs), 1, 0.6),
        brute_force(docs, 1, 60),
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, "a b c d e f g h"), (2, "A b c d e f g h i"), (3, "a b c d e f g")]
    assert rows(jaccard_components(table(spark, DOC_SCHEMA, docs))) == [
        (1, 4, 1, 1),
        (2, 5, 1, 1),
        (3, 3, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = [
        (3, "x y"),
        (2, "X  y"),
        (2, "X  y"),
        (None, "x y"),
        (7, None),
        (8, None),
        (9, "z"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, DOC_SCHEMA, docs).withColumn("key", F.lit("k"))
    )
    assert rows(deduplicated_df) == [
        (2, "X  y", "k"),
        (7, None, "k"),
        (8, None, "k"),
        (9, "z", "k"),
    ]


def test_large_cluster_of_templated_documents_avoids_pairwise_comparison(spark):
    template = random_text(random.Random(4), 40)
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(f"{template} #"), "id").alias("text"),
    )
    assert rows(
        jaccard_components(docs_df).groupBy("component_id", "n_links").count()
    ) == [(0, 59_999, 60_000)]


def test_empty_corpus_returns_no_rows(spark):
    assert not rows(jaccard_components(table(spark, DOC_SCHEMA, [])))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(near_duplicate_components(spark, sample_dir), brute_force(docs))


def test_signature_tree_prunes_dissimilar_sets_above_leaf_level(monkeypatch):
    n_sets, comparison_counts = 256, []
    original_common_bits = signature_tree.common_bits
    monkeypatch.setattr(
        signature_tree,
        "common_bits",
        lambda *args: comparison_counts.append(len(args[2]))
        or original_common_bits(*args),
    )
    set_ids = np.repeat(np.arange(n_sets), 10)
    bitmaps = signature_tree.token_bitmaps(
        set_ids // 2 * 10 + np.arange(len(set_ids)) % 10, set_ids, n_sets
    )
    leaves = signature_tree.Level(bitmaps, np.full(n_sets, 10), np.full(n_sets, 10))
    a, b = signature_tree.similar_pairs(leaves, leaves, Fraction(4, 5))
    assert sorted(zip(a, b)) == [(n, n + 1) for n in range(0, n_sets, 2)]
    assert sum(comparison_counts) < n_sets**2 / 50


def test_shuffled_path_nodes_map_to_smallest_node(spark):
    path = random.Random(5).sample(range(40), 40)
    edges_df = table(
        spark, "a bigint, b bigint", [*zip(path, path[1:]), (50, 51), (60, 60)]
    )
    assert rows(smallest_reachable(edges_df)) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
