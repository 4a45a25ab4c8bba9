import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from starsift.llm import decontamination
from starsift.llm.decontamination import drop_contaminated, find_contamination
from starsift.llm.queries import contamination_report
from starsift.llm.wu_manber import WuManber
from tests.helpers import assert_same_rows, physical_plan, rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    ngrams,
    reference_tokenize,
    random_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for pattern in ngrams(words, min(ngram_size, len(words))):
            ngram_index[pattern].add("" if item_id is None else str(item_id))
    lengths = {len(pattern) for pattern in ngram_index}
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matches = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(ngrams(words, n))
            if ngram in ngram_index
        ]
        hit_words = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield doc_id, len(words), sorted(hit_words), sorted(
            {item for _, ngram in matches for item in ngram_index[ngram]}
        )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 12, 20_000).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[[0, -1, *rng.integers(0, len(windows), 30)]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).search(text))) == list(map(tuple, expected))


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 900])
def test_edge_case_documents_and_items_match_brute_force(
    spark, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass)
    rng = random.Random(7)
    items = [(n, random_text(rng, n + 1)) for n in range(25)]
    items += [
        (100, items[20][1]),
        items[3],
        (None, "ONE"),
        (30, None),
        (31, "?!"),
        (32, "kelvin"),
        (33, "ünï"),
    ]
    docs = [
        (
            n,
            f"{random_text(rng, rng.randrange(5))} {items[n % 25][1].upper()[rng.randrange(9):]}, {random_text(rng, n % 2)}",
        )
        for n in range(200)
    ]
    head, tail = items[9][1].split(" ", 1)
    docs += [
        (300, head),
        (301, tail),
        (302, f"{random_text(rng, 200_000)} {items[24][1]}"),
        *EDGE_CASE_DOCS,
    ]
    df = with_clashing_columns(
        table(spark, DOC_SCHEMA, docs).coalesce(1), "found", "items", "more"
    )
    actual = find_contamination(df, table(spark, ITEM_SCHEMA, items))
    assert actual.columns == [*df.columns, "n_words", "hit_words"]
    assert_same_rows(
        actual.select("doc_id", "n_words", "hit_words", "items"),
        brute_force(docs, items),
    )


def test_drop_contaminated_handles_empty_tables(spark):
    docs = table(spark, DOC_SCHEMA, EDGE_CASE_DOCS)
    items = table(spark, ITEM_SCHEMA, [(1, "one")])
    assert rows(drop_contaminated(docs, items.limit(0))) == rows(docs)
    assert not rows(drop_contaminated(docs.limit(0), items))


def test_sample_corpus_is_searched_in_one_pass_without_shuffle(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force(
            docs, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    report = contamination_report(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert physical_plan(report).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(report)
    assert_same_rows(report, expected)
