import random
import textwrap

import pytest
from pyspark.sql import functions as F

from starsift.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from starsift.llm.licenses import scan_licenses
from starsift.llm.queries import license_report
from tests.helpers import assert_same_rows, rows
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


def brute_force_matches(text, templates, percent=80):
    """Yield matches by comparing every block with every template, without candidate filtering."""
    stride = max(len(reference_tokenize(template)) for _, template in templates)
    bigram_sets = [
        set(ngrams(reference_tokenize(template), 2)) for _, template in templates
    ]
    doc_bigrams = ngrams(reference_tokenize(text), 2)
    for start in range(0, len(doc_bigrams), stride):
        block = set(doc_bigrams[start : start + 2 * stride])
        for i, template_bigrams in enumerate(bigram_sets):
            if 100 * len(block & template_bigrams) >= percent * len(template_bigrams):
                yield start, templates[i][0], i, len(block & template_bigrams) / len(
                    template_bigrams
                )


def brute_force_mentions(text):
    words = reference_tokenize(text)
    for label, phrase in LICENSE_PHRASES:
        pattern = tuple(reference_tokenize(phrase))
        yield from (
            (start, label)
            for start, ngram in enumerate(ngrams(words, len(pattern)))
            if ngram == pattern
        )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, as_if_large, percent):
    rng = random.Random(8)
    templates = [
        (f"t{n % 9}", random_text(rng, rng.randrange(2, 14), 6)) for n in range(20)
    ]
    docs = [
        (n, random_text(rng, rng.randrange(80), rng.randrange(3, 9)))
        for n in range(120)
    ]
    actual = scan_licenses(
        table(spark, DOC_SCHEMA, docs), templates, (), percent / 100
    ).select("doc_id", F.inline("matches"))
    expected = [
        (doc_id, *match)
        for doc_id, text in docs
        for match in brute_force_matches(text, templates, percent)
    ]
    assert len(expected) > 100
    assert_same_rows(actual, expected)


def test_detects_wrapped_and_edited_notices_among_edge_case_rows(spark):
    rng = random.Random(9)
    notice = textwrap.fill(
        dict(LICENSE_TEMPLATES)["bsd"].replace("permitted", "allowed").upper(), 30
    )
    docs = [
        (1, f"{random_text(rng, 100_000)}\n{notice}"),
        (2, "MIT license; mit-LICENSE. Submit license. General public\nlicense"),
        (3, "Licensed under CC BY-NC 4.0."),
        *EDGE_CASE_DOCS,
    ]
    df = with_clashing_columns(
        table(spark, DOC_SCHEMA, docs), "words", "hits", "matches"
    )
    scanned = scan_licenses(df).select(
        "doc_id", "n_words", "mentions.first_word", F.array_distinct("matches.label")
    )
    assert_same_rows(
        scanned,
        [
            (1, 100_021, [], ["bsd"]),
            (2, 9, [0, 2, 6], []),
            (3, 7, [], ["cc-by-nc"]),
            *(
                (doc_id, len(reference_tokenize(text)), [], [])
                for doc_id, text in EDGE_CASE_DOCS
            ),
        ],
    )
    assert not rows(scan_licenses(df.limit(0)))


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(table(spark, DOC_SCHEMA, []), [("mit", "MIT")])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    def expected_row(doc_id, text):
        mentions = dict(brute_force_mentions(text))
        matches = list(brute_force_matches(text, LICENSE_TEMPLATES))
        mention_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        mentioned = set(mentions.values())
        matched = {match[1] for match in matches}
        score = max((match[3] for match in matches), default=0.0)
        return (
            doc_id,
            len(reference_tokenize(text)),
            *mention_stats,
            ",".join(sorted(mentioned)),
            ",".join(sorted(mentioned | matched)),
            score,
        )

    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        license_report(spark, sample_dir), [expected_row(*doc) for doc in docs]
    )
