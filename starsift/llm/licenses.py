"""Detect license notices, including reworded or rewrapped ones, with an exact set-similarity join (Xiao et al., 2008).

Tokens are word bigrams. A block of text matches a template if it contains a given fraction of the template's
distinct tokens. Blocks are twice as long as the longest template and overlap by half, so no notice is missed at a
block boundary. Tokens are ordered by ascending corpus frequency, which makes the prefix filter as selective as
possible. Only built-in Spark functions are used.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.documents import PLAIN_WORD, plain_words, text_or_empty
from starsift.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from starsift.sources.scratch import keeps_only_result, materialize

# Templates are broadcast and their words are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_WORDS = 200_000

LabelledTexts = Sequence[tuple[str, str]]


@keeps_only_result
def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    phrases: LabelledTexts = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan ``docs`` for licenses and return ``doc_id``, ``n_words``, ``mentions`` and ``matches`` for each row.

    ``templates`` and ``phrases`` are (label, text) pairs, and each text must have at least two words. ``mentions``
    lists the zero-based ``first_word`` and the ``label`` of every exact phrase match. ``matches`` lists the
    ``first_word``, ``label``, ``template`` index and ``containment`` of every (block, template) pair whose containment
    is at least ``threshold``. Because blocks overlap, a notice usually matches in two of them. Both lists are sorted.

    Null text is treated as empty. Rows are scanned independently, so ``doc_id`` may be null or duplicated. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], got {threshold}")
    template_words = _tokenize_labelled_texts(templates)
    phrase_words = _tokenize_labelled_texts(phrases)
    tokens = sorted(
        {
            token
            for _, words in (*template_words, *phrase_words)
            for token in _bigram_tokens(words)
        }
    )

    # explode(array(...)) stops Catalyst from re-tokenizing the text for every reference to the words column.
    tokenized = docs.select(
        "doc_id", F.explode(F.array(plain_words(text_or_empty()))).alias("words")
    )
    scanned = materialize(
        tokenized.withColumn(
            "hits", F.explode(F.array(_find_token_hits(F.col("words"), tokens)))
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            "hits",
            _find_phrase_mentions(F.col("words"), F.col("hits"), phrase_words).alias(
                "mentions"
            ),
        )
    )
    hits = scanned.select("row", F.inline("hits"))
    stride = max((len(words) for _, words in template_words), default=1)
    template_tokens = _template_tokens(
        docs.sparkSession, template_words, Fraction(threshold).limit_denominator(10_000)
    )
    ranks = _ranks_by_frequency(template_tokens, hits)

    block_matches = _containment_join(
        _block_sets(hits, ranks, stride), _template_sets(template_tokens, ranks)
    )
    match = F.struct(
        (F.col("block") * stride).alias("first_word"),
        "label",
        "template",
        "containment",
    )
    matches = block_matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _tokenize_labelled_texts(texts: LabelledTexts) -> list[tuple[str, list[str]]]:
    tokenized = [
        (label, re.findall(PLAIN_WORD, text.encode().lower().decode()))
        for label, text in texts
    ]
    if any(len(words) < 2 for _, words in tokenized):
        raise ValueError("every template and phrase needs at least two words")
    if sum(len(words) for _, words in tokenized) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"one scan takes templates of {MAX_TEMPLATE_WORDS} words in all; run several"
        )
    return tokenized


def _bigram_tokens(words: list[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words)}


def _find_token_hits(words: Column, tokens: list[str]) -> Column:
    """Return the ``position`` and ``token`` of each bigram found in ``tokens``. Other bigrams cannot add to an overlap."""
    first_words = sorted({token.partition(" ")[0] for token in tokens})

    def match_bigram(word: Column, position: Column) -> Column:
        token = F.concat(word, F.lit(" "), F.get(words, position + 1))
        is_known = word.isin(first_words) & token.isin(tokens)
        return F.when(
            is_known,
            F.struct(position.cast("bigint").alias("position"), token.alias("token")),
        )

    return F.array_compact(F.transform(words, match_bigram))


def _find_phrase_mentions(
    words: Column, hits: Column, phrases: list[tuple[str, list[str]]]
) -> Column:
    def match_phrases_at(hit: Column) -> Column:
        start = hit["position"]
        candidates = (
            F.when(
                F.array_join(F.slice(words, start.cast("int") + 1, len(phrase)), " ")
                == " ".join(phrase),
                F.struct(start.alias("first_word"), F.lit(label).alias("label")),
            )
            for label, phrase in phrases
        )
        return F.array_compact(
            F.array(*candidates).cast(
                "array<struct<first_word: bigint, label: string>>"
            )
        )

    return F.sort_array(F.flatten(F.transform(hits, match_phrases_at)))


def _template_tokens(
    spark: SparkSession, templates: list[tuple[str, list[str]]], threshold: Fraction
) -> DataFrame:
    """Return one row per ``template`` and ``token``, with the template's ``label`` and minimum overlap (``needed``)."""
    rows = [
        {
            "template": template_id,
            "label": label,
            "needed": math.ceil(threshold * len(tokens)),
            "tokens": sorted(tokens),
        }
        for template_id, (label, tokens) in enumerate(
            (label, _bigram_tokens(words)) for label, words in templates
        )
    ]
    schema = "array<struct<template: int, label: string, needed: int, tokens: array<string>>>"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )
    return templates_df.select(
        "template", "label", "needed", F.explode("tokens").alias("token")
    )


def _ranks_by_frequency(template_tokens: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the ``rank`` of each template ``token`` by ascending corpus frequency."""
    occurrences = template_tokens.select(
        "token", F.lit(False).alias("in_corpus")
    ).union(hits.select("token", F.lit(True)))
    token_counts = occurrences.groupBy("token").agg(
        F.count_if("in_corpus").alias("n"), F.bool_and("in_corpus").alias("unused")
    )
    rank = F.row_number().over(Window.orderBy("n", "token"))
    return materialize(
        token_counts.filter(~F.col("unused")).select("token", rank.alias("rank"))
    )


def _template_sets(template_tokens: DataFrame, ranks: DataFrame) -> DataFrame:
    return materialize(
        template_tokens.join(F.broadcast(ranks), "token")
        .groupBy("template", "label", "needed")
        .agg(F.sort_array(F.collect_set("rank")).alias("template_set"))
    )


def _block_sets(hits: DataFrame, ranks: DataFrame, stride: int) -> DataFrame:
    """Return the sorted token ranks of each ``block``, which spans ``2 * stride`` tokens from word ``block * stride``."""
    block_index = F.expr(f"position div {stride}")
    return (
        hits.join(F.broadcast(ranks), "token")
        .select(
            "row",
            "rank",
            F.explode(
                F.sequence(F.greatest(block_index - 1, F.lit(0)), block_index)
            ).alias("block"),
        )
        .groupBy("row", "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("block_set"))
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that meet the template's minimum overlap, with their ``containment``."""
    min_overlap = F.col("needed")
    block_size = F.size("block_set")
    template_size = F.col("template_size")
    templates_with_size = templates.withColumn("template_size", F.size("template_set"))
    prefix = F.posexplode(
        F.slice("template_set", 1, template_size - min_overlap + 1)
    ).alias("in_template", "rank")
    prefix_index = templates_with_size.select(
        "template", "needed", "template_size", prefix
    )

    length_filter = block_size >= min_overlap
    prefix_filter = F.col("in_block") <= block_size - min_overlap
    # Positional filter: after the last shared prefix token, the overlap can grow by at most the shorter suffix's length.
    n_remaining = (
        F.least(block_size - F.col("in_block"), template_size - F.col("in_template"))
        - 1
    )
    candidates = (
        blocks.select("*", F.posexplode("block_set").alias("in_block", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        .filter(length_filter & prefix_filter)
        .groupBy("row", "block", "block_set", "template", "needed")
        .agg((F.count("*") + F.min(n_remaining)).alias("most_overlap"))
        .filter(F.col("most_overlap") >= min_overlap)
    )
    overlap = F.size(F.array_intersect("block_set", "template_set"))
    return (
        candidates.join(F.broadcast(templates_with_size.drop("needed")), "template")
        .filter(overlap >= min_overlap)
        .select(
            "row",
            "block",
            "template",
            "label",
            (overlap / template_size).alias("containment"),
        )
    )
