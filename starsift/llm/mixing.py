"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size blocks of words.

Each source is treated as a stream of words: its documents in seeded random order, repeated once per allowed epoch. The
stream is split into blocks. A source's k-th block has the quotient ``target / (2k - 1)``, and the blocks with the
highest quotients are selected. Shards are filled in the same order, so every shard, and every prefix of the shards,
matches the target proportions as closely as whole blocks allow. Only built-in Spark functions are used, and no step
moves an entire source, or all sources, into a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.documents import SPACED_WORD, document_key, text_or_empty
from starsift.operators.lookup import broadcast_if_small
from starsift.operators.ranking import with_position
from starsift.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_measure,
    release,
)

MAX_BLOCK_WORDS = 2048
_BLOCKS_PER_SOURCE = 500
_BLOCKS_PER_DOCUMENT = 8
_MIN_BLOCK_BUDGET = 100_000


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. It contains no text; use :func:`join_mix_texts` to add it.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, and the number of words ``taken``, including repeats. ``quotas`` has the block ``quota`` for each
    ``shard`` and ``source``. ``pieces`` lists the document slices that make up each ``block`` of a ``shard``:
    ``n_words`` words starting at ``first_word``, in a given ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def mix_sources(
    docs: DataFrame,
    weight: Callable[[Column, Column], Column],
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``docs``, which must have ``doc_id``, ``text`` and ``source``.

    ``weight`` maps a source's name and zero-based rank by name (nulls last) to its weight; null or negative weights
    count as 0. The word budget is allocated in proportion to weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed among the other sources. Each source meets its target to within
    about one block, no word is sampled more than ``max_epochs`` times, and a source is exhausted before any of its
    words repeat. ``block_words`` defaults to the largest size, up to :data:`MAX_BLOCK_WORDS`, that is granular enough
    for the smallest target.

    Words are delimited by ASCII whitespace, and null text is treated as empty. Null is a valid source. Every row
    counts as a document, even with a null or duplicate id, and other columns are ignored. The plan depends only on the
    rows and ``seed``, not on row order. Ties between quotients go to the source with the lower rank.
    """
    if (
        total_share < 0
        or min(max_epochs, blocks_per_shard, 1 if block_words is None else block_words)
        < 1
    ):
        raise ValueError(
            "the share must not be negative, and epochs, block and shard sizes must be positive"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(SPACED_WORD)).cast("bigint")
    sized, corpus_stats = materialize_and_measure(
        docs.select(document_key(), "source", word_count.alias("size")),
        n_docs=F.count("*"),
        n_words=F.zeroifnull(F.sum("size")),
    )
    sources = _allocate_source_targets(
        sized, weight, total_share * corpus_stats["n_words"], max_epochs
    )
    block_words = block_words or _choose_block_size(sources, corpus_stats["n_docs"])
    doc_offsets = _compute_document_offsets(sized, sources, seed)
    release(sized)

    sources = sources.withColumn(
        "n_blocks", F.ceil(max_epochs * F.col("source_size") / block_words)
    )
    quotas = _allocate_shard_quotas(sources, block_words, blocks_per_shard, max_epochs)
    selected_blocks = _choose_blocks(sources, quotas, block_words, seed)
    pieces = _split_at_block_boundaries(doc_offsets, block_words, max_epochs).join(
        selected_blocks, ["rank", "block"]
    )

    sampled_word_counts = pieces.groupBy("rank", "position").agg(
        F.sum("n_words").alias("taken")
    )
    documents = doc_offsets.join(
        sampled_word_counts, ["rank", "position"], "left"
    ).select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
    )
    return MixPlan(
        documents,
        quotas.select("shard", "source", "quota"),
        pieces.select(
            "shard", "source", "block", "key", "epoch", "first_word", "n_words", "size"
        ),
        block_words,
    )


def join_mix_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Join ``plan`` to ``docs`` and return one row per piece: ``doc_id``, ``text``, ``source``, ``shard``, ``block``,
    ``epoch``, ``first_word`` and ``n_words``.

    Text is split after a word's trailing whitespace, so concatenating all pieces of a document restores its text.
    Text that is null or has no words produces no pieces, and duplicate rows each produce their own.
    """
    columns = ["source", "shard", "block", "epoch", "first_word", "n_words"]
    # Join and tokenize each text once per shard that uses it, regardless of how many blocks it spans there.
    grouped_pieces = plan.pieces.groupBy("key", "shard").agg(
        F.collect_list(F.struct(*columns)).alias("pieces"),
        F.bool_or(F.col("n_words") < F.col("size")).alias("is_cut"),
    )
    texts = docs.select(document_key(), "text").dropDuplicates(["key"])
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"\s*+{SPACED_WORD}\s*+"), 0
    )

    def with_text(piece: Column) -> Column:
        piece_words = F.slice(
            "words", (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")
        )
        return piece.withField(
            "text",
            F.when(F.col("is_cut"), F.array_join(piece_words, "")).otherwise(
                F.col("text")
            ),
        )

    return (
        texts.join(grouped_pieces.drop("shard"), "key")
        .withColumn(
            "words", F.explode(F.array(F.when(F.col("is_cut"), words_with_whitespace)))
        )
        .select("key.doc_id", F.inline(F.transform("pieces", with_text)))
        .select("doc_id", "text", *columns)
    )


@keeps_only_result
def _allocate_source_targets(
    sized: DataFrame,
    weight: Callable[[Column, Column], Column],
    total: float,
    max_epochs: int,
) -> DataFrame:
    """Allocate the word budget by water-filling, and return ``source``, ``rank``, ``source_size`` and ``target``.

    As the water level (words per unit of weight) rises, sources saturate in order of capacity per weight. Assuming the
    first k are saturated and dividing the remaining budget among the rest gives a lower bound on the true level. The
    bound is exact for the correct k, so the level is the maximum over all k.
    """
    source_sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.col("position") - 1
    sources, totals = materialize_and_measure(
        with_position(source_sizes, [F.asc_nulls_last("source")]).select(
            "source",
            rank.alias("rank"),
            "source_size",
            (F.col("source_size") * max_epochs).alias("capacity"),
            F.greatest(weight(F.col("source"), rank).cast("double"), F.lit(0.0)).alias(
                "weight"
            ),
        ),
        weight=F.zeroifnull(F.sum("weight")),
    )
    running_totals = with_position(
        sources.filter(F.col("weight") > 0),
        [F.try_divide("capacity", "weight"), "rank"],
        running={"capacity_so_far": "capacity", "weight_so_far": "weight"},
    )
    remaining_words = total - (F.col("capacity_so_far") - F.col("capacity"))
    remaining_weight = F.greatest(
        totals["weight"] - (F.col("weight_so_far") - F.col("weight")), F.col("weight")
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source",
        "rank",
        "source_size",
        F.least("capacity", words_per_weight * F.col("weight")).alias("target"),
    )


def _choose_block_size(sources: DataFrame, n_docs: int) -> int:
    """Choose a block size granular enough for the smallest target, unless blocks would far outnumber documents."""
    min_target, total = (
        sources.filter(F.col("target") > 0)
        .agg(F.min("target"), F.sum("target"))
        .first()
    )
    if not total:
        return MAX_BLOCK_WORDS
    min_block_words = math.ceil(
        total / max(_BLOCKS_PER_DOCUMENT * n_docs, _MIN_BLOCK_BUDGET)
    )
    return min(
        MAX_BLOCK_WORDS, max(int(min_target / _BLOCKS_PER_SOURCE), min_block_words)
    )


@keeps_only_result
def _compute_document_offsets(
    sized: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's ``position`` and ``end`` word offset in its source's seeded random order."""
    lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"), "name")
    enriched = sized.join(lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )
    # The last sort column only breaks ties between duplicate rows. It spreads them across tasks without affecting the result.
    with_sort_keys = materialize(
        enriched.withColumns(
            {
                "draw": F.xxhash64(F.lit(seed), "key"),
                "copy": F.monotonically_increasing_id(),
            }
        )
    )
    return with_position(
        with_sort_keys, ["draw", "key", "copy"], ["rank"], {"end": "size"}
    ).drop("draw", "copy")


def _generate_blocks(sources: DataFrame) -> DataFrame:
    """Generate one row per zero-based ``block`` of each source with a positive target, repartitioning first to avoid skew."""
    chunk_size = 1 << 16
    last_block = F.col("n_blocks") - 1
    chunk_starts = F.explode(F.sequence(F.lit(0), last_block, F.lit(chunk_size)))
    n_partitions = sources.sparkSession.sparkContext.defaultParallelism
    return (
        sources.filter(F.col("target") > 0)
        .withColumn("first", chunk_starts)
        .repartition(n_partitions, "rank", "first")
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + chunk_size - 1, last_block)
                )
            ),
        )
        .drop("first")
    )


@keeps_only_result
def _allocate_shard_quotas(
    sources: DataFrame, block_words: int, blocks_per_shard: int, max_epochs: int
) -> DataFrame:
    """Return the block ``quota`` for each ``shard`` and source, and the source's block count in ``earlier`` shards.

    A source at full capacity counts its final partial block as a full one, so that all of its blocks are allocated.
    """
    is_saturated = F.col("target") >= max_epochs * F.col("source_size")
    block_targets = sources.withColumn(
        "claim",
        F.when(is_saturated, F.col("n_blocks")).otherwise(
            F.col("target") / block_words
        ),
    )
    total_blocks = (
        block_targets.agg(
            F.round(F.sum(F.col("claim").cast("decimal(28, 6)")))
        ).first()[0]
        or 0
    )
    quotient = F.col("claim") / (2 * F.col("block") + 1)
    candidates = _generate_blocks(block_targets).select(
        "source", "rank", F.col("block").alias("seat"), quotient.alias("quotient")
    )
    return (
        with_position(candidates, [F.desc("quotient"), "rank"])
        .filter(F.col("position") <= int(total_blocks))
        .groupBy(
            F.expr(f"(position - 1) div {blocks_per_shard}").alias("shard"),
            "source",
            "rank",
        )
        .agg(F.count("*").alias("quota"), F.min("seat").alias("earlier"))
    )


@keeps_only_result
def _choose_blocks(
    sources: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Fill the quotas with each source's blocks, ordered by epoch and then in seeded random order."""
    first_epoch = F.expr(f"block * {block_words} div source_size")
    last_epoch = F.expr(f"((block + 1) * {block_words} - 1) div source_size")
    with_sort_keys = _generate_blocks(sources).select(
        "rank",
        "block",
        (first_epoch + last_epoch).alias("lateness"),
        F.xxhash64(F.lit(seed), "source", "block").alias("draw"),
    )
    quota_positions = F.explode(
        F.sequence(F.col("earlier") + 1, F.col("earlier") + F.col("quota"))
    )
    return (
        with_position(with_sort_keys, ["lateness", "draw", "block"], ["rank"])
        .join(
            quotas.select("shard", "rank", quota_positions.alias("position")),
            ["rank", "position"],
        )
        .select("rank", "block", "shard")
    )


def _split_at_block_boundaries(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each document into pieces at block boundaries, once per epoch."""
    start, size = F.col("start"), F.col("size")
    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    first_word = F.greatest(F.col("block") * block_words - start, F.lit(0))
    end_word = F.least((F.col("block") + 1) * block_words - start, size)
    return (
        doc_offsets.filter(size > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "start", F.col("epoch") * F.col("source_size") + F.col("end") - size
        )
        .withColumn("block", F.explode(blocks))
        .withColumns({"first_word": first_word, "n_words": end_word - first_word})
    )
