"""Compute distributional word similarity so that near synonyms can be grouped.

Each word is represented by its contexts, weighted by positive pointwise mutual information (PPMI; Levy and Goldberg
2014). A context is the previous or next word combined with the review's sentiment, which separates antonyms
such as "loved" and "hated". The sparse vectors for the whole vocabulary are stored in one table.

The nearest-neighbour search is exact. Vocabulary growth comes mostly from rare words, many with identical vectors, so
only the first few words per distinct vector are searched. These are hashed into blocks of bounded size, and each pair
of blocks forms a tile, which spreads very common contexts across all tasks. Within a tile, the most common contexts use
dense matrix multiplication and the rest use an inverted index. Each cosine is reused for both of its vectors. A tile
emits only each word's local top ``k``, since the global top ``k`` must be among those. The number of tiles is quadratic
in the number of distinct vectors.
"""

import sys
from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import MIDDLE_STARS, finite_or_null
from starsift.functions.text import split_words
from starsift.operators.ranking import ranking_order, top_k
from starsift.operators.salting import Salt, salted_join
from starsift.operators.words import remove_stopwords
from starsift.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_measure,
)

# PMI is biased towards rare contexts, so they are discounted. A context with this count gets half weight.
_HALF_TRUSTED_COUNT = 20
# Every vector is shuffled once per block, so the block size is reduced only to give each core some tiles.
_WORDS_PER_BLOCK = 65_536
_MIN_WORDS_PER_BLOCK = 8_192
_CELLS_PER_BLOCK = 1_500_000
_MAX_TASKS_PER_CORE = 32
# Dense multiplication is cheaper than the inverted index once this fraction of a tile's pairs shares a context.
_DENSE_SHARE, _MAX_DENSE_CELLS = 0.005, 8_000_000
_WORDS_PER_STRIP = 32
_WORDS_PER_SEGMENT = 128
_MATCHES_AT_ONCE = 16_384
_PAIRS = (
    "word string, n bigint, related_word string, related_n bigint, similarity double"
)

# Pickle this module by value so executors need numpy and pyarrow but not starsift.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@keeps_only_result
def related_words(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5, group_similarity: float = 0.6
) -> DataFrame:
    """Return each non-stopword's top ``k`` neighbours and their cosine similarity, breaking ties by code point order.

    A word that shares no context with any other gets one row with a null ``related_word``. ``word_group`` labels near
    synonyms with the most frequent of them, using only the links from each word to its top ``k`` neighbours.
    """
    cooccurrences = materialize(_context_counts(reviews))
    words, stats = materialize_and_measure(
        remove_stopwords(
            cooccurrences.groupBy("word").agg(F.sum("count").alias("n")), stopwords
        ),
        total=F.sum("n"),
    )
    salt = Salt.measure(cooccurrences, "word")
    vectors = _unit_vectors(
        salt.join(cooccurrences, words, spread_by="context"), stats["total"] or 0, salt
    )

    neighbours = _most_similar(vectors, k)
    return (
        words.join(_assign_to_leaders(neighbours, group_similarity), "word", "left")
        .join(neighbours, "word", "left")
        .select(
            "word",
            F.coalesce("leader", "word").alias("word_group"),
            "position",
            "related_word",
            "similarity",
        )
    )


def _context_counts(reviews: DataFrame) -> DataFrame:
    sentiment = F.coalesce(
        F.signum(finite_or_null("stars") - MIDDLE_STARS).cast("string"),
        F.lit("unrated"),
    )
    contexts = (
        F.xxhash64("verdict", F.lit(offset), F.get("words", F.col("index") + offset))
        for offset in (-1, 1)
    )
    return (
        reviews.select(sentiment.alias("verdict"), split_words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("index", "word"))
        .filter(F.isnotnull("word"))
        .select("word", F.explode(F.array(*contexts)).alias("context"))
        .groupBy("word", "context")
        .count()
    )


def _unit_vectors(counts: DataFrame, n_words: int, word_salt: Salt) -> DataFrame:
    """Return the L2-normalized PPMI ``weight`` per ``word`` and ``context``, along with the word frequency ``n``."""
    counts = materialize(counts)
    context_count = F.col("context_count")
    pmi = F.log(F.col("count") / context_count * n_words / F.col("n"))
    weight = (
        pmi * F.log1p("count") * context_count / (context_count + _HALF_TRUSTED_COUNT)
    )
    contexts = counts.groupBy("context").agg(F.sum("count").alias("context_count"))
    weighted = (
        salted_join(counts, contexts, "context", spread_by="word")
        .select("word", "n", "context", weight.alias("weight"))
        .filter(F.col("weight") > 0)
    )
    norms = weighted.groupBy("word").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    with_norms = word_salt.join(weighted, norms, spread_by="context")
    return materialize(
        with_norms.withColumn("weight", F.col("weight") / F.col("length")).drop(
            "length"
        )
    )


def _most_similar(vectors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` neighbours of each ``word`` by ``position``, flagging whether it ``is_rarer`` than each.

    Words with identical vectors share a hash (``kind``) and always tie. Those after the first ``k`` + 1 per hash
    therefore never appear in a top ``k``, and reuse the neighbours of word ``k`` + 1, which is their representative.
    """
    packed = materialize(
        vectors.groupBy("word", "n")
        .agg(F.sort_array(F.collect_list(F.struct("context", "weight"))).alias("cells"))
        .withColumn("kind", F.unhex(F.sha2(F.col("cells").cast("string"), 256)))
    )
    candidates, stats = materialize_and_measure(
        top_k(packed, k + 1, ["word"], within=["kind"]),
        n_words=F.count("*"),
        n_cells=F.zeroifnull(F.sum(F.size("cells"))),
    )
    pairs = _top_k_per_tile(candidates, k, **stats)
    top_pairs = materialize(
        top_k(pairs, k, ranking_order("similarity", "related_word"), within=["word"])
    )

    representatives = candidates.filter(F.col("position") > k).select("kind", "word")
    shared_pairs = materialize(
        representatives.join(top_pairs.drop("n"), "word").withColumnRenamed(
            "word", "stand_in"
        )
    )
    copied_pairs = (
        packed.drop("cells")
        .join(shared_pairs, "kind")
        .filter(F.col("word") > F.col("stand_in"))
        .select(top_pairs.columns)
    )

    # Break frequency ties by treating the word that sorts later as rarer.
    n, related_n = F.col("n"), F.col("related_n")
    is_rarer = (n < related_n) | (
        (n == related_n) & (F.col("word") > F.col("related_word"))
    )
    return top_pairs.union(copied_pairs).select(
        "word", "related_word", is_rarer.alias("is_rarer"), "similarity", "position"
    )


def _top_k_per_tile(words: DataFrame, k: int, n_words: int, n_cells: int) -> DataFrame:
    """Return the top ``k`` neighbours of each ``word`` within every block."""
    cores = words.sparkSession.sparkContext.defaultParallelism
    min_blocks = max(
        1, ceil(n_words / _WORDS_PER_BLOCK), ceil(n_cells / _CELLS_PER_BLOCK)
    )
    n_blocks = max(min_blocks, min(isqrt(4 * cores), n_words // _MIN_WORDS_PER_BLOCK))
    n_tasks = min(n_blocks * (n_blocks + 1) // 2, _MAX_TASKS_PER_CORE * cores)
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    return (
        words.select(
            "word",
            "n",
            "cells",
            F.pmod(F.xxhash64("kind"), F.lit(n_blocks)).alias("block"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))
        .drop("other")
        .repartitionById(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(lambda tile: _search_tile(tile, k), _PAIRS)
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each word's top ``k`` neighbours in the tile's other block, or in its own block for a diagonal tile."""
    blocks = [
        tile.filter(pc.field("block") == block).sort_by("word")
        for block in tile["block"].unique()
    ]
    # Use k + 1 because a word can match itself.
    vector_ids, members = zip(
        *(_group_identical_vectors(block, k + 1) for block in blocks)
    )
    distinct = [
        block.take(member_rows[:, 0]) for block, member_rows in zip(blocks, members)
    ]
    results = []
    for side, (neighbours, cosines) in zip(
        range(len(blocks)), _nearest_neighbours(distinct[0], distinct[-1], k + 1)
    ):
        words = blocks[side]
        candidates = blocks[-1 - side]
        related, cosines = (
            array[vector_ids[side]]
            for array in _expand_to_words(members[-1 - side], neighbours, cosines)
        )
        mask = (cosines > 0) & (
            (related != np.arange(len(words))[:, None]) | (words is not candidates)
        )
        mask &= mask.cumsum(axis=1) <= k
        query_words = words.select(["word", "n"]).take(mask.nonzero()[0])
        columns = [
            *query_words.columns,
            *candidates.select(["word", "n"]).take(related[mask]).columns,
            pa.array(cosines[mask]),
        ]
        results.append(
            pa.table(
                columns, names=["word", "n", "related_word", "related_n", "similarity"]
            )
        )
    return pa.concat_tables(results)


def _group_identical_vectors(words: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's distinct-vector ID (assigned in row order) and the first ``k`` rows per ID, padded with -1."""
    rows, contexts, weights = _cells(words)
    offsets = np.searchsorted(rows, np.arange(len(words) + 1)).tolist()
    rows_by_vector: dict[bytes, list[int]] = {}
    for row, span in enumerate(map(slice, offsets, offsets[1:])):
        rows_by_vector.setdefault(
            contexts[span].tobytes() + weights[span].tobytes(), []
        ).append(row)
    vector_ids = np.empty(len(words), int)
    members = np.full((len(rows_by_vector), k), -1)
    for vector_id, member_rows in enumerate(rows_by_vector.values()):
        vector_ids[member_rows], members[vector_id, : len(member_rows)] = (
            vector_id,
            member_rows[:k],
        )
    return vector_ids, members


def _expand_to_words(
    members: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each ranking of distinct vectors into a ranking of their words with the same length."""
    related = []
    similarities = []
    k = neighbours.shape[1]
    for batch in _batch_slices(len(neighbours)):
        rows = members[neighbours[batch]].reshape(-1, k * k)
        values = np.where(rows < 0, 0, cosines[batch].repeat(k, axis=1))
        top_indices = np.lexsort((rows, -values))[:, :k]
        related.append(np.take_along_axis(rows, top_indices, 1))
        similarities.append(np.take_along_axis(values, top_indices, 1))
    return np.concatenate(related), np.concatenate(similarities)


def _nearest_neighbours(
    words: pa.Table, block: pa.Table, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the top ``k`` row indices and rounded cosines per word, in both directions. Ties go to the lower index."""
    forward_rows = np.zeros((len(words), k), int)
    forward_cosines = np.zeros((len(words), k))
    reverse_rows = np.zeros((len(block), k), int)
    reverse_cosines = np.zeros((len(block), k))
    n_segments = max(k, ceil(len(block) / _WORDS_PER_SEGMENT))
    for batch, cosines in _iter_cosine_batches(
        words, block, n_segments * _WORDS_PER_SEGMENT
    ):
        # A word's top k must lie in the k segments with the largest maxima.
        segments = cosines.reshape(len(cosines), n_segments, -1)
        top_segments = np.sort(_top_k_per_row(segments.max(axis=2), k)[0])
        indices, forward_cosines[batch] = _top_k_per_row(
            segments[np.arange(len(cosines))[:, None], top_segments], k
        )
        segment, offset = np.divmod(indices, _WORDS_PER_SEGMENT)
        forward_rows[batch] = (
            np.take_along_axis(top_segments, segment, 1) * _WORDS_PER_SEGMENT + offset
        )

        improved = np.flatnonzero(
            cosines.max(axis=0)[: len(block)].round(9) > reverse_cosines[:, -1]
        )
        indices, reverse_cosines[improved] = _top_k_per_row(
            np.hstack([reverse_cosines[improved], cosines[:, improved].T]), k
        )
        previous_rows = np.take_along_axis(
            reverse_rows[improved], np.minimum(indices, k - 1), 1
        )
        reverse_rows[improved] = np.where(
            indices < k, previous_rows, batch.start + indices - k
        )
    return [
        (np.minimum(forward_rows, len(block) - 1), forward_cosines),
        (reverse_rows, reverse_cosines),
    ]


def _top_k_per_row(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and rounded values of the ``k`` largest entries per row. Ties go to the lower index."""
    rounded = cosines.round(9).reshape(len(cosines), np.prod(cosines.shape[1:]))
    rows = np.arange(len(rounded))
    indices = []
    values = []
    for _ in range(k):
        indices.append(rounded.argmax(axis=1))
        values.append(rounded[rows, indices[-1]])
        rounded[rows, indices[-1]] = -1
    return np.stack(indices, axis=1), np.stack(values, axis=1)


def _iter_cosine_batches(
    words: pa.Table, block: pa.Table, width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the cosines between each batch of ``words`` and all of ``block``, zero-padded to ``width``.

    The output buffer is reused, so each batch overwrites the previous one.
    """
    (query_rows, query_contexts, query_weights), (block_rows, contexts, weights) = (
        _cells(words),
        _cells(block),
    )
    unique_contexts, context_ids = np.unique(
        np.concatenate([query_contexts, contexts]), return_inverse=True
    )
    query_contexts, contexts = np.split(context_ids, [len(query_rows)])
    n_postings = np.bincount(contexts, minlength=len(unique_contexts))
    n_pairs = np.bincount(query_contexts, minlength=len(unique_contexts)) * n_postings
    dense_contexts = np.argsort(-n_pairs)[: _MAX_DENSE_CELLS // max(len(words), width)]
    dense_contexts = dense_contexts[
        n_pairs[dense_contexts] > _DENSE_SHARE * len(words) * len(block)
    ]
    columns = np.full(len(unique_contexts), -1)
    columns[dense_contexts] = np.arange(len(dense_contexts))
    query_dense = _build_dense_matrix(
        (len(words), len(dense_contexts)),
        query_rows,
        columns[query_contexts],
        query_weights,
    )
    block_dense = _build_dense_matrix(
        (width, len(dense_contexts)), block_rows, columns[contexts], weights
    )

    context_order = np.argsort(contexts, kind="stable")
    block_rows = block_rows[context_order]
    weights = weights[context_order]
    starts = (n_postings.cumsum() - n_postings)[query_contexts]
    n_matches = np.where(columns < 0, n_postings, 0)[query_contexts]
    chunk_ids = n_matches.cumsum() // _MATCHES_AT_ONCE
    buffer = np.empty((_WORDS_PER_STRIP, width))
    for batch in _batch_slices(len(words)):
        cosines = np.matmul(
            query_dense[batch], block_dense.T, out=buffer[: batch.stop - batch.start]
        )
        start, stop = np.searchsorted(query_rows, [batch.start, batch.stop])
        offsets = [
            start,
            *(start + 1 + np.flatnonzero(np.diff(chunk_ids[start:stop]))),
            stop,
        ]
        for chunk in map(slice, offsets, offsets[1:]):
            sizes = n_matches[chunk]
            ends = sizes.cumsum()
            matches = np.arange(ends[-1]) + (starts[chunk] - ends + sizes).repeat(sizes)
            flat_indices = ((query_rows[chunk] - batch.start) * width).repeat(
                sizes
            ) + block_rows.take(matches)
            np.add.at(
                cosines.ravel(),
                flat_indices,
                weights.take(matches) * query_weights[chunk].repeat(sizes),
            )
        yield batch, cosines


def _batch_slices(n_words: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _WORDS_PER_STRIP, n_words))
        for start in range(0, n_words, _WORDS_PER_STRIP)
    )


def _build_dense_matrix(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    matrix, has_column = np.zeros(shape), columns >= 0
    matrix[rows[has_column], columns[has_column]] = weights[has_column]
    return matrix


def _cells(words: pa.Table) -> list[np.ndarray]:
    """Return the word vectors in sparse COO form: row, context and weight arrays, ordered by row."""
    vectors = words["cells"].combine_chunks()
    return [
        column.to_numpy()
        for column in (vectors.value_parent_indices(), *vectors.flatten().flatten())
    ]


def _assign_to_leaders(neighbours: DataFrame, threshold: float) -> DataFrame:
    """Map words to the nearest group leader among their more frequent neighbours that meet ``threshold``.

    A leader is a word with no such neighbour.
    """
    edges = neighbours.filter(F.col("is_rarer") & (F.col("similarity") >= threshold))
    leader_edges = edges.join(
        edges.select(F.col("word").alias("related_word")), "related_word", "left_anti"
    )
    return leader_edges.groupBy("word").agg(
        F.min_by("related_word", "position").alias("leader")
    )
