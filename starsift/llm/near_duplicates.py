"""Detect near-duplicate documents with an exact Jaccard similarity join on word shingles, using signature trees.

The bitwise OR of thousands of unrelated sets has every bit set, so a single tree over the corpus would prune nothing.
Spark therefore first groups potentially similar sets into neighbourhoods (blocking), each with its own trees:

1. Compute each shingle's document frequency. A shingle unique to one document only contributes to its set's size.
2. Deduplicate sets with the same size and the same shared shingles. This collapses any number of exact duplicates,
   or pages that differ only in a unique value such as a timestamp, into one weighted set.
3. Apply prefix filtering: similar sets share one of their rarest shingles. Each such shingle maps to a neighbourhood.
4. Split large neighbourhoods into parts. For each pair of parts (a tile), traverse the two signature trees.
5. Emit link counts and a spanning forest per tile, never the pairs. Merge the forests into connected components.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.components import local_roots, smallest_reachable
from starsift.llm.corpus_counts import Blocks
from starsift.llm.documents import KEY_TYPE, SPACED_WORD, document_key, keyed_rows
from starsift.llm.signature_tree import Level, common_bits, similar_pairs, token_bitmaps
from starsift.llm.words import Words, as_bytes, sort_hashes, is_run_start
from starsift.sources.scratch import (
    dropping_shuffle_files,
    keeps_only_result,
    materialize,
    release,
)

# Target number of shingles per neighbourhood part. Small sets have a minimum cost, which bounds the sets per part.
SHINGLES_PER_PART = 400_000
_MIN_SHINGLES_CHARGED = 500


@keeps_only_result
def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    A document's shingles are its distinct n-grams of ``shingle_words`` whitespace-delimited words, with A-Z lowercased.
    A shorter text is a single shingle. Text that is null or has no words has no shingles and matches nothing. Two rows,
    including exact duplicates, are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` is the
    row's degree in this graph, and ``component_id`` is the smallest ``doc_id`` in its connected component. It is
    null only if every id in the component is null. Other columns are ignored.
    """
    return _find_components(docs, shingle_words, threshold).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("root.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component of :func:`jaccard_components`, with all its columns.

    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are treated as one
    document, so at most one of them is kept, even if the text has no words.
    """
    deduplicated = (
        keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(_find_component_roots(docs, shingle_words, threshold), "key", "left_semi")
    )
    return deduplicated.select("row.*")


@keeps_only_result
def _find_component_roots(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    return (
        _find_components(docs, shingle_words, threshold)
        .select(F.col("root").alias("key"))
        .distinct()
    )


def _find_components(
    docs: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``n_links`` and the key of its component's ``root``."""
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            f"shingles need a word and the threshold must be in (0, 1], got {shingle_words}, {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    with dropping_shuffle_files(docs.sparkSession):
        signatures = _compute_signatures(docs, shingle_words, threshold)
        candidates = signatures.filter(F.isnotnull("digest"))
        sets = materialize(
            candidates.groupBy("digest", "size").agg(
                F.min("key").alias("key"),
                F.count("*").alias("weight"),
                F.first("shingles", ignorenulls=True).alias("shingles"),
            )
        )
        forest = materialize(
            _find_components_per_tile(
                sets, _assign_neighbourhoods(sets, threshold), threshold
            )
        )

    roots = smallest_reachable(forest.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    external_link_counts = forest.groupBy("key").agg(
        F.sum("n_links").alias("n_outside")
    )
    members_are_similar = F.size("shingles") >= _min_overlap_for_equal_size(threshold)
    n_links = F.col("n_inside") + F.zeroifnull("n_outside")
    linked_sets = materialize(
        sets.select(
            "digest",
            "key",
            F.when(members_are_similar, F.col("weight") - 1)
            .otherwise(0)
            .alias("n_inside"),
        )
        .join(external_link_counts, "key", "left")
        .join(roots, "key", "left")
        .select(
            "digest", F.coalesce("root", "key").alias("root"), n_links.alias("n_links")
        )
        .filter(F.col("n_links") > 0)
    )
    singletons = signatures.filter(F.isnull("digest"))
    return (
        candidates.join(linked_sets, "digest", "left")
        .unionByName(singletons, allowMissingColumns=True)
        .select(
            "key",
            "size",
            F.coalesce("root", "key").alias("root"),
            F.zeroifnull("n_links").alias("n_links"),
        )
    )


def _ceil_fraction_of_size(share: Fraction) -> Column:
    return F.expr(
        f"(size * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def _min_overlap_for_equal_size(threshold: Fraction) -> Column:
    """Return the minimum overlap required to match a set of the same size. Matching a larger set requires more."""
    return _ceil_fraction_of_size(2 * threshold / (1 + threshold))


def _compute_signatures(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``key`` and ``size``, plus a ``digest`` of its shared shingles if it has enough to match.

    The shared ``shingles``, rarest first, are stored on only one row per digest and block.
    """
    blocks = Blocks.of(docs.select(document_key(), "text"))
    doc_freqs = blocks.count(partial(_local_counts, shingle_words))
    schema = f"key {KEY_TYPE}, size bigint, digest binary, shingles array<bigint>"
    signature_fn = partial(_compute_block_signatures, shingle_words, threshold)
    signatures = materialize(blocks.map_with_counts([doc_freqs], signature_fn, schema))
    release(blocks.rows, doc_freqs.rows)
    return signatures


def _shingle_sets(
    shingle_words: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles and the indices of each distinct (row, shingle) pair, in shingle order."""
    words = Words.split(as_bytes(block["text"]), SPACED_WORD)
    is_shingle_end = words.positions() >= np.repeat(
        np.minimum(words.counts, shingle_words) - 1, words.counts
    )
    hashes = words.ngram_hashes(shingle_words)[-1][is_shingle_end]
    sort_order, is_new_shingle = sort_hashes(hashes)
    doc_indices = words.owners().astype(np.min_scalar_type(block.num_rows))[
        is_shingle_end
    ][sort_order]
    is_new_pair = is_new_shingle | is_run_start(doc_indices)
    return (
        hashes[sort_order[is_new_shingle]],
        doc_indices[is_new_pair],
        np.cumsum(is_new_shingle[is_new_pair]) - 1,
    )


def _local_counts(shingle_words: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_indices = _shingle_sets(shingle_words, block)
    return shingles, np.bincount(shingle_indices)


def _compute_block_signatures(
    shingle_words: int, threshold: Fraction, block: pa.Table, counts: list[np.ndarray]
) -> pa.Table:
    shingles, doc_indices, shingle_indices = _shingle_sets(shingle_words, block)
    (doc_freqs,) = counts
    sizes = np.bincount(doc_indices, minlength=block.num_rows)
    is_shared = doc_freqs[shingle_indices] > 1
    shingle_indices = shingle_indices[is_shared][
        np.argsort(doc_indices[is_shared], kind="stable")
    ]
    n_shared = np.bincount(doc_indices[is_shared], minlength=block.num_rows)
    end_offsets = np.cumsum(n_shared)

    digests = [None] * block.num_rows
    shingle_lists = [None] * block.num_rows
    seen_digests = set()
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    ):
        shared_indices = shingle_indices[
            end_offsets[row] - n_shared[row] : end_offsets[row]
        ]
        digests[row] = xxhash.xxh3_128_digest(
            sizes[row].tobytes() + shingles[shared_indices].tobytes()
        )
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            shingle_lists[row] = shingles[
                shared_indices[np.argsort(doc_freqs[shared_indices], kind="stable")]
            ].view(np.int64)
    return pa.table(
        {
            "key": block["key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(shingle_lists, pa.list_(pa.int64())),
        }
    )


def _assign_neighbourhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign ``neighbourhoods`` to each ``set_id`` so that any two similar sets share at least one.

    The rarest shingle shared by two similar sets is in the long prefix of the larger set and the short prefix of the
    smaller one, so any mapping from these shingles to neighbourhoods is correct. Here each shingle maps to the
    smallest ``set_id`` with it in its short prefix (``home``), and then to the smallest ``home`` that co-occurs with
    that one in any set, so near duplicates are compared in only a few neighbourhoods.
    """
    n_shared = F.size("shingles")
    prefixes = sets.select(
        _set_id(),
        F.greatest(n_shared, F.lit(_MIN_SHINGLES_CHARGED)).alias("cost"),
        (n_shared - _min_overlap_for_equal_size(threshold) + 1).alias("short_length"),
        F.posexplode(
            F.slice(
                "shingles",
                1,
                (n_shared - _ceil_fraction_of_size(threshold) + 1).cast("int"),
            )
        ),
    ).select(
        "set_id",
        "cost",
        F.col("col").alias("shingle"),
        (F.col("pos") < F.col("short_length")).alias("is_short"),
    )
    shingle_buckets = materialize(
        prefixes.groupBy("shingle")
        .agg(
            F.min(F.when(F.col("is_short"), F.col("set_id"))).alias("home"),
            F.count("*").alias("n_sets"),
        )
        .filter(F.isnotnull("home") & (F.col("n_sets") > 1))
        .drop("n_sets")
    )
    set_buckets = materialize(
        prefixes.join(shingle_buckets, "shingle")
        .groupBy("set_id")
        .agg(F.max("cost").alias("cost"), F.collect_set("home").alias("homes"))
        .select(
            "set_id",
            "cost",
            F.array_min("homes").alias("lowest"),
            F.explode("homes").alias("home"),
        )
    )
    merged_buckets = materialize(
        set_buckets.groupBy("home").agg(F.min("lowest").alias("neighbourhood"))
    )
    return materialize(
        set_buckets.join(merged_buckets, "home")
        .groupBy("set_id")
        .agg(
            F.max("cost").alias("cost"),
            F.collect_set("neighbourhood").alias("neighbourhoods"),
        )
    )


def _set_id() -> Column:
    """Hash the digest into a routing key. A collision only sends two sets to extra neighbourhoods and does not affect results."""
    return F.xxhash64("digest").alias("set_id")


def _find_components_per_tile(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``key``, ``n_links`` and the tile-local component ``root`` for each linked set in each tile."""
    memberships = assignments.withColumn("neighbourhood", F.explode("neighbourhoods"))
    large_neighbourhoods = materialize(
        memberships.groupBy("neighbourhood")
        .agg(F.ceil(F.sum("cost") / SHINGLES_PER_PART).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    tiles = (
        memberships.join(large_neighbourhoods, "neighbourhood", "left")
        .join(sets.select(_set_id(), "key", "size", "weight", "shingles"), "set_id")
        .withColumn("part", F.pmod("set_id", n_parts))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .select(
            *("key", "size", "weight", "shingles", "neighbourhood", "part"),
            F.least("part", "other_part").alias("left_part"),
            F.greatest("part", "other_part").alias("right_part"),
            F.filter(
                "neighbourhoods", lambda other: other < F.col("neighbourhood")
            ).alias("earlier"),
        )
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_local_components(threshold, tile)

    by_tile = tiles.groupBy("neighbourhood", "left_part", "right_part")
    return by_tile.applyInArrow(
        process_tile, f"key {KEY_TYPE}, root {KEY_TYPE}, n_links bigint"
    )


def _find_local_components(threshold: Fraction, tile: pa.Table) -> pa.Table:
    keys = tile.select(["key"]).flatten()
    tile = tile.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    ).combine_chunks()
    sizes, weights, parts = (
        tile[name].to_numpy() for name in ("size", "weight", "part")
    )
    bitmaps = _to_bitmaps(tile["shingles"])
    # Similar sets tend to share their most frequent shingle, so sorting by it keeps the tree nodes' bitmaps sparse.
    most_frequent_shingles = pc.list_flatten(tile["shingles"]).to_numpy()[
        np.cumsum(pc.list_value_length(tile["shingles"])) - 1
    ]
    sort_order = np.lexsort((sizes, most_frequent_shingles))

    def build_leaf_level(part_column: str) -> tuple[np.ndarray, Level]:
        rows = sort_order[parts[sort_order] == tile[part_column][0].as_py()]
        return rows, Level(bitmaps[rows], sizes[rows], sizes[rows])

    left_rows, left = build_leaf_level("left_part")
    right_rows, right = (
        (left_rows, left)
        if tile["left_part"][0] == tile["right_part"][0]
        else build_leaf_level("right_part")
    )
    src, dst = similar_pairs(left, right, threshold)
    src, dst = left_rows[src], right_rows[dst]

    # Keep a pair only in the first neighbourhood that contains both sets, to avoid double counting.
    earlier_bitmaps = _to_bitmaps(tile["earlier"])
    is_first_occurrence = common_bits(earlier_bitmaps, earlier_bitmaps, src, dst) == 0
    src = src[is_first_occurrence]
    dst = dst[is_first_occurrence]
    n_links = np.bincount(src, weights[dst], tile.num_rows) + np.bincount(
        dst, weights[src], tile.num_rows
    )
    roots = tile["key"].take(local_roots(src, dst, tile.num_rows))
    return pa.table(
        {"key": tile["key"], "root": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _to_bitmaps(token_lists: pa.ChunkedArray) -> np.ndarray:
    return token_bitmaps(
        pc.list_flatten(token_lists).to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy(),
        len(token_lists),
    )
