"""Block-partitioned business-by-word TF-IDF matrix, optimized for repeated products with low-rank factors.

Businesses and words are each hashed into blocks, and the entries for each pair of blocks are packed into one row (a
tile). Tiles are partitioned by business block and cached once, so multiplication never shuffles matrix entries. A
business block receives one vector per word it uses and returns one partial sum, regardless of how many of its
businesses use that word.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.sources.scratch import (
    cached,
    materialize,
    materialize_and_measure,
    release,
)

BUSINESS, WORD = "business_id", "word"
_BUSINESS_BLOCK = "business_block"
_WORD_BLOCK = "word_block"
_TILE = f"{_BUSINESS_BLOCK} int, {_WORD_BLOCK} int"
_MESSAGES = f"{_TILE}, vectors binary, gram binary"
_PACKED = f"{_WORD_BLOCK} int, vectors binary, share double, explained double"
# Larger blocks shuffle fewer vectors, so the block size is reduced only to give every core a block.
_MIN_CELLS_PER_BLOCK = 250_000
_MAX_CELLS_PER_BLOCK = 8_000_000

# Solves for one side's factors, given the matrix's product with the other side's factors and their Gram matrix.
Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Pickle this module by value so executors need numpy and pyarrow but not starsift.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class WordMatrix:
    """Distributed TF-IDF matrix that can be multiplied by word or business factors of length ``width``.

    ``routes`` is the routing table: its ``places`` column holds the indices of each tile's words in the sorted
    vocabulary of their block. Between multiplications, the ``vectors`` of a word block stay packed in one row.
    Multiple rows for the same block are summed, each weighted by its ``share``.
    """

    businesses: DataFrame
    tiles: DataFrame
    routes: DataFrame
    n_blocks: int
    width: int

    def words_from(self, business_vector: Column, solve: Solver) -> DataFrame:
        """Solve for the word factors, given an expression that derives a vector from a business ID."""
        width = self.width

        def compute_word_sums(tiles: pa.Table, businesses: pa.Table) -> pa.Table:
            return _word_sums(tiles, _to_matrix(businesses.sort_by(BUSINESS), width))

        factors = self.businesses.withColumn("vector", business_vector)
        return self._words(
            self._meet(
                self.tiles, factors, _BUSINESS_BLOCK, compute_word_sums, _MESSAGES
            ),
            solve,
        )

    def round_trip(self, words: DataFrame, solve: Solver) -> DataFrame:
        """Solve for the business factors, then for new word factors. The business factors are never shuffled."""
        width = self.width

        def compute_word_sums(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            return _word_sums(
                tiles,
                solve(
                    _business_sums(tiles, messages, width),
                    _sum_gram_matrices(messages, width),
                ),
            )

        tiles = self.tiles.drop("businesses")
        return self._words(
            self._meet(
                tiles, self._sent(words), _BUSINESS_BLOCK, compute_word_sums, _MESSAGES
            ),
            solve,
        )

    def businesses_from(self, words: DataFrame, solve: Solver) -> DataFrame:
        """Solve for the business factors, given the word factors."""
        width = self.width

        def solve_block(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            vectors = solve(
                _business_sums(tiles, messages, width),
                _sum_gram_matrices(messages, width),
            )
            return pa.table(
                {
                    BUSINESS: pc.list_flatten(tiles["businesses"]),
                    "vector": _to_list_array(vectors),
                }
            )

        schema = (
            f"{BUSINESS} {dict(self.businesses.dtypes)[BUSINESS]}, vector array<double>"
        )
        return self._meet(
            self.tiles, self._sent(words), _BUSINESS_BLOCK, solve_block, schema
        )

    def unpacked(self, words: DataFrame) -> DataFrame:
        """Unpack word blocks into one row per word with its ``vector``."""
        width = self.width

        def unpack(routes: pa.Table, rows: pa.Table) -> pa.Table:
            vectors = _to_list_array(_weighted_vector_sum(rows, width))
            block = pa.repeat(routes[_WORD_BLOCK][0], len(vectors))
            return pa.table(
                {
                    _WORD_BLOCK: block,
                    WORD: pc.list_flatten(routes["words"]),
                    "vector": vectors,
                }
            )

        schema = f"{_WORD_BLOCK} int, {WORD} string, vector array<double>"
        return self._meet(self.routes, words, _WORD_BLOCK, unpack, schema)

    def packed(self, rows: DataFrame) -> DataFrame:
        """Pack per-word vectors into one row per block. Inverse of :meth:`unpacked`."""
        width = self.width

        def pack(routes: pa.Table, block_rows: pa.Table) -> pa.Table:
            return _serialize_vectors(
                routes, _to_matrix(block_rows.sort_by(WORD), width), 0.0
            )

        return self._meet(self.routes, rows, _WORD_BLOCK, pack, _PACKED)

    def _sent(self, words: DataFrame) -> DataFrame:
        width = self.width

        def route_vectors(routes: pa.Table, rows: pa.Table) -> pa.Table:
            vectors = _weighted_vector_sum(rows, width)
            return _build_messages(
                routes,
                [
                    vectors[indices].T
                    for indices in _unpack_arrays(routes, "places", np.int32)
                ],
                vectors,
            )

        return self._meet(
            self.routes.drop("words"), words, _WORD_BLOCK, route_vectors, _MESSAGES
        )

    def _words(self, partial_sums: DataFrame, solve: Solver) -> DataFrame:
        """Solve for each block's ``vectors``. ``explained`` is its entries' sum of squares minus the squared error."""
        width = self.width

        def solve_block(routes: pa.Table, messages: pa.Table) -> pa.Table:
            routes = routes.sort_by(_BUSINESS_BLOCK)
            messages = messages.sort_by(_BUSINESS_BLOCK)
            product = np.zeros((routes["n_words"][0].as_py(), width))
            gram = _sum_gram_matrices(messages, width)
            for indices, partial_sum in zip(
                _unpack_arrays(routes, "places", np.int32),
                _unpack_arrays(messages, "vectors"),
            ):
                product[indices] += partial_sum.reshape(width, -1).T
            vectors = solve(product, gram)
            return _serialize_vectors(
                routes, vectors, np.sum(vectors * (2 * product - vectors @ gram))
            )

        return self._meet(
            self.routes.drop("words"), partial_sums, _WORD_BLOCK, solve_block, _PACKED
        )

    def _meet(
        self,
        partitioned_df: DataFrame,
        other_df: DataFrame,
        block: str,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        other_grouped = other_df.repartitionById(self.n_blocks, block).groupBy(block)
        return (
            partitioned_df.groupBy(block)
            .cogroup(other_grouped)
            .applyInArrow(func, schema)
        )


@contextmanager
def word_matrix(counts: DataFrame, width: int) -> Iterator[WordMatrix]:
    """Yield the TF-IDF matrix built from the count ``n`` per business and word. Business rows are L2-normalized."""
    business_cells, stats = materialize_and_measure(
        counts.groupBy(BUSINESS).agg(
            F.collect_list(F.struct(WORD, "n")).alias("cells")
        ),
        businesses=F.count("*"),
        cells=F.zeroifnull(F.sum(F.size("cells"))),
    )
    cores = counts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        1,
        ceil(stats["cells"] / _MAX_CELLS_PER_BLOCK),
        min(cores, stats["cells"] // _MIN_CELLS_PER_BLOCK),
    )
    bucketed = business_cells.withColumn(
        _BUSINESS_BLOCK, F.pmod(F.xxhash64(BUSINESS), F.lit(n_blocks)).cast("int")
    )

    def partition_by(block: str, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(n_blocks, block)

    id_type = dict(counts.dtypes)[BUSINESS]
    tile_schema = f"{_TILE}, n_businesses bigint, businesses array<{id_type}>, sizes binary, rows binary, values binary"
    tf_tiles = materialize(
        partition_by(_BUSINESS_BLOCK, bucketed)
        .groupBy(_BUSINESS_BLOCK)
        .applyInArrow(
            lambda block: _split_into_tiles(block, n_blocks),
            f"{tile_schema}, words array<string>",
        )
    )
    routes = materialize(
        partition_by(
            _WORD_BLOCK, tf_tiles.select(_BUSINESS_BLOCK, _WORD_BLOCK, "words", "sizes")
        )
        .groupBy(_WORD_BLOCK)
        .applyInArrow(
            lambda tiles: _build_routing_table(tiles, stats["businesses"]),
            f"{_TILE}, n_words bigint, words array<string>, places binary, rarities binary",
        )
    )
    tiles = materialize(
        partition_by(_BUSINESS_BLOCK, tf_tiles.drop("words"))
        .groupBy(_BUSINESS_BLOCK)
        .cogroup(
            partition_by(_BUSINESS_BLOCK, routes.drop("words", "places")).groupBy(
                _BUSINESS_BLOCK
            )
        )
        .applyInArrow(_apply_tf_idf, tile_schema)
    )
    release(tf_tiles)
    with (
        cached(
            partition_by(_BUSINESS_BLOCK, tiles).sortWithinPartitions(_BUSINESS_BLOCK)
        ) as cached_tiles,
        cached(
            partition_by(_WORD_BLOCK, routes.drop("rarities")).sortWithinPartitions(
                _WORD_BLOCK
            )
        ) as cached_routes,
    ):
        # Populate the caches: Spark only uses a cached DataFrame's partitioning once it is materialized.
        cached_tiles.count()
        cached_routes.count()
        yield WordMatrix(
            bucketed.drop("cells"), cached_tiles, cached_routes, n_blocks, width
        )


def _split_into_tiles(block: pa.Table, n_blocks: int) -> pa.Table:
    """Split a business block into tiles. Entries are grouped by word, and ``sizes`` holds the entry count per word."""
    block = block.sort_by(BUSINESS)
    cell_lists = block["cells"].combine_chunks()
    cells = cell_lists.flatten()
    encoded = cells.field(WORD).dictionary_encode()
    columns = encoded.indices.to_numpy()
    word_blocks = np.array(
        [crc32(word.encode()) % n_blocks for word in encoded.dictionary.to_pylist()],
        np.int32,
    )

    def split_by_block(block_ids: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
        return np.split(
            order, np.searchsorted(block_ids[order], np.arange(1, n_blocks))
        )

    word_indices_by_tile = split_by_block(
        word_blocks, np.argsort(word_blocks, kind="stable")
    )
    cell_indices_by_tile = split_by_block(
        word_blocks[columns], np.lexsort((columns, word_blocks[columns]))
    )
    sizes = np.bincount(columns).astype(np.int32)
    rows = cell_lists.value_parent_indices().to_numpy().astype(np.int32)
    counts = cells.field("n").to_numpy()
    return pa.table(
        {
            _BUSINESS_BLOCK: pa.repeat(block[_BUSINESS_BLOCK][0], n_blocks),
            _WORD_BLOCK: np.arange(n_blocks, dtype=np.int32),
            "n_businesses": [len(block)] * n_blocks,
            "businesses": _pack_into_first_row(
                block[BUSINESS].combine_chunks(), n_blocks
            ),
            "sizes": [sizes[indices].tobytes() for indices in word_indices_by_tile],
            "rows": [rows[indices].tobytes() for indices in cell_indices_by_tile],
            "values": [
                np.log1p(counts[indices]).tobytes() for indices in cell_indices_by_tile
            ],
            "words": pa.concat_arrays(
                [
                    _pack_into_first_row(encoded.dictionary.take(indices), 1)
                    for indices in word_indices_by_tile
                ]
            ),
        }
    )


def _build_routing_table(tiles: pa.Table, n_businesses: int) -> pa.Table:
    """Index the vocabulary of one word block and return the word indices and IDF weights for each of its tiles."""
    tile_words = pc.list_flatten(tiles["words"])
    vocabulary = tile_words.unique().sort()
    word_indices = pc.index_in(tile_words, vocabulary).to_numpy()
    sizes = _unpack_arrays(tiles, "sizes", np.int32)
    idf = np.log((n_businesses + 1) / np.bincount(word_indices, np.concatenate(sizes)))
    word_indices_by_tile = np.split(
        word_indices, np.cumsum([len(tile_sizes) for tile_sizes in sizes])[:-1]
    )
    return _build_tile_table(
        tiles,
        n_words=[len(vocabulary)] * len(tiles),
        words=_pack_into_first_row(vocabulary, len(tiles)),
        places=[indices.tobytes() for indices in word_indices_by_tile],
        rarities=[idf[indices].tobytes() for indices in word_indices_by_tile],
    )


def _apply_tf_idf(tiles: pa.Table, routes: pa.Table) -> pa.Table:
    """Apply IDF weights to the entries of one business block and L2-normalize each business row."""
    tiles = tiles.sort_by(_WORD_BLOCK)
    squared_norms = np.zeros(tiles["n_businesses"][0].as_py())
    weighted = []
    for (sizes, rows, values), idf in zip(
        _cells(tiles), _unpack_arrays(routes.sort_by(_WORD_BLOCK), "rarities")
    ):
        weighted.append(values * idf.repeat(sizes))
        np.add.at(squared_norms, rows, weighted[-1] ** 2)
    normalized = [
        (tf_idf / np.sqrt(squared_norms[rows])).tobytes()
        for tf_idf, rows in zip(weighted, _unpack_arrays(tiles, "rows", np.int32))
    ]
    return tiles.drop_columns("values").append_column("values", pa.array(normalized))


def _business_sums(tiles: pa.Table, messages: pa.Table, width: int) -> np.ndarray:
    """Multiply one business block by the word vectors routed to it."""
    vectors_by_block = dict(
        zip(messages[_WORD_BLOCK].to_pylist(), _unpack_arrays(messages, "vectors"))
    )
    sums = np.zeros((width, tiles["n_businesses"][0].as_py()))
    for block, (sizes, rows, values) in zip(
        tiles[_WORD_BLOCK].to_pylist(), _cells(tiles)
    ):
        for total, column in zip(sums, vectors_by_block[block].reshape(width, -1)):
            np.add.at(total, rows, column.repeat(sizes) * values)
    return sums.T


def _word_sums(tiles: pa.Table, vectors: np.ndarray) -> pa.Table:
    """Compute one business block's per-word partial sums of the product with its ``vectors``."""
    columns = np.ascontiguousarray(vectors.T)
    sums = []
    for sizes, rows, values in _cells(tiles):
        starts = sizes.cumsum() - sizes
        sums.append(
            np.array(
                [
                    np.add.reduceat(column.take(rows) * values, starts)
                    for column in columns
                ]
            )
        )
    return _build_messages(tiles, sums, vectors)


def _build_messages(
    tiles: pa.Table, payloads: list[np.ndarray], vectors: np.ndarray
) -> pa.Table:
    """Build one message per tile, containing its payload and the Gram matrix of this block's ``vectors``.

    Every block sends to every block on the other side, so each receiver can sum these into the full Gram matrix.
    """
    gram = (vectors.T @ vectors).tobytes()
    return _build_tile_table(
        tiles,
        vectors=[payload.tobytes() for payload in payloads],
        gram=[gram] * len(tiles),
    )


def _serialize_vectors(
    routes: pa.Table, vectors: np.ndarray, explained: float
) -> pa.Table:
    block = routes[_WORD_BLOCK][:1]
    return pa.table(
        {
            _WORD_BLOCK: block,
            "vectors": [vectors.tobytes()],
            "share": [1.0],
            "explained": [explained],
        }
    )


def _weighted_vector_sum(rows: pa.Table, width: int) -> np.ndarray:
    return sum(
        map(np.multiply, rows["share"].to_pylist(), _unpack_arrays(rows, "vectors"))
    ).reshape(-1, width)


def _sum_gram_matrices(messages: pa.Table, width: int) -> np.ndarray:
    return sum(
        _unpack_arrays(messages.drop_columns("vectors").sort_by(_WORD_BLOCK), "gram")
    ).reshape(width, width)


def _build_tile_table(tiles: pa.Table, **columns) -> pa.Table:
    return pa.table(
        {
            _BUSINESS_BLOCK: tiles[_BUSINESS_BLOCK],
            _WORD_BLOCK: tiles[_WORD_BLOCK],
            **columns,
        }
    )


def _cells(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    rows = (
        indices.astype(np.intp) for indices in _unpack_arrays(tiles, "rows", np.int32)
    )
    return zip(
        _unpack_arrays(tiles, "sizes", np.int32), rows, _unpack_arrays(tiles, "values")
    )


def _unpack_arrays(
    table: pa.Table, column: str, dtype: type = np.float64
) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), dtype) for packed in table[column]]


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, width)


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
    )


def _pack_into_first_row(values: pa.Array, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays([0] + [len(values)] * n_rows, values)
