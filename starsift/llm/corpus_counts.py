"""Count n-grams across a corpus and join the counts back to each document's n-grams.

This is equivalent to ``SUM(n) ... GROUP BY ngram`` joined to the exploded n-grams. With one Spark row per n-gram,
the row overhead is several times the size of the data. Documents are therefore batched into blocks, and one row
holds all the n-grams of a block that belong to one shard of the count table:

1. Each block pre-aggregates its n-grams and assigns them to shards by hash, so an n-gram is shuffled only once
   per block, regardless of its frequency.
2. Each shard sums the partial counts, joins the totals to the n-grams it received, and returns them in each
   block's original order.
3. The totals are cogrouped with their source block.

Every document is counted. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.words import iter_chunk_slices, sort_hashes
from starsift.sources.scratch import dropping_shuffle_files, materialize_and_measure

# Target bytes of text per block. Each count table shard receives about as many n-grams as one block holds.
BLOCK_BYTES = 4 << 20
_MIN_BYTES_PER_SHARD = 64 << 10

# Maps a block's rows to its sorted distinct n-gram hashes and their partial counts.
LocalCounts = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class JoinedCounts:
    """Corpus-wide n-gram ``counts`` for each ``block`` and ``shard``, plus the total of the count table."""

    rows: DataFrame
    total: int


@dataclass(frozen=True)
class Blocks:
    """Documents materialized as compressed blocks, so every pass sees the same rows, even after a retry."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Materialize all columns of ``docs`` as blocks. Requires a ``text`` column."""
        serialized_df = docs.mapInArrow(
            partial(_serialize_blocks, BLOCK_BYTES), "n_bytes bigint, documents binary"
        )
        blocks_df, metrics = materialize_and_measure(
            serialized_df.withColumn("block", F.monotonically_increasing_id()),
            n_bytes=F.zeroifnull(F.sum("n_bytes")),
        )
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_balanced_shards = min(
            4 * n_partitions, metrics["n_bytes"] // _MIN_BYTES_PER_SHARD
        )
        return cls(
            blocks_df,
            max(1, n_balanced_shards, math.ceil(metrics["n_bytes"] / BLOCK_BYTES)),
        )

    def count(self, local_counts: LocalCounts) -> JoinedCounts:
        """Build one count table and join it to the n-grams of all blocks."""
        partial_counts_df = self.rows.mapInArrow(
            partial(_shard_local_counts, local_counts, self.n_shards),
            "block bigint, shard bigint, ngrams array<bigint>, counts array<bigint>",
        )
        joined_df = partial_counts_df.groupBy("shard").applyInArrow(
            _count_and_join,
            "block bigint, shard bigint, counts array<bigint>, added bigint",
        )
        with dropping_shuffle_files(self.rows.sparkSession):
            counts_df, metrics = materialize_and_measure(
                joined_df, total=F.zeroifnull(F.sum("added"))
            )
        return JoinedCounts(counts_df, **metrics)

    def map_with_counts(
        self,
        tables: Sequence[JoinedCounts],
        func: Callable[[pa.Table, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and the corpus counts of its sorted n-grams (one array per table)."""
        tagged_dfs = (
            table.rows.withColumn("table", F.lit(i)) for i, table in enumerate(tables)
        )
        cogrouped = self.rows.groupBy("block").cogroup(
            reduce(DataFrame.union, tagged_dfs).groupBy("block")
        )
        n_tables = len(tables)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            counts = [
                block_counts.filter(pc.field("table") == i).sort_by("shard")["counts"]
                for i in range(n_tables)
            ]
            result = func(
                _deserialize_block(block["documents"][0]),
                [pc.list_flatten(part).to_numpy() for part in counts],
            )
            return result.cast(arrow_schema)

        return cogrouped.applyInArrow(process_block, schema)


def _serialize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch[chunk])
            yield pa.record_batch(
                {
                    "n_bytes": [batch[chunk].nbytes],
                    "documents": [sink.getvalue().to_pybytes()],
                }
            )


def _deserialize_block(documents: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        documents.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _shard_local_counts(
    local_counts: LocalCounts, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, documents in zip(batch["block"].to_pylist(), batch["documents"]):
            ngrams, counts = local_counts(_deserialize_block(documents))
            # Range-partition the hashes, so results in shard order align with the sorted n-grams.
            shard_ids = (
                (ngrams >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
            ).astype(np.int64)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            offsets = np.append(starts, len(ngrams)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": np.full(len(starts), block_id),
                    "shard": shard_ids[starts],
                    "ngrams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int64)
                    ),
                }
            )


def _count_and_join(sent: pa.Table) -> pa.Table:
    partial_counts = pc.list_flatten(sent["counts"]).to_numpy()
    order, is_group_start = sort_hashes(
        pc.list_flatten(sent["ngrams"]).to_numpy().view(np.uint64)
    )
    group_ids = np.cumsum(is_group_start)
    count_table = np.bincount(group_ids, partial_counts[order])
    corpus_counts = np.empty_like(partial_counts)
    corpus_counts[order] = count_table[group_ids]
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(sent["ngrams"]).to_numpy())
    ).astype(np.int32)
    return pa.table(
        {
            "block": sent["block"],
            "shard": sent["shard"],
            "counts": pa.ListArray.from_arrays(offsets, corpus_counts),
            "added": np.add.reduceat(partial_counts, offsets[:-1]),
        }
    )
