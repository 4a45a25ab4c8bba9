"""Detect corpus passages that overlap with a benchmark, to keep test data from leaking into training data."""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.documents import PLAIN_WORD
from starsift.llm.words import Words, as_bytes, iter_chunk_slices
from starsift.llm.wu_manber import WuManber
from starsift.sources.scratch import materialize, release

# Bytes of benchmark text to match per pass. The index uses about 20x this much memory on each worker.
BENCHMARK_BYTES_PER_PASS = 8 << 20

_FOUND = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "items": pa.list_(pa.string()),
    }
)
_FOUND_TYPE = "struct<n_words: bigint, hit_words: array<int>, items: array<string>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` to ``docs``, replacing any existing columns with those names.

    Texts are tokenized with ``PLAIN_WORD``. Each n-gram of ``window`` words in a ``benchmark`` item is a pattern,
    and a shorter item is a single pattern. ``hit_words`` holds the zero-based positions of the document's words
    covered by any match. ``items`` holds the distinct ``item_id`` values of the matched patterns, as sorted strings.

    Null texts have no words, items without words never match, and a null ``item_id`` becomes an empty string. Rows
    are scanned independently, so IDs may be null or duplicated, and the corpus is never shuffled. A benchmark larger
    than :data:`BENCHMARK_BYTES_PER_PASS` is split into shards, each requiring one pass over the corpus.
    """
    row = F.col("row")
    for name in _FOUND.names:
        row = row.withField(name, F.col("found")[name])
    return _search(docs, benchmark, window).select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` finds no matches."""
    return (
        _search(docs, benchmark, window)
        .filter(F.size("found.hit_words") == 0)
        .select("row.*")
    )


class BenchmarkIndex:
    """Index of benchmark patterns, with one Wu-Manber matcher per length so short items don't limit all shifts."""

    def __init__(self, item_ids: Sequence[str], texts: Sequence[bytes], window: int):
        words = Words.split(texts, PLAIN_WORD)
        self._item_ids = item_ids
        self._vocabulary = words.strings().unique()
        token_ids = self._numbers(words)
        item_indices = words.owners()
        lengths = np.minimum(words.counts, window)[item_indices]
        is_pattern_start = words.positions() + lengths <= words.counts[item_indices]

        self._searches: list[tuple[WuManber, pa.ListArray]] = []
        for length in np.unique(lengths):
            starts = np.flatnonzero(is_pattern_start & (lengths == length))
            ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
            patterns, pattern_ids, pattern_counts = np.unique(
                ngrams, axis=0, return_inverse=True, return_counts=True
            )
            items_by_pattern = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(pattern_counts)),
                item_indices[starts][np.argsort(pattern_ids)],
            )
            self._searches.append((WuManber(patterns), items_by_pattern))

    def scan(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Match each text against the index and return its ``n_words``, ``hit_words`` and ``items``."""
        words = Words.split(texts, PLAIN_WORD)
        token_ids = self._numbers(words)
        doc_ends = np.cumsum(words.counts)
        is_hit = np.zeros(len(token_ids), bool)
        item_ids_by_doc: dict[int, set[str]] = defaultdict(set)
        for matcher, items_by_pattern in self._searches:
            starts, pattern_ids = matcher.search(token_ids)
            doc_indices = np.searchsorted(doc_ends, starts, side="right")
            is_within_doc = starts + matcher.length <= doc_ends[doc_indices]
            starts = starts[is_within_doc]
            pattern_ids = pattern_ids[is_within_doc]
            doc_indices = doc_indices[is_within_doc]
            is_hit[starts[:, None] + np.arange(matcher.length)] = True
            for doc_index in np.unique(doc_indices):
                matched_items = (
                    items_by_pattern.take(
                        np.unique(pattern_ids[doc_indices == doc_index])
                    )
                    .flatten()
                    .unique()
                )
                item_ids_by_doc[doc_index].update(
                    self._item_ids[i] for i in matched_items.to_pylist()
                )

        rows = [
            {"n_words": n_words, "hit_words": [], "items": []}
            for n_words in words.counts.tolist()
        ]
        for doc_index, item_ids in item_ids_by_doc.items():
            doc_hit_mask = is_hit[
                doc_ends[doc_index] - words.counts[doc_index] : doc_ends[doc_index]
            ]
            rows[doc_index].update(
                hit_words=np.flatnonzero(doc_hit_mask).tolist(), items=sorted(item_ids)
            )
        return pa.array(rows, _FOUND)

    def _numbers(self, words: Words) -> np.ndarray:
        """Encode words as benchmark vocabulary IDs. Out-of-vocabulary words share an ID that no pattern uses."""
        token_ids = pc.index_in(words.strings(), value_set=self._vocabulary)
        return token_ids.fill_null(len(self._vocabulary)).to_numpy().astype(np.uint32)


def _search(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return each input row as a ``row`` struct, with its match results in ``found``."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length("item_id") + F.octet_length("text"))).first()[0]
        or 0
    )
    n_passes = max(1, math.ceil(n_bytes / BENCHMARK_BYTES_PER_PASS))

    def match_shard(shard_id: int, text_col: str) -> Column:
        shard = items.filter(
            F.isnotnull("text")
            & (F.pmod(F.xxhash64("item_id", "text"), n_passes) == shard_id)
        ).toArrow()
        return _make_scan_function(
            BenchmarkIndex(
                shard["item_id"].to_pylist(), as_bytes(shard["text"]), window
            )
        )(text_col)

    result_df = checkpoint_df = docs.select(
        F.struct("*").alias("row"), match_shard(0, "text").alias("found")
    )
    for shard_id in range(1, n_passes):
        previous_df = checkpoint_df
        checkpoint_df = materialize(result_df)
        release(previous_df)
        matches = F.col("found")
        for name in ("hit_words", "items"):
            matches = matches.withField(
                name, F.sort_array(F.array_union(f"found.{name}", f"more.{name}"))
            )
        result_df = checkpoint_df.withColumn(
            "more", match_shard(shard_id, "row.text")
        ).select("row", matches.alias("found"))
    return result_df


def _make_scan_function(index: BenchmarkIndex):
    """Build an Arrow UDF that captures ``index`` in its closure.

    Spark broadcasts large closures automatically, and unlike broadcast variables they include class definitions.
    """

    @F.arrow_udf(_FOUND_TYPE)
    def scan_for_benchmark(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.scan(as_bytes(texts[chunk])) for chunk in iter_chunk_slices(texts)]
        )

    return scan_for_benchmark
