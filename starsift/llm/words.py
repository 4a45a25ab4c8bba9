"""Vectorized tokenization and hashing of text batches within a task, without a Python object per word."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limits the size of a task's working arrays, regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

_EIGHT_SPACES = np.uint64(0x2020202020202020)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# Small enough for each step's arrays to fit in the CPU cache.
_WORDS_PER_STEP = 12_000
# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], char_class: str) -> "Words":
        """Lowercase A-Z and tokenize into runs of the regex ``char_class``, which may exclude only ASCII characters."""
        data = b"\n".join([b"", *texts, b"\n" * 8]).lower()
        byte_table = bytes(
            re.fullmatch(char_class, chr(byte)) is not None for byte in range(256)
        )
        is_word_byte = np.frombuffer(data.translate(byte_table), bool)
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, text_starts)))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def ngram_hashes(self, max_n: int) -> np.ndarray:
        """Hash the n-gram ending at each word for n from 1 to ``max_n``, truncating at the start of each text."""
        hashes = np.empty((max_n, len(self.starts)), np.uint64)
        has_previous_word = self.positions() > 0
        for start in range(0, len(self.starts), _WORDS_PER_STEP):
            overlap = min(start, max_n - 1)
            batch = slice(start - overlap, start + _WORDS_PER_STEP)
            ngrams = unigrams = self._hashes(self.starts[batch], self.ends[batch])
            for n in range(max_n):
                if n:
                    ngrams = mix64(
                        np.roll(ngrams, 1) * has_previous_word[batch] * _GOLDEN
                        + unigrams
                    )
                hashes[n, start : batch.stop] = ngrams[overlap:]
        return hashes

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each given word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts

        def read_block(word_indices, offset: int) -> np.ndarray:
            # Words never contain spaces, so only padding bytes are zero after this XOR.
            raw = uint64_view[starts[word_indices] + offset] ^ _EIGHT_SPACES
            return raw & _LOW_BYTE_MASKS.take(
                lengths[word_indices] - offset, mode="clip"
            )

        hashes = mix64(read_block(slice(None), 0))
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining] = mix64(hashes[remaining] ^ read_block(remaining, offset))
            remaining = remaining[lengths[remaining] > offset + 8]
        for index in remaining:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : ends[index]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned hashes and a mask of where each run of equal sorted hashes starts.

    Sorting values is ten times as fast as argsort, so each hash's lowest bits are replaced with its index.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, is_run_start(sorted_hashes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(np.ones(min(len(values), 1), bool), values[1:] != values[:-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a column into chunks of whole texts, each exceeding ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
