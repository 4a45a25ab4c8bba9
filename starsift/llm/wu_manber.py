"""Wu-Manber multi-pattern search (1994) over token IDs instead of characters."""

import numpy as np

from starsift.llm.words import mix64, concat_ranges

_MAX_BLOCK = 3
_SLOTS_PER_BLOCK = 8
# Words per lane. The text is split into lanes with one cursor each, all advanced in a single vectorized operation.
_LANE_WORDS = 128


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_MAX_BLOCK, (self.length + 1) // 2)
        self._slot_bits = (len(patterns) * _SLOTS_PER_BLOCK).bit_length() + 1

        # Shift table: the smallest shift that aligns the window's last block with the same block in any pattern.
        flat_patterns = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix_slots(flat_patterns, ends - shift)] = shift

        keys = self._bucket_keys(flat_patterns, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        ends = self._unshiftable_ends(tokens)
        keys = self._bucket_keys(tokens, ends)
        left = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - left
        starts = np.repeat(ends - self.length, counts)
        candidates = self._by_bucket[concat_ranges(left, counts)]
        is_match = (
            tokens[starts[:, None] + np.arange(self.length)]
            == self.patterns[candidates]
        ).all(axis=1)
        return starts[is_match], candidates[is_match]

    def _unshiftable_ends(self, tokens: np.ndarray) -> np.ndarray:
        """Return the end offsets of zero-shift windows, whose last block may match a pattern's suffix."""
        cursors = np.arange(self.length, len(tokens) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(tokens) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix_slots(tokens, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidate_ends)

    def _suffix_slots(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_runs(tokens, ends - self._block, self._block) >> np.uint64(
            64 - self._slot_bits
        )

    def _bucket_keys(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix and sort by prefix hash, so a common suffix costs only a binary search."""
        prefix_hashes = _hash_runs(
            tokens, ends - self.length, self.length - self._block
        )
        return self._suffix_slots(tokens, ends) << np.uint64(
            32
        ) | prefix_hashes >> np.uint64(32)


def _hash_runs(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + tokens[starts + offset])
    return hashes
