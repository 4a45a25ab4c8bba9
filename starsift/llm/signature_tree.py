"""Set similarity join within a single task, using a simultaneous traversal of two signature trees."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 4
# Number of 64-bit bitmap words compared per batch.
_WORDS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class Level:
    """One level of a signature tree. Each node stores the OR of its descendant sets' bitmaps and their size range.

    The children of node ``i`` start at index ``i * FAN_OUT`` in the level below. Each leaf is a single set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        """Build the parent level."""
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def token_bitmaps(tokens: np.ndarray, set_idx: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one bitmap per set. Each token in two or more sets gets its own bit, so overlap counts are exact."""
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    has_bit = token_counts > 1
    is_shared = has_bit[token_idx]
    bits = (np.cumsum(has_bit) - 1)[token_idx[is_shared]]
    bitmaps = np.zeros((n_sets, has_bit.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_idx[is_shared], bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def common_bits(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[a[i]]`` and ``right[b[i]]`` for each ``i``."""
    counts = np.zeros(len(a), np.int64)
    batch_size = max(1, _WORDS_PER_STEP // left.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[a[batch]] & right[b[batch]]).sum(axis=1)
    return counts


def similar_pairs(
    left: Level, right: Level, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (left, right) leaf pairs whose Jaccard similarity is at least ``threshold``.

    In a self-join (``left is right``), each pair is returned once and self-pairs are excluded.
    """
    a = b = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_nodes, right_nodes in reversed(list(_iter_level_pairs(left, right))):
        a = (a[:, None] * FAN_OUT + left_child).ravel()
        b = (b[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (
            (a < len(left_nodes))
            & (b < len(right_nodes))
            & ((a <= b) | (left is not right))
        )
        a, b = _prune_node_pairs(
            left_nodes, right_nodes, a[is_valid], b[is_valid], threshold
        )
    return (a[a != b], b[a != b]) if left is right else (a, b)


def _iter_level_pairs(left: Level, right: Level) -> Iterator[tuple[Level, Level]]:
    """Yield the corresponding levels of both trees, from the leaves up to the children of the roots."""
    yield left, right
    while max(len(left), len(right)) > FAN_OUT:
        left, right = left.parents(), right.parents()
        yield left, right


def _prune_node_pairs(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Prune node pairs whose overlap upper bound is below the minimum overlap required to reach ``threshold``."""
    min_size_sums = left.smallest[a] + right.smallest[b]
    min_overlap = -(
        -min_size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    passes_size_filter = np.minimum(left.largest[a], right.largest[b]) >= min_overlap
    a = a[passes_size_filter]
    b = b[passes_size_filter]
    passes_overlap_filter = (
        common_bits(left.bitmaps, right.bitmaps, a, b)
        >= min_overlap[passes_size_filter]
    )
    return a[passes_overlap_filter], b[passes_overlap_filter]
