"""Multiprobe cross-polytope LSH (Andoni et al., 2015) for vectors within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SIGN_FLIPS = 3
# Lower dimensions yield too few distinct pseudo-rotations.
_MIN_WIDTH = 16


@dataclass(frozen=True)
class CrossPolytopes:
    """Cross-polytope hash functions for multiple LSH tables.

    Each polytope rotates a vector and hashes it to the nearest signed axis among its first ``n_axes`` axes. A cell
    (hash bucket) combines the hashes of all polytopes in a table. Cell IDs are unique across tables.
    """

    signs: np.ndarray
    n_axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, min_cells: float, seed: int
    ) -> "CrossPolytopes":
        """Sample hash functions with one full polytope per table, plus enough extra axes to reach ``min_cells``."""
        width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        n_axes = [width]
        while (n_cells := math.prod(2 * n for n in n_axes)) < min_cells:
            n_axes.append(min(width, math.ceil(min_cells / n_cells / 2)))
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (n_tables, len(n_axes), _SIGN_FLIPS, width)
        )
        return cls(signs, tuple(n_axes))

    @property
    def cells_per_table(self) -> int:
        """The number of cells per table, which is also the probe count for an exhaustive search."""
        return math.prod(2 * n for n in self.n_axes)

    def cells(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return each vector's own cell followed by the next nearest cells, with shape (vectors, tables, probes)."""
        cells_by_table = []
        for table_id, table_signs in enumerate(self.signs):
            cells = np.full((len(vectors), 1), table_id)
            costs = np.zeros((len(vectors), 1))
            for gaps in self._squared_gaps(vectors, table_signs):
                # Costs are additive, so only the lowest-cost prefixes need to be extended.
                costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(vectors), -1)
                best = (
                    costs.argmin(axis=1)[:, None]
                    if n_probes == 1
                    else costs.argsort(kind="stable")[:, :n_probes]
                )
                cells = (
                    np.take_along_axis(cells, best // gaps.shape[1], 1) * gaps.shape[1]
                    + best % gaps.shape[1]
                )
                costs = np.take_along_axis(costs, best, 1)
            cells_by_table.append(cells)
        return np.stack(cells_by_table, axis=1)

    def _squared_gaps(
        self, vectors: np.ndarray, table_signs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per polytope, the squared gap between each signed axis projection and the largest projection."""
        padded = np.pad(
            vectors, [(0, 0), (0, table_signs.shape[-1] - vectors.shape[1])]
        )
        for sign_flips, n_axes in zip(table_signs, self.n_axes):
            rotated = padded
            for signs in sign_flips:
                rotated = hadamard(rotated * signs)
            projections = np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])
            yield (projections.max(axis=1, keepdims=True) - projections) ** 2


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each row. The row length must be a power of two."""
    n_vectors, width = vectors.shape
    columns = vectors.T.copy()
    for level in range(width.bit_length() - 1):
        low, high = columns.reshape(-1, 2, n_vectors << level).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
    return columns.T / math.sqrt(width)
