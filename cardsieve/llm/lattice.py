"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice.

E8 is the best known quantiser in eight dimensions, so its cells split fewer close pairs than cubes
of the same volume (Jégou et al., "Query adaptative locality sensitive hashing", 2008).
"""

from dataclasses import dataclass, field
from itertools import product

import numpy as np

from cardsieve.llm.text import mix

TABLE_BITS = 8

# The 240 shortest vectors of E8: the offsets from a cell to every cell that shares a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer = _nearest_even_points(points)
    half_integer = _nearest_even_points(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH whose hash ``tables`` each randomly project onto several ``lattices``.

    A vector has a home cell in every table and also ``probes`` the nearest neighbouring cells.
    ``spread`` scales the projections: it is the per-coordinate difference between two vectors at
    the similarity threshold. With the defaults, over 99% of such pairs collide, against about 1 in
    100,000 unrelated pairs. Beyond a billion vectors, add a lattice and double the tables.
    """

    tables: int = 12
    lattices: int = 3
    probes: int = 7
    spread: float = 0.15
    seed: int = 0
    _drawn: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def cells(
        self, unit_vectors: np.ndarray, min_cosine: float, table: int
    ) -> np.ndarray:
        """Return each vector's bucket keys in one table: its home cell, then its probed cells.

        The low ``TABLE_BITS`` of a key hold the table index. All sums use fixed-point values that
        doubles represent exactly, so the keys are deterministic across batches and machines.
        """
        num_vectors, dimensions = unit_vectors.shape
        projection, shift, salts = self._randomness(dimensions, table)
        scale = self.spread / max(np.sqrt(2 - 2 * min_cosine), 0.01)
        points = (
            np.rint(np.rint(unit_vectors * 2**16) @ projection * scale + shift) / 2**24
        )
        home_cells = nearest_e8_points(points.reshape(-1, 8))
        home_keys = (2 * home_cells).astype(np.int64).reshape(
            num_vectors, -1
        ) @ salts.ravel()

        probe_scores = ((points.reshape(-1, 8) - home_cells) @ ROOTS.T).reshape(
            num_vectors, -1
        )
        probe_scores += np.arange(probe_scores.shape[1]) / 2**40
        nearest = np.argpartition(-probe_scores, self.probes, axis=1)[:, : self.probes]
        key_offsets = (salts @ (2 * ROOTS.T).astype(np.int64)).ravel()[nearest]
        keys = (
            np.column_stack([home_keys, home_keys[:, None] + key_offsets]) + dimensions
        )
        return (mix(keys) << TABLE_BITS | table).view(np.int64)

    def _randomness(self, dimensions: int, table: int) -> tuple[np.ndarray, ...]:
        if (dimensions, table) not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions, table])
            self._drawn[dimensions, table] = (
                np.rint(rng.standard_normal((dimensions, 8 * self.lattices)) * 2**8),
                rng.integers(2**25, size=8 * self.lattices),
                rng.integers(2**63, size=(self.lattices, 8)),
            )
        return self._drawn[dimensions, table]


def _nearest_even_points(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integer points with an even sum, fixing parity at the lowest cost."""
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    max_error_idx = odd_rows, np.abs(points - nearest)[odd_rows].argmax(axis=1)
    nearest[max_error_idx] += np.where(
        points[max_error_idx] >= nearest[max_error_idx], 1, -1
    )
    return nearest
