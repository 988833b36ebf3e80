"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import math
from dataclasses import dataclass

import numpy as np

MIN_WIDTH = 32
HADAMARD_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables that hash a unit vector to its nearest signed axes after pseudo-random rotations.

    Each table has one rotation per entry of ``axes``, which gives the number of rotated coordinates
    to use. ``signs`` holds the random signs, indexed by table, rotation, round and coordinate.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, n_buckets: float, n_tables: int, seed: int
    ) -> "CrossPolytopeTables":
        """Sample tables with one full cross-polytope plus enough extra axes to reach ``n_buckets``."""
        width = max(1 << (dimension - 1).bit_length(), MIN_WIDTH)
        axes = [width]
        while (
            remaining_factor := n_buckets / math.prod(2 * count for count in axes)
        ) > 1:
            axes.append(min(width, math.ceil(remaining_factor / 2)))
        shape = (n_tables, len(axes), HADAMARD_ROUNDS, width)
        return cls(np.random.default_rng(seed).choice([-1.0, 1.0], shape), tuple(axes))

    @property
    def width(self) -> int:
        """The padded vector dimension, a power of two."""
        return self.signs.shape[-1]

    @property
    def n_buckets(self) -> int:
        """The number of buckets per table."""
        return math.prod(2 * count for count in self.axes)

    def buckets(self, unit_vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return each vector's bucket in each table, followed by those most likely to hold its neighbours."""
        buckets_by_table = [
            self._probe(unit_vectors, table, n_probes)
            for table in range(len(self.signs))
        ]
        return np.stack(buckets_by_table, axis=1)

    def _probe(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` lowest-cost buckets in one table.

        A vertex's cost is its squared score gap to the nearest vertex. A bucket's cost is the sum over its vertices.
        """
        buckets, costs = np.full((len(unit_vectors), 1), table), np.zeros(
            (len(unit_vectors), 1)
        )
        for signs, n_axes in zip(self.signs[table], self.axes, strict=True):
            rotated = pseudo_rotate(unit_vectors, signs)[:, :n_axes]
            scores = np.hstack([rotated, -rotated])
            vertex_costs = (scores.max(axis=1, keepdims=True) - scores) ** 2
            vertices = _lowest_cost_indices(vertex_costs, n_probes)
            vertex_costs = np.take_along_axis(vertex_costs, vertices, axis=1)
            # Prune candidates: the pair with 1-based ranks (i, j) costs at least as much as i * j - 1 others.
            ranks = [
                np.arange(1, candidates.shape[1] + 1)
                for candidates in (buckets, vertices)
            ]
            i, j = np.nonzero(np.outer(*ranks) <= n_probes)
            buckets, costs = (
                buckets[:, i] * 2 * n_axes + vertices[:, j],
                costs[:, i] + vertex_costs[:, j],
            )
            best = _lowest_cost_indices(costs, n_probes)
            buckets, costs = (
                np.take_along_axis(values, best, axis=1) for values in (buckets, costs)
            )
        return buckets


def pseudo_rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply the fast Hadamard transform, once for each row of ``signs``."""
    width = signs.shape[1]
    columns = np.ascontiguousarray(vectors.T)
    for round_signs in signs:
        columns = columns * (round_signs / math.sqrt(width))[:, None]
        for level in range(width.bit_length() - 1):
            upper, lower = columns.reshape(width >> level + 1, 2, -1).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns.T


def _lowest_cost_indices(costs: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return costs.argmin(axis=1, keepdims=True)
    return np.argsort(costs, axis=1, kind="stable")[:, :k]
