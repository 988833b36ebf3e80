"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016)."""

import math
from dataclasses import dataclass

import numpy as np

FILTERS_PER_CODE = 1.5
MAX_CAP_FRACTION = 1 / 64
MAX_SUBCODE_SIZE = 256
MIN_BLOCK_DIMENSION = 8
TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class ProductCode:
    """Filter directions that concatenate one codeword from each block's subcode, after a random rotation.

    A unit vector passes a filter if its inner product with the direction is at least ``height``. A vector
    outside every cap is assigned to the nearest filter; otherwise even its near-duplicates could not match it.
    ``subcodes`` is indexed by block, codeword and coordinate, and represents all codeword combinations.
    """

    rotation: np.ndarray
    subcodes: np.ndarray
    height: float

    @classmethod
    def draw(
        cls, dimension: int, cap_fraction: float, rng: np.random.Generator
    ) -> "ProductCode":
        """Sample a random code in which each cap covers ``cap_fraction`` of the sphere."""
        n_filters = FILTERS_PER_CODE / cap_fraction
        n_blocks = max(2, math.ceil(math.log(n_filters, MAX_SUBCODE_SIZE)))
        block_dim = max(math.ceil(dimension / n_blocks), MIN_BLOCK_DIMENSION)
        codewords = _l2_normalize(
            rng.normal(
                size=(n_blocks, math.ceil(n_filters ** (1 / n_blocks)), block_dim)
            )
        )
        rotation, _ = np.linalg.qr(rng.normal(size=(n_blocks * block_dim, dimension)))
        return cls(
            rotation,
            codewords / math.sqrt(n_blocks),
            _cap_height(n_blocks * block_dim, cap_fraction),
        )

    @property
    def n_filters(self) -> int:
        """The number of filter directions."""
        return self.subcodes.shape[1] ** len(self.subcodes)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching (row, filter) pairs without evaluating every filter.

        Directions are built block by block. A prefix is pruned as soon as it cannot reach ``height`` even
        with the best codewords of the remaining blocks, so every retained prefix yields a result.
        """
        n_blocks, n_codewords, block_dim = self.subcodes.shape
        subvectors = (self.rotation @ unit_vectors.T).reshape(
            n_blocks, block_dim, len(unit_vectors)
        )
        scores = (self.subcodes @ subvectors).swapaxes(1, 2)
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        for score_gaps in max_scores[:, :, None] - scores:
            prefix_idx, codeword_idx = np.nonzero(score_gaps[rows] <= slack[:, None])
            rows = rows[prefix_idx]
            filters = filters[prefix_idx] * n_codewords + codeword_idx
            slack = slack[prefix_idx] - score_gaps[rows, codeword_idx]
        return rows, filters


@dataclass(frozen=True)
class CapFilters:
    """A set of independent codes, sized so that similar vectors share a filter with high probability."""

    codes: tuple[ProductCode, ...]

    @classmethod
    def design(
        cls,
        dimension: int,
        cap_fraction: float,
        cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters that miss at most ``miss_rate`` of the pairs whose similarity is exactly ``cosine``.

        The codes are randomly rotated, so a pair's collision probability depends only on its angle.
        It is estimated from random pairs, and codes are added until the target miss rate is met.
        """
        rng = np.random.default_rng(seed)
        dimension = max(dimension, 2)
        anchors, orthogonal = _l2_normalize(
            rng.normal(size=(2, TRIAL_PAIRS, dimension))
        )
        orthogonal = _l2_normalize(
            orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        codes, estimated_miss_rate = [], 1.0
        while estimated_miss_rate > miss_rate:
            code = ProductCode.draw(dimension, min(cap_fraction, MAX_CAP_FRACTION), rng)
            match_keys = [
                filters * TRIAL_PAIRS + rows
                for rows, filters in map(code.decode, (anchors, neighbors))
            ]
            estimated_miss_rate *= 1 - len(
                np.unique(np.intersect1d(*match_keys) % TRIAL_PAIRS)
            ) / (TRIAL_PAIRS + 1)
            codes.append(code)
        return cls(tuple(codes))

    @property
    def dimension(self) -> int:
        """The length to which vectors are padded."""
        return self.codes[0].rotation.shape[1]

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching filter ids, flattened in row order, and the number of matches per row."""
        decoded = [code.decode(unit_vectors) for code in self.codes]
        rows = np.concatenate([rows for rows, _ in decoded])
        filters = np.concatenate(
            [
                local_ids * len(self.codes) + code_idx
                for code_idx, (_, local_ids) in enumerate(decoded)
            ]
        )
        return filters[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(unit_vectors)
        )


def _cap_height(dimension: int, cap_fraction: float) -> float:
    """Return the inner product threshold of a cap that covers ``cap_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 100_001)
    cap_areas = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(cap_areas, cap_fraction * cap_areas[-1])])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
