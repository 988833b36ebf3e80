"""Compact SimHash sketches that filter out most dissimilar vector pairs (Charikar, 2002)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from turnout.llm import ragged

WORD_BITS = 64


@dataclass(frozen=True)
class SignSketch:
    """Encodes a vector as one sign bit per random hyperplane.

    Two vectors match if the Hamming distance between their sketches is at most ``max_distance``.
    """

    planes: np.ndarray
    max_distance: int

    @classmethod
    def design(
        cls, dimension: int, n_bits: int, cosine: float, miss_rate: float, seed: int
    ) -> "SignSketch":
        """Build a sketch with a false negative rate of at most ``miss_rate`` at similarity ``cosine``.

        Each hyperplane separates a pair with probability angle / pi, so the Hamming distance is binomial.
        """
        if n_bits < 1 or n_bits % WORD_BITS:
            raise ValueError(f"A sketch holds a positive multiple of {WORD_BITS} bits.")
        p_mismatch = math.acos(cosine) / math.pi
        distance_pmf = np.ones(1)
        for _ in range(n_bits):
            distance_pmf = np.convolve(distance_pmf, [1 - p_mismatch, p_mismatch])
        tail_size = np.count_nonzero(np.cumsum(distance_pmf[::-1]) <= miss_rate)
        return cls(
            np.random.default_rng([seed, n_bits]).normal(size=(dimension, n_bits)),
            n_bits - int(tail_size),
        )

    def of(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return the sketch of each row as packed bytes."""
        packed = np.packbits(unit_vectors @ self.planes > 0, axis=1)
        return ragged.to_binary(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        )

    def alike(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the (``left``, ``right``) pairs within ``max_distance``."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(
            self._words(left), self._words(right), strict=True
        ):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return distances <= self.max_distance

    def _words(self, sketches: pa.Array) -> np.ndarray:
        words = ragged.from_binary(sketches)[0].view(np.uint64)
        return words.reshape(-1, self.planes.shape[1] // WORD_BITS).T.copy()
