"""A wavelet tree with vectorized rank queries (Grossi, Gupta and Vitter, 2003)."""

from dataclasses import dataclass

import numpy as np

from turnout.llm import ragged


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = ragged.lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the packed bits and the cumulative popcounts."""
        return self._words.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )


@dataclass(frozen=True)
class _Level:
    """All nodes at one depth of the tree, with their bit vectors concatenated.

    A node routes symbols >= ``middle`` to its right child. ``shift`` and ``child`` have one entry
    per branch, with all left branches first. ``shift`` is the offset that converts a rank to a
    position in the next level, and ``child`` is the child node's index, or -1 for a leaf.
    """

    bits: BitVector
    middle: np.ndarray
    shift: np.ndarray
    child: np.ndarray


class WaveletTree:
    """A sequence over a dense alphabet (0, 1, ... all occur), stored in space close to its entropy.

    Nodes are balanced by occurrence count rather than alphabet size, so frequent symbols are
    closer to the root and take fewer bits.
    """

    def __init__(self, symbols: np.ndarray):
        offsets = ragged.lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        self._levels = []
        while len(low):
            middle = np.searchsorted(offsets, (offsets[low] + offsets[high]) // 2).clip(
                low + 1, high - 1
            )
            is_right = symbols >= np.repeat(
                middle.astype(symbols.dtype), offsets[high] - offsets[low]
            )
            low = np.append(low, middle)
            high = np.append(middle, high)
            sizes, is_internal = offsets[high] - offsets[low], high - low > 1
            starts = np.where(
                is_internal,
                ragged.lengths_to_offsets(sizes * is_internal)[:-1],
                offsets[low],
            )
            ranks = np.concatenate(
                [ragged.lengths_to_offsets(side)[:-1] for side in np.split(sizes, 2)]
            )
            child = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                _Level(BitVector(is_right), middle, starts - ranks, child)
            )
            symbols = np.append(
                symbols.compress(~is_right), symbols.compress(is_right)
            )[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the encoded sequence, excluding the tree structure."""
        return sum(level.bits.n_bytes for level in self._levels)

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's rank at its positions plus the total count of smaller symbols (LF mapping).

        ``positions`` has one column per symbol.
        """
        result = np.empty_like(positions)
        pending = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            is_right = symbols >= level.middle.take(node)
            branch = node + is_right * len(level.middle)
            rank1 = level.bits.rank(positions)
            rank0 = positions - rank1
            positions = rank0 + is_right * (rank1 - rank0) + level.shift.take(branch)
            node = level.child.take(branch)
            if len(leaf_idx := np.flatnonzero(node < 0)):
                result[:, pending.take(leaf_idx)] = positions.take(leaf_idx, axis=1)
                internal_idx = np.flatnonzero(node >= 0)
                pending = pending.take(internal_idx)
                symbols = symbols.take(internal_idx)
                node = node.take(internal_idx)
                positions = positions.take(internal_idx, axis=1)
            if not len(pending):
                break
        return result
