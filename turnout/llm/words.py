"""Vectorized whitespace tokenization and word hashing for batches of texts.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Trailing padding separates adjacent texts and keeps a 64-bit read of the last word in bounds.
_SPACE_PADDING = b" " * 8


@dataclass(frozen=True)
class Words:
    """A tokenized batch: text and word offsets into ``data``, and the word count of each text."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, treating null as empty."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        data, bounds = ragged.from_binary(
            pc.binary_join_element_wise(
                filled, _to_binary_scalar(b""), _to_binary_scalar(_SPACE_PADDING)
            )
        )
        offsets = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = offsets[::2].copy()
        return cls(
            data,
            bounds,
            starts,
            offsets[1::2] - starts,
            np.diff(np.searchsorted(starts, bounds)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self._load(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra_blocks)
        offsets = 8 * ragged.concat_ranges(1, n_extra_blocks)
        block_hashes = mix64(
            self._load(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
        )
        hashes[long_idx] += ragged.row_sums(
            mix64(block_hashes + offsets.view(np.uint64)), n_extra_blocks
        )
        return hashes

    def joined(self, word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``word_idx`` with single spaces, with ``counts`` words per row."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        words = ragged.to_binary(self.data, offsets).take(2 * word_idx)
        return pc.binary_join(ragged.to_lists(words, counts), _to_binary_scalar(b" "))

    def with_spacing(self, word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Rebuild each text from the words at ``word_idx``.

        Preserves the text's leading whitespace and the whitespace after each selected word.
        """
        offsets = np.sort(
            np.concatenate(
                [self.bounds, self.starts, self.bounds[1:] - len(_SPACE_PADDING)]
            )
        )
        leading_idx = ragged.lengths_to_offsets(self.counts + 2)[:-1]
        segment_idx = np.sort(
            np.append(leading_idx, word_idx + 2 * ragged.lengths_to_row_ids(counts) + 1)
        )
        segments = ragged.to_binary(self.data, offsets).take(segment_idx)
        return pc.binary_join(
            ragged.to_lists(segments, counts + 1), _to_binary_scalar(b"")
        )

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a uint64."""
        windows = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        return windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash for each sliding window of ``n`` words."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes).view(np.int64)


def _to_binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())
