"""Joint dictionary encoding of binned features, to reduce the number of columns scanned per pass.

Features with few distinct combinations, such as the encodings of one state or the parts of one date,
share a code. Rows are aggregated by code, and the much smaller result is expanded into per-bin histograms.
Rows are assigned to nodes with bitmasks (Lucchese et al., 2015), so lookup time is independent of depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from turnout.learners.binning import ranked
from turnout.operators.arrays import Columns, downcast_counts, take_unchecked

# Maximum joint cardinality of a group of features that share a code. Does not affect results.
MAX_JOINT_CODES = 256

MASK_BITS = 64

# Maximum number of code combinations for two groups to share one lookup table.
MAX_PAIRED_CODES = 1 << 15

# Rows per chunk, sized to fit in the CPU cache.
STRETCH_ROWS = 1 << 14


def to_bitmasks(membership: np.ndarray) -> np.ndarray:
    """Pack a node-by-bin ``membership`` matrix into one bit per node, with a row of masks per ``MASK_BITS`` nodes."""
    bits = np.zeros(
        (membership.shape[1], len(membership) + -len(membership) % MASK_BITS), bool
    )
    bits[:, : len(membership)] = membership.T
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").T.copy()


def intersect_bitmasks(
    tables: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    """Look up each row's codes in ``tables`` and return the bitwise AND of the masks."""
    result = take_unchecked(tables[0], codes[0])
    for table, code in zip(tables[1:], codes[1:], strict=True):
        result &= take_unchecked(table, code)
    return result


def bit_indices(bits: np.ndarray) -> np.ndarray:
    """Return the index of each entry's single set bit, or the dtype's bit width if none is set."""
    return np.bitwise_count(bits - bits.dtype.type(1))


@dataclass(frozen=True)
class EncodedRows:
    """Dictionary-encoded rows. Each feature group has per-row ``codes`` and a feature-by-code ``bins`` matrix."""

    codes: Sequence[np.ndarray]
    bins: Sequence[np.ndarray]

    @classmethod
    def of(cls, bins: np.ndarray) -> EncodedRows:
        """Encode a bin matrix that has one row per feature."""
        groups = []
        for uniques, code in map(ranked, bins):
            if groups:
                prev_code, prev_bins = groups[-1]
                pairs, joint = ranked(prev_code.astype(np.int64) * len(uniques) + code)
                if len(pairs) <= MAX_JOINT_CODES:
                    groups[-1] = joint, np.vstack(
                        [
                            prev_bins[:, pairs // len(uniques)],
                            uniques[pairs % len(uniques)],
                        ]
                    )
                    continue
            groups.append((code, uniques[None]))
        return cls(*zip(*groups, strict=True))

    @classmethod
    def load(cls, arrays: Columns) -> EncodedRows:
        """Deserialize encoded rows from the output of ``arrays()``."""
        codes = arrays["codes"]
        return cls(codes, [arrays[f"bins_{group}"] for group in range(len(codes))])

    def arrays(self) -> Columns:
        """Serialize the encoded rows as named arrays."""
        return {
            "codes": np.array(self.codes),
            **{f"bins_{group}": bins for group, bins in enumerate(self.bins)},
        }

    def tables(self, masks: np.ndarray) -> list[np.ndarray]:
        """Build each group's lookup table from code to candidate-node bitmask, given one row of masks."""
        return [
            np.bitwise_and.reduce(take_unchecked(masks, bins)) for bins in self.bins
        ]

    def bits(self, masks: np.ndarray) -> np.ndarray:
        """Return the bit of the node containing each row, or 0 if no node in this row of masks matches."""
        lookups = self.tables(masks)
        tables = [
            lookups[i] if j is None else lookups[j][:, None] & lookups[i]
            for i, j in self._pairs
        ]
        chunks = (
            slice(start, start + STRETCH_ROWS)
            for start in range(0, len(self.codes[0]), STRETCH_ROWS)
        )
        return np.concatenate(
            [
                intersect_bitmasks(tables, [code[chunk] for code in self._paired])
                for chunk in chunks
            ]
        )

    def add_to(
        self,
        sums: np.ndarray,
        codes: Sequence[np.ndarray],
        node: np.ndarray,
        stats: Sequence,
    ) -> None:
        """Accumulate the ``stats`` of rows with these ``codes`` into ``sums`` by statistic, ``node`` and bin."""
        self.spread(sums, self.by_code(codes, node, sums.shape[1], stats))

    def by_code(
        self,
        codes: Sequence[np.ndarray],
        node: np.ndarray,
        n_nodes: int,
        stats: Sequence,
    ) -> list:
        """Sum the per-row ``stats`` by statistic, ``node`` and code for each feature group."""
        sums = []
        for code, bins in zip(codes, self.bins, strict=True):
            flat_index = node * bins.shape[1] + code if n_nodes > 1 else code
            sums.append(
                np.array(
                    [
                        np.bincount(flat_index, stat, n_nodes * bins.shape[1])
                        for stat in stats
                    ]
                )
            )
        return sums

    def spread(self, sums: np.ndarray, code_sums: Sequence[np.ndarray]) -> None:
        """Expand ``code_sums`` to bins and accumulate them into ``sums`` by statistic, node and bin."""
        for group_sums, (bins, indicator) in zip(code_sums, self._spreads, strict=True):
            bin_sums = (
                group_sums
                if indicator is None
                else group_sums.reshape(-1, len(indicator)) @ indicator
            )
            sums[:, :, bins] += bin_sums.reshape(*sums.shape[:2], -1)

    @cached_property
    def _pairs(self) -> list[tuple[int, int | None]]:
        """Group index pairs, matching highest with lowest cardinality where the combined table stays small."""
        sizes = [bins.shape[1] for bins in self.bins]
        max_size = min(MAX_PAIRED_CODES, len(self.codes[0]))
        unpaired, pairs = np.argsort(sizes).tolist(), []
        while unpaired:
            i = unpaired.pop()
            pairs.append(
                (
                    i,
                    (
                        unpaired.pop(0)
                        if unpaired and sizes[i] * sizes[unpaired[0]] <= max_size
                        else None
                    ),
                )
            )
        return pairs

    @cached_property
    def _paired(self) -> list[np.ndarray]:
        """Each row's combined code for each pair of groups."""
        codes = self.codes
        sizes = np.array([bins.shape[1] for bins in self.bins], np.int32)
        return [
            codes[i] if j is None else downcast_counts(codes[j] * sizes[i] + codes[i])
            for i, j in self._pairs
        ]

    @cached_property
    def _spreads(self) -> list[tuple[np.ndarray | slice, np.ndarray | None]]:
        """Each group's bins and, for multi-feature groups, a code-to-bin indicator matrix."""
        mappings = []
        for group_bins in self.bins:
            if len(group_bins) == 1:
                bins, indicator = group_bins[0], None
            else:
                bins, inverse = np.unique(group_bins, return_inverse=True)
                indicator = np.zeros((group_bins.shape[1], len(bins)))
                indicator[
                    np.arange(group_bins.shape[1]), inverse.reshape(group_bins.shape)
                ] = 1
            mappings.append(
                (
                    (
                        slice(bins[0], bins[-1] + 1)
                        if bins[-1] - bins[0] < len(bins)
                        else bins
                    ),
                    indicator,
                )
            )
        return mappings
