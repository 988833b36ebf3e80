"""Feature binning for histogram-based tree training, with one bin per distinct value of each feature."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.arrays import downcast_counts

# Relative position of a split threshold between two values. It is slightly above 0.5 so that a value
# at the midpoint goes left regardless of rounding error.
_THRESHOLD_FRACTION = 0.5 + 1e-7


@dataclass(frozen=True)
class Binning:
    """Bin ``values``, sorted ascending within each feature, and the bin count per feature (``sizes``)."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, patterns_df: DataFrame) -> "Binning":
        """Compute bins from a DataFrame. Sign-up features have at most one per state, age, day and hour."""
        distinct_df = patterns_df.select(
            F.posexplode("features").alias("feature", "value")
        ).distinct()
        bins = distinct_df.toArrow().sort_by(
            [("feature", "ascending"), ("value", "ascending")]
        )
        return cls(bins["value"].to_numpy(), np.bincount(bins["feature"]))

    @classmethod
    def coded(cls, features: np.ndarray) -> tuple["Binning", np.ndarray]:
        """Encode a matrix with one row per feature, returning its binning and per-feature bin codes."""
        values, codes = zip(*map(ranked, features), strict=True)
        return cls(np.concatenate(values), np.array(list(map(len, values)))), np.array(
            codes
        )

    @classmethod
    def merged(cls, parts: Sequence["Binning"]) -> tuple["Binning", list[np.ndarray]]:
        """Return the merged binning and, for each part, a mapping from its bins to the merged codes."""
        values = np.hstack([part.values for part in parts])
        feature_of = np.hstack([part.feature_of for part in parts])
        distinct = []
        codes = np.empty(len(values), np.intp)
        for feature in range(len(parts[0].sizes)):
            feature_bins = np.flatnonzero(feature_of == feature)
            unique_values, codes[feature_bins] = np.unique(
                values[feature_bins], return_inverse=True
            )
            distinct.append(unique_values)
        ends = np.cumsum([len(part.values) for part in parts])
        return cls(
            np.concatenate(distinct), np.array(list(map(len, distinct)))
        ), np.split(downcast_counts(codes), ends[:-1])

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each feature's first bin."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def feature_of(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the global bin index of each entry in a matrix with one row per feature."""
        local_codes = map(
            np.searchsorted, np.split(self.values, self.starts[1:]), features
        )
        return np.array(list(local_codes)) + self.starts[:, None]


def ranked(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``numbers`` and the inverse indices, sorting only the distinct values."""
    encoded = pa.array(numbers).dictionary_encode()
    values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return values, downcast_counts(ranks).take(encoded.indices.to_numpy())


def threshold_between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a split threshold such that ``lower <= threshold < upper``."""
    midpoint = lower + _THRESHOLD_FRACTION * (upper - lower)
    return np.where(midpoint < upper, midpoint, lower)
