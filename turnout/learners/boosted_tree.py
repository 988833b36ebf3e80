"""Optimistic construction of a single boosted tree (Gehrke, Ganti, Ramakrishnan and Loh, 1999).

Level-wise growth takes one pass over the data per level, building a histogram for the smaller child
of each split. Alternatively, a speculative tree can be built from a sample. One pass then builds its
histograms over all rows and finalizes every level down to the first mismatch. Splits are always chosen
from full-data histograms, so the sample affects only the number of passes (at most one per level).
"""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np

from turnout.learners.binning import Binning, threshold_between
from turnout.learners.boosted_model import Ensemble
from turnout.learners.newton import expit

if TYPE_CHECKING:
    from turnout.learners.boosting import Boosting

# Gradients and Hessians are quantized to multiples of 1 / SCALE. This makes their sums exact, so
# the tree does not depend on row order or merge order.
SCALE = 1 << 18


def residuals(
    learner: Boosting, margin: np.ndarray, positives: np.ndarray, n: np.ndarray
) -> list[np.ndarray]:
    """Compute the learner's gradient statistics for patterns with the given margins and ``n`` rows each."""
    p = expit(margin)
    scaled = SCALE * p
    gradient = n * (np.rint(scaled) * (1 / SCALE)) - positives
    hessian = n * (np.maximum(np.rint(scaled * (1 - p)), 1) * (1 / SCALE))
    return learner.amounts(gradient, hessian, n)


class PartialTree:
    """A tree under construction, with splits finalized above ``level``.

    Nodes are represented as boolean masks over bins. ``wanted`` holds the masks of the nodes whose
    histograms are needed for the next level; it is empty once the tree is complete.
    """

    def __init__(self, learner: Boosting, binning: Binning):
        self.tree = Ensemble.blank(1, learner.max_depth)
        self.level = 0
        self._learner, self._binning = learner, binning
        self.wanted = self._inside = np.ones((1, len(binning.values)), bool)
        self._open, self._parents = np.zeros(1, int), None
        self._leaves, self._inside_leaves = self._open[:0], self._inside[:0]

    def tips(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the within-level indices and bin masks of the leaves and open nodes, which partition the rows."""
        return np.append(self._leaves, self._open), np.vstack(
            [self._inside_leaves, self._inside]
        )

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin mask and value of each leaf."""
        return self._inside_leaves, self.tree.leaves[0, self._leaves]

    def settle(self, hists: np.ndarray) -> None:
        """Finalize one level from the ``wanted`` nodes' histograms, deriving their siblings by subtraction."""
        self._split(
            hists
            if self._parents is None
            else np.concatenate([hists, self._parents - hists], axis=1)
        )

    def follow(self, speculative_tree: PartialTree, hists: np.ndarray) -> None:
        """Grow a new tree from the histograms of a speculative tree's ``tips``, down to the first mismatch."""
        tip_nodes, bin_masks = speculative_tree.tips()
        while len(self.wanted):
            ancestors = tip_nodes % (1 << self.level)
            order = np.argsort(ancestors, kind="stable")
            nodes, starts = np.unique(ancestors[order], return_index=True)
            open_idx = np.searchsorted(nodes, self._open).clip(max=len(nodes) - 1)
            if not np.array_equal(
                np.logical_or.reduceat(bin_masks[order], starts)[open_idx], self._inside
            ):
                return
            self._split((nodes[open_idx, None] == ancestors).astype(float) @ hists)

    def _split(self, hists: np.ndarray) -> None:
        """Apply each open node's best split, placing the threshold midway to the next value in that node."""
        values = self._binning.values
        feature_of = self._binning.feature_of
        width = 1 << self.level
        left = hists.copy()
        total = hists[..., : self._binning.sizes[0]].sum(axis=2, keepdims=True)
        # Each feature's bins add up to the total, so this resets the cumulative sum at every feature.
        left[..., self._binning.starts[1:]] -= total
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = self._learner.gain(left.cumsum(axis=2, out=left)[:2], total[:2])
        splits = gain.argmax(axis=1)
        best_gain = gain.max(axis=1)
        if not (has_split := best_gain > 0).all():
            self._end(
                self._open[~has_split],
                self._inside[~has_split],
                total[:, ~has_split, 0],
            )

        nodes = self._open[has_split]
        splits = splits[has_split]
        bin_masks = self._inside[has_split]
        feature_mask = feature_of == feature_of[splits, None]
        right_bins = (
            feature_mask & (values > values[splits, None]) & (hists[1, has_split] > 0)
        )
        thresholds = threshold_between(
            values[splits], values[right_bins.argmax(axis=1)]
        )
        idx = (0, width - 1 + nodes)
        self.tree.features[idx], self.tree.thresholds[idx] = (
            feature_of[splits],
            thresholds,
        )
        self.tree.gains[idx] = best_gain[has_split]

        goes_right = feature_mask & (values > thresholds[:, None])
        left = left[:, np.flatnonzero(has_split), splits]
        children = np.append(nodes, nodes + width)
        child_sums = np.hstack([left, total[:, has_split, 0] - left])
        bin_masks = np.vstack(
            [bin_masks & ~goes_right, bin_masks & (goes_right | ~feature_mask)]
        )
        self.level += 1
        if self.level == self._learner.max_depth:
            self._end(children, bin_masks, child_sums)
            order = children[:0]
        else:
            pair = np.arange(len(nodes))
            right_is_smaller = child_sums[1, len(nodes) :] < left[1]
            order = np.append(
                pair + len(nodes) * right_is_smaller,
                pair + len(nodes) * ~right_is_smaller,
            )
            self._parents = hists[:, has_split]
        self._open, self._inside = children[order], bin_masks[order]
        self.wanted = self._inside[: len(order) // 2]

    def _end(self, nodes: np.ndarray, bin_masks: np.ndarray, sums: np.ndarray) -> None:
        self.tree.leaves[0, nodes] = self._learner.leaf_values(sums)
        self._leaves, self._inside_leaves = np.append(self._leaves, nodes), np.vstack(
            [self._inside_leaves, bin_masks]
        )
