"""A k-d tree (Bentley, 1975) over vectors of small counts, with vectorized level-by-level construction and search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from matchloom.llm.batches import counts_to_offsets

MAX_COUNT = np.iinfo(np.int8).max

_LEAF = -1


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as arrays indexed by node id, with the root at 0. Leaf bounding boxes partition the space."""

    axes: np.ndarray
    splits: np.ndarray
    """Each node's split threshold: counts up to and including it go to the left child."""
    lows: np.ndarray
    highs: np.ndarray
    """The lower and upper bounds of each node's bounding box along its split axis."""
    children: np.ndarray
    """The index of each node's left child, or -1 for a leaf. The right child is at the next index."""

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float) -> KdTree:
        """Build a tree by splitting each node at the mean of its highest-variance axis.

        A node becomes a leaf once it holds at most `leaf_size` points, or only identical ones.
        """
        sizes = np.array([len(points)])
        n_nodes = 1
        levels = []
        lows, highs = (
            np.full((1, points.shape[1]), bound, np.int8) for bound in (0, MAX_COUNT)
        )
        while len(sizes):
            starts = counts_to_offsets(sizes)[:-1]
            nodes = np.arange(len(sizes))
            sums = np.add.reduceat(points, starts, dtype=np.int64)
            sum_squares = np.add.reduceat(
                np.square(points, dtype=np.int16), starts, dtype=np.int64
            )
            scaled_variances = sum_squares * sizes[:, None] - sums * sums
            axes = scaled_variances.argmax(axis=1)
            splits = (sums[nodes, axes] // sizes).astype(np.int8)
            is_split = sizes > leaf_size
            is_split &= scaled_variances[nodes, axes] > 0
            left_child = 2 * (np.cumsum(is_split) - 1)
            children = np.where(is_split, n_nodes + left_child, _LEAF)
            levels.append(
                (axes, splits, lows[nodes, axes], highs[nodes, axes], children)
            )

            points, parent_ids = points[np.repeat(is_split, sizes)], np.repeat(
                nodes[is_split], sizes[is_split]
            )
            child_ids = left_child[parent_ids] + (
                points[np.arange(len(points)), axes[parent_ids]] > splits[parent_ids]
            )
            points, sizes = points[np.argsort(child_ids, kind="stable")], np.bincount(
                child_ids
            )
            lows = np.repeat(lows[is_split], 2, axis=0)
            highs = np.repeat(highs[is_split], 2, axis=0)
            highs[left_child[is_split], axes[is_split]] = splits[is_split]
            lows[left_child[is_split] + 1, axes[is_split]] = splits[is_split] + 1
            n_nodes += len(sizes)
        return cls(*map(np.concatenate, zip(*levels)))

    def __len__(self) -> int:
        return len(self.children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose bounding box contains each point."""
        point_ids, leaves = self.search(points, 0, 0)
        return leaves[np.argsort(point_ids)]

    def search(
        self, probes: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe index, leaf) pairs where the leaf may contain a point within range of the probe.

        A point is in range if, summed over all axes, the probe exceeds it by at most `surplus` and falls short of it by
        at most `deficit`; the two sums add up to the L1 distance. The distance to each bounding box is updated
        incrementally from its parent's (Arya and Mount, 1993), and subtrees that exceed either limit are pruned.
        """
        probe_ids = np.arange(len(probes))
        nodes = np.zeros(len(probes), np.int64)
        surplus_slack = np.full(len(probe_ids), surplus, np.int8)
        deficit_slack = np.full(len(probe_ids), deficit, np.int8)
        matches = [(probe_ids[:0], nodes[:0])]
        while len(probe_ids):
            children = self.children[nodes]
            internal = children != _LEAF
            matches.append((probe_ids[~internal], nodes[~internal]))
            counts = probes[probe_ids, self.axes[nodes]]
            splits = self.splits[nodes]
            left_slack = surplus_slack - np.maximum(
                np.minimum(counts, self.highs[nodes]) - splits, 0
            )
            right_slack = deficit_slack - np.maximum(
                splits - np.maximum(counts, self.lows[nodes]) + 1, 0
            )
            left = np.flatnonzero(internal & (left_slack >= 0))
            right = np.flatnonzero(internal & (right_slack >= 0))
            probe_ids = np.append(probe_ids[left], probe_ids[right])
            nodes = np.append(children[left], children[right] + 1)
            surplus_slack = np.append(left_slack[left], surplus_slack[right])
            deficit_slack = np.append(deficit_slack[left], right_slack[right])
        matched_probe_ids, leaves = zip(*matches)
        return np.concatenate(matched_probe_ids), np.concatenate(leaves)
