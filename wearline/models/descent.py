"""Vectorised traversal of an ensemble of binary trees.

Trees are complete, one per array row, with the children of node i at 2i and 2i + 1. A row goes right when its value
in the node's `column` exceeds the node's `threshold`.
"""

from collections.abc import Iterator

import numpy as np

# The nodes at this depth fit in a 64-bit mask.
_BITMASK_LEVELS = 6
# The number of (row, tree) pairs per chunk, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 25_000


class TreeTraversal:
    """Finds the node that a row reaches after `levels` levels, indexed from 0 within its level.

    The top levels use lookup tables instead of traversal. Each column's table maps a value to a bitmask of reachable
    nodes, and ANDing a row's masks leaves exactly one bit set. If `bins` is given, values must be integer bin indices
    below it, and they index the tables directly.
    """

    def __init__(
        self,
        column: np.ndarray,
        threshold: np.ndarray,
        levels: int,
        bins: int | None = None,
    ):
        self._column = column
        self._threshold = threshold
        self._levels = levels
        self._bins = bins
        self._top = top_levels = min(levels, _BITMASK_LEVELS)
        subtree_masks = np.zeros(
            2 << top_levels, np.min_scalar_type(2**2**top_levels - 1)
        )
        subtree_masks[1 << top_levels :] = [
            1 << node for node in range(1 << top_levels)
        ]
        for node in reversed(range(1, 1 << top_levels)):
            subtree_masks[node] = subtree_masks[2 * node] | subtree_masks[2 * node + 1]
        self._all_nodes = subtree_masks[1]
        self._tables = []
        for feature in np.unique(column[:, 1 : 1 << top_levels]):
            tree, node = np.nonzero(column[:, 1 : 1 << top_levels] == feature)
            node += 1
            edges = np.arange(bins) if bins else np.unique(threshold[tree, node])
            edge_index = np.searchsorted(edges, threshold[tree, node])
            left_masks, right_masks = np.zeros(
                (2, len(edges) + 1, len(column)), subtree_masks.dtype
            )
            np.bitwise_or.at(
                left_masks, (edge_index + 1, tree), subtree_masks[2 * node]
            )
            np.bitwise_or.at(
                right_masks, (edge_index, tree), subtree_masks[2 * node + 1]
            )
            unreachable = (
                np.bitwise_or.accumulate(left_masks)
                | np.bitwise_or.accumulate(right_masks[::-1])[::-1]
            )
            self._tables.append((feature, edges, ~unreachable))

    def nodes(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node indices for each chunk of rows, shaped (rows, trees). NaN always goes left."""
        num_trees, nodes_per_tree = self._column.shape
        tree_offsets = np.arange(num_trees) * nodes_per_tree
        chunk_size = max(_TRAVERSAL_BATCH_SIZE // num_trees, 1)
        lookups = [
            (
                table,
                (
                    values[:, feature]
                    if self._bins
                    else np.searchsorted(edges, np.fmax(values[:, feature], -np.inf))
                ),
            )
            for feature, edges, table in self._tables
        ]
        for start in range(0, max(len(values), 1), chunk_size):
            chunk = np.ascontiguousarray(values[start : start + chunk_size])
            reachable = np.full((len(chunk), num_trees), self._all_nodes)
            for table, bin_indices in lookups:
                reachable &= table.take(bin_indices[start : start + chunk_size], axis=0)
            node = np.bitwise_count(reachable - 1)
            if self._levels > self._top:
                node = node + np.intp(1 << self._top)
                row_offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
                for _ in range(self._top, self._levels):
                    flat_index = node + tree_offsets
                    node += node + (
                        chunk.take(row_offsets + self._column.take(flat_index))
                        > self._threshold.take(flat_index)
                    )
                node -= 1 << self._levels
            yield node

    def mean(self, values: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """For each row, average the `node_values` of the nodes it reaches across all trees."""
        tree_offsets = np.arange(len(node_values)) * node_values.shape[1]
        return np.concatenate(
            [
                node_values.take(node + tree_offsets).mean(axis=1)
                for node in self.nodes(values)
            ]
        )
