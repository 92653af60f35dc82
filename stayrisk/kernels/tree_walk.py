"""Vectorized traversal of decision trees in which node n has children 2n and 2n + 1."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Number of (row, tree) pairs traversed per batch, sized to fit in the CPU cache.
_PAIRS_PER_BATCH = 60_000

# In deep trees, pairs that have reached a leaf are removed from the active set at this interval, in levels.
_LEVELS_PER_SWEEP = 8


class PackedTrees:
    """Array-backed tree nodes, sorted by ``model_no``, ``tree_no`` and ``node_no``. Leaves point to themselves."""

    def __init__(self, nodes: pa.Table):
        model_no, tree_no, node_no = (
            nodes[name].to_numpy() for name in ("model_no", "tree_no", "node_no")
        )
        self.roots = np.flatnonzero(node_no == 1)
        self.root_model, self.root_tree_no = model_no[self.roots], tree_no[self.roots]
        self.depth = int(node_no.max(initial=1)).bit_length() - 1
        self.feature = nodes["feature_no"].fill_null(0).to_numpy()
        self.threshold = nodes["threshold"].fill_null(np.nan).to_numpy()
        self.value = nodes["leaf_value"].fill_null(0).to_numpy()

        is_tree_start = (np.diff(model_no, prepend=-1) != 0) | (
            np.diff(tree_no, prepend=0) != 0
        )
        parent = _find_parent_indices(np.cumsum(is_tree_start), node_no)
        child_indices = np.flatnonzero(
            (parent >= 0) & nodes["feature_no"].is_valid().to_numpy()[parent]
        )
        self.children = np.repeat(np.arange(len(nodes), dtype=np.int32), 2)
        self.children[2 * parent[child_indices] + node_no[child_indices] % 2] = (
            child_indices
        )

    def span(self, model_no: int, stop_tree_no: int | None = None) -> slice:
        """Return the column slice of ``leaves`` for a model, optionally limited to ``tree_no < stop_tree_no``."""
        start, stop = np.searchsorted(self.root_model, [model_no, model_no + 1])
        if stop_tree_no is not None:
            stop = start + np.searchsorted(self.root_tree_no[start:stop], stop_tree_no)
        return slice(int(start), int(stop))

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index for each row and tree, in consecutive row batches. NaN values take the left branch."""
        return map(self._walk, self._runs(matrix))

    def sums(
        self, matrix: np.ndarray, terms: Sequence[tuple[np.ndarray, slice]]
    ) -> np.ndarray:
        """Sum the values of the leaves each row reaches, for each ``(node values, tree slice)`` pair in ``terms``."""
        batch_sums = (
            [values[leaves[:, span]].sum(axis=1) for values, span in terms]
            for leaves in self.leaves(matrix)
        )
        return np.vstack(list(map(np.column_stack, batch_sums)))

    def pruned_sums(
        self,
        matrix: np.ndarray,
        node_sizes: np.ndarray,
        min_splits: range,
        depths: range,
    ) -> np.ndarray:
        """Sum each row's predictions over all trees for every pruning setting, ordered by ``min_split``, then depth.

        Traversal stops at the depth limit, or earlier at the first node whose size is below ``min_split``.
        """
        levels = np.minimum(depths, self.depth)

        def sum_batch(batch: np.ndarray) -> Iterator[np.ndarray]:
            path = self._path(batch)
            path_sizes = node_sizes[path[:-1]]
            depth_values = self.value[path[levels]]
            for min_split in min_splits:
                stop_level = (path_sizes >= min_split).sum(axis=0, keepdims=True)
                stop_values = self.value[np.take_along_axis(path, stop_level, axis=0)]
                yield np.where(
                    stop_level < levels[:, None, None], stop_values, depth_values
                ).sum(axis=2).T

        return np.block([list(sum_batch(batch)) for batch in self._runs(matrix)])

    def _runs(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = max(_PAIRS_PER_BATCH // max(len(self.roots), 1), 1)
        return (
            matrix[start : start + batch_size]
            for start in range(0, len(matrix), batch_size)
        )

    def _path(self, matrix: np.ndarray) -> np.ndarray:
        """Return the decision path (the node index at each level) for each row and tree."""
        path = [np.tile(self.roots, (len(matrix), 1))]
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(matrix, self.feature[path[-1]], axis=1)
                > self.threshold[path[-1]]
            )
            path.append(self.children[2 * path[-1] + goes_right])
        return np.stack(path)

    def _walk(self, matrix: np.ndarray) -> np.ndarray:
        flat_values = matrix.ravel()
        leaf_indices = np.tile(self.roots, len(matrix))
        row_offsets = np.repeat(
            np.arange(len(matrix)) * matrix.shape[1], len(self.roots)
        )
        active_pairs = np.arange(len(leaf_indices))
        node = leaf_indices
        for level in range(1, self.depth + 1):
            goes_right = flat_values.take(
                row_offsets + self.feature.take(node)
            ) > self.threshold.take(node)
            prev_node = node
            node = self.children.take(2 * node + goes_right).astype(np.intp)
            if level % _LEVELS_PER_SWEEP == 0:
                leaf_indices[active_pairs] = node
                is_active = node != prev_node
                active_pairs = active_pairs[is_active]
                node = node[is_active]
                row_offsets = row_offsets[is_active]
        leaf_indices[active_pairs] = node
        return leaf_indices.reshape(len(matrix), len(self.roots))


def _find_parent_indices(tree_ids: np.ndarray, node_no: np.ndarray) -> np.ndarray:
    """Return the index of each node's parent, or -1 if it has none. Nodes must be sorted."""
    unique_node_nos, ranks = np.unique(
        np.stack([node_no, node_no // 2]), return_inverse=True
    )
    node_keys, parent_keys = tree_ids * len(unique_node_nos) + ranks.reshape(2, -1)
    positions = np.searchsorted(node_keys, parent_keys).clip(
        max=max(len(node_keys) - 1, 0)
    )
    return np.where(
        (node_no > 1) & (node_keys[positions] == parent_keys), positions, -1
    )


def number_nodes(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute node numbers and parent indices from one tree's child index arrays (root at index 0, -1 for no child)."""
    node_no = np.ones(len(left), np.int64)
    parent = np.zeros(len(left), np.int64)
    frontier = np.zeros(1, np.int64)
    while len(frontier := frontier[left[frontier] >= 0]):
        for side, children in enumerate((left[frontier], right[frontier])):
            node_no[children], parent[children] = 2 * node_no[frontier] + side, frontier
        frontier = np.concatenate([left[frontier], right[frontier]])
    return node_no, parent
