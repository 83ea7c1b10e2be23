"""Decision trees as NumPy arrays, with vectorised batch inference over many trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np

# A tree is an array of node records, root first. A row goes left if its value is at most the
# threshold, or is missing and `missing_left` is set. A leaf has -1 for both children.
NODE_DTYPE = np.dtype(
    [
        ("left_no", np.int32),
        ("right_no", np.int32),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("leaf_value", np.float64),
        ("n_rows", np.int64),
    ]
)

Tree = np.ndarray

# Number of (node, row) pairs evaluated per chunk, and number of rows per yielded batch.
_CELLS_PER_CHUNK = 1 << 23
_ROWS_PER_STEP = 512
# Batch size that keeps the margins in the CPU cache while feature contributions are accumulated.
_ROWS_PER_LOOKUP = 8192
# With at least this many binned rows, looping over splits is faster than a (nodes, rows) matrix.
_ROWS_TO_SELECT = 4096


def make_leaf(value: float, n_rows: int) -> tuple:
    """Build the record for a leaf node."""
    return (-1, -1, 0, 0.0, False, value, n_rows)


def constant_tree(value: float, n_rows: int = 0) -> Tree:
    """Build a tree with a single leaf."""
    return np.array([make_leaf(value, n_rows)], NODE_DTYPE)


def is_split(tree: Tree) -> np.ndarray:
    """Return a boolean mask of the split (non-leaf) nodes."""
    return tree["left_no"] >= 0


def goes_left(
    splits: Tree, columns: np.ndarray, missing_code: int | None = None
) -> np.ndarray:
    """Return a (splits, rows) mask that is true where the row would take the left branch."""
    values = columns[splits["feature"]]
    missing = np.isnan(values) if missing_code is None else values == missing_code
    missing[~splits["missing_left"]] = False
    return (values <= splits["threshold"].astype(values.dtype)[:, None]) | missing


def margin_to_probability(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the sigmoid function."""
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def merge_trees_by_structure(
    trees: Iterable[Tree], same_counts: bool = False
) -> list[Tree]:
    """Merge trees with identical splits by summing their leaves, preserving the total output."""
    forest = Forest(list(trees))
    nodes = forest.nodes.copy()
    values = forest.nodes["leaf_value"]
    nodes["leaf_value"] = 0
    if not same_counts:
        nodes["n_rows"] = 0
    tree_views = [nodes[root:end] for root, end in zip(forest.roots, forest.ends)]
    first_seen: dict[bytes, int] = {}
    targets = [
        first_seen.setdefault(tree.tobytes(), idx)
        for idx, tree in enumerate(tree_views)
    ]
    offsets = (forest.roots[targets] - forest.roots)[forest.tree_no]
    nodes["leaf_value"] = np.bincount(
        np.arange(len(nodes)) + offsets, values, len(nodes)
    )
    return [tree_views[idx] for idx in first_seen.values()]


class Forest:
    """Trees concatenated into one node array. Methods take `columns`, a (features, rows) matrix.

    A missing value is NaN, or `missing_code` if the columns hold bin indices.
    """

    def __init__(self, trees: Sequence[Tree], missing_code: int | None = None):
        self.nodes = np.frombuffer(
            b"".join(tree.tobytes() for tree in trees), NODE_DTYPE
        )
        self.ends = np.cumsum([len(tree) for tree in trees], dtype=int)
        self.missing_code = missing_code

    @cached_property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.append(0, self.ends)[:-1]

    @cached_property
    def tree_no(self) -> np.ndarray:
        """The tree index of each node."""
        return np.repeat(np.arange(len(self.ends)), self.ends - self.roots)

    @cached_property
    def leaves(self) -> np.ndarray:
        """The indices of the leaf nodes."""
        return np.flatnonzero(~is_split(self.nodes))

    @cached_property
    def levels(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The (split node, left child, right child) indices at each depth, from the roots down."""
        levels = []
        split_mask = is_split(self.nodes)
        level = self.roots
        root = self.roots[self.tree_no]
        left_idx = root + self.nodes["left_no"]
        right_idx = root + self.nodes["right_no"]
        while len(level := level[split_mask[level]]):
            levels.append((level, left_idx[level], right_idx[level]))
            level = np.concatenate(levels[-1][1:])
        return levels

    def reach(self, columns: np.ndarray) -> np.ndarray:
        """Return a (nodes, rows) mask of the nodes on each row's decision path."""
        split_mask = is_split(self.nodes)
        decisions = goes_left(
            self.nodes.compress(split_mask), columns, self.missing_code
        )
        split_no = split_mask.cumsum() - 1
        reached = np.ones((len(self.nodes), columns.shape[1]), bool)
        for level, left, right in self.levels:
            parent_mask = reached[level]
            left_mask = parent_mask & decisions[split_no[level]]
            reached[left], reached[right] = left_mask, parent_mask ^ left_mask
        return reached

    def leaf_numbers(self, columns: np.ndarray) -> np.ndarray:
        """Return a (trees, rows) matrix of predicted leaf indices, zero-based within each tree."""
        tree_nos = self.tree_no[self.leaves]
        local_idx = np.arange(len(tree_nos)) - tree_nos.searchsorted(tree_nos)
        dtype = np.min_scalar_type(local_idx.max(initial=0))
        result = np.zeros((len(self.ends), columns.shape[1]), dtype)
        if self._selects(columns):
            for out_row, (_, leaf_nos) in zip(result, self._selected_leaves(columns)):
                out_row[:] = leaf_nos
            return result
        leaf_masks = [
            (dtype.type(idx), local_idx == idx) for idx in np.unique(local_idx)[1:]
        ]
        step = max(16, _CELLS_PER_CHUNK // max(len(self.nodes), 1))
        for start in range(0, columns.shape[1], step):
            reached = self.reach(columns[:, start : start + step])
            for idx, mask in leaf_masks:
                result[tree_nos[mask], start : start + step] += (
                    reached[self.leaves[mask]] * idx
                )
        return result

    def sum_up(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Aggregate sums bottom-up, from one column per leaf to one column per node."""
        node_sums = np.zeros((len(self.nodes), len(leaf_sums)))
        node_sums[self.leaves] = leaf_sums.T
        for level, left, right in reversed(self.levels):
            node_sums[level] = node_sums[left] + node_sums[right]
        return node_sums.T

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Compute each row's raw margin, the sum of its leaf values across all trees."""
        if self._has_binned_stumps:
            return predict_margins([self], columns)[0]
        values = self.nodes["leaf_value"][self.leaves]
        margins = np.zeros(columns.shape[1])
        if self._selects(columns):
            for leaf_slice, leaf_nos in self._selected_leaves(columns):
                margins += values[leaf_slice].take(leaf_nos, mode="clip")
            return margins
        for rows, reached in self.leaves_reached(columns):
            margins[rows] = values @ reached
        return margins

    def tree_outputs(self, columns: np.ndarray) -> np.ndarray:
        """Return a (trees, rows) matrix of predicted leaf values."""
        trees = np.split(self.nodes, self.ends[:-1])
        return np.array(
            [tree["leaf_value"] @ Forest([tree]).reach(columns) for tree in trees]
        )

    def leaves_reached(
        self, columns: np.ndarray, rows: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices with a 0/1 (leaves, rows) matrix. `rows` must be sorted."""
        rows = np.arange(columns.shape[1]) if rows is None else rows
        step = max(16, _CELLS_PER_CHUNK // max(len(self.nodes), 1))
        for start in range(0, columns.shape[1], step):
            reached = self.reach(columns[:, start : start + step])[self.leaves]
            first, last = np.searchsorted(rows, [start, start + step])
            for offset in range(first, last, _ROWS_PER_STEP):
                batch_rows = rows[offset : min(offset + _ROWS_PER_STEP, last)]
                yield batch_rows, reached.take(batch_rows - start, axis=1).astype(float)

    def _selects(self, columns: np.ndarray) -> bool:
        return self.missing_code is not None and columns.shape[1] >= _ROWS_TO_SELECT

    def _selected_leaves(self, codes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tree's slice of `leaves` and each row's leaf index within that slice.

        Children are stored after their parents, so iterating in reverse lets each split choose
        between the leaves already selected for its two children.
        """
        nodes, leaf_offset = self.nodes.tolist(), 0
        for root, end in zip(self.roots.tolist(), self.ends.tolist()):
            tree = nodes[root:end]
            leaves = [i for i, node in enumerate(tree) if node[0] < 0]
            leaf_nos = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))
            selected = dict(zip(leaves, leaf_nos))
            for i, (left, right, feature, threshold, missing_left, *_) in reversed(
                [*enumerate(tree)]
            ):
                if left >= 0:
                    is_left = codes[feature] <= int(threshold)
                    if missing_left:
                        is_left |= codes[feature] == self.missing_code
                    right_leaf = selected.pop(right)
                    selected[i] = right_leaf ^ is_left.view(np.uint8) * (
                        selected.pop(left) ^ right_leaf
                    )
            yield slice(leaf_offset, leaf_offset + len(leaves)), selected[0]
            leaf_offset += len(leaves)

    @property
    def _has_binned_stumps(self) -> bool:
        return self.missing_code is not None and len(self.levels) == 1

    def _stump_values(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Collapse the stumps into an intercept, the split features and a per-bin lookup table."""
        ((level, left, right),), values = self.levels, self.nodes["leaf_value"]
        splits = self.nodes[level]
        deltas = values[left] - values[right]
        features, feature_idx = np.unique(splits["feature"], return_inverse=True)
        steps = np.zeros((len(features), self.missing_code + 1))
        np.add.at(steps, (feature_idx, splits["threshold"].astype(int)), deltas)
        bin_values = steps[:, ::-1].cumsum(axis=1)[:, ::-1].copy()
        bin_values[:, self.missing_code] = np.bincount(
            feature_idx, deltas * splits["missing_left"]
        )
        return values[self.roots].sum() + values[right].sum(), features, bin_values


def predict_margins(forests: Sequence[Forest], columns: np.ndarray) -> np.ndarray:
    """Compute (forests, rows) margins for a few forests. Binned stumps share per-feature lookups."""
    if not all(forest._has_binned_stumps for forest in forests):
        return np.array([forest.margins(columns) for forest in forests])
    intercepts, forest_features, forest_values = zip(
        *(forest._stump_values() for forest in forests)
    )
    features = np.unique(np.concatenate(forest_features))
    bin_values = np.zeros((len(features), forests[0].missing_code + 1, len(forests)))
    for forest_no, (split_features, values) in enumerate(
        zip(forest_features, forest_values)
    ):
        bin_values[features.searchsorted(split_features), :, forest_no] = values
    margins = np.tile(intercepts, (columns.shape[1], 1))
    for start in range(0, len(margins), _ROWS_PER_LOOKUP):
        batch_rows = slice(start, start + _ROWS_PER_LOOKUP)
        for feature, values in zip(features, bin_values):
            margins[batch_rows] += values.take(
                columns[feature, batch_rows], axis=0, mode="clip"
            )
    return margins.T.copy()
