"""Run multiple boosting rounds from one pool of candidate trees after a single scan.

The scan aggregates the gradient, hessian and row count of every leaf in each upcoming round's bag.
Over all training rows, it also sums the hessian of the rows shared by each pair of leaves. This
matrix gives the effect of updating one leaf on the gradient of every other: exactly for squared
loss, and to second order for log loss. Each round can therefore evaluate the pool's trees on its
own bag without rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from foldsmith.models.measures import FitRows, BlockAggregator, round_to_grid
from foldsmith.models.params import BINARY, BoostParams
from foldsmith.models.trees import Forest, Tree, make_leaf

# Once a leaf's total update exceeds this (in log-odds), a classifier must rescan to reuse the tree.
_MAX_TRUSTED_STEP = 0.5
# At this many rows per block, aggregating by cell becomes faster than a leaf-by-row matrix product.
_ROWS_TO_TABULATE = 4096
_CELLS_PER_BUNDLE = 128


class _TreeBundle(NamedTuple):
    """The `leaves` of a group of trees and their *cells* (combinations of one leaf per tree).

    `members` is the leaf-by-cell indicator matrix. `cell_nos` holds each row's cell index.
    """

    leaves: slice
    members: np.ndarray
    cell_nos: np.ndarray


def _bundle_trees(
    pool: Forest, codes: np.ndarray, row_indices: np.ndarray
) -> Iterator[_TreeBundle]:
    """Group consecutive trees into bundles with few cells, and map the given rows to cells."""
    leaf_indices = pool.leaf_numbers(codes)
    leaf_counts = np.bincount(pool.tree_no[pool.leaves]).tolist()
    start = 0
    for end in range(1, len(leaf_counts) + 1):
        if (
            end == len(leaf_counts)
            or math.prod(leaf_counts[start : end + 1]) > _CELLS_PER_BUNDLE
        ):
            dims = leaf_counts[start:end]
            cell_coords = np.indices(dims).reshape(len(dims), -1)
            membership = np.vstack(
                [np.eye(size)[:, coords] for size, coords in zip(dims, cell_coords)]
            )
            cell_indices = np.zeros(codes.shape[1], np.min_scalar_type(math.prod(dims)))
            for size, tree_leaves in zip(dims, leaf_indices[start:end]):
                cell_indices = cell_indices * size + tree_leaves
            yield _TreeBundle(
                slice(sum(leaf_counts[:start]), sum(leaf_counts[:end])),
                membership,
                cell_indices.take(row_indices),
            )
            start = end


@dataclass(frozen=True)
class BoostingRounds(BlockAggregator):
    """Run one round per entry of `bag_nos` (indices into `bag_keys`) until the pool is exhausted.

    Each round picks the tree with the highest gain on its bag and prunes the splits that the bag
    doesn't support. The pool is exhausted once no tree's gain on all training rows exceeds
    `least_gain`. For a new pool that is None, and defaults to a fraction of the current best gain.
    """

    params: BoostParams
    pool: Forest
    bag_keys: np.ndarray
    bag_nos: np.ndarray
    least_gain: float | None
    grid: float
    seed: int

    def summarise(self, rows: FitRows) -> np.ndarray:
        n_leaves = len(self.pool.leaves)
        sums = np.zeros((n_leaves + 1 + 3 * len(self.bag_keys), n_leaves))
        train_indices = np.flatnonzero(rows.trains)
        if len(train_indices) >= _ROWS_TO_TABULATE:
            return self._tabulate(rows, train_indices)
        for chunk, leaf_masks in self.pool.leaves_reached(
            rows.block.codes, train_indices
        ):
            gradient, hessian = rows.derivatives[:, chunk]
            in_bag = rows.drawn(self.bag_keys[:, None], chunk)
            weights = [
                leaf_masks * hessian,
                gradient,
                in_bag * gradient,
                in_bag * hessian,
                in_bag,
            ]
            sums += np.vstack(weights) @ leaf_masks.T
        return sums

    def _tabulate(self, rows: FitRows, trained: np.ndarray) -> np.ndarray:
        """Compute the sums of `summarise` at a per-row cost that scales with bundles, not leaves."""
        bundles = list(_bundle_trees(self.pool, rows.block.codes, trained))
        n_leaves = len(self.pool.leaves)
        derivatives = rows.derivatives.take(trained, axis=1)

        def sum_by_leaf(mask: np.ndarray) -> np.ndarray:
            indices = np.flatnonzero(mask)
            sums = np.empty((3, n_leaves))
            weights = [*derivatives.take(indices, axis=1), None]
            for leaves, membership, cell_indices in bundles:
                cells, n_cells = (
                    cell_indices.take(indices).astype(np.intp),
                    membership.shape[1],
                )
                sums[:, leaves] = [
                    np.bincount(cells, weight, n_cells) for weight in weights
                ] @ membership.T
            return sums

        hessian_matrix = np.empty((n_leaves, n_leaves))
        for left, right in combinations_with_replacement(bundles, 2):
            height = left.members.shape[1]
            width = right.members.shape[1]
            flat_indices = (
                left.cell_nos.astype(np.min_scalar_type(height * width)) * width
                + right.cell_nos
            )
            crosstab = np.bincount(flat_indices, derivatives[1], height * width)
            submatrix = left.members @ crosstab.reshape(height, width) @ right.members.T
            (
                hessian_matrix[left.leaves, right.leaves],
                hessian_matrix[right.leaves, left.leaves],
            ) = (submatrix, submatrix.T)
        totals = sum_by_leaf(np.ones(len(trained), bool))
        bag_masks = (rows.drawn(key, trained) for key in self.bag_keys)
        if self.params.bagging_fraction > 0.5:
            bag_sums = [totals - sum_by_leaf(~in_bag) for in_bag in bag_masks]
        else:
            bag_sums = list(map(sum_by_leaf, bag_masks))
        return np.vstack([hessian_matrix, totals[0], *np.stack(bag_sums, axis=1)])

    def finish(self, total: np.ndarray) -> tuple[list[Tree], np.ndarray, float | None]:
        """Return each round's tree, the cumulative leaf updates per round, and `least_gain`.

        The last value is None if the pool is exhausted.
        """
        params = self.params
        pool = self.pool
        rng = np.random.default_rng(self.seed)
        n_leaves = len(pool.leaves)
        leaf_to_tree = pool.tree_no[pool.leaves]
        hessian_matrix = total[:n_leaves]
        gradient = total[n_leaves]
        bag_sums = total[n_leaves + 1 :].reshape(3, -1, n_leaves)
        hessian = np.maximum(hessian_matrix.diagonal(), self.grid)
        leaf_updates = np.zeros(n_leaves)
        gradient_delta = np.zeros(n_leaves)
        trees = []
        history = []
        remaining_gains = self._tree_gains(gradient, hessian)
        min_gain = self.least_gain
        if min_gain is None:
            min_gain = params.pooling.freshness * max(remaining_gains.max(), 0)
        best_idx = []
        for bag_idx in self.bag_nos:
            in_trust_region = np.ones(len(pool.roots), bool)
            if params.objective == BINARY:
                in_trust_region[leaf_to_tree[abs(leaf_updates) > _MAX_TRUSTED_STEP]] = (
                    False
                )
            if (
                leaf_updates.any()
                and (remaining_gains * in_trust_region).max() <= min_gain
            ):
                break
            leaf_sums = bag_sums[:, bag_idx].copy()
            leaf_sums[0] += gradient_delta * leaf_sums[1] / hessian
            node_sums = pool.sum_up(leaf_sums)
            gains = self._split_gains(*node_sums)
            eligible_gains = gains[pool.roots] * in_trust_region
            sampled_gains = eligible_gains * (
                rng.random(len(eligible_gains)) < params.feature_fraction
            )
            # Repeating the last tree wouldn't rerank any rows, only use up early-stopping patience.
            sampled_gains[best_idx] = 0
            best_idx = (
                sampled_gains if sampled_gains.any() else eligible_gains
            ).argmax()
            tree, step = self._valued(
                best_idx, (gains > 0) & (eligible_gains[best_idx] > 0), *node_sums
            )
            leaf_updates = leaf_updates + step
            gradient_delta = (
                gradient_delta
                + step[leaf_to_tree == best_idx]
                @ hessian_matrix[leaf_to_tree == best_idx]
            )
            trees.append(tree)
            history.append(leaf_updates)
            remaining_gains = self._tree_gains(gradient + gradient_delta, hessian)
        is_reusable = leaf_updates.any() and remaining_gains.max() > min_gain
        return trees, np.array(history), min_gain if is_reusable else None

    def _tree_gains(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Compute each unpruned tree's gain from its per-leaf gradient and hessian sums."""
        leaf_to_tree = self.pool.tree_no[self.pool.leaves]
        score = self.params.leaf_score
        root_scores = score(
            np.bincount(leaf_to_tree, gradient), np.bincount(leaf_to_tree, hessian)
        )
        return np.bincount(leaf_to_tree, score(gradient, hessian)) - root_scores

    def _split_gains(
        self, gradient: np.ndarray, hessian: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Compute each node's gain, including retained splits below it, or 0 if it is pruned."""
        params, gains = self.params, np.zeros(len(n))
        is_valid = (n >= params.min_data_in_leaf) & (
            hessian >= params.min_sum_hessian_in_leaf
        )
        score = params.leaf_score(gradient, hessian)
        for parents, left, right in reversed(self.pool.levels):
            gain = (
                score[left] + score[right] - score[parents] - params.min_gain_to_split
            )
            gain += gains[left] + gains[right]
            gains[parents] = np.where(
                is_valid[left] & is_valid[right] & (gain > 0), gain, 0
            )
        return gains

    def _valued(
        self,
        tree_idx: int,
        split_mask: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        n: np.ndarray,
    ) -> tuple[Tree, np.ndarray]:
        """Return a tree pruned to `split_mask` with fitted leaves, and its update per pool leaf."""
        pool, root = self.pool, self.pool.roots[tree_idx]
        steps = self.params.learning_rate * self.params.leaf_step(gradient, hessian)
        steps = round_to_grid(steps, self.grid)
        is_retained = np.arange(len(n)) == root
        steps[pool.roots] = 0
        for parents, *children in pool.levels:
            for child in children:
                is_retained[child] = is_retained[parents] & split_mask[parents]
                steps[child] = np.where(
                    is_retained[child], steps[child], steps[parents]
                )
        tree = pool.nodes[is_retained]
        is_leaf = ~split_mask[is_retained]
        new_indices = is_retained.cumsum() - 1
        for side in ("left_no", "right_no"):
            tree[side] = new_indices[root + tree[side]]
        tree[is_leaf] = make_leaf(0.0, 0)
        tree["leaf_value"], tree["n_rows"] = (
            np.where(is_leaf, steps[is_retained], 0),
            n[is_retained],
        )
        return tree, steps[pool.leaves]
