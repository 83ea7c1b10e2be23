"""Grow a pool of trees from the same gradients, using at most one scan per level.

Each tree in a pool has a different root split. Below the root, it uses the bagging sample of an
upcoming round and grows leaf-wise, taking the highest-gain splits first.
"""

from __future__ import annotations

import heapq
from collections.abc import Generator, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field, replace
from itertools import batched, chain, cycle, groupby, islice

import numpy as np

from foldsmith.models.measures import FitRows, BlockAggregator
from foldsmith.models.params import BoostParams
from foldsmith.models.splits import SplitSearch
from foldsmith.models.trees import NODE_DTYPE, Tree, make_leaf
from foldsmith.operators.partials import Summary

# A fit's request for the next scan: its current tree pool and the aggregators to run.
ScanRequest = tuple[list[Tree], list[BlockAggregator]]

# Limits each search's histogram to about 25 MB, regardless of the number of features.
_BINS_PER_SEARCH = 1 << 20
# Leaves with less than this fraction of the largest leaf's rows are searched separately, so they
# can be shuffled as raw rows while large leaves are shuffled as histograms.
_SMALL_LEAF_FRACTION = 1 / 6


@dataclass(eq=False)
class _Node:
    depth: int
    n_rows: int
    searched: bool = False
    gain: float = 0.0
    rule: tuple[int, int, bool] | None = None
    children: list[_Node] = field(default_factory=list)

    def settle(self, split: np.void) -> None:
        self.searched = True
        self.gain, feature, threshold, missing_left, *child_sizes = split.item()
        if self.gain:
            self.rule = feature, threshold, missing_left
            self.children = [_Node(self.depth + 1, n_rows) for n_rows in child_sizes]


class _GrowingTree:
    """A partial tree, rebuilt at each step because a new split can replace a lower-gain one."""

    def __init__(self, root_split: np.void, features: np.ndarray, params: BoostParams):
        self.features, self.params = features, params
        self.root = _Node(0, int(root_split["n_left"] + root_split["n_right"]))
        self.unsearched = {0: self.root}
        self.grow([root_split])

    def grow(self, splits: Iterable[np.void]) -> None:
        """Record a split for each `unsearched` leaf, then rebuild `tree` in best-first order."""
        for node, split in zip(self.unsearched.values(), splits):
            node.settle(split)
        nodes = [self.root]
        records = [make_leaf(0.0, self.root.n_rows)]
        split_heap, self.unsearched = [(0.0, 0)], {}
        while split_heap:
            node_idx = heapq.heappop(split_heap)[1]
            node, left_idx = nodes[node_idx], len(nodes)
            records[node_idx] = (left_idx, left_idx + 1, *node.rule, 0.0, node.n_rows)
            records += [make_leaf(0.0, child.n_rows) for child in node.children]
            nodes += node.children
            if len(nodes) == 2 * self.params.num_leaves - 1:
                break
            for node_idx, child in enumerate(node.children, left_idx):
                if child.rule:
                    heapq.heappush(split_heap, (-child.gain, node_idx))
                elif self._may_split(child):
                    self.unsearched[node_idx] = child
        self.unsearched = dict(
            sorted(self.unsearched.items(), key=lambda item: -item[1].n_rows)
        )
        self.tree = np.array(records, NODE_DTYPE)

    def _may_split(self, node: _Node) -> bool:
        has_enough_rows = node.n_rows >= 2 * self.params.min_data_in_leaf
        return (
            not node.searched and has_enough_rows and node.depth < self.params.max_depth
        )


@dataclass(frozen=True)
class _SubtreeSearch(BlockAggregator):
    """A split search over all of a tree's unsearched leaves that also covers deeper levels.

    When the leaves are small enough to be sent as raw rows instead of a histogram, the task has
    all the data the deeper levels need. It finds the same splits that additional scans would.
    """

    search: SplitSearch
    sapling: _GrowingTree

    def summarise(self, rows: FitRows) -> Summary:
        return self.search.summarise(rows)

    def merge(self, partials: Iterator[Summary]) -> Summary:
        return self.search.merge(partials)

    def finish(self, total: Summary) -> np.ndarray:
        search = self.search
        growing_tree = deepcopy(self.sapling)
        level_splits = [search.finish(total)]
        while isinstance(total, tuple):
            parents = growing_tree.unsearched.values()
            growing_tree.grow(level_splits[-1])
            if not growing_tree.unsearched:
                break
            index_by_node = {
                node: i for i, node in enumerate(growing_tree.unsearched.values())
            }
            child_indices = [
                [index_by_node.get(child, -1) for child in node.children] or [-1, -1]
                for node in parents
            ]
            total = search.descend(total, level_splits[-1], np.array(child_indices))
            search = replace(search, nodes=np.array(list(growing_tree.unsearched)))
            level_splits.append(search.finish(total))
        return np.concatenate(level_splits)


def grow_pool(
    root_splits: np.ndarray,
    feature_masks: np.ndarray,
    bag_keys: np.ndarray,
    params: BoostParams,
    n_bins: int,
    grid: float,
) -> Generator[ScanRequest, list[np.ndarray], list[Tree]]:
    """Grow at most one tree per row of `feature_masks`, leaving leaf values unset.

    At each level, yields a scan request and receives the search results via `send`.
    """
    pool = _init_trees(root_splits, feature_masks, params)
    while True:
        trees = [growing_tree.tree for growing_tree in pool]
        root_offsets = np.cumsum([0, *map(len, trees)])
        searches = [
            _plan_searches(growing_tree, root_offset, bag_key, n_bins, grid)
            for growing_tree, root_offset, bag_key in zip(
                pool, root_offsets, cycle(bag_keys)
            )
        ]
        if not any(searches):
            return trees
        results = iter((yield trees, list(chain.from_iterable(searches))))
        for growing_tree, tree_searches in zip(pool, searches):
            splits = list(chain.from_iterable(islice(results, len(tree_searches))))
            while splits:
                n_searched = len(growing_tree.unsearched)
                growing_tree.grow(splits[:n_searched])
                del splits[:n_searched]


def _plan_searches(
    growing_tree: _GrowingTree,
    root_offset: int,
    bag_key: np.uint64,
    n_bins: int,
    grid: float,
) -> list[BlockAggregator]:
    """Plan the next scan's searches for a tree whose nodes start at `root_offset` in the pool."""
    nodes_per_search = 1 + _BINS_PER_SEARCH // (len(growing_tree.features) * n_bins)
    leaf_sizes = {
        node_idx: node.n_rows for node_idx, node in growing_tree.unsearched.items()
    }

    def build_search(nodes: Iterable[int]) -> SplitSearch:
        pool_indices = root_offset + np.fromiter(nodes, int)
        return SplitSearch(
            growing_tree.params,
            n_bins,
            grid,
            pool_indices,
            growing_tree.features,
            bag_key,
        )

    if len(leaf_sizes) <= nodes_per_search and build_search(leaf_sizes).sends_rows(
        sum(leaf_sizes.values())
    ):
        return [_SubtreeSearch(build_search(leaf_sizes), growing_tree)]
    small_leaf_threshold = _SMALL_LEAF_FRACTION * max(leaf_sizes.values(), default=0)
    size_groups = groupby(
        leaf_sizes, lambda node_idx: leaf_sizes[node_idx] < small_leaf_threshold
    )
    return [
        build_search(nodes)
        for _, group in size_groups
        for nodes in batched(group, nodes_per_search)
    ]


def _init_trees(
    root_splits: np.ndarray, feature_masks: np.ndarray, params: BoostParams
) -> list[_GrowingTree]:
    """Initialise each tree with the highest-gain unused root split among its sampled features."""
    ranked_splits = root_splits[np.argsort(-root_splits["gain"], kind="stable")]
    features = ranked_splits["feature"]
    is_available = ranked_splits["gain"] > 0
    pool = []
    for mask in feature_masks:
        if len(candidates := np.flatnonzero(is_available & mask[features])):
            is_available[candidates[0]] = False
            pool.append(
                _GrowingTree(ranked_splits[candidates[0]], np.flatnonzero(mask), params)
            )
    return pool
