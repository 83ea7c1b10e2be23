"""Gradient boosting of many fold models over shared scans of one table.

A scan of a large table costs far more than the arithmetic of a boosting round, so rounds are taken
in batches. For each batch:

1. A pool of trees is grown from the current gradients, at one scan per level. The first of these
   scans also scores the held-out rows at each round of the last batch.
2. One more scan gives `rounds` the sums with which it goes on picking the pool's best tree, on a
   new bag of rows whenever one is due, until the pool's gain has worn down.

Thousands of rounds, for all folds, repeats and parameter sets at once, take some dozens of scans.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Generator, Sequence
from contextlib import ExitStack, suppress
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldsmith.functions.arrays import Batches, spool_batches
from foldsmith.models import measures
from foldsmith.models.blocks import BLOCK_SCHEMA, Block, missing_code, read_blocks
from foldsmith.models.curves import ValidationCurve
from foldsmith.models.growth import ScanRequest, grow_pool
from foldsmith.models.measures import FitRows, FitState, round_to_grid
from foldsmith.models.params import BINARY, BoostParams
from foldsmith.models.replay import StagedModel, exact_aucs
from foldsmith.models.rounds import BoostingRounds
from foldsmith.models.splits import SplitSearch
from foldsmith.models.trees import (
    Forest,
    Tree,
    constant_tree,
    is_split,
    merge_trees_by_structure,
)
from foldsmith.storage import ScratchTable

logger = logging.getLogger(__name__)

# Gradients and leaves are rounded to this share of the label's size. Their sums are then exact,
# so a model doesn't depend on how the rows are partitioned or the order in which tasks finish.
_PRECISION = 2.0**-24
# A pool's splits are found on one bag of rows, so it may add at most half as many trees as the
# model already has, within these limits. That keeps any one bag from shaping the model.
_ROUNDS_PER_POOL = (72, 400)
_BAGS_PER_POOL = 128
# Scans re-apply the recent trees. Beyond this many nodes per fit they are written into the blocks.
_MAX_RECENT_NODES = 1500


class FitRequest(NamedTuple):
    """A model to fit: on the rows that one fold of one repeat trains on."""

    params: BoostParams
    repeat_no: int
    fold: int


class FitResult(NamedTuple):
    """Every round's tree up to the stop, with bin numbers as thresholds, and its held-out score.

    An AUC is exact for the rounds that came near the best, and a close estimate for the others.
    """

    all_trees: list[Tree]
    held_out_scores: list[float]
    best_round: int

    @property
    def trees(self) -> list[Tree]:
        """The trees up to the best round."""
        return self.all_trees[: self.best_round]


class _TreePool(NamedTuple):
    trees: list[Tree]
    last_round: int
    least_gain: float | None = None


class _FitProgress:
    """One model's progress between scans."""

    def __init__(self, fit_no: int, request: FitRequest, cuts: np.ndarray):
        self.fit_no = fit_no
        self.request = request
        self.params = request.params
        self.n_features = len(cuts)
        self.missing_code = missing_code(cuts)
        self.is_binary = self.params.objective == BINARY
        self.random = np.random.default_rng(
            [self.params.seed, request.repeat_no, request.fold]
        )
        self.n_rows = 0
        self.start = 0.0
        self.grid = _PRECISION
        self.bag_keys = np.empty(0, np.uint64)
        self.trees: list[Tree] = []
        self.recent: list[Tree] = []
        self.curve = ValidationCurve(
            1 if self.is_binary else -1, self.params.patience or 0
        )
        self.requests = self._train()

    def state(self, pool: Sequence[Tree] = ()) -> FitState:
        """The fit as tasks see it."""
        recent = Forest(self.recent, self.missing_code)
        pool = Forest(pool, self.missing_code)
        return FitState(self.fit_no, *self.request, recent, pool, self.grid)

    def result(self) -> FitResult:
        """The finished fit; its first tree carries the starting margin."""
        first, *rest = self.trees
        trees = [
            _with_leaf_values(
                first, first["leaf_value"][~is_split(first)] + self.start
            ),
            *rest,
        ]
        if self.params.patience is None:
            return FitResult(trees, [], len(trees))
        return FitResult(
            trees[: len(self.curve.scores)], self.curve.scores, self.curve.best + 1
        )

    def _train(self) -> Generator[ScanRequest | StagedModel, list, None]:
        """The whole fit. When it needs a scan or exact AUCs, it yields that and is sent them."""
        params = self.params
        (label_sums,) = yield [], [measures.LabelStats()]
        if label_sums is None or not label_sums[0]:
            self.trees = [constant_tree(0.0)] * min(
                (params.patience or 0) + 1, params.max_rounds
            )
            self.curve.extend(np.full((len(self.trees), 2), np.nan))
            return
        self._start_from(*label_sums)
        pool, unscored = None, []
        while len(self.trees) < params.max_rounds:
            if pool is None:
                pool = yield from self._grow(unscored)
                if self.curve.has_stopped:
                    return
                unscored = []
            taken = yield from self._scan(unscored, self._taking(pool))
            if self.curve.has_stopped:
                return
            pool, unscored = self._add_rounds(pool, *taken)
        yield from self._scan(unscored)

    def _scan(
        self,
        unscored: list[measures.BlockAggregator],
        measure: measures.BlockAggregator | None = None,
    ) -> Generator[ScanRequest | StagedModel, list, Any]:
        """Take a measure, and with it score the last rounds; if they seem the end, make sure."""
        wanted = [*unscored, measure] if measure else unscored
        results = (yield [constant_tree(0.0)], wanted) if wanted else []
        if unscored:
            self.curve.extend(results[0])
            while self._is_over() and len(rounds := self.curve.undecided()):
                stages = StagedModel.of(
                    self.trees, rounds, self.missing_code, *self.request[1:]
                )
                self.curve.bounds[rounds] = (yield stages)[:, None]
        return results[-1] if measure else None

    def _is_over(self) -> bool:
        return len(self.trees) == self.params.max_rounds or self.curve.has_stopped

    def _start_from(
        self, count: float, total: float, squares: float, n_unusable: float
    ) -> None:
        """Begin with the best constant margin."""
        if n_unusable:
            raise ValueError(
                "labels must be finite numbers, and 0 or 1 for a classifier"
            )
        if self.is_binary:
            share = min(max(total / count, 1e-15), 1 - 1e-15)
            self.start = float(
                round_to_grid(math.log(share / (1 - share)), _PRECISION**2)
            )
        else:
            self.grid *= 2.0 ** math.frexp(math.sqrt(squares / count))[1]
            self.start = float(round_to_grid(total / count, self.grid))
        self.n_rows, self.recent = int(count), [constant_tree(self.start)]

    def _draw_features(self) -> np.ndarray:
        """Mark the features that each tree of the next pool may use."""
        params = self.params
        size = max(1, round(params.feature_fraction * self.n_features))
        n_trees = min(params.pooling.size, params.max_rounds - len(self.trees))
        marks = np.arange(self.n_features) < size
        return self.random.permuted(np.tile(marks, (n_trees, 1)), axis=1)

    def _coming_bags(self, n_rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys of the next rounds' bags of rows, and which of those each round has."""
        bag_nos = (len(self.trees) + np.arange(n_rounds)) // self.params.bagging_freq
        bag_nos = bag_nos * (self.params.bagging_fraction < 1)
        bag_nos = bag_nos[bag_nos < bag_nos[0] + _BAGS_PER_POOL]
        more = self.random.integers(
            0, 2**64, max(bag_nos[-1] + 1 - len(self.bag_keys), 0), np.uint64
        )
        self.bag_keys = np.append(self.bag_keys, more | np.uint64(1))
        return self.bag_keys[bag_nos[0] : bag_nos[-1] + 1], bag_nos - bag_nos[0]

    def _grow(
        self, unscored: list[measures.BlockAggregator]
    ) -> Generator[ScanRequest | StagedModel, list, _TreePool]:
        """A new pool. Without a split, its rounds and the rest of their bag's add nothing."""
        params = self.params
        n_taken = len(self.trees)
        n_bins = self.missing_code + 1
        draws, trees = self._draw_features(), []
        bag_keys = np.take(*self._coming_bags(len(draws)))
        features = np.flatnonzero(draws.any(0))
        at_root = SplitSearch(
            params,
            n_bins,
            self.grid,
            np.zeros(1, int),
            features,
            bag_keys[0],
            params.pooling.roots_per_feature,
        )
        root_splits = yield from self._scan(
            unscored, at_root if len(features) else None
        )
        if len(features) and not self.curve.has_stopped:
            trees = yield from grow_pool(
                root_splits, draws, bag_keys, params, n_bins, self.grid
            )
        if trees:
            return _TreePool(
                trees, n_taken + int(np.clip(n_taken // 2, *_ROUNDS_PER_POOL))
            )
        idle = max(
            params.pooling.size, params.bagging_freq - n_taken % params.bagging_freq
        )
        return _TreePool([constant_tree(0.0)], n_taken + idle)

    def _taking(self, pool: _TreePool) -> BoostingRounds:
        bags = self._coming_bags(
            min(pool.last_round, self.params.max_rounds) - len(self.trees)
        )
        forest = Forest(pool.trees, self.missing_code)
        seed = self.random.integers(2**63)
        return BoostingRounds(
            self.params, forest, *bags, pool.least_gain, self.grid, seed
        )

    def _add_rounds(
        self,
        pool: _TreePool,
        added: list[Tree],
        moved: np.ndarray,
        least_gain: float | None,
    ) -> tuple[_TreePool | None, list[measures.BlockAggregator]]:
        """Take in what `TakeRounds` found; give the pool if it lasts, and the rounds' measure."""
        forest = Forest(pool.trees, self.missing_code)
        owner = forest.tree_no[forest.leaves]
        total = moved[-1]
        used = [
            _with_leaf_values(pool.trees[no], total[owner == no])
            for no in np.unique(owner[total != 0])
        ]
        self.trees += added
        self.recent = merge_trees_by_structure(self.recent + used)
        lasts = least_gain is not None and len(self.trees) < pool.last_round
        scores = measures.HeldOutAuc if self.is_binary else measures.HeldOutMse
        unscored = (
            [scores(forest, total - moved, self.start)] if self.params.patience else []
        )
        return pool._replace(least_gain=least_gain) if lasts else None, unscored


def boost(
    blocks: DataFrame, cuts: np.ndarray, requests: Sequence[FitRequest]
) -> list[FitResult]:
    """Fit all requested models on the blocks that `encode_blocks` made with `cuts`.

    Fits that ask for exact AUCs wait until no other needs a scan, so that one sort serves them all.
    """
    blocks = blocks.select(*Block._fields)
    fits = [
        _FitProgress(fit_no, request, cuts) for fit_no, request in enumerate(requests)
    ]
    waiting = {fit: next(fit.requests) for fit in fits}
    with ExitStack() as copy_in_use:
        while waiting:
            served = [
                fit
                for fit, wish in waiting.items()
                if not isinstance(wish, StagedModel)
            ]
            deep_nodes = sum(
                len(tree) for fit in served for tree in fit.recent if len(tree) > 3
            )
            if deep_nodes > _MAX_RECENT_NODES * len(served):
                updated = _materialize_margins(blocks, fits)
                copy_in_use.close()
                blocks = copy_in_use.enter_context(updated)
            if served:
                wishes = zip(served, map(waiting.get, served))
                answers = measures.scan(
                    blocks, [(fit.state(pool), own) for fit, (pool, own) in wishes]
                )
            else:
                served, answers = list(waiting), exact_aucs(
                    blocks, list(waiting.values())
                )
            for fit, answer in zip(served, answers):
                del waiting[fit]
                with suppress(StopIteration):
                    waiting[fit] = fit.requests.send(answer)
            logger.debug(
                "boosting rounds per fit: %s", [len(fit.trees) for fit in fits]
            )
    return [fit.result() for fit in fits]


def _materialize_margins(
    blocks: DataFrame, fits: Sequence[_FitProgress]
) -> ScratchTable:
    """A copy of the blocks in which the fits' recent trees are part of the stored margins."""
    states = [fit.state() for fit in fits]
    missing = fits[0].missing_code

    def update(batches: Batches) -> Batches:
        for block in read_blocks(batches, missing):
            margins = np.array([FitRows(block, state).margins for state in states])
            yield block._replace(margins=margins).as_row()

    updated = ScratchTable(
        blocks.mapInArrow(lambda rows: spool_batches(update(rows)), BLOCK_SCHEMA)
    )
    for fit in fits:
        fit.recent = []
    return updated


def _with_leaf_values(tree: Tree, values: np.ndarray) -> Tree:
    valued = tree.copy()
    valued["leaf_value"][~is_split(tree)] = values
    return valued
