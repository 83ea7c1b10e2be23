"""Aggregations over the training data used by boosting, and the Spark job that computes them.

Each fit supplies the aggregators it needs next, and a single `scan` of the blocks runs them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, count
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldsmith.functions.arrays import Batches
from foldsmith.models.blocks import Block, RowSelector, read_blocks
from foldsmith.models.params import BINARY, BoostParams
from foldsmith.models.trees import Forest, predict_margins, margin_to_probability
from foldsmith.operators.partials import (
    Summaries,
    Summary,
    add_up,
    aggregate_summaries,
    narrowed,
)
from foldsmith.storage import in_small_batches

# Number of margin histogram bins for validation AUC. Bins are narrowest near the initial margin.
_AUC_BINS = 1024
_MARGINS_PER_STEP = 1 << 14
# NumPy gathers this many contiguous values about as fast as a single value.
_FITS_PER_LOOKUP = 4


class FitState(NamedTuple):
    """Per-fit state sent to tasks. The blocks' margins do not yet include the `recent` trees."""

    fit_no: int
    params: BoostParams
    repeat_no: int
    fold: int
    recent: Forest
    pool: Forest
    grid: float


class FitRows:
    """A per-fit view of one block. `recent` is the recent trees' output, if already computed."""

    def __init__(
        self,
        block: Block,
        state: FitState,
        recent: np.ndarray | None = None,
        selector: RowSelector | None = None,
    ):
        self.block = block
        self.state = state
        self.picker = selector or RowSelector(block.codes)
        self._recent = state.recent.margins(block.codes) if recent is None else recent
        self.trains = block.trains(state.repeat_no, state.fold)
        self.label = block.label(state.repeat_no)
        self.whole_histogram: np.ndarray | None = None

    def drawn(
        self, bag_key: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the rows included in the bagging sample for `bag_key`."""
        hashes = self.block.lot[rows].view(np.uint64) * bag_key
        return hashes <= self.state.params.bagging_fraction * 2.0**64

    @cached_property
    def margins(self) -> np.ndarray:
        """The fit's current raw prediction for every row."""
        stored_margins = (
            self.block.margins[self.state.fit_no] if len(self.block.margins) else 0.0
        )
        return stored_margins + self._recent

    @cached_property
    def reached(self) -> np.ndarray:
        """A mask of shape (pool nodes, rows) marking the training rows that reach each node."""
        return self.state.pool.reach(self.block.codes) & self.trains

    @cached_property
    def derivatives(self) -> np.ndarray:
        """The gradient and hessian of the loss for every row."""
        label, grid = self.label, self.state.grid
        if self.state.params.objective != BINARY:
            return np.array(
                [round_to_grid(self.margins - label, grid), np.ones(len(label))]
            )
        p = margin_to_probability(self.margins)
        return round_to_grid(np.array([p - label, np.maximum(p * (1 - p), grid)]), grid)


def rows_by_fit(block: Block, states: Sequence[FitState]) -> Iterator[FitRows]:
    """Yield a view of the block for each fit, reusing computation shared between fits."""
    selector = RowSelector(block.codes)
    for state_batch in batched(states, _FITS_PER_LOOKUP):
        for state, recent in zip(
            state_batch,
            predict_margins([fit.recent for fit in state_batch], block.codes),
        ):
            yield FitRows(block, state, recent, selector)


class BlockAggregator:
    """An aggregation over blocks that runs on executors; only the final result is collected."""

    def summarise(self, rows: FitRows) -> Summary:
        """Compute the partial aggregate for one block."""
        raise NotImplementedError

    def merge(self, partials: Iterator[Summary]) -> Summary:
        """Merge partial aggregates from multiple blocks."""
        return add_up(0, partials)

    def finish(self, total: np.ndarray) -> Any:
        """Compute the final result from the merged aggregate of all blocks."""
        return total


class LabelStats(BlockAggregator):
    """The count, sum and sum of squares of the training labels, plus the invalid label count."""

    def summarise(self, rows: FitRows) -> np.ndarray:
        label = rows.label[rows.trains]
        is_binary = rows.state.params.objective == BINARY
        is_valid = np.isin(label, (0, 1)) if is_binary else np.isfinite(label)
        return np.array(
            [len(label), label.sum(), np.square(label).sum(), (~is_valid).sum()]
        )


@dataclass(frozen=True)
class HeldOutScores(BlockAggregator):
    """Validation score bounds after each of the most recent boosting rounds taken from `pool`.

    `to_come` has shape (rounds, pool leaves) and holds the total margin added by subsequent rounds.
    """

    pool: Forest
    to_come: np.ndarray
    start: float

    def _by_round(
        self, rows: FitRows
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (round slice, validation labels, per-round margins) in batches, latest first.

        Each round updates the leaves of only one tree, so reverting it takes one lookup per row.
        """
        block = rows.block
        state = rows.state
        leaf_to_tree = self.pool.tree_no[self.pool.leaves]
        held_out = block.held_out(state.repeat_no, state.fold)
        leaf_indices = self.pool.leaf_numbers(block.codes.compress(held_out, axis=1))
        undo_deltas = np.diff(self.to_come, axis=0, append=0)
        tree_indices = leaf_to_tree[abs(undo_deltas).argmax(axis=1)]
        offsets = np.arange(len(undo_deltas)) * len(
            leaf_to_tree
        ) + leaf_to_tree.searchsorted(tree_indices)
        label = rows.label[held_out]
        running_margins = rows.margins[held_out]
        batch_size = 1 + _MARGINS_PER_STEP // max(len(label), 1)
        for end in range(len(undo_deltas), 0, -batch_size):
            rounds = slice(max(end - batch_size, 0), end)
            margins = undo_deltas.take(
                offsets[rounds, None] + leaf_indices[tree_indices[rounds]]
            )
            for round_margins in margins[::-1]:
                running_margins = np.add(
                    round_margins, running_margins, out=round_margins
                )
            yield rounds, label, margins


class HeldOutMse(HeldOutScores):
    """Validation mean squared error; NaN if there are no validation rows."""

    def summarise(self, rows: FitRows) -> np.ndarray:
        sums = np.zeros((2, len(self.to_come)))
        for rounds, label, margins in self._by_round(rows):
            sums[0, rounds] = np.square(margins - label).sum(axis=1)
            sums[1, rounds] = len(label)
        return sums

    def finish(self, total: np.ndarray) -> np.ndarray:
        return np.column_stack([_safe_divide(*total)] * 2)


class HeldOutAuc(HeldOutScores):
    """Lower and upper bounds on validation AUC; NaN if either class is absent.

    The lower bound treats every positive-negative pair within a bin as incorrectly ranked, and
    the upper bound as correctly ranked.
    """

    def summarise(self, rows: FitRows) -> np.ndarray:
        counts = np.zeros((len(self.to_come), 2, _AUC_BINS), np.int64)
        offsets = None
        for rounds, label, margins in self._by_round(rows):
            if offsets is None:
                offsets = (
                    np.int32(2 * np.arange(len(margins))[:, None] + label) * _AUC_BINS
                )
            deltas = margins - self.start
            flat_counts = counts[rounds].ravel()
            scaled = abs(deltas)
            np.copysign(np.sqrt(scaled, out=scaled), deltas, out=scaled)
            scaled *= _AUC_BINS / 8
            scaled += _AUC_BINS / 2
            bin_indices = scaled.clip(0, _AUC_BINS - 1, out=scaled).astype(np.int32)
            bin_indices += offsets[: len(bin_indices)]
            flat_counts += np.bincount(bin_indices.ravel(), minlength=len(flat_counts))
        return narrowed(counts)

    def finish(self, total: np.ndarray) -> np.ndarray:
        negatives, positives = total.astype(float).swapaxes(0, 1)
        cum_negatives = negatives.cumsum(axis=1)
        n_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
        return _safe_divide(
            (positives * [cum_negatives - negatives, cum_negatives]).sum(axis=2),
            n_pairs,
        ).T


def scan(
    blocks: DataFrame, work: Sequence[tuple[FitState, Sequence[BlockAggregator]]]
) -> list[list[Any]]:
    """Run all aggregators in one pass and return results per fit; each is None for empty input."""
    aggregators = [agg for _, fit_aggs in work for agg in fit_aggs]
    states = [state for state, _ in work]
    missing_bin = work[0][0].pool.missing_code

    def summarise_partition(batches: Batches) -> Summaries:
        for block in read_blocks(batches, missing_bin):
            keys = count()
            for rows, (_, fit_aggs) in zip(rows_by_fit(block, states), work):
                yield from (
                    (key, agg.summarise(rows)) for agg, key in zip(fit_aggs, keys)
                )

    with in_small_batches(blocks.sparkSession):
        results_by_key = aggregate_summaries(
            blocks,
            len(aggregators),
            summarise_partition,
            merge=lambda key, partials: aggregators[key].merge(partials),
            finish=lambda key, total: aggregators[key].finish(total),
        )
    results = map(results_by_key.get, count())
    return [[next(results) for _ in fit_aggs] for _, fit_aggs in work]


def round_to_grid(values: np.ndarray, grid: float) -> np.ndarray:
    """Round each value to the nearest multiple of `grid`."""
    return np.rint(values / grid) * grid


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)
