"""Compute exact metrics for a fold model at many boosting rounds by replaying trees on binned rows.

AUC requires rows sorted by margin, but one margin per row and round is far too much to shuffle.
Margins change little between nearby rounds, whose trees have few distinct structures. Rounds are
therefore grouped into *windows*, each range-partitioned by margin into *slices*. A row is sent once
per window to each slice it spans, encoded as its initial margin and its leaf index in each tree
structure (one bit for a stump). Each slice then replays the window to reconstruct the margins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldsmith.functions.arrays import Batches, chunk_by_size
from foldsmith.models.blocks import Block, read_blocks
from foldsmith.models.trees import Forest, Tree, is_split, merge_trees_by_structure
from foldsmith.operators.draws import SAMPLE_ROWS_PER_QUANTILE
from foldsmith.operators.partials import Summaries, aggregate_summaries, narrowed
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import in_small_batches

_ROUNDS_PER_WINDOW = 512
_SHAPES_PER_WINDOW = 96
# Slice size as a multiple of the hot group size; an encoded row takes only a few dozen bytes.
_SLICE_TO_GROUP = 4
# Approximate total rows across the windows in one shuffle. Each shuffle is freed before the next.
_ROWS_PER_SHUFFLE = 1 << 25


class StagedModel(NamedTuple):
    """A fold model scored at selected rounds on held-out rows, or on training rows if `trained`."""

    forest: Forest
    rounds: np.ndarray
    repeat_no: int
    fold: int
    trained: bool = False

    @classmethod
    def of(
        cls,
        trees: Sequence[Tree],
        rounds: np.ndarray,
        missing_code: int,
        repeat_no: int,
        fold: int,
    ) -> StagedModel:
        """Build a model with a stage after each of `rounds` (zero-based, in ascending order)."""
        return cls(
            Forest(trees[: rounds[-1] + 1], missing_code), rounds, repeat_no, fold
        )

    def rows(self, block: Block) -> np.ndarray:
        """Return a mask of the rows to score in `block`."""
        return (block.trains if self.trained else block.held_out)(
            self.repeat_no, self.fold
        )


class _StageWindow(NamedTuple):
    """Consecutive stages of the `owner` model, which is stored without its trees.

    `lead` advances the margins from the end of the model's previous window to the first stage. Each
    entry in `steps` advances one more stage and lists its trees as (`shapes` index, leaf values).
    """

    owner_no: int
    owner: StagedModel
    n_rows: int
    n_slices: int
    lead: Forest
    shapes: Forest
    steps: list[list[tuple[int, list[float]]]]

    def replay(
        self, initial_margins: np.ndarray, leaf_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the margins at each stage, reusing one array that is updated in place."""
        margins = initial_margins.copy()
        yield margins
        for step in self.steps:
            for shape_idx, leaf_values in step:
                margins += np.take(leaf_values, leaf_indices[shape_idx])
            yield margins


class _MarginPaths(NamedTuple):
    """Encoded margin paths for one class in a window; `counts` is the number of rows per path."""

    positive: np.bool_
    first: np.ndarray
    counts: np.ndarray
    leaf_bits: np.ndarray

    @property
    def leaf_type(self) -> np.dtype:
        return np.min_scalar_type((1 << len(self.leaf_bits)) - 1)

    def leaf_nos(self) -> np.ndarray:
        dtype = self.leaf_type
        bit_planes = (
            np.unpackbits(packed, axis=1, count=len(self.first))
            for packed in self.leaf_bits
        )
        return sum(
            plane.astype(dtype, copy=False) << bit
            for bit, plane in enumerate(bit_planes)
        )


def exact_aucs(blocks: DataFrame, models: Sequence[StagedModel]) -> list[np.ndarray]:
    """Return each model's AUC at every stage, or NaN if either class is absent."""
    rows_per_slice = _SLICE_TO_GROUP * setting(blocks.sparkSession, HOT_GROUP_ROWS)
    row_counts = _count_rows(blocks, models)
    results = [[] for _ in models]
    windows = chain.from_iterable(
        _build_windows(model_idx, model, n_rows, n_rows // rows_per_slice + 1)
        for model_idx, (model, n_rows) in enumerate(zip(models, row_counts))
    )
    for head, *rest in chunk_by_size(
        windows, lambda window: window.n_rows + 1, _ROWS_PER_SHUFFLE
    ):
        model = models[head.owner_no]
        lead_trees = _unpack_trees(model.forest)[
            : model.rounds[len(results[head.owner_no])] + 1
        ]
        chunk = [
            head._replace(
                lead=Forest(
                    merge_trees_by_structure(lead_trees), head.lead.missing_code
                )
            ),
            *rest,
        ]
        for window, aucs in zip(chunk, _window_aucs(blocks, chunk)):
            results[window.owner_no].extend(aucs)
    return [np.array(aucs) for aucs in results]


def mean_squared_errors(
    blocks: DataFrame, models: Sequence[StagedModel]
) -> list[np.ndarray]:
    """Return each model's mean squared error at every stage, or NaN if there are no rows."""
    windows = [
        window
        for indexed_model in enumerate(models)
        for window in _build_windows(*indexed_model)
    ]

    def sum_squared_errors(batches: Batches) -> Summaries:
        for window_idx, labels, _, stage_margins in _replay_margins(batches, windows):
            sums = [
                (np.square(margins - labels).sum(), len(labels))
                for margins in stage_margins
            ]
            yield window_idx, np.array(sums)

    sums = aggregate_summaries(blocks, len(windows), sum_squared_errors)
    results = [[] for _ in models]
    for window_idx, window in enumerate(windows):
        sse, n_rows = sums.get(window_idx, np.zeros((len(window.steps) + 1, 2))).T
        results[window.owner_no].extend(sse / np.where(n_rows > 0, n_rows, np.nan))
    return [np.array(errors) for errors in results]


def _count_rows(blocks: DataFrame, models: Sequence[StagedModel]) -> list[int]:
    stripped_models = list(map(_without_trees, models))
    missing_code = models[0].forest.missing_code

    def count_per_block(batches: Batches) -> Summaries:
        for block in read_blocks(batches, missing_code):
            yield 0, np.array([model.rows(block).sum() for model in stripped_models])

    return (
        aggregate_summaries(blocks, 1, count_per_block)
        .get(0, np.zeros(len(models), int))
        .tolist()
    )


def _build_windows(
    model_idx: int, stages: StagedModel, n_rows: int = 0, n_slices: int = 1
) -> Iterator[_StageWindow]:
    """Group a model's stages into windows.

    Windows are shorter in early rounds and when slices are narrow, so each row spans few slices.
    """
    trees = _unpack_trees(stages.forest)
    missing_code = stages.forest.missing_code
    window_parts, shapes, steps, max_end = [], {}, [], 0
    for start, end in pairwise([0, *(stages.rounds + 1)]):
        new_trees = (
            merge_trees_by_structure(trees[start:end])
            if end - start > 1
            else trees[start:end]
        )
        keyed_trees = [(_shape_key(tree), tree) for tree in new_trees]
        if end > max_end or len(shapes) + len(keyed_trees) > _SHAPES_PER_WINDOW:
            shapes, steps = {}, []
            max_end = end + min(end // n_slices, _ROUNDS_PER_WINDOW)
            window_parts.append((new_trees, shapes, steps))
            continue
        for key, tree in keyed_trees:
            shapes.setdefault(key, (len(shapes), tree))
        steps.append(
            [
                (shapes[key][0], tree["leaf_value"][~is_split(tree)].tolist())
                for key, tree in keyed_trees
            ]
        )
    for lead_trees, shapes, steps in window_parts:
        forests = Forest(lead_trees, missing_code), Forest(
            [tree for _, tree in shapes.values()], missing_code
        )
        yield _StageWindow(
            model_idx, _without_trees(stages), n_rows, n_slices, *forests, steps
        )


def _replay_margins(
    batches: Batches, windows: Sequence[_StageWindow], sample_fraction: float = 1.0
) -> Iterator[tuple[int, np.ndarray, np.ndarray, Iterator[np.ndarray]]]:
    """Yield (window index, labels, leaf indices, margins by stage) for each block and window.

    Each margin iterator must be exhausted before advancing to the next window. `sample_fraction`
    sets the fraction of rows to include.
    """

    def iter_stage_margins(
        window: _StageWindow, margins: np.ndarray, leaf_indices: np.ndarray
    ) -> Iterator:
        for current_margins in window.replay(margins, leaf_indices):
            yield current_margins
        margins[:] = current_margins

    for block in read_blocks(batches, windows[0].lead.missing_code):
        model_idx = None
        sample_mask = block.lot.view(np.uint64) <= sample_fraction * 2.0**64
        for window_idx, window in enumerate(windows):
            if window.owner_no != model_idx:
                model_idx = window.owner_no
                mask = window.owner.rows(block) & sample_mask
                codes = block.codes.compress(mask, axis=1)
                labels = block.labels[0][mask]
                margins = np.zeros(len(labels))
            if len(labels):
                margins += window.lead.margins(codes)
                leaf_indices = window.shapes.leaf_numbers(codes)
                yield window_idx, labels, leaf_indices, iter_stage_margins(
                    window, margins, leaf_indices
                )


def _sample_slice_edges(
    blocks: DataFrame, windows: Sequence[_StageWindow]
) -> list[np.ndarray]:
    """Estimate each window's slice boundaries from a sample of its final margins.

    Sampling affects only the slice sizes, not the resulting AUCs.
    """
    fractions = [
        SAMPLE_ROWS_PER_QUANTILE * window.n_slices / window.n_rows
        for window in windows
        if window.n_slices > 1
    ]

    def sample_margins(batches: Batches) -> Summaries:
        for window_idx, _, _, stage_margins in _replay_margins(
            batches, windows, max(fractions)
        ):
            *_, final_margins = stage_margins
            yield window_idx, final_margins

    def compute_quantiles(window_idx: int, sample: np.ndarray) -> np.ndarray:
        n_slices = windows[window_idx].n_slices
        return np.unique(
            np.sort(sample)[np.arange(1, n_slices) * len(sample) // n_slices]
        )

    def concat_samples(_: int, parts: Iterator[np.ndarray]) -> np.ndarray:
        return np.concatenate(list(parts))

    quantiles = (
        aggregate_summaries(
            blocks, len(windows), sample_margins, concat_samples, compute_quantiles
        )
        if fractions
        else {}
    )
    return [
        np.r_[-np.inf, quantiles.get(window_idx, []), np.inf]
        for window_idx in range(len(windows))
    ]


def _window_aucs(
    blocks: DataFrame, windows: Sequence[_StageWindow]
) -> Iterator[np.ndarray]:
    """Yield each window's AUCs, using a single shuffle of the margin paths."""
    window_edges = _sample_slice_edges(blocks, windows)
    slices = [
        (window, *bounds)
        for window, edges in zip(windows, window_edges)
        for bounds in pairwise(edges)
    ]
    key_offsets = np.cumsum([0, *(len(edges) - 1 for edges in window_edges)])

    def partition_paths(batches: Batches) -> Summaries:
        for window_idx, *row_data in _replay_margins(batches, windows):
            for slice_idx, paths in _paths_by_slice(
                *row_data, window_edges[window_idx]
            ):
                yield key_offsets[window_idx] + slice_idx, (tuple(paths),)

    with in_small_batches(blocks.sparkSession):
        slice_counts = aggregate_summaries(
            blocks,
            len(slices),
            partition_paths,
            merge=lambda _, parts: tuple(chain.from_iterable(parts)),
            finish=lambda key, parts: _count_pairs(
                *slices[key], list(map(_MarginPaths._make, parts))
            ),
            combine=False,
        )
    for window, key_range in zip(windows, pairwise(key_offsets)):
        zero_counts = np.zeros((len(window.steps) + 1, 3))
        negatives, positives, concordant = np.array(
            [slice_counts.get(key, zero_counts) for key in range(*key_range)]
        ).T
        concordant = (
            concordant + positives * (negatives.cumsum(axis=1) - negatives)
        ).sum(axis=1)
        n_pairs = positives.sum(axis=1) * negatives.sum(axis=1)
        yield concordant / np.where(n_pairs > 0, n_pairs, np.nan)


def _paths_by_slice(
    labels: np.ndarray,
    leaf_indices: np.ndarray,
    stage_margins: Iterator[np.ndarray],
    edges: np.ndarray,
) -> Iterator[tuple[int, _MarginPaths]]:
    """Encode a block's rows and assign each to every slice from its minimum to maximum margin."""
    margins = next(stage_margins)
    initial_margins = margins.copy()
    min_margins = margins.copy()
    max_margins = margins.copy()
    for margins in stage_margins:
        np.minimum(min_margins, margins, out=min_margins)
        np.maximum(max_margins, margins, out=max_margins)
    bits = range(int(leaf_indices.max(initial=1)).bit_length())
    for is_positive in np.unique(labels == 1):
        rows = np.flatnonzero((labels == 1) == is_positive)
        rows, counts = _count_distinct_paths(
            rows[margins[rows].argsort()], initial_margins, leaf_indices
        )
        first_slice, last_slice = (
            edges[1:].searchsorted(bound[rows]) for bound in (min_margins, max_margins)
        )
        spans = last_slice - first_slice + 1
        path_indices = np.repeat(np.arange(len(rows)), spans)
        slice_indices = (last_slice + 1 - spans.cumsum())[path_indices] + np.arange(
            len(path_indices)
        )
        order = narrowed(slice_indices).argsort(kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(slice_indices[order])) + 1):
            slice_rows = rows[path_indices[group]]
            weights = narrowed(counts[path_indices[group]])
            leaves = leaf_indices.take(slice_rows, axis=1)
            packed = np.array(
                [np.packbits(leaves & (1 << bit), axis=1) for bit in bits]
            )
            yield slice_indices[group[0]], _MarginPaths(
                is_positive, initial_margins[slice_rows], weights, packed
            )


def _count_distinct_paths(
    rows: np.ndarray, initial_margins: np.ndarray, leaf_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run-length encode `rows` by margin path, returning each run's first row and length.

    A margin shared by much of the table is then sent once per block, which avoids skewed slices.
    """
    is_duplicate = np.append(False, np.diff(initial_margins[rows]) == 0)
    tie_indices = np.flatnonzero(is_duplicate)
    leaves, prev_leaves = (
        leaf_indices.take(rows[indices], axis=1)
        for indices in (tie_indices, tie_indices - 1)
    )
    is_duplicate[tie_indices] = (leaves == prev_leaves).all(axis=0)
    run_starts = np.flatnonzero(~is_duplicate)
    return rows[run_starts], np.diff(run_starts, append=len(rows))


def _count_pairs(
    window: _StageWindow, low: float, high: float, parts: Sequence[_MarginPaths]
) -> np.ndarray:
    """Count negatives, positives and concordant pairs with margins in (`low`, `high`] per stage.

    A tie counts as half a concordant pair.
    """

    def iter_sorted_margins(
        initial_margins: np.ndarray, counts: np.ndarray, leaf_indices: np.ndarray
    ) -> Iterator[tuple]:
        cum_counts = np.arange(len(counts) + 1.0)
        is_unweighted = counts.max(initial=1) == 1
        for margins in window.replay(initial_margins, leaf_indices):
            if not is_unweighted:
                cum_counts = np.append(0.0, counts[margins.argsort()].cumsum())
            sorted_margins = np.sort(margins)
            start, end = sorted_margins.searchsorted([low, high], "right")
            yield sorted_margins[start:end], cum_counts[start : end + 1] - cum_counts[
                start
            ]

    def iter_class_runs(is_positive: bool) -> Iterator[Iterator[tuple]]:
        class_parts = [part for part in parts if part.positive == is_positive]
        # Handle single-row paths separately: a plain sort is several times faster than an argsort.
        for masks in (
            [part.counts == 1 for part in class_parts],
            [part.counts > 1 for part in class_parts],
        ):
            if masked_parts := [
                (part, mask) for part, mask in zip(class_parts, masks) if mask.any()
            ]:
                yield iter_sorted_margins(*_concat_paths(masked_parts))

    runs_by_class = [list(iter_class_runs(False)), list(iter_class_runs(True))]
    totals = np.zeros((len(window.steps) + 1, 3))
    for stage_totals in totals:
        stage_runs = [list(map(next, runs)) for runs in runs_by_class]
        stage_totals[:2] = [
            sum(cum_counts[-1] for _, cum_counts in runs) for runs in stage_runs
        ]
        for (negatives, cum_negatives), (positives, cum_counts) in product(*stage_runs):
            if len(negatives):
                ranks = negatives.searchsorted(positives)
                is_tied = negatives.take(ranks, mode="clip") == positives
                concordant = cum_negatives[ranks]
                n_at_or_below = cum_negatives[
                    negatives.searchsorted(positives[is_tied], "right")
                ]
                concordant[is_tied] = (concordant[is_tied] + n_at_or_below) / 2
                stage_totals[2] += (np.diff(cum_counts) * concordant).sum()
    return totals


def _concat_paths(
    masked_parts: Sequence[tuple[_MarginPaths, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Concatenate the initial margins, counts and leaf indices of the selected rows.

    Leaf indices are unpacked one part at a time.
    """
    initial_margins = np.concatenate([part.first[mask] for part, mask in masked_parts])
    counts = np.concatenate([part.counts[mask] for part, mask in masked_parts])
    first_part = masked_parts[0][0]
    offsets = np.cumsum([0, *(mask.sum() for _, mask in masked_parts)])
    leaf_indices = np.empty(
        (first_part.leaf_bits.shape[1], len(initial_margins)), first_part.leaf_type
    )
    for (part, mask), (start, end) in zip(masked_parts, pairwise(offsets)):
        leaf_indices[:, start:end] = part.leaf_nos().compress(mask, axis=1)
    return initial_margins, counts, leaf_indices


def _without_trees(stages: StagedModel) -> StagedModel:
    return stages._replace(forest=Forest([]), rounds=stages.rounds[:0])


def _unpack_trees(forest: Forest) -> list[Tree]:
    return np.split(forest.nodes, forest.ends[:-1])


def _shape_key(tree: Tree) -> bytes:
    shape = tree.copy()
    shape["leaf_value"] = shape["n_rows"] = 0
    return shape.tobytes()
