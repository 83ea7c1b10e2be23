"""Histogram-based split finding for a tree's leaves.

Each task sums its rows' gradients per feature, leaf and bin. Spark shuffles these histograms by
tree, and the task that merges a tree's histograms also searches them, so only the best splits are
collected. The sums are integer multiples of the fit's quantisation step (`grid`), so they are
serialised as integers using only as many bytes as needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np

from foldsmith.models.measures import FitRows, BlockAggregator
from foldsmith.models.params import BINARY, BoostParams
from foldsmith.operators.partials import Summary, as_byte_planes, from_byte_planes

# Rows go left if their bin for the feature is <= `cut`. The gain is 0 if there is no valid split.
SPLIT_DTYPE = np.dtype(
    [
        ("gain", np.float64),
        ("feature", np.int32),
        ("cut", np.int32),
        ("missing_left", np.bool_),
        ("n_left", np.int64),
        ("n_right", np.int64),
    ]
)

_GRADIENT, _HESSIAN, _COUNT = range(3)
# Below this many rows per bin, a block's raw rows are cheaper to shuffle than their histogram.
_ROWS_PER_BIN = 12
_PARTS_PER_MERGE = 8
# Use histogram subtraction if it skips at least this fraction of a block's training rows.
_MIN_SAVED_FRACTION = 0.2
# Approximate number of values per chunk, balancing CPU cache locality against per-chunk overhead.
_VALUES_PER_STEP = 1 << 17
# A double represents integers of up to this many bits exactly.
_EXACT_BITS = 53


@dataclass(frozen=True)
class SplitSearch(BlockAggregator):
    """Find the best split on one bag for each of `nodes`, which are leaves of one pool tree.

    If `per_feature` is set, instead find that many splits of a single node for each of `features`:
    the feature's bins are divided into that many equal segments, each giving its best split.
    """

    params: BoostParams
    n_bins: int
    grid: float
    nodes: np.ndarray
    features: np.ndarray
    bag_key: np.uint64
    per_feature: int = 0

    def summarise(self, rows: FitRows) -> Summary:
        node_masks = rows.reached[self.nodes] & rows.drawn(self.bag_key)
        node_sizes = np.array(list(map(np.count_nonzero, node_masks)))
        n_train = rows.trains.sum()
        n_saved = node_sizes.max() - (n_train - node_sizes.sum())
        if (
            self.per_feature
            or self.sends_rows(node_sizes.sum())
            or n_saved < _MIN_SAVED_FRACTION * n_train
        ):
            return self._smaller_form(self._rows_in(rows, node_masks))
        return self._packed(
            [self._by_subtraction(rows, node_masks, node_sizes.argmax())]
        )

    def merge(self, parts: Iterator[Summary]) -> Summary:
        raw_parts, sums = [], None
        for batch in batched(parts, _PARTS_PER_MERGE):
            raw_parts += [part for part in batch if isinstance(part, tuple)]
            parts_to_sum = [part for part in batch if not isinstance(part, tuple)]
            if raw_parts:
                raw_parts = [tuple(map(np.hstack, zip(*raw_parts)))]
                if (
                    parts_to_sum
                    or sums is not None
                    or not self.sends_rows(len(raw_parts[0][-1]))
                ):
                    parts_to_sum.append(raw_parts.pop())
            for part in parts_to_sum:
                sums = self._summed(part, sums)
        return raw_parts[0] if sums is None else self._packed([sums])

    def finish(self, total: Summary) -> np.ndarray:
        n_segments = self.per_feature or 1
        chunk_splits = [
            _best_splits(chunk, self.params, n_segments)
            for chunk in self._histograms(total)
        ]
        splits = np.concatenate(chunk_splits).reshape(len(self.features), -1)
        splits["feature"], splits["cut"] = (
            self.features[:, None],
            self._cuts[splits["cut"]],
        )
        if self.per_feature:
            return splits.ravel()
        return splits[splits["gain"].argmax(axis=0), np.arange(len(self.nodes))]

    def sends_rows(self, n_rows: int) -> bool:
        """Return whether `n_rows` rows are sent raw, as a tuple, instead of as a histogram."""
        return n_rows < _ROWS_PER_BIN * self.n_bins * len(self.nodes)

    def descend(
        self, raw_rows: Summary, splits: np.ndarray, child_indices: np.ndarray
    ) -> Summary:
        """Route raw rows to their child nodes according to `splits`.

        `child_indices` holds, per node and side, the child's index in the next search, or -1 to
        drop its rows.
        """
        codes, derivatives, node_no = raw_rows
        row_splits = splits[node_no]
        bins = codes[
            self.features.searchsorted(row_splits["feature"]), np.arange(len(node_no))
        ]
        goes_left = np.where(
            bins == self.n_bins - 1,
            row_splits["missing_left"],
            bins <= row_splits["cut"],
        )
        node_no = np.where(goes_left, *child_indices[node_no].T)
        return tuple(
            part.compress(node_no >= 0, axis=-1)
            for part in (codes, derivatives, node_no)
        )

    @property
    def _cuts(self) -> np.ndarray:
        """Return the bins used as candidate split thresholds.

        Blocks are binned once, at the finest resolution of any fit, so a coarser fit uses evenly
        spaced bins.
        """
        n_cuts = min(self.params.max_bin - 1, self.n_bins - 2)
        return np.arange(1, n_cuts + 1) * (self.n_bins - 2) // n_cuts - 1

    def _rows_in(self, rows: FitRows, node_masks: np.ndarray) -> tuple[np.ndarray, ...]:
        node_no, row_indices = np.divmod(
            np.flatnonzero(node_masks), node_masks.shape[1]
        )
        codes = rows.picker.pick(self.features, row_indices)
        return codes, rows.derivatives.take(row_indices, axis=1), node_no

    def _by_subtraction(
        self, rows: FitRows, node_masks: np.ndarray, largest_node: int
    ) -> np.ndarray:
        """Build the node histograms, deriving that of `largest_node` by histogram subtraction.

        All other rows are subtracted from the histogram of all training rows, which is computed
        once and reused for every tree in the pool.
        """
        if rows.whole_histogram is None:
            root_search = replace(
                self, nodes=self.nodes[:1], features=np.arange(len(rows.block.codes))
            )
            rows.whole_histogram = root_search._summed(
                root_search._rows_in(rows, rows.trains[None])
            )
        node_masks[largest_node] = rows.trains & ~node_masks.any(axis=0)
        sums = self._summed(self._rows_in(rows, node_masks))
        node_sums = sums.reshape(3, len(self.features), len(self.nodes), -1)
        node_sums[:, :, largest_node] = rows.whole_histogram[
            :, self.features
        ] - node_sums.sum(axis=2)
        return sums

    def _summed(self, summary: Summary, sums: np.ndarray | None = None) -> np.ndarray:
        """Accumulate a summary's histograms into `sums`, allocating the array if needed."""
        if sums is None:
            sums = np.zeros(
                (3, len(self.features) * len(self.nodes), len(self._cuts) + 2)
            )
        start = 0
        for chunk in self._histograms(summary):
            for acc, stat in zip(sums, chunk):
                acc[start : start + len(stat)] += stat
            start += len(stat)
        return sums

    def _smaller_form(self, raw_rows: tuple[np.ndarray, ...]) -> Summary:
        return (
            raw_rows
            if self.sends_rows(len(raw_rows[-1]))
            else self._packed(self._histograms(raw_rows))
        )

    def _packed(
        self, histograms: Iterable[Sequence[np.ndarray]]
    ) -> list[list[np.ndarray]]:
        """Serialise histograms for the shuffle. For squared loss, counts also serve as hessians."""
        packed = []
        chunk_size = max(1, _VALUES_PER_STEP // self.n_bins)
        for gradient, hessian, counts in histograms:
            derivatives = (
                [gradient, hessian] if self.params.objective == BINARY else [gradient]
            )
            for start in range(0, len(counts), chunk_size):
                chunk = slice(start, start + chunk_size)
                quantised = [
                    counts[chunk],
                    *(stat[chunk] / self.grid for stat in derivatives),
                ]
                packed.append(list(map(as_byte_planes, quantised)))
        return packed

    def _histograms(self, summary: Summary) -> Iterator[Sequence[np.ndarray]]:
        """Yield gradient, hessian and count histograms in chunks, ordered by feature, then node.

        There is one bin up to each threshold, one above the last and one for missing values.
        """
        bin_map = np.append(self._cuts, self.n_bins - 2).searchsorted(
            np.arange(self.n_bins)
        )
        width = bin_map[-1] + 1
        if not isinstance(summary, tuple):
            for packed in summary:
                counts, *quantised = map(from_byte_planes, packed)
                gradient, hessian, *_ = (
                    *(stat * self.grid for stat in quantised),
                    counts,
                )
                yield gradient, hessian, counts
            return
        codes, derivatives, node_no = summary
        if not self.sends_rows(len(node_no)):
            sums, bin_starts = self._by_finest_bins(*summary), bin_map.searchsorted(
                np.arange(width)
            )
            yield (
                np.add.reduceat(sums, bin_starts, axis=2)
                if width < self.n_bins
                else sums
            )
            return
        stride = len(self.nodes) * width
        chunk_size = min(
            len(codes), max(1, _VALUES_PER_STEP // max(len(node_no), stride))
        )
        offsets = np.arange(chunk_size)[:, None] * stride + node_no * width
        gradient, hessian = np.tile(derivatives, chunk_size)
        for start in range(0, len(codes), chunk_size):
            chunk = codes[start : start + chunk_size]
            chunk = bin_map.take(chunk) if width < self.n_bins else chunk
            flat_bins = (chunk + offsets[: len(chunk)]).ravel()
            n_flat_bins = len(chunk) * stride
            sums = [np.bincount(flat_bins, minlength=n_flat_bins)] * 3
            sums[_GRADIENT] = np.bincount(
                flat_bins, gradient[: len(flat_bins)], n_flat_bins
            )
            if self.params.objective == BINARY:
                sums[_HESSIAN] = np.bincount(
                    flat_bins, hessian[: len(flat_bins)], n_flat_bins
                )
            yield [stat.reshape(-1, width) for stat in sums]

    def _by_finest_bins(
        self, codes: np.ndarray, derivatives: np.ndarray, node_no: np.ndarray
    ) -> np.ndarray:
        """Build full-resolution histograms for many rows without a separate pass for the counts.

        Each row adds `count_unit` to its last derivative. This is more than twice the largest
        possible sum of that derivative over a chunk, so the count is recovered by dividing and
        rounding. Chunks are small enough for both the sum and the count to be exact.
        """
        weights = (
            derivatives if self.params.objective == BINARY else derivatives[:_HESSIAN]
        )
        n_bits = math.frexp(abs(weights[-1]).max(initial=0) / self.grid)[1]
        chunk_size = 1 << max((_EXACT_BITS - 2 - n_bits) // 2, 0)
        count_unit = self.grid * chunk_size * 2.0 ** (n_bits + 1)
        sums = np.zeros((3, len(codes), len(self.nodes) * self.n_bins))
        for start in range(0, len(node_no), chunk_size):
            chunk = slice(start, start + chunk_size)
            node_offsets = node_no[chunk] * self.n_bins
            min_offset = node_offsets.min()
            size = np.ptp(node_offsets) + self.n_bins
            offsets = (node_offsets - min_offset).astype(np.min_scalar_type(size))
            packed_weights = [*weights[:-1, chunk], weights[-1, chunk] + count_unit]
            chunk_sums = np.empty((len(packed_weights), len(codes), size))
            for feature_idx, feature_codes in enumerate(codes[:, chunk]):
                flat_bins = (feature_codes + offsets).astype(np.intp)
                for stat_idx, values in enumerate(packed_weights):
                    chunk_sums[stat_idx, feature_idx] = np.bincount(
                        flat_bins, values, size
                    )
            counts = np.rint(chunk_sums[-1] / count_unit)
            chunk_sums[-1] -= counts * count_unit
            sums[: len(chunk_sums), :, min_offset : min_offset + size] += chunk_sums
            sums[len(chunk_sums) :, :, min_offset : min_offset + size] += counts
        return sums.reshape(3, -1, self.n_bins)


def _best_splits(
    sums: Sequence[np.ndarray], params: BoostParams, n_segments: int
) -> np.ndarray:
    """Find the best split per histogram and segment, with missing values on the higher-gain side.

    Only thresholds just above a non-empty bin are tried, as most of a small node's bins are empty.
    """
    n_histograms, n_bins = sums[_COUNT].shape
    nonempty_bins = np.flatnonzero(sums[_COUNT] > 0)
    prefix_sums = [_cumulative_sums(stat.take(nonempty_bins)) for stat in sums]
    offsets = np.arange(n_histograms + 1) * n_bins
    segment_edges = -(np.arange(n_segments + 1) * (2 - n_bins) // n_segments)
    edges = nonempty_bins.searchsorted(offsets[:-1, None] + segment_edges)
    starts = np.append(edges[:, 0], len(nonempty_bins))
    start_sums = np.array([prefix_sum[starts] for prefix_sum in prefix_sums])
    preceding, total, missing = np.repeat(
        [start_sums[:, :-1], np.diff(start_sums), [stat[:, -1] for stat in sums]],
        n_segments,
        axis=2,
    )
    has_missing = missing[_COUNT] > 0
    parent_score = params.leaf_score(*total[:_COUNT])

    splits = np.zeros(n_histograms * n_segments, SPLIT_DTYPE)
    for missing_left, base in ((False, preceding), (True, preceding - missing)):
        # Cumulative counts are monotonic, so thresholds with enough rows per side are contiguous.
        cum_counts = prefix_sums[_COUNT][1:]
        min_rows = params.min_data_in_leaf
        limits = base[_COUNT] + min_rows, base[_COUNT] + total[_COUNT] - min_rows + 1
        low, high = cum_counts.searchsorted(np.array(limits, cum_counts.dtype))
        low = np.maximum(low, edges[:, :-1].ravel())
        high = np.minimum(high, edges[:, 1:].ravel())
        if not len(
            segments := np.flatnonzero(
                (high > low) & (has_missing | (not missing_left))
            )
        ):
            continue
        n_candidates = (high - low)[segments]
        candidates = np.repeat(
            high[segments] - n_candidates.cumsum(), n_candidates
        ) + np.arange(n_candidates.sum())
        left, right = (
            stats[:_COUNT, segments].repeat(n_candidates, axis=1)
            for stats in (-base, total)
        )
        for left_stat, prefix_sum in zip(left, prefix_sums):
            left_stat += prefix_sum[1:].take(candidates)
        right -= left
        score = params.leaf_score(*left) + params.leaf_score(*right)
        score[
            np.minimum(left[_HESSIAN], right[_HESSIAN]) < params.min_sum_hessian_in_leaf
        ] = 0
        best = _segment_argmax(score, n_candidates)
        gain = score[best] - parent_score[segments]
        is_better = gain > np.maximum(
            splits["gain"][segments], params.min_gain_to_split
        )
        segments, candidates = segments[is_better], candidates[best[is_better]]
        n_left = cum_counts[candidates] - base[_COUNT, segments]
        n_right = total[_COUNT, segments] - n_left
        splits["gain"][segments], splits["cut"][segments] = (
            gain[is_better],
            nonempty_bins[candidates] % n_bins,
        )
        splits["n_left"][segments], splits["n_right"][segments] = n_left, n_right
        # If training saw no missing values, they default to the larger child.
        splits["missing_left"][segments] = missing_left | ~has_missing[segments] & (
            n_left >= n_right
        )
    return splits


def _cumulative_sums(values: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(values) + 1, values.dtype)
    values.cumsum(out=totals[1:])
    return totals


def _segment_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index in `values` of the first maximum in each segment of the given `lengths`."""
    starts = lengths.cumsum() - lengths
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, starts).repeat(lengths)
    )
    return max_indices[max_indices.searchsorted(starts)]
