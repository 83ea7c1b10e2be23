"""Exact quantiles for many features at once. Only slices that contain a quantile are shuffled."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from foldsmith.functions.columns import feature_array
from foldsmith.operators.slices import Slice, slice_columns
from foldsmith.storage import shuffle_cleanup_enabled, in_small_batches


@dataclass(frozen=True)
class Quantiles:
    """Quantile edges, min to max, that split each feature's `n` finite values into `parts` bins.

    Edge `k` lies at sorted position `(n - 1) * k / parts`. `lower` and `upper` have shape
    (features, edges) and hold the values on either side of that position, or NaN for a feature
    with no values.
    """

    parts: int
    n: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def exact(self, feature_no: int) -> list[Fraction]:
        """Return a feature's exact, linearly interpolated edges, or [] if it has no values."""
        n = int(self.n[feature_no])
        bounds = zip(self.lower[feature_no], self.upper[feature_no]) if n else ()
        step = Fraction(n - 1, self.parts)
        return [
            Fraction(low) + (Fraction(high) - Fraction(low)) * (step * k % 1)
            for k, (low, high) in enumerate(bounds)
        ]

    def edges(self) -> np.ndarray:
        """Return all edges, rounded down so `x > edge` matches the exact result for any double."""
        edges = self.lower.copy()
        for feature_no in np.flatnonzero(self.n):
            edges[feature_no] = list(map(_round_down, self.exact(feature_no)))
        return edges


def exact_quantiles(df: DataFrame, features: Sequence[str], n_bins: int) -> Quantiles:
    """Compute exact quantiles of each feature's finite values at steps of 1 / `n_bins`."""

    def get_edge_ranks(n: int) -> np.ndarray:
        lower, remainder = np.divmod((n - 1) * np.arange(n_bins + 1), n_bins)
        return np.concatenate([lower, lower + (remainder > 0)])

    counts, values = values_at_ranks(
        df, feature_array(features), len(features), get_edge_ranks
    )
    return Quantiles(n_bins, counts, *np.hsplit(values, 2))


def values_at_ranks(
    df: DataFrame, values: Column, width: int, ranks_among: Callable[[int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite value count and the values at given ranks for each of `width` columns.

    `ranks_among` maps a value count to zero-based ranks and must always return the same number of
    ranks. Out-of-range ranks yield NaN.
    """

    def select_ranks(column_slice: Slice) -> list[tuple]:
        ranks = ranks_among(column_slice.total[0])
        cum_counts = column_slice.upto[0]
        indices = np.flatnonzero(
            (cum_counts[0] - column_slice.counts[0, 0] <= ranks)
            & (ranks < cum_counts[-1])
        )
        return [
            (
                column_slice.total[0],
                indices,
                column_slice.values[cum_counts.searchsorted(ranks[indices], "right")],
            )
        ]

    slices = slice_columns(df, values, width, n_sought=len(ranks_among(0)))
    slice_mask = np.zeros((width, slices.cuts.shape[1] + 1), bool)
    for column_no, offsets in enumerate(slices.before[0]):
        slice_mask[
            column_no, np.searchsorted(offsets[1:-1], ranks_among(offsets[-1]), "right")
        ] = True

    schema = "n long, places array<long>, found array<double>"
    with shuffle_cleanup_enabled(df.sparkSession), in_small_batches(df.sparkSession):
        matches = slices.measure(select_ranks, schema, slice_mask).toArrow()
    columns = matches["column_no"].to_numpy()
    counts = np.zeros(width, np.int64)
    rank_values = np.full((width, len(ranks_among(0))), np.nan)
    counts[columns] = matches["n"].to_numpy()
    flat_columns = np.repeat(
        columns, pc.list_value_length(matches["places"]).to_numpy()
    )
    rank_values[flat_columns, pc.list_flatten(matches["places"]).to_numpy()] = (
        pc.list_flatten(matches["found"])
    )
    return counts, rank_values


def _round_down(exact: Fraction) -> float:
    nearest = float(exact)
    return nearest if nearest <= exact else math.nextafter(nearest, -math.inf)
