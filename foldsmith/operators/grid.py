"""Spatial grid index for fixed-radius neighbour search, tuned to the distribution of the points.

Each point is replicated to every cell within the search radius (`reach`), so a point's own cell
contains all of its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    expr,
    flatten,
    floor,
    sequence,
    transform,
    xxhash64,
)

from foldsmith.functions.arrays import to_matrix

# Candidate cell sizes, as multiples of the search radius, and the sample size used to compare them.
_CELL_SIZES = (2, 4, 8, 16, 32, 128, 1024)
_SAMPLE_SIZE = 2000
_N_CANDIDATE_OFFSETS = 4
_MAX_AXES = 16
# Per-point cost of each replica and each axis, in units of pairwise comparisons.
_COST_PER_VISIT = 5
_COST_PER_AXIS = 1


class _Axis(NamedTuple):
    """A partitioned dimension of the grid.

    `meeting` is the collision rate (the fraction of point pairs that share a cell), and `visits`
    is the replication factor (cells per point).
    """

    meeting: float
    visits: float
    coordinate: int
    offset: float


@dataclass(frozen=True)
class Grid:
    """A grid of cubic cells with edge length `side`.

    `offsets` maps each partitioned dimension to its shift, as a fraction of `side`.
    `meeting` is the collision rate: the expected fraction of point pairs that share a cell.
    """

    side: float
    offsets: dict[int, float]
    meeting: float = 1.0

    def cells_within(self, coordinates: str, reach: float) -> Column:
        """Return the hashes of the cells within `reach` of a point along every axis."""

        def expand_axis(cells: Column, x: Column) -> Column:
            def hash_cells(index: Column) -> Column:
                return transform(cells, lambda cell: xxhash64(cell, index))

            indices = sequence(
                floor(x - reach / self.side), floor(x + reach / self.side)
            )
            return flatten(transform(indices, hash_cells))

        scaled_sql = ", ".join(
            f"{coordinates}[{dim}] / {self.side}D + {offset}D"
            for dim, offset in self.offsets.items()
        )
        position = expr(f"cast(array({scaled_sql}) as array<double>)")
        initial = expr("array(0L)")
        return array_distinct(aggregate(position, initial, expand_axis))


def fit_grid(points: DataFrame, coordinates: str, reach: float) -> Grid:
    """Choose the grid with the lowest estimated cost on a small sample.

    The choice only affects performance, since any grid finds all neighbours. Each additional axis
    reduces the points per cell but replicates more points to a second cell.
    """
    n_points = points.count()
    sample_df = points.select(coordinates).sample(
        min(1.0, _SAMPLE_SIZE / max(n_points, 1)), seed=0
    )
    columns = to_matrix(sample_df.toArrow()[coordinates]).T
    min_cost, best_grid = np.inf, Grid(reach, {})
    for cell_size in (reach * multiplier for multiplier in _CELL_SIZES):
        axes = sorted(
            _find_best_axis(x, dim, cell_size, reach) for dim, x in enumerate(columns)
        )
        collision_rate = replication = 1.0
        for n_axes, axis in enumerate(axes[:_MAX_AXES], 1):
            collision_rate = collision_rate * axis.meeting
            replication = replication * axis.visits
            cost = (
                n_points * collision_rate
                + _COST_PER_VISIT * replication
                + _COST_PER_AXIS * n_axes
            )
            if cost < min_cost:
                offsets = {
                    selected.coordinate: selected.offset for selected in axes[:n_axes]
                }
                min_cost = cost
                best_grid = Grid(cell_size, offsets, collision_rate)
    return best_grid


def _find_best_axis(
    values: np.ndarray, dim: int, cell_size: float, reach: float
) -> _Axis:
    """Pick the offset with the fewest collisions, keeping clusters of duplicates off cell edges."""
    candidates = []
    jitter = np.random.default_rng(dim).random()
    for offset in (jitter + np.arange(_N_CANDIDATE_OFFSETS)) / _N_CANDIDATE_OFFSETS:
        low, high = (
            np.floor((values + shift) / cell_size + offset) for shift in (-reach, reach)
        )
        cell_indices = np.concatenate([low, high[high > low]])
        fractions = np.unique(cell_indices, return_counts=True)[1] / len(values)
        candidates.append(
            _Axis(np.square(fractions).sum(), fractions.sum(), dim, float(offset))
        )
    return min(candidates)
