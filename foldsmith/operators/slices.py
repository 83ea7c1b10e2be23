"""Distributed sorting of many columns at once, used for exact quantiles, drift tests and AUCs.

Each task pre-aggregates its part of a column into value counts, so a very frequent value is sent
once per task. Spark shuffles these counts by column and *slice*, a value range of bounded size.
A small column is a single slice and needs one scan. A large column is first split at sampled cut
points and counted, which gives each slice its global offset and lets callers prune irrelevant
slices. Sampling only affects slice sizes, never results.

Rows can belong to two *sides*, such as train and test or the two classes, counted separately.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit

from foldsmith.functions.arrays import (
    Batches,
    arrow_schema,
    to_matrix,
    to_arrow_table,
    spool_batches,
    chunk_by_size,
)
from foldsmith.operators.draws import SAMPLE_ROWS_PER_QUANTILE, sample_quantiles
from foldsmith.operators.partials import Summaries, aggregate_summaries, narrowed
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import in_small_batches

# A slice is a plain numeric array, so it can exceed the hot-group row limit by this factor.
_SLICE_TO_GROUP = 40
_SLICES_PER_CORE = 4
# The cut points of all columns are sent to every task; this many take 64 MB.
_MAX_CUTS = 1 << 23
# Fine-grained slices are worth their two extra scans when the table has more values than this
# multiple of the hot-group row limit, and there are at least this many slices per target rank.
_GROUPING_SAMPLE_SIZE = 10_000
_SLICES_PER_TARGET_RANK = 4
_BYTES_PER_SORT = 48 << 20
_BYTES_PER_CHUNK = 2 << 20
_VALUES_PER_BATCH = 1 << 18

_VALUE_COUNTS_SCHEMA = (
    "column_no int, slice_no int, side int, values array<double>, counts array<int>"
)


class Slice(NamedTuple):
    """A column's distinct `values` within one slice, in ascending order.

    `counts` and `upto` are indexed by side and value: `counts` holds row counts, and `upto` holds
    inclusive cumulative counts across all slices. `total` is the number of finite values in the
    column for each side.
    """

    values: np.ndarray
    counts: np.ndarray
    upto: np.ndarray
    total: np.ndarray


@dataclass(frozen=True)
class SlicedColumns:
    """Columns range-partitioned at `cuts`; slice `s` covers the interval (cut `s - 1`, cut `s`].

    `before` holds, per side and column, the number of values preceding each slice, followed by the
    total. It is zero for single-slice columns, which aren't counted in advance. Fine-grained slices
    are shuffled in groups of `bundle`, and each group is processed as one slice that omits the
    values of any pruned slices.
    """

    rows: DataFrame
    cuts: np.ndarray
    before: np.ndarray
    bundle: int = 1

    @property
    def is_cut(self) -> bool:
        """Whether columns have more than one slice."""
        return self.cuts.shape[1] > 0

    @property
    def single_valued(self) -> np.ndarray:
        """A (columns, slices) mask of the slices that can hold at most one distinct value."""
        bounds = np.pad(self.cuts, ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf))
        return np.nextafter(bounds[:, :-1], np.inf) >= bounds[:, 1:]

    def measure(
        self,
        summarize: Callable[[Slice], Iterable[tuple]],
        schema: str,
        slice_mask: np.ndarray | None = None,
    ) -> DataFrame:
        """Apply `summarize` to each non-empty slice and return its rows along with `column_no`.

        For multi-slice columns, only the slices selected by `slice_mask`, of shape
        (columns, slices), are shuffled.
        """
        cuts = self.cuts
        offsets = self.before
        is_cut = self.is_cut
        bundle_size = self.bundle
        if slice_mask is None or not is_cut:
            slice_mask = np.ones((len(cuts), cuts.shape[1] + 1), bool)
        schema = f"column_no int, {schema}"
        output_schema = arrow_schema(schema)

        def merge_and_summarize(value_counts: pa.Table) -> pa.Table:
            column_no = value_counts["column_no"][0].as_py()
            slice_no = value_counts["slice_no"][0].as_py()
            values, counts = _merge_value_counts(value_counts)
            cum_counts = offsets[:, column_no, slice_no, None] + counts.cumsum(axis=1)
            if bundle_size > 1:
                bundle_range = slice(slice_no, slice_no + bundle_size)
                pruned_counts = (
                    np.diff(offsets[:, column_no])[:, bundle_range]
                    * ~slice_mask[column_no, bundle_range]
                )
                cum_counts += pruned_counts.cumsum(axis=1)[
                    :, cuts[column_no, bundle_range].searchsorted(values)
                ]
            total = offsets[:, column_no, -1] if is_cut else cum_counts[:, -1]
            summary_rows = summarize(Slice(values, counts, cum_counts, total))
            return to_arrow_table(
                [(column_no, *row) for row in summary_rows], output_schema
            )

        value_counts_df = self.rows.mapInArrow(
            lambda batches: spool_batches(
                _count_slice_values(batches, cuts, slice_mask, bundle_size)
            ),
            _VALUE_COUNTS_SCHEMA,
        )
        return value_counts_df.groupBy("column_no", "slice_no").applyInArrow(
            merge_and_summarize, schema
        )


def slice_columns(
    df: DataFrame,
    values: Column,
    n_columns: int,
    side: Column | None = None,
    fineness: int = 0,
    n_sought: int = 0,
) -> SlicedColumns:
    """Plan the slices of `values`, an array of `n_columns` doubles per row; `side` is 0 or 1.

    `fineness` is the minimum number of slices for columns large enough to sample. If only
    `n_sought` slices per column will be measured, a large table gets fine-grained slices, sized so
    that the sample and the measured slices hold about the same number of rows.
    """
    spark, n_rows = df.sparkSession, df.count()
    hot_group_rows = setting(spark, HOT_GROUP_ROWS)
    balanced_rows = (
        n_rows * n_columns // (_SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    rows_per_slice = min(
        max(balanced_rows, hot_group_rows), _SLICE_TO_GROUP * hot_group_rows
    )
    n_slices = -(-n_rows // rows_per_slice)
    if n_rows > min(SAMPLE_ROWS_PER_QUANTILE * fineness, rows_per_slice):
        n_slices = max(n_slices, fineness)
    bundle_size = 1
    if n_sought and n_rows * n_columns > _GROUPING_SAMPLE_SIZE * hot_group_rows:
        n_fine_slices = min(
            math.isqrt(n_rows * n_sought // SAMPLE_ROWS_PER_QUANTILE),
            _MAX_CUTS // 4 // n_columns,
        )
        if n_fine_slices >= max(_SLICES_PER_TARGET_RANK * n_sought, n_slices):
            bundle_size = n_fine_slices // n_slices
    values_df = _select_values_and_side(df, values, side)
    n_slices = n_slices * bundle_size
    if n_slices <= 1 or not n_columns:
        return SlicedColumns(
            values_df, np.empty((n_columns, 0)), np.zeros((2, n_columns, 2), np.int64)
        )

    cuts = sample_quantiles(
        df, values, n_columns, min(n_slices, _MAX_CUTS // n_columns), n_rows
    )
    # A value frequent enough to appear as a duplicate cut point gets its own slice.
    is_duplicate = np.pad(cuts[:, 1:] == cuts[:, :-1], ((0, 0), (1, 1)))
    np.nextafter(
        cuts, -np.inf, out=cuts, where=is_duplicate[:, 1:] & ~is_duplicate[:, :-1]
    )
    cum_counts = count_upto(df, values, cuts, side)
    return SlicedColumns(
        values_df, cuts, np.pad(cum_counts, ((0, 0), (0, 0), (1, 0))), bundle_size
    )


def count_upto(
    df: DataFrame, values: Column, cuts: np.ndarray, side: Column | None = None
) -> np.ndarray:
    """Count finite values at or below each ascending cut point, then in total, by side and column."""
    upper_bounds = np.pad(cuts, ((0, 0), (0, 1)), constant_values=np.inf)

    def count_partition(batches: Batches) -> Summaries:
        cum_counts = np.zeros((len(upper_bounds), 2, upper_bounds.shape[1]), np.int64)
        for column_no, side_no, finite_values in _iter_finite_columns(batches):
            cum_counts[column_no, side_no] += np.searchsorted(
                np.sort(finite_values), upper_bounds[column_no], "right"
            )
        for column_no in np.flatnonzero(cum_counts[:, :, -1].any(axis=1)):
            yield column_no, narrowed(np.diff(cum_counts[column_no], prepend=0))

    slice_sizes = np.zeros((2, *upper_bounds.shape), np.int64)
    with in_small_batches(df.sparkSession):
        counts_by_column = aggregate_summaries(
            _select_values_and_side(df, values, side), len(cuts), count_partition
        )
    for column_no, counts in counts_by_column.items():
        slice_sizes[:, column_no] = counts
    return slice_sizes.cumsum(axis=2)


def _select_values_and_side(
    df: DataFrame, values: Column, side: Column | None
) -> DataFrame:
    side = lit(0) if side is None else side.cast("int")
    return df.select(values.alias("values"), side.alias("side")).filter(
        isnotnull("side")
    )


def _iter_finite_columns(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (column number, side, finite values) for one size-limited chunk of rows at a time."""
    for chunk in chunk_by_size(
        _iter_transposed_chunks(batches), lambda item: item[1].nbytes, _BYTES_PER_SORT
    ):
        for side, column_no in product(
            {side for side, _ in chunk}, range(len(chunk[0][1]))
        ):
            values = np.concatenate(
                [
                    columns[column_no]
                    for item_side, columns in chunk
                    if item_side == side
                ]
            )
            yield column_no, side, values[np.isfinite(values)]
        # Release this chunk so it doesn't stay in memory while the next one is buffered.
        chunk.clear()


def _iter_transposed_chunks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (side, columns-by-rows matrix), transposing in chunks to keep the copies small."""
    for batch in batches:
        rows_per_chunk = 1 + _BYTES_PER_CHUNK * batch.num_rows // max(batch.nbytes, 1)
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            matrix = to_matrix(chunk["values"])
            sides = chunk["side"].to_numpy()
            for side in np.unique(sides).tolist():
                yield side, matrix[sides == side].T.copy()


def _count_slice_values(
    batches: Batches, cuts: np.ndarray, slice_mask: np.ndarray, bundle_size: int
) -> Batches:
    bundle_starts = np.arange(0, slice_mask.shape[1], bundle_size)

    def iter_slice_counts() -> Iterator[tuple]:
        for column_no, side, finite_values in _iter_finite_columns(batches):
            values, counts = np.unique(finite_values, return_counts=True)
            slice_sizes = np.diff(
                np.r_[0, values.searchsorted(cuts[column_no], "right"), len(values)]
            )
            value_mask = slice_mask[column_no].repeat(slice_sizes)
            values = values[value_mask]
            counts = counts[value_mask].astype(np.int32)
            bounds = np.append(
                0,
                np.add.reduceat(
                    slice_sizes * slice_mask[column_no], bundle_starts
                ).cumsum(),
            )
            for bundle_no in np.flatnonzero(bounds[1:] > bounds[:-1]):
                bundle_range = slice(*bounds[bundle_no : bundle_no + 2])
                yield column_no, bundle_starts[bundle_no], side, values[
                    bundle_range
                ], counts[bundle_range]

    for chunk in chunk_by_size(
        iter_slice_counts(), lambda record: len(record[-1]), _VALUES_PER_BATCH
    ):
        *keys, values, counts = zip(*chunk)
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
            for arrays in (values, counts)
        ]
        names = ["column_no", "slice_no", "side", "values", "counts"]
        yield pa.record_batch([*np.array(keys, np.int32), *list_arrays], names)


def _merge_value_counts(value_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge a slice's partial value counts into its distinct values and their counts per side."""
    values, value_indices = np.unique(
        pc.list_flatten(value_counts["values"]).to_numpy(), return_inverse=True
    )
    lengths = pc.list_value_length(value_counts["values"]).to_numpy()
    sides = np.repeat(value_counts["side"].to_numpy(), lengths)
    weights = pc.list_flatten(value_counts["counts"]).to_numpy()
    counts = np.bincount(sides * len(values) + value_indices, weights, 2 * len(values))
    return values + 0.0, counts.astype(np.int64).reshape(2, -1)
