"""Tests for memory usage and shuffle size when sorting many columns."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from foldsmith.functions.arrays import matrix_to_list_array
from foldsmith.functions.columns import feature_array
from foldsmith.operators import slices
from foldsmith.operators.quantiles import values_at_ranks
from foldsmith.session import HOT_GROUP_ROWS
from tests.helpers import (
    counting_sent_bytes,
    make_feature_names,
    settings_of,
    make_wide_table,
)


def test_sort_task_keeps_one_copy_of_rows_in_memory():
    matrix = np.random.default_rng(0).integers(0, 1000, (5000, 200)).astype(float)
    matrix[::7, ::3] = np.nan
    batch = pa.record_batch(
        {"values": matrix_to_list_array(matrix), "side": np.arange(5000) % 2}
    )
    sums = np.zeros((2, 200))
    tracemalloc.start()
    try:
        for column_index, side, values in slices._iter_finite_columns(
            iter([batch] * 20)
        ):
            sums[side, column_index] += values.sum()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        sums, [20 * np.nansum(matrix[side::2], 0) for side in (0, 1)]
    )
    assert peak < 56 << 20


def test_values_at_ranks_is_exact_and_shuffles_small_fraction_of_large_table(spark):
    matrix = np.random.default_rng(0).normal(size=(60_000, 4))
    matrix[::3, 1], matrix[::2, 2], matrix[:, 3] = np.nan, 0.25, matrix[:, 3].round(3)
    df = make_wide_table(spark, matrix).coalesce(2)
    values = feature_array(make_feature_names(matrix))

    def get_quantile_ranks(n):
        return np.arange(13) * (n - 1) // 12

    with settings_of(spark, {HOT_GROUP_ROWS: 23}), counting_sent_bytes(
        df
    ) as sent_bytes:
        with patch.object(slices, "_SLICE_TO_GROUP", 10_000):
            sizes, actual = values_at_ranks(df, values, 4, get_quantile_ranks)
    for column, size, quantiles in zip(matrix.T, sizes, actual):
        assert size == np.isfinite(column).sum()
        np.testing.assert_array_equal(
            quantiles, np.sort(column)[get_quantile_ranks(size)]
        )
    assert sent_bytes.value < 0.3 * matrix.nbytes


def test_task_emits_counts_only_after_consuming_all_input(spark):
    df = spark.range(0, 80_000, 1, 1).selectExpr(
        "array_repeat(double(id), 100) as wide"
    )
    unread_rows = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(df).mapInArrow

    def map_in_arrow_spy(input_df, func, schema):
        def track_unread_rows(batches):
            for batch in func(batches := iter(batches)):
                unread_rows.add(sum(unread_batch.num_rows for unread_batch in batches))
                yield batch

        return original_map_in_arrow(input_df, track_unread_rows, schema)

    with patch.object(type(df), "mapInArrow", map_in_arrow_spy):
        _, actual = values_at_ranks(df, df["wide"], 100, lambda n: np.array([0, n - 1]))
    assert unread_rows.value == 0
    assert actual.tolist() == [[0, 79_999]] * 100
