"""Tests for memory usage when encoding binned rows into blocks."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from foldsmith.functions.arrays import matrix_to_list_array
from foldsmith.layout import ID
from foldsmith.models.blocks import encode_blocks, missing_code, read_blocks

CODES = np.random.default_rng(0).integers(0, 3, (1000, 200), np.uint8)
CUTS = np.tile([0.0, 1.0], (200, 1))
N_BATCHES = 150


def encode_in_single_task(spark, n_labels):
    empty_df = spark.createDataFrame(
        [], f"{ID} long, values array<double>, labels array<double>, folds array<int>"
    )
    with patch.object(type(empty_df), "mapInArrow") as mock_map_in_arrow:
        encode_blocks(empty_df, CUTS)
    columns = {
        ID: np.arange(1000),
        "values": matrix_to_list_array(CODES.astype(float)),
        "labels": matrix_to_list_array(np.ones((1000, n_labels))),
        "folds": matrix_to_list_array(np.zeros((1000, n_labels), np.int32)),
        "pinned": np.zeros(1000, bool),
        "lot": np.arange(1000),
    }
    return mock_map_in_arrow.call_args.args[0](
        iter([pa.record_batch(columns)] * N_BATCHES)
    )


def assert_contains_all_rows(batches):
    codes = np.hstack(
        [block.codes for block in read_blocks(batches, missing_code(CUTS))]
    )
    assert np.array_equal(codes, np.tile(CODES.T, N_BATCHES))


def test_peak_task_memory_is_about_twice_the_block_size(spark):
    batch_iter = encode_in_single_task(spark, 1)
    tracemalloc.start()
    try:
        (batch,) = batch_iter
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert_contains_all_rows([batch])
    assert peak < 2.2 * batch.nbytes


def test_block_size_stays_bounded_with_many_labels(spark):
    batches = list(encode_in_single_task(spark, 21))
    assert_contains_all_rows(batches)
    max_block_bytes = max(batch.nbytes for batch in batches)
    assert max_block_bytes < 36 << 20
