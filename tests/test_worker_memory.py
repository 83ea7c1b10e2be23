"""Tests for peak Python worker memory during model fitting and scoring."""

from __future__ import annotations

import tracemalloc
from weakref import WeakValueDictionary

import numpy as np

from foldsmith.models import replay
from foldsmith.operators.partials import aggregate_summaries


def test_slice_replay_keeps_one_copy_of_leaf_indices_in_memory():
    rng = np.random.default_rng(0)
    n_parts = 20
    n_rows = 4000
    n_shapes = 96
    parts = [
        replay._MarginPaths(
            np.bool_(i == 0),
            rng.random(n_rows) + 2 * (i == 0),
            np.ones(n_rows, np.uint8),
            rng.integers(256, size=(1, n_shapes, n_rows // 8), dtype=np.uint8),
        )
        for i in range(n_parts)
    ]
    window = replay._StageWindow(
        0, None, n_parts * n_rows, 1, None, None, [[(0, [0.0, 0.5])]]
    )
    tracemalloc.start()
    try:
        actual = replay._count_pairs(window, -np.inf, np.inf, parts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    n_negatives = (n_parts - 1) * n_rows
    assert actual.tolist() == [[n_negatives, n_rows, n_negatives * n_rows]] * 2
    assert peak < 2 * n_parts * n_rows * n_shapes


def test_uncombined_summaries_are_freed_immediately(spark):
    def summarise(batches):
        live_summaries = WeakValueDictionary()
        for key in range(sum(batch.num_rows for batch in batches)):
            live_summaries[key] = n_live = np.array([len(live_summaries)])
            yield key, n_live

    actual = aggregate_summaries(spark.range(0, 10, 1, 1), 10, summarise, combine=False)
    assert [actual[key][0] for key in range(10)] == [0] + [1] * 9
