"""Tests for the compute cost, memory usage and serialised size of split search histograms."""

from __future__ import annotations

import pickle
import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from foldsmith.models import splits
from foldsmith.models.measures import FitRows
from foldsmith.models.params import BINARY, REGRESSION, BoostParams
from foldsmith.models.trees import NODE_DTYPE, Forest, make_leaf
from tests import binned

UNBALANCED_FOREST = Forest(
    [
        np.array(
            [(1, 2, 0, 2, False, 0, 0), make_leaf(0, 0), make_leaf(0, 0)], NODE_DTYPE
        )
    ],
    32,
)


def make_search_and_rows(objective):
    params = BoostParams(objective, bagging_fraction=0.9, max_bin=20)
    search_args = np.array([1, 2]), np.array([0, 2, 3, 5]), np.uint64(987654321)
    search = splits.SplitSearch(params, binned.MISSING + 1, binned.GRID, *search_args)
    return search, binned.make_fit_rows(params, UNBALANCED_FOREST)


@pytest.mark.parametrize("objective", [BINARY, REGRESSION])
def test_large_leaf_row_counts_are_reused_across_trees(objective, monkeypatch):
    (search, rows), row_counts, original = (
        make_search_and_rows(objective),
        [],
        splits.SplitSearch._histograms,
    )

    def histograms_spy(self, summary):
        row_counts.append(len(summary[-1]) if isinstance(summary, tuple) else 0)
        return original(self, summary)

    monkeypatch.setattr(splits.SplitSearch, "_histograms", histograms_spy)
    *_, last_summary = (search.summarise(rows) for _ in range(8))
    assert sum(row_counts) < 3 * rows.trains.sum()
    monkeypatch.setattr(splits, "_ROWS_PER_BIN", np.inf)
    assert (
        search.finish(last_summary).tolist()
        == search.finish(search.summarise(rows)).tolist()
    )


@pytest.mark.parametrize(
    ("objective", "bytes_per_bin"), [(BINARY, 14), (REGRESSION, 9)]
)
def test_histogram_serialisation_is_compact_and_lossless(
    objective, bytes_per_bin, monkeypatch
):
    search, rows = make_search_and_rows(objective)
    with monkeypatch.context() as patched:
        patched.setattr(splits, "_ROWS_PER_BIN", np.inf)
        raw_summary = search.summarise(rows)
        expected = search.finish(search.merge(iter([raw_summary] * 10)))
    compact_summary = search.summarise(rows)
    assert len(pickle.dumps(compact_summary)) < bytes_per_bin * 21 * len(
        search.features
    ) * len(search.nodes)
    assert (
        search.finish(search.merge(iter([compact_summary, raw_summary] * 5))).tolist()
        == expected.tolist()
    )


def test_selecting_small_leaf_does_not_copy_wide_block(monkeypatch):
    monkeypatch.setattr(splits, "_ROWS_PER_BIN", np.inf)
    search, rows = make_search_and_rows(BINARY)
    search = replace(
        search, nodes=np.array([1]), features=np.delete(np.arange(1206), [0, 9, 700])
    )
    codes = np.tile(rows.block.codes, (201, 1))
    rows = FitRows(rows.block._replace(codes=codes), rows.state)
    search.summarise(rows)
    tracemalloc.start()
    try:
        selected_codes, *_ = search.summarise(rows)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    in_leaf = rows.reached[1] & rows.drawn(search.bag_key)
    np.testing.assert_array_equal(selected_codes, codes[search.features][:, in_leaf])
    assert peak < codes.nbytes / 5


@pytest.mark.parametrize(
    ("objective", "largest", "passes"),
    [(BINARY, 1, 2), (REGRESSION, 2, 1), (REGRESSION, 512, 1)],
)
def test_counts_need_no_extra_pass_and_high_count_bins_stay_exact(
    objective, largest, passes, monkeypatch
):
    (search, _), rng, n_rows = (
        make_search_and_rows(objective),
        np.random.default_rng(0),
        150_000,
    )
    codes = rng.integers(
        0, binned.MISSING + 1, (len(search.features), n_rows), np.uint8
    )
    codes[0], codes[1] = 7, binned.MISSING
    offsets = rng.integers(1, 4, n_rows) * binned.GRID
    hessian = 0.25 - offsets if objective == BINARY else np.ones(n_rows)
    rows = (
        codes,
        np.array([offsets - largest, hessian]),
        np.arange(n_rows) // 70_001 % 2,
    )
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        actual = search._summed(rows)
    assert (
        sum(len(call.args[0]) for call in bincount_spy.call_args_list)
        == passes * codes.size
    )
    monkeypatch.setattr(splits, "_ROWS_PER_BIN", np.inf)
    np.testing.assert_array_equal(actual, search._summed(rows))
