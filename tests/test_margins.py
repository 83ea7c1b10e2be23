"""Tests for the correctness and cost of computing model margins on a binned block."""

from __future__ import annotations

import numpy as np
import pytest

from foldsmith.models import measures
from foldsmith.models.params import BoostParams
from foldsmith.models.trees import Forest, constant_tree
from tests.binned import MISSING, make_fit_rows, make_random_trees


def sum_tree_outputs(forest, codes):
    return forest.tree_outputs(np.where(codes == MISSING, np.nan, codes)).sum(axis=0)


def test_multiple_stump_fits_read_block_once():
    fit_rows = make_fit_rows(BoostParams(), Forest([], MISSING))
    read_sizes = []

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, key):
            result = np.asarray(self)[key]
            read_sizes.append(result.size)
            return result

    codes = fit_rows.block.codes
    stumps = make_random_trees(60, 1)
    forests = [
        Forest([constant_tree(0.5), *stumps[n : 2 * n]], MISSING) for n in (1, 3, 9, 30)
    ]
    states = [fit_rows.state._replace(recent=forest) for forest in forests]
    rows_per_fit = measures.rows_by_fit(
        fit_rows.block._replace(codes=codes.view(ReadTrackingArray)), states
    )
    for actual, forest in zip(rows_per_fit, forests, strict=True):
        np.testing.assert_array_equal(actual.margins, sum_tree_outputs(forest, codes))
    assert 0 < sum(read_sizes) <= codes.size


@pytest.mark.parametrize("n_splits", [3, 30, 300])
def test_deep_trees_score_large_block_without_node_by_row_matrix(n_splits, monkeypatch):
    forest = Forest([constant_tree(0.5), *make_random_trees(4, n_splits)], MISSING)
    codes = make_fit_rows(BoostParams(), forest).block.codes
    expected_margins = sum_tree_outputs(forest, codes)
    expected_leaves = np.hstack(
        [forest.leaf_numbers(chunk) for chunk in np.hsplit(codes, 9)]
    )
    monkeypatch.delattr(Forest, "reach")
    np.testing.assert_array_equal(forest.margins(codes), expected_margins)
    np.testing.assert_array_equal(forest.leaf_numbers(codes), expected_leaves)
