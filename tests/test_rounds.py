"""Tests for the aggregates used in batched boosting rounds, on large and small blocks."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from foldsmith.models import rounds
from foldsmith.models.params import BoostParams
from foldsmith.models.trees import Forest
from tests.binned import GRID, MISSING, make_fit_rows, make_random_trees


@pytest.mark.parametrize(
    ("n_splits", "fraction"), [(1, 0.6), (3, 0.3), (30, 1.0), (300, 0.9)]
)
def test_large_blocks_give_same_sums_without_leaf_membership_matrix(
    n_splits, fraction, monkeypatch
):
    params = BoostParams(bagging_fraction=fraction)
    pool = Forest(make_random_trees(2 + 20 // n_splits, n_splits), MISSING)
    rows = make_fit_rows(params, pool)
    keys = np.array([2**63 + 12345, 987654321], np.uint64)
    boosting_rounds = rounds.BoostingRounds(
        params, pool, keys, np.arange(2), None, GRID, 0
    )
    with monkeypatch.context() as patched:
        patched.setattr(rounds, "_ROWS_TO_TABULATE", np.inf)
        expected = boosting_rounds.summarise(rows)
    monkeypatch.delattr(Forest, "leaves_reached")
    np.testing.assert_array_equal(boosting_rounds.summarise(rows), expected)


def test_held_out_rows_are_excluded_from_histograms():
    params = BoostParams(bagging_fraction=0.6)
    pool = Forest(make_random_trees(30, 1), MISSING)
    rows = make_fit_rows(params, pool)
    keys = np.array([987654321], np.uint64)
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        rounds.BoostingRounds(
            params, pool, keys, np.arange(1), None, GRID, 0
        ).summarise(rows)
    assert (
        max(len(call.args[0]) for call in bincount_spy.call_args_list)
        == rows.trains.sum()
    )
