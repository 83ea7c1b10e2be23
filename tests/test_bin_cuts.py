"""Tests for computing bin edges for multiple models trained on the same table."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from foldsmith.models import crossval
from foldsmith.models.params import STUMP_CLASSIFIER, TREE_REGRESSOR
from foldsmith.plans import training
from tests.helpers import make_wide_table


def test_training_curves_computes_per_model_bin_edges_in_one_shuffle(spark, workspace):
    matrix = np.random.default_rng(0).normal(size=(900, 3))
    workspace.stage_table(
        make_wide_table(spark, matrix, target=np.arange(900) % 2), "train_rows"
    )
    with (
        patch.object(
            crossval, "values_at_ranks", wraps=crossval.values_at_ranks
        ) as mock_values_at_ranks,
        patch.object(crossval, "boost", side_effect=InterruptedError) as mock_boost,
        pytest.raises(InterruptedError),
    ):
        training.training_curves(spark, workspace.root)
    assert mock_values_at_ranks.call_count == 1
    edges_by_params = {
        call.args[2][0].params: call.args[1] for call in mock_boost.call_args_list
    }
    for params in (STUMP_CLASSIFIER, TREE_REGRESSOR):
        ranks = (np.arange(1, params.max_bin) * 900 - 1) // (params.max_bin - 1)
        np.testing.assert_array_equal(
            edges_by_params[params], np.sort(matrix.T)[:, ranks]
        )
