"""Tests for memory usage when evaluating a stored model round by round."""

from __future__ import annotations

import numpy as np
import pytest

from foldsmith.models import stopping
from foldsmith.models.params import BINARY
from foldsmith.models.scoring import map_rows
from foldsmith.models.store import FoldModel
from foldsmith.models.trees import Forest
from tests.binned import MISSING, N_FEATURES, make_random_trees
from tests.helpers import make_feature_names, pairwise_auc, make_wide_table


def test_model_with_many_rounds_is_evaluated_in_small_batches(spark, monkeypatch):
    rng = np.random.default_rng(0)
    trees = make_random_trees(400, 1)
    matrix = rng.integers(0, MISSING, (10_000, N_FEATURES)).astype(float)
    label = np.int32(rng.random(10_000) < 0.02)
    oversized_bytes = spark.sparkContext.accumulator(0)

    def map_rows_spy(features, compute):
        def track_oversized_batches(columns):
            margins = compute(columns)
            oversized_bytes.add(margins.nbytes if margins.nbytes > 16 << 20 else 0)
            return margins

        return map_rows(features, track_oversized_batches)

    monkeypatch.setattr(stopping, "map_rows", map_rows_spy)
    model = FoldModel("long", 0, 0, make_feature_names(matrix), trees, BINARY)
    curve_df = stopping.auc_by_round(
        make_wide_table(spark, matrix, target=label).coalesce(1), [model]
    )
    aucs = dict(curve_df.select("round_no", "auc").collect())
    assert oversized_bytes.value == 0
    for round_no in (1, 150, 400):
        margins = Forest(trees[:round_no]).margins(matrix.T)
        assert aucs[round_no] == pytest.approx(pairwise_auc(label, margins), abs=1e-12)
