"""Tests for the correctness and shuffle size of exact per-round metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array

from foldsmith.functions.columns import feature_array
from foldsmith.layout import ID, LABEL
from foldsmith.models import replay
from foldsmith.models.blocks import encode_blocks, missing_code
from foldsmith.models.trees import NODE_DTYPE, Forest, constant_tree, make_leaf
from foldsmith.session import HOT_GROUP_ROWS
from tests.helpers import (
    counting_sent_bytes,
    make_feature_names,
    pairwise_auc,
    settings_of,
    make_wide_table,
)

RANDOM = np.random.default_rng(0)
X = RANDOM.integers(0, 16, (4000, 5)).astype(float)
Y = (X[:, 0] + RANDOM.normal(0, 5, len(X)) > 9).astype(np.int32)
X[RANDOM.random(X.shape) < 0.05] = np.nan
X[:800] = X[0]
FOLD = np.arange(len(X), dtype=np.int32) % 2
CUTS = np.tile(np.arange(16.0), (5, 1))


def make_random_trees(n_trees, deep):
    rng = np.random.default_rng(1)
    trees = [constant_tree(0.5)]
    while len(trees) < n_trees:
        n_splits = rng.integers(1, 4) if deep else 1
        rules = rng.integers([5, 15, 2], size=(n_splits, 3))
        nodes = [(2 * i + 1, 2 * i + 2, *rule, 0.0, 0) for i, rule in enumerate(rules)]
        nodes += [
            make_leaf(value / 1024, 0) for value in rng.integers(-99, 99, n_splits + 1)
        ]
        trees.append(np.array(nodes, NODE_DTYPE))
    return trees


@pytest.fixture(scope="module")
def blocks(spark):
    df = make_wide_table(spark, X, target=Y, fold=FOLD).coalesce(3)
    assembled_df = df.select(
        ID, feature_array(make_feature_names(X)), array(LABEL), array("fold")
    )
    return encode_blocks(
        assembled_df.toDF(ID, "values", "labels", "folds"), CUTS
    ).localCheckpoint()


@pytest.mark.parametrize("group_rows", [100, 50_000])
def test_metrics_match_reference_computed_from_margins(
    spark, blocks, group_rows, monkeypatch
):
    monkeypatch.setattr(replay, "_ROWS_PER_SHUFFLE", 21_000)
    trees = make_random_trees(60, deep=True)
    all_rounds = np.arange(60)
    selected_rounds = np.array([3, 30, 31, 34, 59])
    margins = Forest(trees).tree_outputs(X.T).cumsum(axis=0)
    models = [
        replay.StagedModel.of(trees, all_rounds, missing_code(CUTS), 0, 0),
        replay.StagedModel.of(
            trees, selected_rounds, missing_code(CUTS), 0, 0
        )._replace(trained=True),
        replay.StagedModel.of(trees, selected_rounds, missing_code(CUTS), 0, 7),
    ]
    with settings_of(spark, {HOT_GROUP_ROWS: group_rows}):
        aucs = replay.exact_aucs(blocks, models)
        errors = replay.mean_squared_errors(blocks, models)
    for fold, rounds in enumerate([all_rounds, selected_rounds]):
        label, fold_margins = Y[FOLD == fold], margins[rounds][:, FOLD == fold]
        np.testing.assert_allclose(
            aucs[fold], [pairwise_auc(label, row) for row in fold_margins], 1e-13
        )
        np.testing.assert_allclose(
            errors[fold], np.square(fold_margins - label).mean(axis=1), 1e-13
        )
    assert np.isnan([aucs[2], errors[2]]).all()


def test_exact_aucs_shuffle_under_half_a_byte_per_row_per_round(spark, blocks):
    model = replay.StagedModel.of(
        make_random_trees(2000, False), np.arange(2000), missing_code(CUTS), 0, 0
    )
    with counting_sent_bytes(blocks) as sent_bytes:
        replay.exact_aucs(blocks, [model])
    assert 0 < sent_bytes.value < 0.5 * 2000 * (FOLD == 0).sum()
