"""Tests for distributed boosting against a brute-force reference, and for cross-validation."""

from __future__ import annotations

from dataclasses import replace
from itertools import islice
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array

from foldsmith.layout import ID, LABEL
from foldsmith.models import boosting, measures, splits
from foldsmith.models.crossval import (
    CrossValidator,
    FoldPlan,
    cross_validate,
    fit_each_label,
)
from foldsmith.models.curves import ValidationCurve
from foldsmith.models.params import BINARY, REGRESSION, BoostParams
from foldsmith.models.scoring import margin
from foldsmith.models.stopping import best_iteration, truncate_to_best_iteration
from foldsmith.models.store import load_models
from foldsmith.session import create_local_df
from tests.helpers import (
    collect_sorted_by_id,
    make_feature_names,
    pairwise_auc,
    reference_margins,
    make_wide_table,
)

RANDOM = np.random.default_rng(0)
X = RANDOM.normal(size=(400, 4)).round(1)
Y = (X[:, 0] + X[:, 1] * X[:, 2] + RANDOM.normal(0, 0.7, 400) > 0.5).astype(np.int32)
X[RANDOM.random(X.shape) < 0.08] = np.nan
X[:3] = [[np.nan], [np.inf], [-np.inf]]
FEATURES = make_feature_names(X)
PINNED = np.arange(400) % 25 == 0

SMALL_TREES = BoostParams(
    learning_rate=0.2,
    num_leaves=4,
    min_data_in_leaf=15,
    lambda_l1=0.2,
    lambda_l2=0.5,
    feature_fraction=0.75,
    bagging_fraction=0.8,
    max_rounds=20,
    patience=4,
)
PLAN = FoldPlan(3, repeats=2, pinned="pinned")


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def brute_force_boost(x, y, train_mask, params):
    """Yield the margins of all rows after each boosting round, using exhaustive split search."""
    is_binary = params.objective == BINARY
    mean = y[train_mask].mean()
    margins = np.full(len(y), np.log(mean / (1 - mean)) if is_binary else mean)
    split_masks = np.array(
        [
            (values <= threshold) | (np.isnan(values) & missing_left)
            for values in x.T
            for missing_left in (False, True)
            for threshold in np.unique(values[train_mask & np.isfinite(values)])
        ],
        float,
    )

    def soft_threshold(gradient):
        return np.sign(gradient) * np.maximum(abs(gradient) - params.lambda_l1, 0)

    def score(gradient, hessian, n):
        allowed = n >= params.min_data_in_leaf
        return np.where(
            allowed,
            soft_threshold(gradient) ** 2 / (hessian + params.lambda_l2),
            -np.inf,
        )

    def evaluate_splits(leaf_mask):
        left = (row_stats * leaf_mask) @ split_masks.T
        total = row_stats @ leaf_mask
        return leaf_mask, score(*left) + score(*(total[:, None] - left)) - score(*total)

    while True:
        predictions = sigmoid(margins) if is_binary else margins
        ones = np.ones(len(y))
        row_stats = np.array(
            [
                predictions - y,
                predictions * (1 - predictions) if is_binary else ones,
                ones,
            ]
        )
        leaves = [evaluate_splits(train_mask)]
        while len(leaves) < params.num_leaves:
            leaf_mask, gains = leaves.pop(
                np.argmax([gains.max() for _, gains in leaves])
            )
            leaves += [
                evaluate_splits(leaf_mask & (split_masks[gains.argmax()] == side))
                for side in (0, 1)
            ]
        for leaf_mask, _ in leaves:
            gradient, hessian, _ = row_stats @ leaf_mask
            margins[leaf_mask] -= (
                params.learning_rate
                * soft_threshold(gradient)
                / (hessian + params.lambda_l2)
            )
        yield margins.copy()


def find_best_and_stopping_rounds(scores, patience):
    """Return the 1-based best and stopping rounds, assuming higher scores are better."""
    best_idx = 0
    for round_idx, score in enumerate(scores):
        best_idx = round_idx if score > scores[best_idx] else best_idx
        if round_idx - best_idx >= patience:
            break
    return best_idx + 1, round_idx + 1


@pytest.fixture(scope="module")
def table(spark):
    return make_wide_table(spark, X, target=Y, pinned=PINNED)


@pytest.fixture(scope="module")
def run(table):
    return cross_validate(table, FEATURES, SMALL_TREES, PLAN, trace=True)


@pytest.mark.parametrize(("objective", "num_leaves"), [(BINARY, 2), (REGRESSION, 4)])
def test_pool_size_one_matches_brute_force_boosting(table, objective, num_leaves):
    exact_settings = {
        "feature_fraction": 1,
        "bagging_fraction": 1,
        "pool_size": 1,
        "pool_freshness": 1,
    }
    params = replace(
        SMALL_TREES,
        objective=objective,
        num_leaves=num_leaves,
        max_rounds=3,
        **exact_settings,
    )
    cv_result = cross_validate(table, FEATURES, params, FoldPlan(2))
    train_mask = collect_sorted_by_id(cv_result.oof).fold.to_numpy() != 0
    model = cv_result.models[0]
    *_, expected = islice(brute_force_boost(X, Y, train_mask, params), len(model.trees))
    assert len(model.trees) > 1
    np.testing.assert_allclose(
        reference_margins(model, X[train_mask]), expected[train_mask], atol=1e-6
    )


@pytest.mark.parametrize(
    ("objective", "num_leaves"), [(BINARY, 2), (BINARY, 4), (REGRESSION, 10)]
)
def test_default_pool_auc_is_within_tolerance_of_brute_force(
    spark, objective, num_leaves
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 6)).round(1)
    signal = x[:, 0] + np.sin(2 * x[:, 3]) + x[:, 1] * x[:, 2] + 0.3 * x[:, 4]
    y = (signal + rng.normal(0, 0.8, len(x)) > 0.8).astype(np.int32)
    params = BoostParams(objective, num_leaves=num_leaves, max_depth=9, lambda_l2=1)
    cv_result = cross_validate(
        make_wide_table(spark, x, target=y), make_feature_names(x), params, FoldPlan(2)
    )
    oof = collect_sorted_by_id(cv_result.oof)
    held_out = oof.fold.to_numpy() == 0
    margins_by_round = islice(brute_force_boost(x, y, ~held_out, params), 200)
    best_reference_auc = max(
        pairwise_auc(y[held_out], margins[held_out]) for margins in margins_by_round
    )
    assert (
        len(cv_result.held_out_scores[0])
        == len(cv_result.models[0].trees) + params.patience
    )
    assert (
        pairwise_auc(y[held_out], oof.prediction[held_out]) > best_reference_auc - 0.01
    )


def test_row_based_splits_match_histogram_splits_with_fewer_scans(table, monkeypatch):
    deep_params = replace(
        SMALL_TREES, num_leaves=12, min_data_in_leaf=5, max_rounds=3, patience=None
    )
    candidates = [deep_params, replace(deep_params, max_bin=9)]
    mock_scan = Mock(wraps=measures.scan)
    monkeypatch.setattr(measures, "scan", mock_scan)

    def fit_and_count_scans(validator):
        mock_scan.reset_mock()
        models = [
            model
            for cv_result in validator.run(candidates)
            for model in cv_result.models
        ]
        return [
            tree.tolist() for model in models for tree in model.trees
        ], mock_scan.call_count

    with CrossValidator(
        table, FEATURES, FoldPlan(2), LABEL, deep_params.max_bin
    ) as validator:
        row_trees, n_row_scans = fit_and_count_scans(validator)
        monkeypatch.setattr(splits, "_ROWS_PER_BIN", 0)
        histogram_trees, n_histogram_scans = fit_and_count_scans(validator)
    assert row_trees == histogram_trees and max(map(len, row_trees)) > 15
    assert n_row_scans <= n_histogram_scans - 3


@pytest.mark.parametrize("bagging_freq", [1, 5])
def test_rows_are_resampled_at_bagging_freq(table, bagging_freq):
    params = replace(
        SMALL_TREES, learning_rate=0.01, bagging_freq=bagging_freq, max_rounds=40
    )
    (model,) = fit_each_label(table, FEATURES, params, array(LABEL), 1)
    bag_sizes = np.reshape(
        [tree["n_rows"][0] for tree in model.trees], (-1, bagging_freq)
    )
    assert (bag_sizes == bag_sizes[:, :1]).all()
    assert np.diff(bag_sizes[:, 0]).astype(bool).mean() > 0.8
    assert bag_sizes.mean() == pytest.approx(0.8 * len(X), rel=0.03)


@given(
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), min_size=1, max_size=30),
    st.integers(1, 6),
)
def test_resolving_undecided_rounds_finds_exact_stopping_round(rounds, patience):
    scores, lower_error, upper_error = np.array(rounds, float).T
    curve = ValidationCurve(1, patience)
    curve.extend(np.column_stack([scores - lower_error, scores + upper_error]))
    while len(undecided := curve.undecided()):
        curve.bounds[undecided] = scores[undecided, None]
    assert (curve.best + 1, len(curve.scores)) == find_best_and_stopping_rounds(
        scores, patience
    )


def test_predictions_use_held_out_fold_and_last_training_fold(run):
    for repeat_no, oof in collect_sorted_by_id(run.oof).groupby("repeat_no"):
        models = [model for model in run.models if model.repeat_no == repeat_no]
        fold_predictions = sigmoid(
            np.array([reference_margins(model, X) for model in models])
        )
        last_train_fold = np.where((oof.fold == 2) & ~PINNED, 1, 2)
        np.testing.assert_allclose(
            oof.prediction, fold_predictions[oof.fold, np.arange(400)]
        )
        np.testing.assert_allclose(
            oof.train_prediction, fold_predictions[last_train_fold, np.arange(400)]
        )
        aucs = pairwise_auc(Y, oof.prediction), pairwise_auc(Y, oof.train_prediction)
        assert run.scores[repeat_no] == pytest.approx(aucs)
        assert 0.7 < aucs[0] < aucs[1]


def test_models_stop_early_and_are_truncated_to_best_round(run):
    folds = (
        collect_sorted_by_id(run.oof)
        .pivot(index=ID, columns="repeat_no", values="fold")
        .to_numpy()
    )
    curves = (
        run.curves.toPandas().set_index(["repeat_no", "fold", "round_no"]).sort_index()
    )
    for model, scores in zip(run.models, run.held_out_scores):
        held_out = folds[:, model.repeat_no] == model.fold
        curve = curves.loc[model.repeat_no, model.fold]
        for round_no in range(1, len(model.trees) + 1):
            margins = reference_margins(model.up_to(round_no), X)
            expected_aucs = [
                pairwise_auc(Y[mask], margins[mask])
                for mask in (~held_out | PINNED, held_out)
            ]
            assert list(curve.loc[round_no]) == pytest.approx(
                [*expected_aucs, round_no == len(model.trees)]
            )
        expected_rounds = find_best_and_stopping_rounds(
            list(curve.valid_metric), SMALL_TREES.patience
        )
        assert expected_rounds == (len(model.trees), len(curve))
        assert len(scores) == min(
            len(model.trees) + SMALL_TREES.patience, SMALL_TREES.max_rounds
        )
        assert max(scores) == pytest.approx(expected_aucs[1], abs=1e-12)


def test_trees_satisfy_size_constraints(run):
    for tree in (tree for model in run.models for tree in model.trees):
        split_nodes = tree[tree["left_no"] >= 0]
        child_row_counts = (
            tree["n_rows"][split_nodes["left_no"]]
            + tree["n_rows"][split_nodes["right_no"]]
        )
        assert len(split_nodes) < SMALL_TREES.num_leaves
        assert tree["n_rows"].min() >= SMALL_TREES.min_data_in_leaf
        assert (split_nodes["n_rows"] == child_row_counts).all()
        assert 0.65 < tree["n_rows"][0] / (400 * 2 / 3) < 0.95


def test_models_are_unaffected_by_partitioning_stored_margins_and_cache_eviction(
    table, run, monkeypatch
):
    original_scan = measures.scan

    def clear_cache_and_scan(blocks, work):
        blocks.sparkSession.catalog.clearCache()
        return original_scan(blocks, work)

    monkeypatch.setattr(measures, "scan", clear_cache_and_scan)
    monkeypatch.setattr(boosting, "_MAX_RECENT_NODES", 20)
    rerun = cross_validate(table.repartition(7), FEATURES, SMALL_TREES, PLAN)
    for model, rerun_model in zip(run.models, rerun.models, strict=True):
        np.testing.assert_array_equal(
            np.concatenate(model.trees), np.concatenate(rerun_model.trees)
        )


def test_loaded_model_predictions_match_fitted_models(table, run):
    loaded_model = load_models(run.nodes())[4]
    actual = collect_sorted_by_id(
        table.select(ID, margin(loaded_model).alias("margin"))
    )
    np.testing.assert_allclose(actual.margin, reference_margins(run.models[4], X))
    means = np.mean(
        [sigmoid(reference_margins(model, X)) for model in run.models[3:]], axis=0
    )
    np.testing.assert_allclose(
        collect_sorted_by_id(run.predict(table).where("repeat_no = 1")).prediction,
        means,
    )


def test_shuffled_labels_give_chance_level_auc(spark):
    shuffled_df = make_wide_table(
        spark, X, target=np.random.default_rng(1).permutation(Y)
    )
    (score,) = cross_validate(
        shuffled_df, FEATURES, replace(SMALL_TREES, num_leaves=2)
    ).scores
    assert score.cv == pytest.approx(0.5, abs=0.1)


def test_model_without_features_predicts_base_rate(table):
    oof = collect_sorted_by_id(cross_validate(table, [], SMALL_TREES, FoldPlan(2)).oof)
    np.testing.assert_allclose(
        oof.prediction, [Y[oof.fold != fold].mean() for fold in oof.fold]
    )


@pytest.mark.parametrize("n_rows", [0, 1, 40])
def test_auc_is_none_for_empty_or_single_class_input(spark, n_rows):
    single_class_df = make_wide_table(
        spark, X[:n_rows], target=np.zeros(n_rows, np.int32)
    )
    cv_result = cross_validate(single_class_df, FEATURES, SMALL_TREES, FoldPlan(2))
    assert cv_result.scores == [(None, None)]
    assert cv_result.oof.where("prediction between 0 and 1").count() == n_rows


def test_rejects_non_binary_labels(table):
    invalid_df = table.withColumn(LABEL, table[LABEL] * 2)
    with CrossValidator(invalid_df, FEATURES, PLAN, LABEL, max_bin=9) as validator:
        with pytest.raises(ValueError, match="labels"):
            validator.run([SMALL_TREES])


@pytest.mark.parametrize(
    "setting",
    [
        {"objective": "rank"},
        {"bagging_fraction": 0},
        {"num_leaves": 1},
        {"lambda_l1": -1},
    ],
)
def test_rejects_invalid_params(setting):
    with pytest.raises(ValueError):
        BoostParams(**setting)


def test_tied_score_does_not_reset_patience(spark, run):
    aucs = enumerate([0.6, 0.7, 0.7, 0.65, 0.9], 1)
    schema = "model_name string, repeat_no int, fold int, round_no int, auc double"
    curve_df = create_local_df(spark, [("boosted", 0, 0, *auc) for auc in aucs], schema)
    flagged_df = best_iteration(curve_df, patience=2)
    assert [row.is_best for row in flagged_df.sort("round_no").collect()] == [
        False,
        True,
        False,
        False,
    ]
    assert len(truncate_to_best_iteration(run.models[:1], flagged_df)[0].trees) == 2
