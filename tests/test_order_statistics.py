"""Tests for quantiles, drift, distinct counts and AUC against NumPy, with and without slicing."""

from __future__ import annotations

import numpy as np
import pytest

from foldsmith.functions.columns import feature_array
from foldsmith.operators import drift, metrics, profile
from foldsmith.operators.quantiles import exact_quantiles
from foldsmith.operators.slices import slice_columns
from foldsmith.plans import load_equivalent_sql, error_study, profiling
from foldsmith.session import create_local_df
from tests.helpers import (
    make_feature_names,
    pairwise_auc,
    read_features,
    run_sql,
    make_wide_table,
)


def make_edge_case_columns(n_rows: int, shift: float = 0.0) -> np.ndarray:
    """Build continuous, tied, constant, zero-inflated, partly non-finite, mostly NaN and all-NaN columns.

    The zero-inflated column contains both 0.0 and -0.0.
    """
    rng = np.random.default_rng(n_rows)
    x = rng.normal(shift, size=(n_rows, 7))
    x[:, 1] = x[:, 1].round()
    x[:, 2] = 4.25
    x[::2, 3] *= 0.0
    x[::3, 4] = rng.choice([np.nan, np.inf, -np.inf], len(x[::3]))
    x[1:, 5] = x[:, 6] = np.nan
    return x


def finite(values: np.ndarray) -> np.ndarray:
    return np.sort(values[np.isfinite(values)])


def reference_ks_statistic(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    eval_points = np.concatenate([sample_a, sample_b])[:, None]
    return abs(
        (sample_a <= eval_points).mean(axis=1) - (sample_b <= eval_points).mean(axis=1)
    ).max()


TRAIN = make_edge_case_columns(900)
TEST = make_edge_case_columns(500, shift=0.3)
FEATURES = make_feature_names(TRAIN)
LABELS = (TRAIN[:, 0] + TRAIN[:, 1] > 1).astype(np.int32)


@pytest.fixture(scope="module")
def train(spark):
    return make_wide_table(spark, TRAIN, target=LABELS)


def test_column_slices_are_balanced_and_cover_all_finite_values(train, as_if_large):
    sliced = slice_columns(train, feature_array(FEATURES), len(FEATURES), fineness=10)
    sizes = np.diff(sliced.before[0])
    np.testing.assert_array_equal(sizes.sum(axis=1), np.isfinite(TRAIN).sum(axis=0))
    assert sizes[~sliced.single_valued].max() < len(TRAIN) / 4


def test_quantiles_are_exact(train, either_route):
    quantiles = exact_quantiles(train, FEATURES, 10)
    expected = [
        np.quantile(finite(values), np.arange(11) / 10) for values in TRAIN.T[:-1]
    ]
    np.testing.assert_allclose(
        quantiles.edges(), [*expected, [np.nan] * 11], atol=1e-12
    )
    np.testing.assert_array_equal(quantiles.n, np.isfinite(TRAIN).sum(axis=0))


@pytest.mark.parametrize("tolerance", [0.0, 0.05])
def test_sliced_ks_distance_is_within_tolerance(spark, train, tolerance, as_if_large):
    distances = drift.ks_distance(
        train, make_wide_table(spark, TEST), FEATURES, tolerance
    )
    *actual, empty_feature_row = sorted(distances.collect())
    for row, train_values, test_values in zip(
        actual, map(finite, TRAIN.T), map(finite, TEST.T)
    ):
        assert (row.n_train, row.n_test) == (len(train_values), len(test_values))
        assert (
            -1e-12
            <= reference_ks_statistic(train_values, test_values) - row.d
            <= tolerance + 1e-12
        )
    assert empty_feature_row == ("var_6", 0, 0, None)


def test_ks_drift_filter_matches_known_values(spark):
    train_values, test_values = (
        np.arange(4.0)[:, None] + shifts for shifts in ([1, 1], [3, 9])
    )
    ks_results = drift.ks_drift_filter(
        make_wide_table(spark, train_values),
        make_wide_table(spark, test_values),
        FEATURES[:2],
    )
    overlapping = ks_results.where("feature = 'var_0'").first()
    assert (overlapping.d, overlapping.p_value) == (
        0.5,
        pytest.approx(0.534416, abs=1e-6),
    )
    assert drift.discarded_features(ks_results) == ["var_1"]


def test_lowest_cardinality_is_exact_despite_initial_sampling(train, as_if_large):
    counts = {name: len(set(finite(values))) for name, values in zip(FEATURES, TRAIN.T)}
    expected = sorted(counts.items(), key=lambda item: item[1])[:5]
    assert list(profile.lowest_cardinality(train, FEATURES, 5).items()) == expected


def test_column_aucs_match_pairwise_auc(train, either_route):
    actual = dict(
        metrics.column_aucs(train, feature_array(FEATURES), len(FEATURES)).collect()
    )
    for col_idx, (values, is_finite) in enumerate(
        zip(TRAIN.T[:5], np.isfinite(TRAIN.T))
    ):
        assert actual[col_idx] == pytest.approx(
            pairwise_auc(LABELS[is_finite], values[is_finite]), abs=1e-12
        )
    assert actual[2] == 0.5
    assert actual[5] is None


def test_auc_of_single_large_group_matches_pairwise_auc(train, as_if_large):
    actual = metrics.roc_auc(train, score="var_1").first()
    assert actual.auc == pytest.approx(pairwise_auc(LABELS, TRAIN[:, 1]), abs=1e-12)


def test_approx_auc_bounds_hold_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=6000)
    scores = np.where(rng.random(6000) < 0.3, 7.0, 7 + 1e-9 * rng.normal(labels))
    df = create_local_df(
        spark, list(zip(labels, scores)), "target int, prediction double"
    )
    actual = metrics.approx_roc_auc(df).first()
    assert actual.auc_low <= pairwise_auc(labels, scores) <= actual.auc_high
    assert 0 < actual.auc_high - actual.auc_low <= 0.002


def test_approx_auc_bounds_hold_for_saved_runs(spark, awkward_dir):
    expected = (
        run_sql(awkward_dir, load_equivalent_sql("roc_auc"))
        .sort_by("run_name")
        .to_pylist()
    )
    actual = sorted(error_study.approx_roc_auc(spark, awkward_dir).collect())
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == (
            expected_row["run_name"],
            expected_row["n_positive"],
            expected_row["n_negative"],
        )
        if expected_row["auc"] is None:
            assert row[3:] == (None, None, None)
        else:
            assert row.auc_low - 1e-12 <= expected_row["auc"] <= row.auc_high + 1e-12
            assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.002


def test_approx_ks_drift_is_within_tolerance(spark, awkward_dir):
    expected = run_sql(awkward_dir, load_equivalent_sql("ks_drift_filter")).sort_by(
        "feature"
    )
    actual = profiling.approx_ks_drift(spark, awkward_dir).toArrow().sort_by("feature")
    np.testing.assert_allclose(actual["d"], expected["d"], atol=0.004)


def test_approx_cardinalities_are_within_tolerance(spark, awkward_dir):
    features = read_features(awkward_dir, "train_rows", "test_rows")
    actual = (
        profiling.approx_column_cardinality(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
    )
    assert actual.n_values.to_dict() == features.count().to_dict()
    np.testing.assert_allclose(
        actual.n_distinct[features.columns], features.nunique(), rtol=0.05
    )


def test_approx_deciles_are_within_rank_tolerance(spark, awkward_dir):
    features = read_features(awkward_dir, "train_rows", "test_rows")
    actual = profiling.approx_quantile_edges(spark, awkward_dir).toPandas()
    edges_by_feature = actual.pivot(index="edge_no", columns="feature", values="edge")
    assert edges_by_feature.pop("var_4").isna().all()
    for name in features.columns.drop("var_4"):
        values = finite(features[name].to_numpy())
        edges = edges_by_feature[name].to_numpy()
        ranks = np.arange(11) * len(values) / 10
        rank_tolerance = 0.001 * len(values) + 1
        assert (edges[0], edges[-1]) == (values[0], values[-1])
        assert (np.searchsorted(values, edges, "left") <= ranks + rank_tolerance).all()
        assert (np.searchsorted(values, edges, "right") >= ranks - rank_tolerance).all()


def test_approx_group_medians_are_within_rank_tolerance(spark, awkward_dir):
    features = read_features(awkward_dir, "train_rows", "test_rows")
    actual = (
        profiling.approx_group_median(spark, awkward_dir)
        .where("feature = 'var_6'")
        .collect()
    )
    assert len(actual) == features.var_68.nunique()
    for row in actual:
        values = features.var_6[features.var_68 == row.key_value].dropna()
        assert (row.n, row.median is None) == (len(values), values.empty)
        assert (
            max((values < row.median).sum(), (values > row.median).sum())
            <= 0.51 * row.n
        )
