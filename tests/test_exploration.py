"""Tests for PCA against NumPy's SVD, and for DBSCAN against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from foldsmith.functions.columns import feature_array
from foldsmith.layout import ID
from foldsmith.operators import clustering
from foldsmith.operators.clustering import NOISE, dbscan
from foldsmith.operators.components import connected_components
from foldsmith.operators.grid import Grid
from foldsmith.operators.pca import fit_pca
from foldsmith.plans import exploration
from foldsmith.session import HOT_GROUP_ROWS
from tests.helpers import (
    collect_sorted_by_id,
    make_feature_names,
    read_features,
    settings_of,
    make_wide_table,
)


@pytest.fixture(scope="module")
def decomposed(awkward_dir):
    """Return the IDs, scores on all components and singular values of the train/test union."""
    features = read_features(awkward_dir, "train_rows", "test_rows")
    centred = (features - features.mean()).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    signs = np.sign(components[np.arange(200), abs(components).argmax(axis=1)])
    return list(features.index), centred @ components.T * signs, singular_values


def brute_force_dbscan(points, ids, eps=0.3, min_samples=10):
    """Return `(cluster, is_core)` for each point. `ids` must be in ascending order."""
    is_neighbour = np.array(
        [np.linalg.norm(points - point, axis=1) <= eps for point in points]
    )
    is_core = is_neighbour.sum(axis=1) >= min_samples
    noise_label = len(points)
    labels, previous_labels = (
        np.where(is_core, np.arange(noise_label), noise_label),
        None,
    )
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(is_neighbour & is_core, labels, noise_label).min(axis=1),
            labels,
        )
    return [([*ids, NOISE][label], core) for label, core in zip(labels, is_core)]


def test_pca_variance_matches_svd(spark, awkward_dir, decomposed):
    actual = (
        exploration.pca_variance(spark, awkward_dir).toPandas().sort_values("component")
    )
    squares = decomposed[2] ** 2
    np.testing.assert_allclose(actual.singular_value, decomposed[2][:50], rtol=1e-11)
    np.testing.assert_allclose(
        actual.cumulative_ratio, squares.cumsum()[:50] / squares.sum()
    )


def test_pca_scores_match_svd(spark, awkward_dir, decomposed):
    actual = collect_sorted_by_id(
        exploration.pca_project(spark, awkward_dir), "component"
    )
    np.testing.assert_allclose(actual.score, decomposed[1][:, :50].ravel(), atol=1e-8)


def test_pca_grid_features_are_rounded_scores(spark, awkward_dir, decomposed):
    actual = collect_sorted_by_id(exploration.pca_grid_features(spark, awkward_dir))
    np.testing.assert_array_equal(
        actual[["pca_0_0", "pca_0_1"]], decomposed[1][:, :2].round()
    )


def test_hexbin_assigns_rows_to_nearest_centre(
    spark, awkward_dir, decomposed, workspace
):
    scores = decomposed[1][:, :2]
    doubled_coords = (
        2 * (scores - scores.min(axis=0)) / np.ptp(scores, axis=0) * [50, 28]
    )
    centres = np.array(
        [(u, v) for u in range(102) for v in range(58) if u % 2 == v % 2]
    )
    nearest = [
        (np.square(centres - point) @ [1, 3]).argmin() for point in doubled_coords
    ]
    actual = exploration.hexbin_density(spark, awkward_dir, workspace.root).collect()
    assert {(u, v): n for u, v, n in actual} == Counter(map(tuple, centres[nearest]))
    assert workspace.table("score_histograms").toPandas().n_rows.sum() == scores.size


def test_constant_features_explain_no_variance(spark):
    components = fit_pca(
        make_wide_table(spark, np.full((7, 2), 0.1)), ["var_0", "var_1"], k=1
    )
    assert components.variance(spark).collect() == [(0, 0.0, None, None)]


def test_pca_density_clusters_match_brute_force(
    spark, awkward_dir, decomposed, workspace
):
    expected = brute_force_dbscan(decomposed[1][:, :50], decomposed[0])
    actual = collect_sorted_by_id(
        exploration.pca_density_clusters(spark, awkward_dir, workspace.root)
    )
    assert list(zip(actual.cluster, actual.is_core)) == expected

    sizes = Counter(expected)
    labels = {label for label, _ in expected}
    summary = {
        (label, sizes[label, True], sizes[label, False], len(labels) - 1)
        for label in labels
    }
    assert set(exploration.dbscan_summary(spark, awkward_dir).collect()) == summary
    assert workspace.load_json("exploration")["n_clusters"] == len(labels) - 1 > 0


def test_dbscan_is_exact_for_dense_cells_chains_and_border_points(spark):
    rng = np.random.default_rng(2)
    duplicates = np.full((150, 3), 1.0)
    near_duplicates = rng.normal(-2.4, 0.1, (150, 3))
    chain = np.outer(np.arange(300) / 16, [1, 0, 0]) + [-9, 5, 0]
    scattered = rng.normal(0, 0.55, (400, 3))
    points = rng.permutation(np.vstack([duplicates, near_duplicates, chain, scattered]))
    points_df = make_wide_table(spark, points).select(
        ID, feature_array(make_feature_names(points)).alias("at")
    )
    actual = collect_sorted_by_id(
        dbscan(points_df, "at", eps=0.25, min_samples=9, block_rows=32)
    )
    expected = brute_force_dbscan(points, list(actual[ID]), eps=0.25, min_samples=9)
    assert list(zip(actual.cluster, actual.is_core)) == expected


def test_long_shuffled_chain_is_one_connected_component(spark):
    nodes = np.random.default_rng(0).permutation(400).tolist()
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (900, 901), (7, 7)], "a long, b long"
    )
    with settings_of(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100, HOT_GROUP_ROWS: 10}
    ):
        actual = dict(connected_components(edges).collect())
    assert actual == dict.fromkeys(range(1, 400), 0) | {901: 900}


def test_oversized_cell_of_distant_points_is_subdivided(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.uniform(0, 8, (1500, 4)), rng.normal(4, 0.1, (40, 4))])
    points_df = make_wide_table(spark, points).select(
        ID, feature_array(make_feature_names(points)).alias("at")
    )
    fit_grid = clustering.fit_grid
    keep_dense = clustering._keep_dense
    cell_sizes = []

    def fit_single_cell_initial_grid(df, coordinates, radius):
        return (
            Grid(radius, {})
            if coordinates == "at"
            else fit_grid(df, coordinates, radius)
        )

    def record_cell_sizes(*args):
        cell_points_df = keep_dense(*args)
        cell_sizes.append(cell_points_df.toPandas().cell.value_counts())
        return cell_points_df

    monkeypatch.setattr(clustering, "fit_grid", fit_single_cell_initial_grid)
    monkeypatch.setattr(clustering, "_keep_dense", record_cell_sizes)
    actual = collect_sorted_by_id(dbscan(points_df, "at", block_rows=128))
    assert list(zip(actual.cluster, actual.is_core)) == brute_force_dbscan(
        points, actual[ID]
    )
    assert list(cell_sizes[0]) == [len(points)]
    assert (cell_sizes[-1] ** 2).sum() < len(points) ** 2 / 20
