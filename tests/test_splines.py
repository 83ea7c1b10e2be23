"""Tests comparing row splines with polynomial fits and a directly solved cubic spline."""

from __future__ import annotations

import numpy as np
import pytest
from foldsmith.layout import ID
from foldsmith.plans import features
from tests.helpers import collect_sorted_by_id, read_features

POSITIONS = np.arange(200.0)
SLOPE_POSITIONS = np.array([10, 100, 189])


def reference_spline_midpoints(curves: np.ndarray) -> np.ndarray:
    """Evaluate the not-a-knot cubic spline at midpoints by solving for its second derivatives."""
    n = curves.shape[1]
    system = np.eye(n, k=-1) + 4 * np.eye(n) + np.eye(n, k=1)
    system[0, :3] = system[-1, -3:] = [1, -2, 1]
    rhs = np.pad(6 * np.diff(curves, 2), ((0, 0), (1, 1)))
    curvature = rhs @ np.linalg.pinv(system).T
    return (curves[:, 1:] + curves[:, :-1]) / 2 - (
        curvature[:, 1:] + curvature[:, :-1]
    ) / 16


def test_resampled_rows_match_reference_cubic_spline(spark, filled_dir):
    rows = read_features(filled_dir, "train_rows").dropna()
    actual = collect_sorted_by_id(
        features.row_spline_resample(spark, filled_dir), "pos"
    )
    assert list(actual[ID].unique()) == list(rows.index) != []
    np.testing.assert_allclose(
        actual.resampled, reference_spline_midpoints(np.sort(rows)).ravel(), atol=1e-9
    )
