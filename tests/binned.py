"""Generate random binned rows and trees for testing executor-side computations."""

from __future__ import annotations

import numpy as np

from foldsmith.models.blocks import Block
from foldsmith.models.measures import FitRows, FitState
from foldsmith.models.params import BoostParams
from foldsmith.models.trees import NODE_DTYPE, Forest, Tree, make_leaf

N_ROWS = 9000
N_FEATURES = 6
MISSING = 32
GRID = 2.0**-24


def make_random_trees(n_trees: int, n_splits: int) -> list[Tree]:
    """Build trees with random splits and leaf values that are multiples of `GRID`."""
    rng, trees = np.random.default_rng(n_splits), []
    for _ in range(n_trees):
        splits = rng.integers([N_FEATURES, MISSING - 1, 2], size=(n_splits, 3))
        nodes = [
            (2 * i + 1, 2 * i + 2, *split, 0.0, 0) for i, split in enumerate(splits)
        ]
        nodes += [
            make_leaf(value * GRID, 0)
            for value in rng.integers(-(2**20), 2**20, n_splits + 1)
        ]
        trees.append(np.array(nodes, NODE_DTYPE))
    return trees


def make_fit_rows(params: BoostParams, pool: Forest) -> FitRows:
    """Build random `FitRows` for the first of three folds, several boosting rounds into a fit."""
    rng = np.random.default_rng(0)
    block = Block(
        rng.integers(0, MISSING + 1, (N_FEATURES, N_ROWS), np.uint8),
        rng.integers(0, 2, (1, N_ROWS)).astype(float),
        rng.integers(0, 3, (1, N_ROWS)),
        np.zeros(N_ROWS, bool),
        rng.integers(-(2**63), 2**63, N_ROWS),
        np.empty((0, N_ROWS)),
    )
    recent_trees = Forest(make_random_trees(5, 2), MISSING)
    return FitRows(block, FitState(0, params, 0, 0, recent_trees, pool, GRID))
