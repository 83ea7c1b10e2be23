"""Boosted-tree hyperparameters and the presets used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BINARY = "binary"
REGRESSION = "regression"

# Avoids division by zero when there is no L2 penalty, so an empty leaf has a step and score of 0.
_EPSILON = 1e-30


class PoolSettings(NamedTuple):
    """Tree pool size, the relative gain threshold for regrowing it, and root splits per feature."""

    size: int
    freshness: float
    roots_per_feature: int


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters for log loss (`binary`, early stopping on AUC) or squared loss (`regression`).

    Each tree samples `feature_fraction` of the features and `bagging_fraction` of the rows. Rows
    are resampled every `bagging_freq` boosting rounds. Training stops `patience` rounds after the
    best validation score, or at `max_rounds`. Set `patience` to None to keep all rounds.

    Trees are grown `pool_size` at a time, and boosting selects from that pool until its best gain
    falls below `pool_freshness` times its initial value. Both defaults depend on tree size. Setting
    both to 1 grows a new tree every round, as in standard boosting, but requires many more scans.
    """

    objective: str = BINARY
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = 10
    min_data_in_leaf: int = 20
    min_sum_hessian_in_leaf: float = 1e-3
    min_gain_to_split: float = 0.0
    max_bin: int = 255
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    feature_fraction: float = 1.0
    bagging_fraction: float = 1.0
    bagging_freq: int = 1
    max_rounds: int = 10_000
    patience: int | None = 100
    pool_size: int | None = None
    pool_freshness: float | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.objective not in (BINARY, REGRESSION):
            raise ValueError(f"unknown objective {self.objective!r}")
        for name in ("learning_rate", "feature_fraction", "bagging_fraction"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie in (0, 1]")
        for min_value, names in (
            (0, ("lambda_l1", "lambda_l2", "min_gain_to_split")),
            (1, ("max_depth", "min_data_in_leaf", "bagging_freq", "max_rounds")),
            (2, ("num_leaves", "max_bin")),
        ):
            for name in names:
                if getattr(self, name) < min_value:
                    raise ValueError(f"{name} must be at least {min_value}")
        for name in ("patience", "pool_size", "pool_freshness"):
            if getattr(self, name) is not None and getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @property
    def pooling(self) -> PoolSettings:
        """The effective pool settings, with defaults based on tree size.

        Stumps share one histogram, so they get large pools. Larger trees are reused down to a
        lower gain threshold before the pool is regrown.
        """
        max_leaves = min(self.num_leaves, 2**self.max_depth)
        if max_leaves == 2:
            size, freshness, roots_per_feature = 128, 0.25, 8
        elif max_leaves <= 8:
            size = 64 // max_leaves
            freshness = 0.35
            roots_per_feature = 1
        else:
            size, freshness, roots_per_feature = 8, 0.15, 1
        return PoolSettings(
            self.pool_size or size, self.pool_freshness or freshness, roots_per_feature
        )

    def leaf_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the regularised Newton step from per-leaf gradient and hessian sums.

        The learning rate is not applied.
        """
        return -self._shrink(gradient) / (hessian + (self.lambda_l2 or _EPSILON))

    def leaf_score(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction from `leaf_step`.

        A tree's gain is the sum of its leaf scores minus its root score.
        """
        return np.square(self._shrink(gradient)) / (
            hessian + (self.lambda_l2 or _EPSILON)
        )

    def _shrink(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - gradient.clip(-self.lambda_l1, self.lambda_l1)


# Main classifier preset: a large ensemble of regularised decision stumps.
STUMP_CLASSIFIER = BoostParams(
    learning_rate=0.05,
    num_leaves=2,
    max_depth=3,
    min_data_in_leaf=40,
    max_bin=204,
    lambda_l1=0.684,
    lambda_l2=0.310,
    feature_fraction=0.75,
    bagging_fraction=0.6,
    bagging_freq=72,
)

# Classifier preset with small trees that can capture pairwise feature interactions.
FOUR_LEAF_CLASSIFIER = BoostParams(
    learning_rate=0.1,
    num_leaves=4,
    max_depth=4,
    min_data_in_leaf=49,
    max_bin=285,
    feature_fraction=0.748,
    max_rounds=20_000,
)

# Regressor preset.
TREE_REGRESSOR = BoostParams(
    objective=REGRESSION,
    learning_rate=0.01,
    max_depth=5,
    min_data_in_leaf=20,
    min_gain_to_split=0.01,
    lambda_l1=0.01,
    lambda_l2=0.01,
    feature_fraction=0.9,
    bagging_fraction=0.9,
)

# Fixed settings for hyperparameter search; the high learning rate keeps trials short.
SEARCH_BASE = BoostParams(learning_rate=0.2, max_rounds=20_000)
