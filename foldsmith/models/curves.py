"""Per-round validation scores and early stopping.

Exact AUC requires sorting all validation rows, which is too expensive to do every round. Each round
first gets bounds from histogram counts, and only those that could be the best are scored exactly.
"""

from __future__ import annotations

import numpy as np


class ValidationCurve:
    """Lower and upper score bounds for each round, where a higher `sign * score` is better.

    Rounds are zero-indexed. The best round is the first that is not outperformed by an earlier
    round or by any of the next `patience` rounds.
    """

    def __init__(self, sign: int, patience: int):
        self.bounds = np.empty((0, 2))
        self._sign, self._patience = sign, patience

    def extend(self, bounds: np.ndarray) -> None:
        """Append the score bounds of the next rounds."""
        self.bounds = np.vstack([self.bounds, bounds])

    @property
    def best(self) -> int:
        """The best round by the midpoint of its bounds; exact once no rounds are `undecided`."""
        midpoints = self._signed().mean(axis=0)
        return int(self._contenders(midpoints, midpoints)[0])

    @property
    def has_stopped(self) -> bool:
        """Whether at least `patience` rounds have completed since the `best` round."""
        return len(self.bounds) > self._patience and self.best + self._patience < len(
            self.bounds
        )

    @property
    def scores(self) -> list[float]:
        """The midpoint of each round's bounds, up to the early stopping round."""
        return self.bounds[: self.best + self._patience + 1].mean(axis=1).tolist()

    def undecided(self) -> np.ndarray:
        """Return the rounds to score exactly next.

        Candidates for the best round are resolved first, then rounds that could outperform it.
        """
        lower, upper = self._signed()
        is_inexact = lower < upper
        candidates = self._contenders(lower, upper)
        if is_inexact[candidates].any():
            return candidates[is_inexact[candidates]]
        competing_rounds = np.flatnonzero(is_inexact & (upper >= lower[candidates[0]]))
        return competing_rounds[competing_rounds <= candidates[0] + self._patience]

    def _signed(self) -> np.ndarray:
        return np.sort(
            np.where(np.isnan(self.bounds), -np.inf, self._sign * self.bounds)
        ).T

    def _contenders(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        window_ends = np.minimum(np.arange(len(lower)) + self._patience, len(lower) - 1)
        return np.flatnonzero(upper >= np.maximum.accumulate(lower)[window_ends])
