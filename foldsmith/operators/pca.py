"""Principal component analysis of centred, unscaled features. Missing values are mean-imputed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bround, transform

from foldsmith.functions import moments
from foldsmith.functions.arrays import matrix_to_list_array, to_matrix
from foldsmith.functions.columns import feature_array
from foldsmith.operators.correlation import pairwise_moments
from foldsmith.operators.reshape import with_array_columns


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    `loadings` has shape (features, components). Each component is a unit vector, signed so that its
    largest-magnitude loading is positive.
    """

    features: list[str]
    mean: np.ndarray
    loadings: np.ndarray
    singular_values: np.ndarray
    total_squares: float

    def scores(self) -> Column:
        """Return an array column with the row's score on each component."""
        mean, loadings = self.mean, self.loadings

        def project(rows: pa.Array) -> pa.Array:
            values = to_matrix(rows)
            return matrix_to_list_array(
                np.where(np.isfinite(values), values - mean, 0.0) @ loadings
            )

        return arrow_udf(project, "array<double>")(feature_array(self.features))

    def variance(self, spark: SparkSession) -> DataFrame:
        """Return `singular_value`, `variance_ratio` and `cumulative_ratio` per `component`."""
        ratio = self.singular_values**2 / (self.total_squares or np.nan)
        return spark.createDataFrame(
            pa.table(
                {
                    "component": np.arange(len(ratio), dtype=np.int32),
                    "singular_value": self.singular_values,
                    "variance_ratio": pa.array(ratio, from_pandas=True),
                    "cumulative_ratio": pa.array(ratio.cumsum(), from_pandas=True),
                }
            )
        )


def fit_pca(df: DataFrame, features: Sequence[str], k: int = 50) -> PrincipalComponents:
    """Fit the top `k` principal components in a single table scan."""
    if not 1 <= k <= len(features):
        raise ValueError(f"k must lie between 1 and the number of features, not {k}")
    pair_stats = pairwise_moments(df, features, features)
    mean = pair_stats[moments.LEFT_MEAN].diagonal()
    # Cross-products are centred on pairwise-complete means; recentre them on the overall means.
    offset = pair_stats[moments.LEFT_MEAN] - mean[:, None]
    scatter = (
        pair_stats[moments.PRODUCTS] + pair_stats[moments.COUNT] * offset * offset.T
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    eigenvalues = eigenvalues[::-1][:k]
    eigenvectors = eigenvectors[:, ::-1][:, :k]
    tolerance = eigenvalues[0] * len(features) * np.finfo(float).eps
    signs = np.sign(eigenvectors[abs(eigenvectors).argmax(axis=0), np.arange(k)])
    singular_values = np.sqrt(np.where(eigenvalues > tolerance, eigenvalues, 0.0))
    return PrincipalComponents(
        list(features),
        mean,
        eigenvectors * signs,
        singular_values,
        float(scatter.trace()),
    )


def pca_grid_features(
    df: DataFrame, pca: PrincipalComponents, decimals: int = 0
) -> DataFrame:
    """Add a `pca_<decimals>_<component>` score column per component, rounded half to even."""
    names = [
        f"pca_{decimals}_{component}" for component in range(pca.loadings.shape[1])
    ]
    rounded_scores = transform("_scores", lambda score: bround(score, decimals))
    scored_df = df.withColumn("_scores", pca.scores())
    return with_array_columns(scored_df, [(rounded_scores, names)]).drop("_scores")
