"""Persist feature statistics in a workspace, to encode new rows without the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldsmith.functions.columns import feature_name
from foldsmith.layout import ID
from foldsmith.operators.binning import width_binner
from foldsmith.operators.frequency import counted_cells, value_counts
from foldsmith.operators.scaling import FeatureStats, fit_stats, scaler
from foldsmith.session import concurrently
from foldsmith.sources.workspace import Workspace


def save_fitted(
    workspace: Workspace, train: DataFrame, features: Sequence[str]
) -> None:
    """Fit and save each feature's mean, standard deviation, range and value counts."""
    concurrently(
        workspace.spark,
        lambda: workspace.save_json(
            "feature_stats", asdict(fit_stats(train, features))
        ),
        lambda: workspace.stage_table(value_counts(train, features), "value_counts"),
    )


def apply_fitted(workspace: Workspace, df: DataFrame) -> DataFrame:
    """Compute `scaled`, `bin` and `train_count` per row and `feature` from the saved statistics."""
    stats = FeatureStats(**workspace.load_json("feature_stats"))
    input_cols = col("value"), col("feature_no")
    return counted_cells(df, stats.features, workspace.table("value_counts")).select(
        ID,
        feature_name(stats.features),
        scaler(stats)(*input_cols).alias("scaled"),
        width_binner(stats)(*input_cols).alias("bin"),
        col("value_count").alias("train_count"),
    )
