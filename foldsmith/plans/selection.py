"""Feature selection jobs. Each writes `feature_selection.json` for the training jobs to read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldsmith.models import selection
from foldsmith.models.params import STUMP_CLASSIFIER
from foldsmith.sources.settings import save_selection
from foldsmith.sources.tables import Tables, repartition_small_scan
from foldsmith.sources.workspace import Workspace
from foldsmith.storage import materialize


def adversarial_feature_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = STUMP_CLASSIFIER.max_rounds,
    max_share: float = 0.01,
) -> DataFrame:
    """Use adversarial validation to drop features that distinguish train rows from test rows."""
    tables = Tables(spark, data_dir)
    params = replace(STUMP_CLASSIFIER, max_rounds=max_rounds)
    importances_df = selection.adversarial_selection(
        repartition_small_scan(tables.stack), tables.features, params, max_share
    )
    _save_selected_features(
        Workspace(spark, out_dir), tables.features, importances_df.filter("discard")
    )
    return importances_df


def null_importance_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_rounds: int = 500,
    n_shuffles: int = 20,
) -> DataFrame:
    """Select features whose split importance is higher with actual labels than shuffled labels."""
    tables = Tables(spark, data_dir)
    params = replace(STUMP_CLASSIFIER, max_rounds=n_rounds)
    importances_df = selection.null_importances(
        repartition_small_scan(tables.train), tables.features, params, n_shuffles
    )
    importances_df = materialize(importances_df)
    _save_selected_features(
        Workspace(spark, out_dir),
        tables.features,
        importances_df.filter("run_no = 0 and not keep"),
    )
    return importances_df


def _save_selected_features(
    workspace: Workspace, features: Sequence[str], discarded_df: DataFrame
) -> None:
    save_selection(workspace, features, [row.feature for row in discarded_df.collect()])
