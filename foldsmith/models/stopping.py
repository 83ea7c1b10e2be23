"""Early stopping for stored classifiers, based on validation AUC after each boosting round."""

from __future__ import annotations

from collections.abc import Sequence
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from foldsmith.models.scoring import map_rows, used_features
from foldsmith.models.store import MODEL_KEYS, FoldModel
from foldsmith.models.trees import Forest
from foldsmith.operators.metrics import column_aucs
from foldsmith.session import create_local_df
from foldsmith.storage import in_small_batches, store

_STAGE_SCHEMA = (
    "model_name string, repeat_no int, fold int, round_no int, column_no int"
)


def auc_by_round(validation_df: DataFrame, models: Sequence[FoldModel]) -> DataFrame:
    """Compute the exact `auc` per fold model and `round_no`, using the trees up to that round."""
    if not models:
        raise ValueError("there is no model to validate")
    features = used_features(models)
    trees_by_model = [
        [Forest([tree]) for tree in model.trees_on(features)] for model in models
    ]

    def compute_staged_margins(columns: np.ndarray) -> np.ndarray:
        margins = np.empty((sum(map(len, trees_by_model)), columns.shape[1]))
        output_rows = iter(margins)
        for trees in trees_by_model:
            total = 0.0
            for tree, out_row in zip(trees, output_rows):
                total = np.add(
                    total, tree.nodes["leaf_value"] @ tree.reach(columns), out=out_row
                )
        return margins

    round_keys = [
        (model.model_name, model.repeat_no, model.fold, round_no)
        for model in models
        for round_no in range(1, len(model.trees) + 1)
    ]
    stages = [(*key, column_no) for column_no, key in enumerate(round_keys)]
    with in_small_batches(validation_df.sparkSession, len(stages)):
        aucs = store(
            column_aucs(
                validation_df, map_rows(features, compute_staged_margins), len(stages)
            )
        )
    return (
        create_local_df(validation_df.sparkSession, stages, _STAGE_SCHEMA)
        .join(aucs, "column_no", "left")
        .select(*MODEL_KEYS, "round_no", "auc")
    )


def best_iteration(curves: DataFrame, patience: int = 100) -> DataFrame:
    """Return the `auc_by_round` rows up to each model's early stop, with an `is_best` flag.

    Only a strictly higher AUC counts as an improvement. A model stops after `patience` rounds
    without one.
    """
    model_window = Window.partitionBy(*MODEL_KEYS)
    round_window = model_window.orderBy("round_no")
    round_no = col("round_no")
    previous_best_auc = F.max("auc").over(
        round_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stop_round = when(round_no - col("best") >= patience, round_no)
    return (
        curves.withColumn(
            "improves", (round_no == 1) | (col("auc") > previous_best_auc)
        )
        .withColumn("best", F.max(when(col("improves"), round_no)).over(round_window))
        .withColumn("stop", F.min(stop_round).over(model_window))
        .filter("stop is null or round_no <= stop")
        .withColumn("is_best", round_no == F.max("best").over(model_window))
        .drop("improves", "best", "stop")
    )


def truncate_to_best_iteration(
    models: Sequence[FoldModel], curves: DataFrame
) -> list[FoldModel]:
    """Truncate each model to the best round found by `best_iteration`."""
    best_df = curves.filter("is_best").select(*MODEL_KEYS, "round_no")
    best_rounds = {row[:3]: row.round_no for row in best_df.collect()}
    return [
        model.up_to(best_rounds[attrgetter(*MODEL_KEYS)(model)]) for model in models
    ]
