"""Score rows with fold models without a shuffle, reading only the features that they use."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, get, posexplode

from foldsmith.functions.arrays import matrix_to_list_array, to_feature_major_matrix
from foldsmith.functions.columns import literal_array, feature_array
from foldsmith.layout import ID, PREDICTION
from foldsmith.models.params import BINARY
from foldsmith.models.store import FoldModel
from foldsmith.models.trees import (
    Forest,
    merge_trees_by_structure,
    margin_to_probability,
)


def used_features(models: Sequence[FoldModel]) -> list[str]:
    """Return the sorted names of the features that any of the models splits on."""
    return sorted(set().union(*(model.split_features() for model in models)))


def map_rows(
    features: Sequence[str], compute: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply `compute` as an Arrow UDF that returns one array per row.

    `compute` maps an (n_features, n_rows) matrix to an (n_outputs, n_rows) matrix.
    """

    def compute_batch(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(compute(to_feature_major_matrix(batch)).T)

    return arrow_udf(compute_batch, "array<double>")(feature_array(features))


def margin(model: FoldModel) -> Column:
    """Return each row's raw margin: the sum of its leaf values (log-odds for a classifier)."""
    features = used_features([model])
    forest = Forest(merge_trees_by_structure(model.trees_on(features)))
    return map_rows(
        features, lambda feature_matrix: forest.margins(feature_matrix)[None]
    )[0]


def mean_prediction(models: Sequence[FoldModel]) -> Column:
    """Average the models' predictions (probabilities for classifiers)."""
    if not models:
        raise ValueError("there is no model to score with")
    return _mean_prediction_by_group([models])[0]


def ensemble_predict(df: DataFrame, models: Sequence[FoldModel]) -> DataFrame:
    """Return the mean `prediction` across fold models for each row, `model_name` and `repeat_no`."""
    ensemble_key = attrgetter("model_name", "repeat_no")
    groups = {
        key: list(group)
        for key, group in groupby(sorted(models, key=ensemble_key), ensemble_key)
    }
    group_keys = literal_array(
        [{"model_name": name, "repeat_no": repeat_no} for name, repeat_no in groups],
        "struct<model_name: string, repeat_no: int>",
    )
    return (
        df.select(
            ID,
            posexplode(_mean_prediction_by_group(list(groups.values()))).alias(
                "group", PREDICTION
            ),
        )
        .withColumn("group", get(group_keys, "group"))
        .select(ID, "group.*", PREDICTION)
    )


def _mean_prediction_by_group(groups: Sequence[Sequence[FoldModel]]) -> Column:
    features = used_features([model for group in groups for model in group])
    ensembles = [
        [
            (
                Forest(merge_trees_by_structure(model.trees_on(features))),
                model.objective,
            )
            for model in group
        ]
        for group in groups
    ]

    def predict(feature_matrix: np.ndarray) -> np.ndarray:
        means = np.zeros((len(ensembles), feature_matrix.shape[1]))
        for mean, ensemble in zip(means, ensembles):
            for forest, objective in ensemble:
                margins = forest.margins(feature_matrix)
                mean += (
                    margin_to_probability(margins) if objective == BINARY else margins
                )
            mean /= len(ensemble)
        return means

    return map_rows(features, predict)
