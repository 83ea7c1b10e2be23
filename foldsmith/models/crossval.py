"""Repeated k-fold cross-validation of boosted trees, scored on the pooled out-of-fold rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit

from foldsmith.functions.arrays import Batches, matrix_to_list_array, spool_batches
from foldsmith.functions.columns import feature_array
from foldsmith.layout import ID, LABEL, PREDICTION
from foldsmith.models.blocks import Block, encode_blocks, missing_code, read_blocks
from foldsmith.models.boosting import FitRequest, FitResult, boost
from foldsmith.models.importance import split_importance
from foldsmith.models.params import BINARY, BoostParams
from foldsmith.models.replay import StagedModel, exact_aucs, mean_squared_errors
from foldsmith.models.scoring import ensemble_predict
from foldsmith.models.store import FoldModel, to_node_table
from foldsmith.models.trees import (
    Forest,
    is_split,
    merge_trees_by_structure,
    margin_to_probability,
)
from foldsmith.operators.folds import with_folds
from foldsmith.operators.metrics import column_aucs, mse
from foldsmith.operators.quantiles import values_at_ranks
from foldsmith.session import concurrently, create_local_df
from foldsmith.storage import ScratchTable, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FoldPlan:
    """Fold assignment settings. Rows flagged in the `pinned` column are in every training set."""

    n_folds: int = 5
    repeats: int = 1
    stratum: str | None = LABEL
    seed: int = 0
    pinned: str | None = None


FOUR_FOLDS = FoldPlan(n_folds=4)


class CrossValScore(NamedTuple):
    """Pooled out-of-fold and training scores (AUC or mean squared error) for one repeat."""

    cv: float | None
    train: float | None


@dataclass(frozen=True)
class CrossValRun:
    """Cross-validation results for one parameter set.

    `oof` contains, per row and `repeat_no`: the label, the `fold`, the out-of-fold `prediction`,
    and the `train_prediction` of the last fold model trained on that row.
    `held_out_scores` contains each model's validation score for every boosting round until it
    stopped; AUCs far from the best are close approximations. With `trace` enabled, `curves`
    contains, per `repeat_no`, `fold` and `round_no`, the exact `train_metric` and `valid_metric`
    (AUC or root mean squared error) and an `is_best` flag.
    """

    params: BoostParams
    features: list[str]
    models: list[FoldModel]
    oof: DataFrame
    scores: list[CrossValScore]
    held_out_scores: list[list[float]]
    curves: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the mean `prediction` across fold models for each row and `repeat_no`."""
        return ensemble_predict(df, self.models).drop("model_name")

    def nodes(self) -> DataFrame:
        """Return the fold models as a node table."""
        return to_node_table(self.oof.sparkSession, self.models)

    def importances(self) -> DataFrame:
        """Return the `split_importance` of the fold models."""
        return split_importance(self.nodes(), self.features)


class CrossValidator:
    """Assigns folds and bins features once, then cross-validates any number of parameter sets.

    Use it as a context manager so the binned table is dropped on exit. Pass `cuts` to reuse bin
    edges that `compute_bin_edges` has already computed for this table and `max_bin`.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        plan: FoldPlan,
        label: str,
        max_bin: int,
        cuts: np.ndarray | None = None,
    ):
        self.features = list(features)
        self.plan = plan
        self.label = label
        metadata_cols = dict.fromkeys(
            name for name in (ID, label, plan.stratum, plan.pinned) if name
        )
        assembled_df = train_df.select(
            *metadata_cols, feature_array(features).alias("values")
        )
        folds_df, self._cuts = concurrently(
            train_df.sparkSession,
            lambda: with_folds(
                assembled_df, plan.n_folds, plan.repeats, plan.stratum, plan.seed
            ),
            lambda: (
                compute_bin_edges(train_df, features, [max_bin])[0]
                if cuts is None
                else cuts
            ),
        )
        folds_df = folds_df.withColumn("labels", array(label))
        self._blocks = ScratchTable(encode_blocks(folds_df, self._cuts, plan.pinned))

    def __enter__(self) -> CrossValidator:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.drop()

    def run(
        self,
        candidates: Sequence[BoostParams],
        model_name: str = "boosted",
        trace: bool = False,
    ) -> list[CrossValRun]:
        """Cross-validate parameter sets with the same objective, sharing scans across all fits."""
        if len({params.objective for params in candidates}) != 1:
            raise ValueError("give one or more parameter sets with the same objective")
        repeats = range(self.plan.repeats)
        folds = range(self.plan.n_folds)
        requests = [
            FitRequest(*combination)
            for combination in product(candidates, repeats, folds)
        ]
        results = boost(self._blocks.rows, self._cuts, requests)
        scored_df = materialize(self._score_rows(requests, results))
        n_groups = len(candidates) * len(repeats)
        pooled_scores = self._pool_scores(scored_df, n_groups, candidates[0].objective)

        runs = []
        for candidate_idx, fits in enumerate(
            batched(zip(requests, results), len(repeats) * len(folds))
        ):
            group_offset = candidate_idx * len(repeats)
            scores = pooled_scores[group_offset : group_offset + len(repeats)]
            logger.info("cross-validated %s: %s", model_name, scores)
            runs.append(
                CrossValRun(
                    candidates[candidate_idx],
                    self.features,
                    [
                        _build_fold_model(model_name, self.features, self._cuts, *fit)
                        for fit in fits
                    ],
                    self._out_of_fold(scored_df, group_offset),
                    scores,
                    [result.held_out_scores for _, result in fits],
                    self._trace(fits) if trace else None,
                )
            )
        return runs

    def _trace(self, fits: Sequence[tuple[FitRequest, FitResult]]) -> DataFrame:
        staged_models = []
        for request, result in fits:
            rounds = np.arange(len(result.all_trees))
            model = StagedModel.of(
                result.all_trees, rounds, missing_code(self._cuts), *request[1:]
            )
            staged_models += [model._replace(trained=True), model]
        if fits[0][0].params.objective == BINARY:
            metrics = exact_aucs(self._blocks.rows, staged_models)
        else:
            metrics = map(
                np.sqrt, mean_squared_errors(self._blocks.rows, staged_models)
            )
        metrics = [np.where(np.isnan(metric), None, metric) for metric in metrics]
        return create_local_df(
            self._blocks.rows.sparkSession,
            [
                (*request[1:], round_no, train, valid, round_no == result.best_round)
                for (request, result), metric_pair in zip(fits, batched(metrics, 2))
                for round_no, (train, valid) in enumerate(zip(*metric_pair), 1)
            ],
            "repeat_no int, fold int, round_no int, train_metric double, valid_metric double,"
            " is_best boolean",
        )

    def _score_rows(
        self, requests: Sequence[FitRequest], results: Sequence[FitResult]
    ) -> DataFrame:
        """Return each row's ID, label, `folds` and `scores`.

        `scores` holds an out-of-fold and a training prediction per group, where a group is the
        fold models for one repeat of one parameter set.
        """
        missing_bin = missing_code(self._cuts)
        label = self.label
        forests = [
            Forest(merge_trees_by_structure(result.trees), missing_bin)
            for result in results
        ]
        groups = list(batched(zip(requests, forests), self.plan.n_folds))
        is_binary = requests[0].params.objective == BINARY

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                for block, ids in zip(read_blocks([batch], missing_bin), batch["ids"]):
                    margins = np.vstack(
                        [_oof_and_train_margins(block, group) for group in groups]
                    ).T
                    yield pa.record_batch(
                        {
                            ID: ids.values,
                            label: block.labels[0],
                            "folds": matrix_to_list_array(block.folds.T),
                            "scores": matrix_to_list_array(
                                margin_to_probability(margins) if is_binary else margins
                            ),
                        }
                    )

        id_type = self._blocks.rows.schema["ids"].dataType.elementType.simpleString()
        schema = (
            f"{ID} {id_type}, {label} double, folds array<int>, scores array<double>"
        )
        return self._blocks.rows.mapInArrow(
            lambda batches: spool_batches(score_batches(batches)), schema
        )

    def _out_of_fold(self, scored_df: DataFrame, group_offset: int) -> DataFrame:
        index_expr = f"2 * ({group_offset} + repeat_no)"
        return scored_df.selectExpr(
            "*", "posexplode(folds) as (repeat_no, fold)"
        ).selectExpr(
            ID,
            self.label,
            "repeat_no",
            "fold",
            f"scores[{index_expr}] as {PREDICTION}",
            f"scores[{index_expr} + 1] as train_prediction",
        )

    def _pool_scores(
        self, scored_df: DataFrame, n_groups: int, objective: str
    ) -> list[CrossValScore]:
        if objective == BINARY:
            metrics_df = column_aucs(scored_df, col("scores"), 2 * n_groups, self.label)
        else:
            exploded_df = scored_df.selectExpr(
                self.label, "posexplode(scores) as (column_no, score)"
            )
            metrics_df = mse(exploded_df, ["column_no"], self.label, "score").select(
                "column_no", "mse"
            )
        metrics = dict(metrics_df.collect())
        return [
            CrossValScore(metrics.get(2 * i), metrics.get(2 * i + 1))
            for i in range(n_groups)
        ]


def cross_validate(
    train_df: DataFrame,
    features: Sequence[str],
    params: BoostParams,
    plan: FoldPlan = FoldPlan(),
    label: str = LABEL,
    model_name: str = "boosted",
    trace: bool = False,
    cuts: np.ndarray | None = None,
) -> CrossValRun:
    """Cross-validate one parameter set, truncating each fold model at its best validation round."""
    with CrossValidator(
        train_df, features, plan, label, params.max_bin, cuts
    ) as validator:
        return validator.run([params], model_name, trace)[0]


def fit_each_label(
    train_df: DataFrame,
    features: Sequence[str],
    params: BoostParams,
    labels: Column,
    n_labels: int,
) -> list[FoldModel]:
    """Fit one model per element of the `labels` array, on all rows and without early stopping.

    Each model's `repeat_no` is the index of its label.
    """
    placeholder_folds = array_repeat(lit(-1), n_labels)
    assembled_df = train_df.select(
        ID, feature_array(features), labels, placeholder_folds
    )
    assembled_df = assembled_df.toDF(ID, "values", "labels", "folds")
    (cuts,) = compute_bin_edges(train_df, features, [params.max_bin])
    requests = [
        FitRequest(replace(params, patience=None), label_idx, 0)
        for label_idx in range(n_labels)
    ]
    with ScratchTable(encode_blocks(assembled_df, cuts)) as blocks:
        results = boost(blocks, cuts, requests)
    return [
        _build_fold_model("relabelled", features, cuts, *fit)
        for fit in zip(requests, results)
    ]


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: Sequence[int]
) -> list[np.ndarray]:
    """Compute quantile bin edges per feature over all rows; the last edge is the maximum value.

    A single shuffle covers every entry in `max_bins`.
    """
    quantile_steps = [np.arange(1, max_bin) for max_bin in max_bins]

    def get_quantile_ranks(n: int) -> np.ndarray:
        return np.concatenate(
            [(steps * n - 1) // len(steps) for steps in quantile_steps]
        )

    _, cuts = values_at_ranks(
        df, feature_array(features), len(features), get_quantile_ranks
    )
    return np.hsplit(
        np.nan_to_num(cuts), np.cumsum(list(map(len, quantile_steps)))[:-1]
    )


def _build_fold_model(
    name: str,
    features: Sequence[str],
    cuts: np.ndarray,
    request: FitRequest,
    result: FitResult,
) -> FoldModel:
    """Build a `FoldModel`, converting split thresholds from bin indices to feature values."""
    forest = Forest(result.trees)
    nodes = forest.nodes.copy()
    splits = nodes[is_split(nodes)]
    nodes["threshold"][is_split(nodes)] = cuts[
        splits["feature"], splits["threshold"].astype(int)
    ]
    params, repeat_no, fold = request
    trees = np.split(nodes, forest.roots[1:])
    return FoldModel(name, repeat_no, fold, list(features), trees, params.objective)


def _oof_and_train_margins(
    block: Block, fold_fits: Sequence[tuple[FitRequest, Forest]]
) -> np.ndarray:
    """Return each row's out-of-fold margin and its margin from the last model trained on it."""
    margins = np.zeros((2, len(block.lot)))
    for (_, repeat_no, fold), forest in fold_fits:
        masks = [block.held_out(repeat_no, fold), block.trains(repeat_no, fold)]
        np.copyto(margins, forest.margins(block.codes), where=masks)
    return margins
