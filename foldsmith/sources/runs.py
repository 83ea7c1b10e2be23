"""Save and load a run's models, scores and parameters under a name that includes its metrics."""

from __future__ import annotations

import json
import math
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    lit,
    nullif,
    when,
    xxhash64,
)

from foldsmith import storage
from foldsmith.layout import ID, LABEL, PREDICTION
from foldsmith.models.crossval import CrossValRun
from foldsmith.models.importance import top_features
from foldsmith.models.params import BINARY
from foldsmith.models.scoring import mean_prediction
from foldsmith.models.store import FoldModel, load_models, to_node_table
from foldsmith.operators.metrics import roc_auc
from foldsmith.session import concurrently
from foldsmith.sources.workspace import Workspace

# A run name contains the model type, the out-of-fold score and the training score.
_RUN_NAME_FORMAT = "%s_CV_%.5f_TR_%.5f"
_CLASSIFIER, _REGRESSOR = "classif", "regress"


def save_scores(
    workspace: Workspace, name: str, params_json: str | None, **tables: DataFrame | None
) -> None:
    """Write `<name>_params.json`, and each table that is not None as `<table>_<name>`."""
    outputs = {
        f"{prefix}_{name}": df for prefix, df in tables.items() if df is not None
    }
    writes = [
        partial(workspace.stage_table, df, table_name)
        for table_name, df in outputs.items()
    ]
    concurrently(workspace.spark, *writes)
    params_path = workspace.path(f"{name}_params.json")
    storage.write_text(workspace.spark, params_path, params_json or "null")


def load_test_scores(workspace: Workspace, name: str) -> DataFrame:
    """Load a saved run's test scores."""
    return workspace.table(f"preds_{name}")


def load_oof_scores(workspace: Workspace, name: str) -> DataFrame:
    """Load a saved run's out-of-fold scores."""
    return workspace.table(f"oof_{name}")


def load_nodes(workspace: Workspace, name: str) -> DataFrame:
    """Load the node table of a saved run's fold models."""
    return workspace.table(f"nodes_{name}")


def saved_models(workspace: Workspace, name: str) -> list[FoldModel]:
    """Load a saved run's fold models."""
    objective = workspace.load_json(f"{name}_params")["objective"]
    return load_models(load_nodes(workspace, name), objective)


def load_curves(workspace: Workspace, name: str) -> DataFrame:
    """Load the training and validation curves of a saved run trained with `trace=True`."""
    return workspace.table(f"curves_{name}")


def save_models(
    workspace: Workspace, run: CrossValRun, n_leading: int = 10
) -> DataFrame:
    """Save a run's fold models, split counts and report, and return the split counts."""
    _, importances = concurrently(
        workspace.spark,
        lambda: workspace.stage_table(run.nodes(), "tree_nodes"),
        lambda: workspace.stage_table(run.importances(), "importances"),
    )
    ranked_features = top_features(importances, n_leading).toArrow().sort_by("place")
    workspace.report(
        "run_report",
        {
            "scores": [score._asdict() for score in run.scores],
            "best_rounds": [len(model.trees) for model in run.models],
            "leading_features": ranked_features["feature"].to_pylist(),
        },
    )
    return importances


def save_run(
    workspace: Workspace, run: CrossValRun, test: DataFrame | None = None
) -> list[str]:
    """Save each repeat's models, params, curves, OOF and any `test` scores; return the run names."""
    model_type = _CLASSIFIER if run.params.objective == BINARY else _REGRESSOR
    names = []
    for repeat_no, score in enumerate(run.scores):
        name = _RUN_NAME_FORMAT % (
            model_type,
            *[math.nan if x is None else x for x in score],
        )
        names.append(f"{name}_repeat_{repeat_no}" if name in names else name)

    def save_repeat(repeat_no: int) -> None:
        in_repeat = col("repeat_no") == repeat_no
        models = [model for model in run.models if model.repeat_no == repeat_no]
        save_scores(
            workspace,
            names[repeat_no],
            json.dumps(asdict(run.params)),
            oof=run.oof.filter(in_repeat).drop("repeat_no"),
            preds=test and test.select(ID, mean_prediction(models).alias(PREDICTION)),
            nodes=to_node_table(workspace.spark, models),
            curves=run.curves and run.curves.filter(in_repeat).drop("repeat_no"),
        )

    repeat_writes = [partial(save_repeat, repeat_no) for repeat_no in range(len(names))]
    concurrently(workspace.spark, lambda: save_models(workspace, run), *repeat_writes)
    return names


def catalogue_runs(
    runs: DataFrame, oof: DataFrame, test: DataFrame, train: DataFrame
) -> DataFrame:
    """Return score counts, CV and training AUCs, and an AUC-based `artifact_name` per `run_name`.

    `oof` and `test` hold the deduplicated scores of all runs. The name is null if either AUC is.
    """
    labelled = storage.materialize(oof.join(train.select(ID, LABEL), ID).drop(ID))
    long_df = labelled.unpivot(
        ["run_name", LABEL], [PREDICTION, "train_prediction"], "kind", "score"
    )
    aucs = (
        roc_auc(long_df, ["run_name", "kind"], score="score")
        .groupBy("run_name")
        .pivot("kind", [PREDICTION, "train_prediction"])
        .max("auc")
        .toDF("run_name", "cv_auc", "train_auc")
    )
    name = format_string(_RUN_NAME_FORMAT, lit(_CLASSIFIER), "cv_auc", "train_auc")
    return (
        runs.join(
            oof.groupBy("run_name").agg(count("*").alias("n_oof")), "run_name", "left"
        )
        .join(
            test.groupBy("run_name").agg(count("*").alias("n_test")), "run_name", "left"
        )
        .join(aucs, "run_name", "left")
        .fillna({"n_oof": 0, "n_test": 0})
        .withColumn(
            "artifact_name", when(isnotnull("cv_auc") & isnotnull("train_auc"), name)
        )
        .select(
            "run_name",
            "n_oof",
            "n_test",
            "cv_auc",
            "train_auc",
            "artifact_name",
            "params_json",
        )
    )


def save_catalogued(
    workspace: Workspace, catalogue: DataFrame, oof: DataFrame, test: DataFrame
) -> None:
    """Call `save_scores` for each run with an `artifact_name`, suffixing duplicates `_2`, `_3`, etc.

    Scores are first written partitioned by run, so saving a run reads only its own partition.
    """

    def save_run_scores(name: str, run_name: str, params_json: str | None) -> None:
        in_run = (col("_run") == xxhash64(lit(run_name))) & (
            col("run_name") == run_name
        )
        run_oof, run_test = (
            df.filter(in_run).drop("run_name", "_run") for df in partitioned
        )
        save_scores(workspace, name, params_json, oof=run_oof, preds=run_test)

    row_number = F.row_number().over(
        Window.partitionBy("artifact_name").orderBy("run_name")
    )
    unique_name = concat_ws("_", "artifact_name", nullif(row_number, lit(1)))
    runs = catalogue.dropna(subset="artifact_name").select(
        unique_name, "run_name", "params_json"
    )
    with storage.CheckpointStore(workspace.spark) as checkpoints:
        # Partition by hash, because a run name may be empty or too long for a directory name.
        hashed = (df.withColumn("_run", xxhash64("run_name")) for df in (oof, test))
        partitioned = [checkpoints.store(df, by=["_run"]) for df in hashed]
        concurrently(
            workspace.spark,
            *[partial(save_run_scores, *row) for row in runs.toLocalIterator()],
        )
