"""Error analysis and model explainability jobs, for a saved run or as an end-to-end pipeline."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, get, lit, transform

from foldsmith.functions.columns import feature_name
from foldsmith.layout import ID, LABEL, PREDICTION
from foldsmith.models import second_stage, shapley
from foldsmith.models.crossval import FOUR_FOLDS, CrossValRun, cross_validate
from foldsmith.models.lime import lime_explain
from foldsmith.models.params import BINARY, STUMP_CLASSIFIER
from foldsmith.models.scoring import mean_prediction
from foldsmith.operators import density, errors, recipes
from foldsmith.operators.skew import join_lookup
from foldsmith.plans.features import GROUP_STAGE
from foldsmith.plans.stored_models import EXPLAINED_FOLD, STUDIED_FEATURES
from foldsmith.plans.training import MAX_ROUNDS
from foldsmith.session import concurrently, create_local_df
from foldsmith.sources import exports, runs
from foldsmith.sources.tables import Tables, repartition_small_scan
from foldsmith.sources.workspace import Workspace

Metrics = dict[str, float | None]


def study_trained_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    saved_run: str | None = None,
) -> DataFrame:
    """Train and save a run, then analyze its errors and explain it using the saved artifacts.

    If `saved_run` names a run in `out_dir`, skip training and analyze that run. Writes reports to
    the `study_<name>` directory and returns each train row's error and top SHAP feature.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    train_df = repartition_small_scan(tables.train)
    features = tables.features
    if saved_run is None:
        params = replace(STUMP_CLASSIFIER, max_rounds=max_rounds)
        (saved_run,) = runs.save_run(
            workspace, cross_validate(train_df, features, params, FOUR_FOLDS)
        )
    oof_df = runs.load_oof_scores(workspace, saved_run)
    models = runs.saved_models(workspace, saved_run)
    folder = workspace.section(f"study_{saved_run}")
    scored_df = errors.with_residuals(
        tables.labels.join(oof_df.select(ID, "fold"), ID), oof_df
    )
    shap_df = shapley.explain_rows(train_df, models[EXPLAINED_FOLD], features)
    scored_df, shap_df, report = concurrently(
        spark,
        lambda: folder.stage_table(scored_df, "residuals"),
        lambda: folder.stage_table(shap_df, "shap_values"),
        lambda: errors.error_report(tables.train, oof_df).first().asDict(),
    )

    def explain_worst_errors() -> None:
        worst_errors_df = folder.stage_table(
            errors.worst_errors(scored_df), "worst_errors"
        )
        worst_rows_df = join_lookup(
            tables.train, worst_errors_df.select(ID), [ID], "left_semi"
        )
        folder.stage_table(
            lime_explain(
                tables.train, worst_rows_df, features, mean_prediction(models)
            ),
            "lime",
        )

    concurrently(
        spark,
        explain_worst_errors,
        lambda: folder.stage_table(
            density.histogram(scored_df, "abs_error"), "histogram"
        ),
        lambda: folder.stage_table(
            shapley.shap_ranking(shap_df, features), "shap_ranking"
        ),
    )
    folder.report("error_report", report)
    folder.save_json("features", features)
    abs_shap = transform("shap", lambda value: F.abs(value))
    top_index = array_position(abs_shap, array_max(abs_shap)).cast("int") - 1
    # Select the top feature before the join to avoid shuffling and sorting the full SHAP arrays.
    top_feature_df = shap_df.select(
        ID,
        feature_name(features, top_index).alias("top_feature"),
        get("shap", top_index).alias("top_shap"),
        "margin",
    )
    return scored_df.join(top_feature_df, ID).select(
        *scored_df.drop("abs_error").columns,
        *top_feature_df.drop(ID).columns,
        *[
            lit(report[name]).cast("double").alias(name)
            for name in ("auc", "trimmed_auc")
        ],
    )


def full_model_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Build features, train, analyze errors, explain, fit three second-stage models and export.

    Each step writes its tables to its own subdirectory of `out_dir`. Returns each step's summary
    metrics in the columns `step`, `figure` and `value`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    feature_set = recipes.group_features(
        repartition_small_scan(tables.stack), tables.features
    )
    train_df, _, test_df = workspace.stage_stack(feature_set.rows, GROUP_STAGE)
    train_df = repartition_small_scan(train_df)
    features = feature_set.engineered
    params = replace(STUMP_CLASSIFIER, max_rounds=max_rounds)
    run = cross_validate(train_df, features, params, FOUR_FOLDS)
    scored_df = repartition_small_scan(second_stage.stored_residuals(train_df, run.oof))

    def fit_and_save(fit_fn, folder: Workspace) -> Metrics:
        second_stage_run = fit_fn(scored_df, features, max_rounds)
        runs.save_run(folder, second_stage_run, test_df)
        return _get_run_metrics(second_stage_run)

    steps = {
        "classifier": partial(_export, run, test_df),
        "errors": partial(_analyze_errors, train_df, scored_df, run),
        "explanations": partial(_explain, train_df, scored_df, run),
        "hard_row_classifier": partial(fit_and_save, second_stage.fit_hard_rows),
        "residual_regressor": partial(fit_and_save, second_stage.fit_residuals),
        "without_hard_rows": partial(fit_and_save, second_stage.fit_without_hard_rows),
    }
    actions = [partial(step, workspace.section(name)) for name, step in steps.items()]
    results = concurrently(spark, *actions)
    rows = [
        (name, *metric)
        for name, metrics in zip(steps, results)
        for metric in metrics.items()
    ]
    return create_local_df(spark, rows, "step string, figure string, value double")


def _get_run_metrics(run: CrossValRun) -> Metrics:
    metric_name = "auc" if run.params.objective == BINARY else "mse"
    (score,) = run.scores
    return {
        f"cv_{metric_name}": score.cv,
        f"train_{metric_name}": score.train,
        "n_features": len(run.features),
        "mean_trees": sum(len(model.trees) for model in run.models) / len(run.models),
    }


def _export(run: CrossValRun, test: DataFrame, folder: Workspace) -> Metrics:
    (run_name,) = runs.save_run(folder, run, test)
    exported_df = exports.export_scores_by_id(
        folder, run_name, runs.load_test_scores(folder, run_name), test
    )
    return _get_run_metrics(run) | {"n_exported": exported_df.count()}


def _analyze_errors(
    train: DataFrame, scored: DataFrame, run: CrossValRun, folder: Workspace
) -> Metrics:
    projected_df = scored.select(ID, LABEL, PREDICTION, "error", "abs_error")
    residuals_df = folder.stage_table(projected_df, "residuals")
    folder.stage_table(
        density.histogram(residuals_df, "abs_error", by=[LABEL]), "class_histograms"
    )
    folder.stage_table(
        density.kernel_density(residuals_df, "abs_error", by=[LABEL]), "class_density"
    )
    folder.stage_table(errors.worst_errors(residuals_df), "worst_errors")
    folder.stage_table(errors.compare_variants(residuals_df), "score_variants")
    folder.stage_table(
        errors.top_correlations(scored, run.features), "top_correlations"
    )
    return errors.error_report(train, run.oof).first().asDict()


def _explain(
    train: DataFrame, scored: DataFrame, run: CrossValRun, folder: Workspace
) -> Metrics:
    """Explain the second fold's model with SHAP and the ensemble with LIME."""
    model = run.models[EXPLAINED_FOLD]
    features = run.features
    folder.save_json("features", features)
    shap_df = folder.stage_table(
        shapley.explain_rows(train, model, features), "shap_values"
    )
    high_error_df = scored.filter("high_error = 1")
    best_worst_df = errors.select_best_and_worst_rows(train, run.oof, features)
    report_builders = {
        "shap_summary": lambda: shapley.shap_summary(shap_df, features),
        "shap_row_breakdown": lambda: shapley.shap_row_breakdown(
            high_error_df, model, features
        ),
        "shap_dependence": lambda: shapley.shap_dependence(
            train, model, features, STUDIED_FEATURES
        ),
        "lime": lambda: lime_explain(
            train, best_worst_df, features, mean_prediction(run.models)
        ),
    }
    for name, build_report in report_builders.items():
        folder.stage_table(build_report(), name)
    return {"base_value": shapley.base_value(model), "n_features": len(features)}
