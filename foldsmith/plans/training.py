"""Jobs that cross-validate boosted trees, with early stopping and at most `max_rounds` rounds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, count_if, isnull, lit

from foldsmith.layout import ID, IS_TRAIN, LABEL, PREDICTION
from foldsmith.models import importance, shapley, trial_logs
from foldsmith.models.crossval import (
    FOUR_FOLDS,
    FoldPlan,
    CrossValRun,
    compute_bin_edges,
    cross_validate,
)
from foldsmith.models.params import (
    FOUR_LEAF_CLASSIFIER,
    STUMP_CLASSIFIER,
    TREE_REGRESSOR,
    BoostParams,
)
from foldsmith.models.second_stage import (
    fit_hard_rows,
    fit_residuals,
    fit_without_hard_rows,
    stored_residuals,
)
from foldsmith.models.tuning import SEARCH_FOLDS, SEARCH_SPACE
from foldsmith.operators import drift, errors, recipes
from foldsmith.operators.curves import with_row_checksum
from foldsmith.operators.reshape import union_train_test
from foldsmith.plans.features import COUNT_SPLINE_STAGE, GROUP_STAGE
from foldsmith.session import concurrently, create_local_df
from foldsmith.sources import exports, runs
from foldsmith.sources.deliveries import LINE_KEYS, load_delivery
from foldsmith.sources.settings import read_params, read_selection, save_selection
from foldsmith.sources.tables import BASE_RUN, Tables, repartition_small_scan
from foldsmith.sources.workspace import RAW_STAGE, Workspace

MAX_ROUNDS = 10_000

_REGRESSION_FOLDS = FoldPlan(5, stratum=None)


def train_and_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    saved_run: str | None = None,
    params_file: str | None = None,
    features_file: str | None = None,
    n_folds: int = 4,
    curves: bool = False,
) -> DataFrame:
    """Run the main job: cross-validate the classifier, save the run and fill the score template.

    `params_file` (e.g. from a hyperparameter search) overrides the parameters, and `features_file`
    (e.g. from feature selection) sets the features. With `curves`, per-round AUCs are also saved.
    If `saved_run` names a run in `out_dir`, that run is re-exported without training.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if saved_run is None:
        params = read_params(
            spark, params_file, replace(STUMP_CLASSIFIER, max_rounds=max_rounds)
        )
        features = read_selection(spark, features_file, tables.features)
        run = cross_validate(
            repartition_small_scan(tables.train),
            features,
            params,
            FoldPlan(n_folds),
            trace=curves,
        )
        (saved_run,) = runs.save_run(
            workspace, run, repartition_small_scan(tables.test)
        )
    exported = exports.export_saved_run(workspace, saved_run, tables.score_template())
    oof = runs.load_oof_scores(workspace, saved_run)
    return _union_oof_and_test_scores(
        oof, exported.withColumnRenamed(LABEL, PREDICTION)
    )


def train_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Ingest delivered CSV lines, train on the latest valid line per id, and export scores."""
    workspace = Workspace(spark, out_dir)
    load_delivery(Tables(spark, data_dir).csv_lines(), workspace)
    stage_dir = workspace.path(RAW_STAGE)
    scored = train_and_export(spark, stage_dir, workspace.root, max_rounds)
    lines = Tables(spark, stage_dir).stack.select(IS_TRAIN, ID, *LINE_KEYS, LABEL)
    return lines.join(scored, [IS_TRAIN, ID])


def train_with_best_params(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    params_file: str | None = None,
    learning_rate: float = STUMP_CLASSIFIER.learning_rate,
    n_folds: int = 4,
    repeats: int = 1,
    curves: bool = False,
) -> DataFrame:
    """Train with the best logged trial's parameters at `learning_rate`, and export test scores.

    If given, `params_file` (e.g. from a hyperparameter search) is used instead of the trial log.
    With multiple `repeats`, each is saved and exported, and the result has a `repeat_no` column.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    trial = {}
    if params_file is None:
        best_trials = trial_logs.best_params(tables.read("tuning_trials"))
        best_row = best_trials.sort("loss", "search_id").first()
        trial = best_row.asDict() if best_row else {}
        workspace.save_json(
            "chosen_params", trial_logs.within_search_space(trial, STUMP_CLASSIFIER)
        )
        params_file = workspace.path("chosen_params.json")
    params = read_params(spark, params_file, STUMP_CLASSIFIER)
    params = replace(params, learning_rate=learning_rate, max_rounds=max_rounds)
    plan = FoldPlan(n_folds, repeats)
    run = cross_validate(
        repartition_small_scan(tables.train),
        tables.features,
        params,
        plan,
        trace=curves,
    )
    return _save_and_export(workspace, run, repartition_small_scan(tables.test)).select(
        "*",
        lit(trial.get("trial_id")).cast("bigint").alias("trial_id"),
        *[
            lit(getattr(params, name)).cast(param_range.sql_type).alias(name)
            for name, param_range in SEARCH_SPACE.items()
        ],
    )


def training_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Save per-round training and validation metrics for the classifier and the regressor."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    train = repartition_small_scan(tables.train)
    presets = (STUMP_CLASSIFIER, TREE_REGRESSOR)
    bin_edges = dict(
        zip(
            presets,
            compute_bin_edges(train, tables.features, [p.max_bin for p in presets]),
        )
    )

    def compute_curves(model: str, preset: BoostParams, plan: FoldPlan) -> DataFrame:
        model_workspace = workspace.section(model)
        params = replace(preset, max_rounds=max_rounds)
        run = cross_validate(
            train,
            tables.features,
            params,
            plan,
            model_name=model,
            trace=True,
            cuts=bin_edges[preset],
        )
        (run_name,) = runs.save_run(model_workspace, run)
        return runs.load_curves(model_workspace, run_name).select(
            lit(model).alias("model"), "*"
        )

    classifier_curves, regressor_curves = concurrently(
        spark,
        lambda: compute_curves("classifier", STUMP_CLASSIFIER, FOUR_FOLDS),
        lambda: compute_curves("regressor", TREE_REGRESSOR, _REGRESSION_FOLDS),
    )
    return classifier_curves.union(regressor_curves)


def gbt_cv_classify(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    n_folds: int = 5,
    repeats: int = 2,
    models_only: bool = False,
) -> DataFrame:
    """Run repeated cross-validation of the classifier; save models and, by default, scores."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    run = _cross_validate_classifier(
        repartition_small_scan(tables.train),
        tables.features,
        max_rounds,
        FoldPlan(n_folds, repeats),
    )
    if models_only:
        runs.save_models(workspace, run)
    else:
        runs.save_run(workspace, run, repartition_small_scan(tables.test))
    return _union_oof_and_test_scores(
        run.oof, run.predict(repartition_small_scan(tables.test)), "repeat_no"
    )


def gbt_cv_regress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Cross-validate the regressor, treating the label as a numeric target."""
    tables = Tables(spark, data_dir)
    params = replace(TREE_REGRESSOR, max_rounds=max_rounds)
    run = cross_validate(
        repartition_small_scan(tables.train), tables.features, params, _REGRESSION_FOLDS
    )
    runs.save_models(Workspace(spark, out_dir), run)
    return _union_oof_and_test_scores(
        run.oof, run.predict(repartition_small_scan(tables.test))
    )


def cv_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = FOUR_LEAF_CLASSIFIER.max_rounds,
    params_file: str | None = None,
    features_file: str | None = None,
) -> DataFrame:
    """Compute the pooled out-of-fold and training AUC of one parameter set on the tuning folds."""
    tables = Tables(spark, data_dir)
    params = read_params(
        spark, params_file, replace(FOUR_LEAF_CLASSIFIER, max_rounds=max_rounds)
    )
    features = read_selection(spark, features_file, tables.features)
    run = cross_validate(
        repartition_small_scan(tables.train), features, params, SEARCH_FOLDS
    )
    aucs = {f"{kind}_auc": auc for kind, auc in run.scores[0]._asdict().items()}
    Workspace(spark, out_dir).report("scores", aucs)
    return run.oof.select(ID, "fold", PREDICTION, "train_prediction").withColumns(
        {name: lit(auc).cast("double") for name, auc in aucs.items()}
    )


def train_on_group_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Build scaled features with row and group statistics, train on them, and export scores."""
    tables = Tables(spark, data_dir)
    feature_table = recipes.group_features(
        repartition_small_scan(tables.stack), tables.features
    )
    return _stage_train_export(
        Workspace(spark, out_dir), feature_table, GROUP_STAGE, max_rounds
    )


def rebuild_on_top_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
    model: str = "stumps",
    leading: str | None = None,
) -> DataFrame:
    """Rebuild the group statistics from a stored model's top ten features, and retrain.

    If given, the comma-separated features in `leading` are used instead of the model's.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if leading is None:
        top_features = importance.top_features(
            importance.split_importance(tables.nodes(model), tables.features)
        )
        leading = ",".join(
            top_features.toArrow().sort_by("place")["feature"].to_pylist()
        )
    feature_table = recipes.group_features(
        repartition_small_scan(tables.stack), tables.features, leading.split(",")
    )
    scored = _stage_train_export(workspace, feature_table, GROUP_STAGE, max_rounds)
    staged = Tables(spark, workspace.path(GROUP_STAGE)).stack
    checksums = with_row_checksum(
        staged, feature_table.families["group_stat_features"]
    ).select(
        IS_TRAIN,
        ID,
        lit(leading).alias("leading_features"),
        col("feature_sum").alias("group_sum"),
    )
    return checksums.join(scored, [IS_TRAIN, ID])


def train_on_derived_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Build count, density and spline features, train on only those, and export scores."""
    tables = Tables(spark, data_dir)
    feature_table = recipes.count_spline_features(
        repartition_small_scan(tables.stack), tables.features
    )
    return _stage_train_export(
        Workspace(spark, out_dir), feature_table, COUNT_SPLINE_STAGE, max_rounds
    )


def train_on_expanded_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Train on six families of derived features, and aggregate split counts by family."""
    tables = Tables(spark, data_dir)
    feature_table = recipes.expanded_features(
        repartition_small_scan(tables.stack), tables.features
    )
    staged = Workspace(spark, out_dir).stage_stack(
        feature_table.rows, "expanded_features"
    )
    run = _cross_validate_classifier(
        repartition_small_scan(staged.train), feature_table.engineered, max_rounds
    )
    family_rows = [
        (family, name)
        for family, names in feature_table.families.items()
        for name in names
    ]
    return (
        run.importances()
        .groupBy("feature")
        .agg(F.sum("splits").alias("splits"))
        .join(
            create_local_df(spark, family_rows, "family string, feature string"),
            "feature",
        )
        .groupBy("family")
        .agg(
            count("*").cast("int").alias("n_features"),
            count_if(col("splits") > 0).cast("int").alias("n_used"),
            F.sum("splits").alias("splits"),
        )
        .withColumn("cv_auc", lit(run.scores[0].cv).cast("double"))
    )


def train_on_stable_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Drop the features that drift between train and test, and train on the rest."""
    tables = Tables(spark, data_dir)
    ks_results = drift.ks_drift_filter(tables.train, tables.test, tables.features)
    workspace = Workspace(spark, out_dir)
    stable_features = save_selection(
        workspace, tables.features, drift.discarded_features(ks_results)
    )
    run = _cross_validate_classifier(
        repartition_small_scan(tables.train), stable_features, max_rounds
    )
    scored = _union_oof_and_test_scores(
        run.oof, run.predict(repartition_small_scan(tables.test))
    )
    return scored.withColumn("n_features", lit(len(stable_features)))


def train_and_explain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Train the classifier and rank features by the second fold's SHAP values on all train rows."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    run = _cross_validate_classifier(
        repartition_small_scan(tables.train), tables.features, max_rounds
    )
    model = run.models[1]
    shap_values = shapley.explain_rows(
        repartition_small_scan(tables.train), model, tables.features
    )
    importances, shap_values = concurrently(
        spark,
        lambda: runs.save_models(workspace, run),
        lambda: workspace.stage_table(shap_values, "shap_values"),
    )
    workspace.save_json("shap_features", tables.features)
    base_value = lit(shapley.base_value(model))
    additivity_error = F.abs(
        aggregate("shap", base_value, lambda acc, x: acc + x) - col("margin")
    )
    return (
        shapley.shap_ranking(shap_values, tables.features)
        .join(
            importances.filter(col("fold") == model.fold).select("feature", "splits"),
            "feature",
        )
        .withColumns(
            {
                "base_value": base_value,
                "max_gap": shap_values.agg(F.max(additivity_error)).scalar(),
            }
        )
        .select("feature", "splits", "mean_abs_shap", "place", "base_value", "max_gap")
    )


def hard_row_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Train a model to detect a saved run's false negatives, to see which features predict them."""
    tables = Tables(spark, data_dir)
    run = fit_hard_rows(_with_base_errors(tables), tables.features, max_rounds)
    runs.save_models(Workspace(spark, out_dir), run)
    return run.oof.select(
        ID,
        col("high_error").cast("int"),
        "fold",
        col(PREDICTION).alias("hard_probability"),
    )


def residual_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Fit a regressor to a saved run's signed residuals, and predict them for the test rows."""
    tables = Tables(spark, data_dir)
    run = fit_residuals(_with_base_errors(tables), tables.features, max_rounds)
    runs.save_models(Workspace(spark, out_dir), run, n_leading=20)
    return _union_oof_and_test_scores(
        run.oof, run.predict(repartition_small_scan(tables.test)), "error"
    ).select(IS_TRAIN, ID, "error", "fold", col(PREDICTION).alias("predicted_error"))


def retrain_without_hard_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Drop a saved run's false negatives, retrain, and score the test rows."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    scored = _with_base_errors(tables, "left")
    dropped_counts = scored.agg(
        count_if(col("high_error") == 1).alias("hard"),
        count_if(isnull(PREDICTION)).alias("unscored"),
    )
    workspace.report("dropped_rows", dropped_counts.first().asDict())
    run = fit_without_hard_rows(scored, tables.features, max_rounds)
    (run_name,) = runs.save_run(workspace, run, repartition_small_scan(tables.test))
    return _union_oof_and_test_scores(
        run.oof, runs.load_test_scores(workspace, run_name)
    )


def train_with_pinned_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Stratify folds by a saved run's errors, and train with its highest-error rows in each fit."""
    tables = Tables(spark, data_dir)
    train = errors.with_pinned(
        errors.with_error_stratum(_with_base_errors(tables, "left"))
    )
    plan = replace(FOUR_FOLDS, stratum="stratum", pinned="pinned")
    run = _cross_validate_classifier(train, tables.features, max_rounds, plan)
    Workspace(spark, out_dir).report("scores", run.scores[0]._asdict())
    new_predictions = run.oof.select(
        ID, "fold", col(PREDICTION).alias("new_prediction")
    )
    return train.select(ID, "stratum", "pinned").join(new_predictions, ID)


def _cross_validate_classifier(
    train: DataFrame,
    features: Sequence[str],
    max_rounds: int,
    plan: FoldPlan = FOUR_FOLDS,
) -> CrossValRun:
    return cross_validate(
        train, features, replace(STUMP_CLASSIFIER, max_rounds=max_rounds), plan
    )


def _with_base_errors(tables: Tables, how: str = "inner") -> DataFrame:
    return repartition_small_scan(
        stored_residuals(tables.train, tables.oof_scores(BASE_RUN), how)
    )


def _stage_train_export(
    workspace: Workspace,
    feature_table: recipes.FeatureTable,
    stage: str,
    max_rounds: int,
) -> DataFrame:
    staged = workspace.stage_stack(feature_table.rows, stage)
    run = _cross_validate_classifier(
        repartition_small_scan(staged.train), feature_table.engineered, max_rounds
    )
    return _save_and_export(workspace, run, staged.test)


def _save_and_export(
    workspace: Workspace, run: CrossValRun, test: DataFrame
) -> DataFrame:
    """Save a run and export its test scores by id. Multi-repeat results include `repeat_no`."""
    exported = []
    for repeat_no, run_name in enumerate(runs.save_run(workspace, run, test)):
        scores = runs.load_test_scores(workspace, run_name)
        export_df = exports.export_scores_by_id(workspace, run_name, scores, test)
        exported.append(
            export_df.toDF(ID, PREDICTION).withColumn("repeat_no", lit(repeat_no))
        )
    extra_cols = ["repeat_no"] if len(exported) > 1 else []
    return _union_oof_and_test_scores(
        run.oof, reduce(DataFrame.union, exported), *extra_cols
    )


def _union_oof_and_test_scores(
    oof: DataFrame, test_scores: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union a run's out-of-fold and test predictions. Test rows have a null `fold`."""
    return union_train_test(oof, test_scores).select(
        *extra_cols, IS_TRAIN, ID, "fold", PREDICTION
    )
