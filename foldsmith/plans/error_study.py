"""Error analysis jobs for the out-of-fold scores of saved runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.layout import ID, LABEL, TOP_FEATURES, PREDICTION
from foldsmith.operators import density, errors, metrics, reshape
from foldsmith.operators.scaling import fit_stats, standard_scale
from foldsmith.sources.tables import BASE_RUN, Tables
from foldsmith.sources.workspace import Workspace
from foldsmith.storage import materialize


def attach_columns(
    spark: SparkSession, data_dir: str, run: str = BASE_RUN
) -> DataFrame:
    """Inner-join a saved run's scores to the training rows on id."""
    tables = Tables(spark, data_dir)
    return reshape.attach_columns(tables.train, tables.oof_scores(run))


def residuals(spark: SparkSession, data_dir: str, run: str = BASE_RUN) -> DataFrame:
    """Return a saved run's score, residual and high-error flag for every training row."""
    tables = Tables(spark, data_dir)
    return errors.with_residuals(tables.labels, tables.oof_scores(run), "left")


def flag_hard_rows(
    spark: SparkSession,
    data_dir: str,
    run: str = BASE_RUN,
    threshold: float = errors.HIGH_ERROR_THRESHOLD,
) -> DataFrame:
    """Flag the positive examples whose error in a saved run exceeds `threshold`."""
    flagged_df = errors.flag_hard_rows(_load_residuals(spark, data_dir, run), threshold)
    return flagged_df.select(ID, "error", "high_error")


def filter_rows(
    spark: SparkSession,
    data_dir: str,
    run: str = BASE_RUN,
    condition: str = "abs_error > 0.7",
) -> DataFrame:
    """Return the full scored rows matching a SQL condition on id, label, error or features."""
    tables = Tables(spark, data_dir)
    return errors.with_residuals(tables.train, tables.oof_scores(run)).filter(condition)


def error_report(spark: SparkSession, data_dir: str, run: str = BASE_RUN) -> DataFrame:
    """Report a saved run's coverage, its high-error rows and their impact on AUC."""
    tables = Tables(spark, data_dir)
    return errors.error_report(tables.train, tables.oof_scores(run))


def worst_errors(
    spark: SparkSession, data_dir: str, run: str = BASE_RUN, k: int = 5
) -> DataFrame:
    """Return the `k` rows with the largest prediction error in each class."""
    worst_df = errors.worst_errors(_load_residuals(spark, data_dir, run), k)
    return worst_df.select(LABEL, "place", ID, PREDICTION, "abs_error")


def histogram(
    spark: SparkSession, data_dir: str, run: str = BASE_RUN, n_bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of the absolute errors."""
    abs_errors_df = materialize(
        _load_residuals(spark, data_dir, run).select("abs_error")
    )
    return density.histogram(abs_errors_df, "abs_error", n_bins).drop("density")


def class_density(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = BASE_RUN
) -> DataFrame:
    """Estimate the density of the absolute error in each class and write per-class histograms."""
    abs_errors_df = materialize(
        _load_residuals(spark, data_dir, run).select(LABEL, "abs_error")
    )
    histograms_df = density.histogram(abs_errors_df, "abs_error", by=[LABEL])
    Workspace(spark, out_dir).stage_table(histograms_df, "class_histograms")
    return density.kernel_density(abs_errors_df, "abs_error", by=[LABEL])


def top_correlations(
    spark: SparkSession, data_dir: str, run: str = BASE_RUN, k: int = 20
) -> DataFrame:
    """List the `k` columns most positively correlated with the error."""
    tables = Tables(spark, data_dir)
    scored_df = errors.with_residuals(tables.train, tables.oof_scores(run))
    return errors.top_correlations(scored_df, tables.features, k)


def interaction_error_screen(
    spark: SparkSession, data_dir: str, run: str = BASE_RUN
) -> DataFrame:
    """Correlate products, sums and differences of the top features with the label and error."""
    tables = Tables(spark, data_dir)
    stats = fit_stats(tables.stack, TOP_FEATURES)
    scaled_df = standard_scale(tables.train.select(ID, LABEL, *TOP_FEATURES), stats)
    scored_df = errors.with_residuals(scaled_df, tables.oof_scores(run))
    return errors.screen_interactions(scored_df, TOP_FEATURES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact out-of-fold AUC of each saved run."""
    return metrics.roc_auc(
        materialize(_load_labelled_scores(spark, data_dir).drop(ID)), ["run_name"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each saved run's AUC without ranking its scores."""
    return metrics.approx_roc_auc(
        materialize(_load_labelled_scores(spark, data_dir).drop(ID)), ["run_name"]
    )


def trimmed_auc(
    spark: SparkSession, data_dir: str, threshold: float = errors.HIGH_ERROR_THRESHOLD
) -> DataFrame:
    """Compute each saved run's AUC with its high-error rows excluded."""
    labelled_df = materialize(_load_labelled_scores(spark, data_dir).drop(ID))
    return errors.trimmed_auc(labelled_df, threshold, ["run_name"])


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold mean squared error of each saved run."""
    return metrics.mse(_load_labelled_scores(spark, data_dir), ["run_name"])


def compare_runs(spark: SparkSession, data_dir: str, run: str = BASE_RUN) -> DataFrame:
    """Compare all saved runs, both overall and against the baseline `run` on their shared rows."""
    return errors.compare_runs(_load_labelled_scores(spark, data_dir), run)


def postprocess_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clipped, rounded and thresholded scores, and measure each variant's effect on AUC."""
    processed_df = errors.postprocess_scores(Tables(spark, data_dir).oof_scores())
    Workspace(spark, out_dir).stage_table(processed_df, "processed_scores")
    return errors.compare_variants(_load_labelled_scores(spark, data_dir), ["run_name"])


def _load_residuals(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return errors.with_residuals(tables.labels, tables.oof_scores(run))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return errors.join_scores_with_labels(tables.train, tables.oof_scores())
