"""Jobs that assign training rows to cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldsmith.layout import ID, LABEL
from foldsmith.operators.errors import with_error_stratum, with_pinned, with_residuals
from foldsmith.operators.folds import assign_folds, build_training_sets
from foldsmith.sources.tables import BASE_RUN, Tables
from foldsmith.storage import materialize


def kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 5, repeats: int = 2
) -> DataFrame:
    """Assign rows to folds of near-equal size, reshuffling for each repeat."""
    return assign_folds(Tables(spark, data_dir).train.select(ID), n_folds, repeats)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = 5, repeats: int = 2
) -> DataFrame:
    """Assign rows to folds stratified by label, reshuffling for each repeat."""
    strata = Tables(spark, data_dir).train.select(ID, col(LABEL).alias("stratum"))
    assignments = assign_folds(strata, n_folds, repeats, "stratum")
    return assignments.select(ID, "repeat_no", "stratum", "fold")


def error_strata(
    spark: SparkSession, data_dir: str, n_folds: int = 4, run: str = BASE_RUN
) -> DataFrame:
    """Assign stratified folds that balance the positives and an earlier run's high-error rows."""
    tables = Tables(spark, data_dir)
    scored = with_residuals(tables.labels, tables.oof_scores(run), "left")
    strata = materialize(with_error_stratum(scored).select(ID, "stratum"))
    return assign_folds(strata, n_folds, stratum="stratum").drop("repeat_no")


def pin_training_rows(
    spark: SparkSession, data_dir: str, n_folds: int = 4, run: str = BASE_RUN
) -> DataFrame:
    """Build each fold's training set, always including an earlier run's highest-error rows."""
    tables = Tables(spark, data_dir)
    assignments = assign_folds(tables.labels, n_folds, stratum=LABEL)
    flagged = with_pinned(with_residuals(assignments, tables.oof_scores(run), "left"))
    return build_training_sets(flagged, n_folds).select(
        ID, "fold", "pinned", "held_out", "in_training"
    )
