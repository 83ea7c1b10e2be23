"""Feature engineering jobs. Statistics are fitted on train and test combined unless noted."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.columns import feature_name
from foldsmith.layout import ID, IS_TRAIN, TOP_FEATURES
from foldsmith.operators import binning, curves, frequency, recipes, scaling, text
from foldsmith.operators.group_features import group_stat_cells
from foldsmith.operators.interactions import interaction_cells
from foldsmith.operators.profile import lowest_cardinality
from foldsmith.operators.reshape import CellFunction, derive_cells, union_train_test
from foldsmith.operators.scaling import fit_stats, remainders, scaler
from foldsmith.sources.fitted import apply_fitted, save_fitted
from foldsmith.sources.tables import Tables, repartition_small_scan
from foldsmith.sources.workspace import Workspace

GROUP_STAGE = "group_features"
COUNT_SPLINE_STAGE = "count_spline_features"

_ROW_KEYS = (IS_TRAIN, ID)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1/3."""
    tables = Tables(spark, data_dir)
    return _derive_feature_cells(
        tables, {"scaled": scaler(fit_stats(tables.stack, tables.features))}
    )


def modulo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scaled value modulo 0.05, 0.1 and 0.2."""
    tables = Tables(spark, data_dir)
    return _derive_feature_cells(
        tables, remainders(fit_stats(tables.stack, tables.features))
    )


def equal_width_bin(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Assign each feature value to an equal-width bin."""
    tables = Tables(spark, data_dir)
    stats = fit_stats(tables.stack, tables.features)
    return _derive_feature_cells(tables, {"bin": binning.width_binner(stats, n_bins)})


def bin_frequency_rank(
    spark: SparkSession, data_dir: str, n_bins: int = 50
) -> DataFrame:
    """Encode each feature value as the frequency rank of its equal-width bin."""
    tables = Tables(spark, data_dir)
    stats = fit_stats(tables.stack, tables.features)
    ranks = binning.fit_bin_ranks(tables.stack, stats, n_bins)
    return _derive_feature_cells(tables, {"rerank": binning.bin_ranker(stats, ranks)})


def quantile_bin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_bins: int = 10
) -> DataFrame:
    """Assign each value to a quantile bin and report features with too many ties to bin."""
    tables = Tables(spark, data_dir)
    bins = binning.fit_quantile_bins(tables.stack, tables.features, n_bins)
    Workspace(spark, out_dir).report("refused_features", bins.refused)
    return _derive_feature_cells(tables, {"bin": binning.quantile_binner(bins)})


def apply_fitted_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit scaling, bins and value counts on train only, save them, and apply them to test."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    save_fitted(workspace, repartition_small_scan(tables.train), tables.features)
    return apply_fitted(workspace, repartition_small_scan(tables.test))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each value as its number of occurrences in that feature."""
    tables = Tables(spark, data_dir)
    counts_df = frequency.frequency_cells(
        repartition_small_scan(tables.stack), tables.features, _ROW_KEYS
    )
    return counts_df.select(*_ROW_KEYS, feature_name(tables.features), "value_count")


def bin_profile(spark: SparkSession, data_dir: str, k: int = 28) -> DataFrame:
    """Build a histogram of rows by value count for the `k` lowest-cardinality features."""
    tables = Tables(spark, data_dir)
    low_card_cols = list(lowest_cardinality(tables.stack, tables.features, k))
    return frequency.bin_profile(
        frequency.value_counts(tables.stack, low_card_cols)
    ).select(
        feature_name(low_card_cols),
        "bin",
        "bin_lo",
        "bin_hi",
        "n_rows",
        "diff",
        "delta",
    )


def count_density_feature(spark: SparkSession, data_dir: str, k: int = 28) -> DataFrame:
    """Compute value counts and count densities for the `k` lowest-cardinality features."""
    tables = Tables(spark, data_dir)
    low_card_cols = list(lowest_cardinality(tables.stack, tables.features, k))
    cells_df = frequency.count_density_cells(tables.stack, low_card_cols, _ROW_KEYS)
    return cells_df.select(
        *_ROW_KEYS, feature_name(low_card_cols), "value_count", "count_density"
    )


def pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of each pair of scaled top features."""
    operations = {"product": "times"}
    return interaction_cells(
        _scale_top_features(spark, data_dir), TOP_FEATURES, operations, keep=_ROW_KEYS
    )


def pairwise_sum_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and difference of each ordered pair of scaled top features."""
    operations = {"a_plus_b": "plus", "a_minus_b": "minus"}
    scaled_df = _scale_top_features(spark, data_dir)
    return interaction_cells(
        scaled_df, TOP_FEATURES, operations, ordered=True, keep=_ROW_KEYS
    )


def group_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's group statistics for every scaled top feature, grouped by another."""
    scaled_df = _scale_top_features(spark, data_dir)
    return group_stat_cells(scaled_df, TOP_FEATURES, TOP_FEATURES, _ROW_KEYS)


def row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise summary statistics across the features."""
    tables = Tables(spark, data_dir)
    stats_df = curves.row_stats(repartition_small_scan(tables.stack), tables.features)
    return stats_df.select(*_ROW_KEYS, *curves.ROW_STATISTICS)


def row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train row's feature values as a curve, in column order and in sorted order."""
    tables = Tables(spark, data_dir)
    return curves.row_profile(repartition_small_scan(tables.train), tables.features)


def row_spline_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic spline to each train row's sorted values and evaluate it at the midpoints."""
    tables = Tables(spark, data_dir)
    midpoints = np.arange(len(tables.features) - 1) + 0.5
    return curves.row_spline_resample(
        repartition_small_scan(tables.train), tables.features, midpoints
    )


def row_spline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothing spline residual, integral and slopes for each row's sorted values."""
    tables = Tables(spark, data_dir)
    spline_df = curves.row_spline_features(
        repartition_small_scan(tables.stack), tables.features
    )
    return spline_df.select(*_ROW_KEYS, "has_knots", *curves.SPLINE_FEATURES)


def tfidf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute TF-IDF weights per document and term, and write the vocabulary."""
    documents_df = repartition_small_scan(Tables(spark, data_dir).read("documents"))
    weights_df, vocabulary_df = text.tfidf(documents_df, "doc_id", "text")
    Workspace(spark, out_dir).stage_table(vocabulary_df, "vocabulary")
    return weights_df


def group_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    leading: str = ",".join(TOP_FEATURES),
) -> DataFrame:
    """Stage the group feature table: scaled features, row statistics and group statistics.

    `leading` is a comma-separated list of the features to both group by and aggregate.
    """
    tables = Tables(spark, data_dir)
    feature_set = recipes.group_features(
        repartition_small_scan(tables.stack), tables.features, leading.split(",")
    )
    staged = Workspace(spark, out_dir).stage_stack(feature_set.rows, GROUP_STAGE)
    return union_train_test(staged.train, staged.test)


def count_spline_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the count/spline table; return unpivoted counts and densities with row residuals."""
    tables = Tables(spark, data_dir)
    feature_set = recipes.count_spline_features(
        repartition_small_scan(tables.stack), tables.features
    )
    staged = Workspace(spark, out_dir).stage_stack(feature_set.rows, COUNT_SPLINE_STAGE)
    low_card_cols = [
        name for name in tables.features if f"count_{name}" in feature_set.engineered
    ]
    stack_args = ", ".join(
        f"'{name}', count_{name}, group_count_{name}" for name in low_card_cols
    )
    return union_train_test(staged.train, staged.test).selectExpr(
        *_ROW_KEYS,
        f"stack({len(low_card_cols)}, {stack_args}) as (feature, value_count, count_density)",
        "residual",
    )


def _derive_feature_cells(
    tables: Tables, transforms: Mapping[str, CellFunction]
) -> DataFrame:
    return derive_cells(
        repartition_small_scan(tables.stack), tables.features, transforms, _ROW_KEYS
    )


def _scale_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    top_features_df = Tables(spark, data_dir).stack.select(ID, IS_TRAIN, *TOP_FEATURES)
    return scaling.standard_scale(
        repartition_small_scan(top_features_df),
        fit_stats(top_features_df, TOP_FEATURES),
    )
