"""Feature engineering recipes, each building a feature table from the union of train and test."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foldsmith.layout import TOP_FEATURES
from foldsmith.operators.binning import bin_ranker, fit_bin_ranks, width_binner
from foldsmith.operators.curves import (
    ROW_STATISTICS,
    SPLINE_FEATURES,
    row_spline_features,
    row_stats,
)
from foldsmith.operators.frequency import count_density_features, count_density_names
from foldsmith.operators.group_features import group_stat_features, group_stat_names
from foldsmith.operators.interactions import list_interactions, with_interactions
from foldsmith.operators.profile import lowest_cardinality
from foldsmith.operators.reshape import derive_columns
from foldsmith.operators.scaling import fit_stats, remainders, scaler, standard_scale


class FeatureTable(NamedTuple):
    """A DataFrame with engineered columns, and their names grouped by feature family."""

    rows: DataFrame
    families: dict[str, list[str]]

    @property
    def engineered(self) -> list[str]:
        """The names of all engineered columns."""
        return [name for names in self.families.values() for name in names]


def group_features(
    stacked_df: DataFrame,
    features: Sequence[str],
    top_features: Sequence[str] = TOP_FEATURES,
) -> FeatureTable:
    """Build scaled features, row statistics, and statistics of top features grouped by each other."""
    stats = fit_stats(stacked_df, features)
    # Scale the top features separately so they can be read without the other columns.
    other_features = [name for name in features if name not in top_features]

    def scale_and_add_row_stats(df: DataFrame) -> DataFrame:
        return row_stats(standard_scale(df, stats.of(other_features)), features)

    return FeatureTable(
        group_stat_features(
            standard_scale(stacked_df, stats.of(top_features)),
            top_features,
            top_features,
            scale_and_add_row_stats,
        ),
        {
            "standard_scale": list(features),
            "row_stats": list(ROW_STATISTICS),
            "group_stat_features": group_stat_names(top_features, top_features),
        },
    )


def count_spline_features(
    stacked_df: DataFrame, features: Sequence[str], k: int = 28
) -> FeatureTable:
    """Add row splines, plus value counts and densities of the `k` lowest-cardinality features."""
    low_cardinality_cols = list(lowest_cardinality(stacked_df, features, k))
    return FeatureTable(
        row_spline_features(
            count_density_features(stacked_df, low_cardinality_cols), features
        ).drop("has_knots"),
        {
            "count_density": count_density_names(low_cardinality_cols),
            "row_spline": list(SPLINE_FEATURES),
        },
    )


def expanded_features(
    stacked_df: DataFrame,
    features: Sequence[str],
    top_features: Sequence[str] = TOP_FEATURES,
) -> FeatureTable:
    """Build scaled, binned, bin-rank and modulo features, plus pairwise top-feature interactions."""
    stats = fit_stats(stacked_df, features)
    transforms_by_family = {
        "standard_scale": {"{}": scaler(stats)},
        "equal_width_bin": {"binned_{}": width_binner(stats)},
        "bin_frequency_rank": {
            "rerank_{}": bin_ranker(stats, fit_bin_ranks(stacked_df, stats))
        },
        "modulo_features": {
            "{}_" + name: transform for name, transform in remainders(stats).items()
        },
    }
    products = list_interactions(top_features, ["times"])
    sums_and_diffs = list_interactions(top_features, ["minus", "plus"], ordered=True)
    transforms = dict(
        entry for family in transforms_by_family.values() for entry in family.items()
    )
    families = {
        family: [
            pattern.format(name) for pattern in family_transforms for name in features
        ]
        for family, family_transforms in transforms_by_family.items()
    }
    return FeatureTable(
        with_interactions(
            derive_columns(stacked_df, features, transforms), products | sums_and_diffs
        ),
        families
        | {
            "pairwise_products": list(products),
            "pairwise_sum_diff": list(sums_and_diffs),
        },
    )
