"""Two-sample Kolmogorov-Smirnov tests of many features at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expr,
    isnull,
    lit,
    sequence,
    sqrt,
    when,
)

from foldsmith.functions.columns import feature_array, feature_name
from foldsmith.layout import IS_TRAIN
from foldsmith.operators.reshape import union_train_test
from foldsmith.operators.slices import Slice, slice_columns
from foldsmith.session import create_local_df
from foldsmith.storage import materialize

_SERIES_TERMS = 100
_DISTANCE_SCHEMA = "n_test long, n_train long, d double"


def ks_distance(
    train: DataFrame, test: DataFrame, features: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Compute `n_train`, `n_test` and the KS statistic `d` for each `feature`.

    Slice counts give the exact CDF distance at each slice boundary and an upper bound in between.
    Only slices whose bound exceeds the largest boundary distance by more than `tolerance` are
    shuffled, so `d` is exact at zero tolerance and otherwise underestimated by at most `tolerance`.
    It is null if either sample has no finite values.
    """
    # Slices spanning a quarter of the tolerance rarely need row-level evaluation.
    resolution = int(4 / tolerance) if tolerance else 0
    union_df = union_train_test(train, test)
    sliced = slice_columns(
        union_df, feature_array(features), len(features), col(IS_TRAIN), resolution
    )
    sample_sizes = sliced.before[:, :, -1]
    cdfs = sliced.before / np.maximum(sample_sizes, 1)[:, :, None]
    lower_bound = abs(cdfs[0] - cdfs[1]).max(axis=1)
    upper_bound = (cdfs[:, :, 1:] - cdfs[::-1, :, :-1]).max(axis=0)
    needs_scan = (
        upper_bound > lower_bound[:, None] + tolerance
    ) & ~sliced.single_valued

    boundary_rows = list(zip(range(len(features)), *sample_sizes, lower_bound))
    distances = create_local_df(
        train.sparkSession, boundary_rows, f"column_no int, {_DISTANCE_SCHEMA}"
    )
    if needs_scan.any() or not sliced.is_cut:
        distances = distances.union(
            sliced.measure(_max_cdf_distance, _DISTANCE_SCHEMA, needs_scan)
        )
    return (
        distances.groupBy(feature_name(features, "column_no"))
        .agg(*[F.max(name).alias(name) for name in ("n_train", "n_test", "d")])
        .withColumn("d", expr("if(n_train > 0 and n_test > 0, d, null)"))
    )


def ks_drift_filter(
    train: DataFrame, test: DataFrame, features: Sequence[str], alpha: float = 0.1
) -> DataFrame:
    """Return the exact `ks_distance` with its `p_value` and a `discard` flag for p < `alpha`."""
    p_value = ks_p_value(col("d"), col("n_train"), col("n_test"))
    return materialize(
        ks_distance(train, test, features)
        .withColumn("p_value", p_value)
        .withColumn("discard", coalesce(col("p_value") < alpha, lit(False)))
    )


def discarded_features(ks_results: DataFrame) -> list[str]:
    """Return the features discarded by `ks_drift_filter`, in ascending order of p-value."""
    discarded = ks_results.filter("discard").selectExpr("p_value", "-d", "feature")
    return [row.feature for row in sorted(discarded.collect())]


def ks_p_value(d: Column, n_first: Column, n_second: Column) -> Column:
    """Compute the asymptotic KS p-value, with the small-sample correction of Stephens (1970)."""
    sqrt_effective_n = sqrt(n_first.cast("double") * n_second / (n_first + n_second))
    scaled_d = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * d

    def add_term(total: Column, k: Column) -> Column:
        return total + F.pow(-1.0, k - 1) * exp(-2.0 * k * k * scaled_d * scaled_d)

    series = aggregate(sequence(lit(1), lit(_SERIES_TERMS)), lit(0.0), add_term)
    return when(isnull(d), None).when(scaled_d < 0.2, 1.0).otherwise(2 * series)


def _max_cdf_distance(part: Slice) -> list[tuple[int, int, float]]:
    cdfs = part.upto / np.maximum(part.total, 1)[:, None]
    return [(*part.total, abs(cdfs[0] - cdfs[1]).max())]
