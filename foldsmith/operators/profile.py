"""Column profiling: missing values, cardinality, ranges and quantiles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    concat,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from foldsmith.functions.columns import (
    literal_array,
    feature_array,
    feature_name,
    quote,
)
from foldsmith.operators.draws import summarise_sample
from foldsmith.operators.quantiles import exact_quantiles
from foldsmith.operators.reshape import unpivot_features
from foldsmith.operators.slices import slice_columns
from foldsmith.session import (
    HOT_GROUP_ROWS,
    concurrently,
    create_local_df,
    setting,
    shuffle_partitions,
)

FLOAT_TYPES = ("float", "double")

# Spark falls back to sort-based aggregation above 128 sketches per task, so limit columns per scan.
_SKETCHES_PER_SCAN = 100
# Each task emits one sketch per feature to merge, so cap the task count based on cluster size.
_SKETCHING_TASKS_PER_SLOT = 4
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_CARDINALITY_SKETCH_BITS = 14


def profile_by_type(
    df: DataFrame,
    profile_fn: Callable[[DataFrame, str], DataFrame],
    dtypes: Collection[str] = (),
) -> DataFrame:
    """Run `profile_fn(long_df, dtype)` on the columns of each data type and union the results.

    If `dtypes` is given, only those types are profiled. `long_df` has `column_no` and `value` in
    its original type. `column_no` is replaced by `column_name` in the result.
    """
    names_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        if not dtypes or dtype in dtypes:
            names_by_type[dtype].append(name)
    if not names_by_type:
        raise ValueError("the table has no column to profile")
    profiles = []
    for dtype, names in names_by_type.items():
        array_df = df.selectExpr(f"array({', '.join(map(quote, names))}) as packed")
        long_df = array_df.select(
            posexplode_outer("packed").alias("column_no", "value")
        )
        name = get(literal_array(names, "string"), "column_no").alias("column_name")
        profiles.append(profile_fn(long_df, dtype).select(name, "*").drop("column_no"))
    return reduce(DataFrame.unionByName, profiles)


def null_counts(df: DataFrame) -> DataFrame:
    """Count the rows (`n_rows`) and null or NaN values (`n_missing`) per `column_name`."""

    def count_missing(long_df: DataFrame, dtype: str) -> DataFrame:
        is_missing = isnull("value") | (
            isnan("value") if dtype in FLOAT_TYPES else lit(False)
        )
        return long_df.groupBy("column_no").agg(
            count("*").alias("n_rows"), count_if(is_missing).alias("n_missing")
        )

    return add_missing_profile_rows(
        profile_by_type(df, count_missing), "column_name", df.columns
    ).fillna(0)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute the exact `n_distinct` per `column_name`, excluding null and non-finite values."""

    def count_distinct(long_df: DataFrame, _: str) -> DataFrame:
        return (
            long_df.distinct()
            .groupBy("column_no")
            .agg(count("value").alias("n_distinct"))
        )

    counts = []
    if float_cols := [name for name, dtype in df.dtypes if dtype in FLOAT_TYPES]:
        counts.append(_count_distinct_numbers(df, float_cols))
    if other_types := {dtype for _, dtype in df.dtypes} - set(FLOAT_TYPES):
        counts.append(profile_by_type(df, count_distinct, other_types))
    return add_missing_profile_rows(
        reduce(DataFrame.union, counts), "column_name", df.columns
    ).fillna(0)


def lowest_cardinality(
    df: DataFrame, features: Sequence[str], k: int = 28
) -> dict[str, int]:
    """Return the `k` lowest-cardinality features and their exact distinct counts, lowest first.

    Ties are broken by feature order. A sample gives a lower bound for each feature, and only those
    that could be among the lowest `k` are counted exactly, to avoid shuffling near-unique columns.
    """
    sample_rate = setting(df.sparkSession, HOT_GROUP_ROWS) / max(df.count(), 1)
    lower_bounds = summarise_sample(
        df,
        feature_array(features),
        np.full(len(features), sample_rate),
        lambda _, x: len(np.unique(x)),
    )
    counts = dict(zip(features, lower_bounds.tolist()))
    inexact_features = set(features) if sample_rate < 1 else set()
    while True:
        ranked = sorted(features, key=counts.get)
        if inexact_features.isdisjoint(ranked[:k]):
            return {name: counts[name] for name in ranked[:k]}
        # Count extra candidates too, since lower bounds often slightly underestimate the true count.
        candidates = [name for name in ranked if name in inexact_features][: k + k // 2]
        counts.update(_count_distinct_numbers(df, candidates).collect())
        inexact_features.difference_update(candidates)


def approx_cardinality(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact `n_values` and estimate `n_distinct` to about 1% per `feature`, in one scan."""
    value_hash = when(isnotnull("value"), xxhash64("value"))
    estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, _CARDINALITY_SKETCH_BITS))
    n_values = count("value")
    return _compute_sketches(
        df,
        features,
        [n_values.alias("n_values"), least(estimate, n_values).alias("n_distinct")],
    ).fillna(0)


def approx_quantile_edges(
    df: DataFrame, features: Sequence[str], n_bins: int = 10, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count `n` and an approximate quantile `edge` per `feature` and `edge_no`.

    Each edge is within `rank_error * n` of its target rank. The first and last edges are the exact
    minimum and maximum. The table is scanned once.
    """
    probabilities = literal_array([i / n_bins for i in range(1, n_bins)], "double")
    inner_edges = percentile_approx("value", probabilities, int(2 / rank_error))
    edges = concat(array(F.min("value")), inner_edges, array(F.max("value")))
    return (
        _compute_sketches(
            df, features, [count("value").alias("n"), edges.alias("edges")]
        )
        .withColumn("edge_no", explode(sequence(lit(0), lit(n_bins))))
        .select("feature", "edge_no", "n", get("edges", "edge_no").alias("edge"))
        .fillna({"n": 0})
    )


def describe_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, min, max and exact quartiles per `feature`.

    Only finite values are included.
    """
    stddev = stddev_samp("value") * (F.min("value") < F.max("value")).cast("int")
    moments_df = (
        unpivot_features(df, features).groupBy("feature_no").agg(avg("value"), stddev)
    )
    quartiles, moments = concurrently(
        df.sparkSession,
        lambda: exact_quantiles(df, features, 4),
        lambda: {feature_no: stats for feature_no, *stats in moments_df.collect()},
    )
    rows = [
        (name, n, *([*moments[feature_no], *edges] if n else [None] * 7))
        for feature_no, (name, n, edges) in enumerate(
            zip(features, quartiles.n, quartiles.edges())
        )
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, n bigint, mean double, std double,"
        " min_value double, q1 double, median double, q3 double, max_value double",
    )


def add_missing_profile_rows(
    profile_df: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each name missing from the profile. Expects at most one row per name."""
    names_df = profile_df.sparkSession.createDataFrame(
        pa.table({column: pa.array(names, pa.string())})
    )
    return names_df.join(broadcast(profile_df), column, "left")


def _count_distinct_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    slices = slice_columns(df, feature_array(columns), len(columns))
    return (
        slices.measure(lambda column_slice: [(len(column_slice.values),)], "n long")
        .groupBy(feature_name(columns, "column_no").alias("column_name"))
        .agg(F.sum("n").alias("n_distinct"))
    )


def _compute_sketches(
    df: DataFrame, features: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    spark = df.sparkSession
    n_slots = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    sketch_dfs = [
        unpivot_features(df, feature_batch)
        .coalesce(_SKETCHING_TASKS_PER_SLOT * n_slots)
        .groupBy("feature_no")
        .agg(*agg_exprs)
        .select(feature_name(feature_batch), "*")
        for feature_batch in batched(features, _SKETCHES_PER_SCAN)
    ]
    return add_missing_profile_rows(
        reduce(DataFrame.union, sketch_dfs).drop("feature_no"), "feature", features
    )
