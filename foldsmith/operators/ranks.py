"""Exact ranks, running totals and quantiles within groups of any size.

A plain window sorts each group in a single task. To handle skew, hot groups are first split into
range slices of their sort order. The window runs per slice, and each result is then offset by the
totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from foldsmith.functions.columns import quote
from foldsmith.operators.skew import (
    SAMPLE_ROWS_PER_TASK,
    find_hot_groups,
    join_null_safe,
)
from foldsmith.storage import materialize

_SLICE = "_slice"


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and distinct value, with three columns for each named weight.

    `<name>` sums the weight over the rows with that value, `<name>_upto` over the group's rows
    with that value or a smaller one, and `<name>_total` over the whole group.
    """
    sliced_df, partition_cols = _slice_hot_groups(df, keys, value_col)
    sum_exprs = [F.sum(weight).alias(name) for name, weight in weights.items()]
    local_totals_df = running_totals(
        sliced_df.groupBy(*partition_cols, value_col).agg(*sum_exprs),
        partition_cols,
        value_col,
        list(weights),
    )
    return _add_slice_offsets(local_totals_df, sliced_df, keys, weights)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based rank within each group by ascending `order_cols`, and `group_size`.

    `order_cols` must uniquely identify each row within its group.
    """
    keyed_df = df.withColumns({"_order": struct(*order_cols), "_one": lit(1)})
    sliced_df, partition_cols = _slice_hot_groups(keyed_df, keys, "_order")
    local_totals_df = running_totals(sliced_df, partition_cols, "_order", ["_one"])
    return (
        _add_slice_offsets(local_totals_df, sliced_df, keys, {"_one": lit(1)})
        .withColumnsRenamed({"_one_upto": "place", "_one_total": "group_size"})
        .drop("_order", "_one")
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add `<weight>_upto` and `<weight>_total` using a plain window. Groups must be small."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(name).over(running_window).alias(f"{name}_upto")
            for name in weight_cols
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in weight_cols],
    )


def quantile_of_counts(value_col: str, probability: float) -> Column:
    """Build an interpolated quantile aggregate over `cumulative_counts` output with weight `n`."""
    position = (col("n_total") - 1) * probability
    lower = F.min(when(col("n_upto") > floor(position), col(value_col)))
    upper = F.min(when(col("n_upto") > ceil(position), col(value_col)))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, one column per probability, ignoring nulls."""
    counts_df = cumulative_counts(
        df.filter(isnotnull(value_col)), keys, value_col, {"n": lit(1)}
    )
    quantiles = [
        quantile_of_counts(value_col, p).alias(name)
        for name, p in probabilities.items()
    ]
    return counts_df.groupBy(*keys).agg(*quantiles)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based row number in `place`.

    Spark keeps `k` rows per group in each task before the shuffle, so hot groups need no slicing.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_count_below(
    df: DataFrame, output_col: str, cuts_col: str, value_col: str, max_cuts: int
) -> DataFrame:
    """Add the number of entries in the sorted array `cuts_col` strictly less than `value_col`.

    Uses a binary search with one projection per step so that it stays within Spark's codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_cuts.bit_length())):
        step = 1 << power
        increment_sql = f"if(get({cuts_col}, {output_col} + {step - 1}) < {quote(value_col)}, {step}, 0)"
        df = df.withColumn(output_col, F.expr(f"{output_col} + {increment_sql}"))
    return df


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> tuple[DataFrame, list[str]]:
    """Assign slice numbers within hot groups; return the DataFrame and its partition columns."""
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return df, list(keys)
    stride = min(SAMPLE_ROWS_PER_TASK, int(hot_groups.task_rows))
    sample_df = hot_groups.inside(
        df.select(*keys, order_col).sample(stride / hot_groups.task_rows, seed=1)
    )
    cut_points = F.filter(
        sort_array(collect_list(order_col)), lambda _, i: (i + 1) % stride == 0
    )
    # About `max_tasks` cut points in total. Materialize them so retried tasks see the same ones.
    cuts_df = materialize(sample_df.groupBy(*keys).agg(cut_points.alias("_cuts")))
    sliced_df = with_count_below(
        join_null_safe(df, broadcast(cuts_df) if keys else cuts_df, keys),
        _SLICE,
        "_cuts",
        order_col,
        2 * hot_groups.max_tasks,
    )
    hot_slice_no = when(isnotnull("_cuts"), col(_SLICE))
    return sliced_df.withColumn(_SLICE, hot_slice_no).drop("_cuts"), [*keys, _SLICE]


def _add_slice_offsets(
    local_totals_df: DataFrame,
    sliced_df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Convert per-slice `running_totals` to per-group running totals."""
    if _SLICE not in sliced_df.columns:
        return local_totals_df
    sum_exprs = {f"_slice_{name}": F.sum(weight) for name, weight in weights.items()}
    slice_totals_df = (
        sliced_df.filter(isnotnull(_SLICE))
        .groupBy(*keys, _SLICE)
        .agg(*[expr.alias(sum_col) for sum_col, expr in sum_exprs.items()])
    )
    offsets_df = running_totals(slice_totals_df, keys, _SLICE, list(sum_exprs))
    group_totals = {}
    for name, sum_col in zip(weights, sum_exprs):
        offset = coalesce(col(f"{sum_col}_upto") - col(sum_col), lit(0))
        group_totals[f"{name}_upto"] = col(f"{name}_upto") + offset
        group_totals[f"{name}_total"] = coalesce(f"{sum_col}_total", f"{name}_total")
    return (
        join_null_safe(local_totals_df, broadcast(offsets_df), [*keys, _SLICE])
        .withColumns(group_totals)
        .drop(*(set(offsets_df.columns) - set(keys)))
    )
