"""Skew-aware joins and per-group aggregations.

Hot keys are detected from a small random sample. The sample only affects the execution strategy
for each key: every row is processed, and results do not depend on which keys are detected. All key
comparisons in this module are null-safe, so null keys match each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from foldsmith.functions.columns import quote
from foldsmith.session import (
    BROADCAST_BYTES,
    HOT_GROUP_ROWS,
    setting,
    shuffle_partitions,
)
from foldsmith.storage import materialize

SAMPLE_ROWS_PER_TASK = 64
_TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotGroups:
    """Keys with more than `task_rows` rows. There are at most four per shuffle partition."""

    keys: Sequence[str]
    table: DataFrame
    task_rows: float
    max_tasks: int

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        if not self.keys:
            return df
        return join_null_safe(df, broadcast(self.table), self.keys, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        if not self.keys:
            return df.filter(lit(False))
        return join_null_safe(df, broadcast(self.table), self.keys, "left_anti")


def find_large_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return all keys whose estimated row count, `_size`, exceeds `min_rows`.

    The probability of missing a group of twice that size is below one in a billion.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_TASK / min_rows)
    sample_df = df.select(*keys).sample(fraction, seed=0)
    sizes_df = sample_df.groupBy(*keys).agg((count("*") / fraction).alias("_size"))
    return sizes_df.filter(col("_size") > min_rows)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Return the groups too large for one task, or None if there are none.

    The per-task row limit scales with the total size of the largest groups, so that they need at
    most `max_tasks` tasks. Any group outside the `max_tasks` largest therefore fits in one task.
    """
    spark = df.sparkSession
    max_tasks = _TASKS_PER_PARTITION * shuffle_partitions(spark)
    min_rows = setting(spark, HOT_GROUP_ROWS)
    sizes_df = find_large_groups(df, keys, min_rows)
    largest_groups = sizes_df.orderBy(desc("_size")).limit(max_tasks).toArrow()
    group_sizes = largest_groups["_size"].to_numpy()
    task_rows = max(min_rows, float(group_sizes.sum()) / max_tasks)
    hot_keys = largest_groups.filter(group_sizes > task_rows)
    if not hot_keys.num_rows:
        return None
    return HotGroups(
        keys, spark.createDataFrame(hot_keys, sizes_df.schema), task_rows, max_tasks
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join. With no keys, attach `right`'s single row to every row."""
    if not keys:
        scalar_row = right.select(struct("*")).scalar()
        return left.withColumn("_only", scalar_row).select("*", "_only.*").drop("_only")
    key_aliases = {key: f"_twin_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join of `df` to a lookup table with one row per key.

    The lookup is materialized and measured, then broadcast if small enough or shuffled otherwise.
    """
    lookup_df = materialize(lookup_df)
    if not keys:
        return join_null_safe(df, lookup_df, keys)
    if fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    return join_skewed(df, lookup_df, keys, how)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    strategy: str = "merge",
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for all other keys."""
    # Catalyst underestimates the size of exploded tables and would broadcast them without the hint.
    hinted_lookup_df = lookup_df.hint(strategy)
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return join_null_safe(df, hinted_lookup_df, keys, how)
    hot_joined_df = join_null_safe(
        hot_groups.inside(df), broadcast(hot_groups.inside(lookup_df)), keys, how
    )
    return join_null_safe(
        hot_groups.outside(df), hinted_lookup_df, keys, how
    ).unionByName(hot_joined_df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size is within the `BROADCAST_BYTES` setting."""
    (total_bytes,) = df.select(F.sum(estimate_row_bytes(df))).first()
    return (total_bytes or 0) <= setting(df.sparkSession, BROADCAST_BYTES)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Build an expression that estimates each row's in-memory size in bytes."""
    size_exprs = [_bytes_sql(quote(field.name), field.dataType) for field in df.schema]
    return F.expr(" + ".join(["16L", *size_exprs]))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row using a window, or a broadcast join for hot groups."""
    window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(window) for name, expr in agg_exprs.items()}
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return df.withColumns(window_exprs)
    hot_df = hot_groups.inside(df)
    hot_totals_df = hot_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    hot_joined_df = join_null_safe(hot_df, broadcast(hot_totals_df), keys)
    return hot_groups.outside(df).withColumns(window_exprs).unionByName(hot_joined_df)


def _bytes_sql(column_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column_sql}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({column_sql}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"24 + 2L * coalesce(octet_length(to_json({column_sql})), 0)"
    return "8"
