"""Cross-validation fold assignment.

Within each stratum, rows are ordered by a seeded hash of their id and split into equal-sized folds.
Only the fold boundaries are computed; each row is then assigned by comparing its sort key with
them. This avoids shuffling the table and makes the folds independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from foldsmith.layout import ID
from foldsmith.operators.ranks import running_totals
from foldsmith.operators.skew import join_lookup

# Number of leading hash bits used to split each stratum into 2^bits evenly sized buckets.
_BUCKET_BITS = 14


def with_folds(
    df: DataFrame,
    n_folds: int = 5,
    n_repeats: int = 1,
    stratum: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `folds`, an array with the row's fold in each repeat; repeat `r` uses seed `seed + r`.

    Fold sizes differ by at most one. If `stratum` is given, this holds within each stratum.
    """
    if n_folds < 2 or n_repeats < 1:
        raise ValueError("cross-validation needs at least two folds and one repeat")
    stratum_cols = [stratum] if stratum else []

    def build_sort_key(repeat_no: Column) -> Column:
        return struct(xxhash64(repeat_no + seed, ID).alias("lot"), ID)

    def compute_fold(repeat_no: Column) -> Column:
        preceding_boundaries = F.filter(
            "_starts",
            lambda b: (b["repeat_no"] == repeat_no)
            & (b["ticket"] <= build_sort_key(repeat_no)),
        )
        return coalesce(array_size(preceding_boundaries), lit(0))

    repeat_indices = sequence(lit(0), lit(n_repeats - 1))
    sort_keys_df = df.select(
        *stratum_cols, ID, explode(repeat_indices).alias("repeat_no")
    ).select(
        *stratum_cols, "repeat_no", build_sort_key(col("repeat_no")).alias("ticket")
    )
    boundaries_df = (
        _compute_fold_boundaries(sort_keys_df, [*stratum_cols, "repeat_no"], n_folds)
        .groupBy(*stratum_cols)
        .agg(collect_list(struct("repeat_no", "ticket")).alias("_starts"))
    )
    return (
        join_lookup(df, boundaries_df, stratum_cols)
        .withColumn("folds", transform(repeat_indices, compute_fold))
        .drop("_starts")
    )


def assign_folds(
    df: DataFrame,
    n_folds: int = 5,
    n_repeats: int = 1,
    stratum: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Explode `with_folds` into one row per input row and repeat, with `repeat_no` and `fold`."""
    folds_df = with_folds(df, n_folds, n_repeats, stratum, seed)
    return folds_df.select(
        "*", posexplode_outer("folds").alias("repeat_no", "fold")
    ).drop("folds")


def build_training_sets(assigned_df: DataFrame, n_folds: int) -> DataFrame:
    """Return one row per input row and fold, with `held_out` and `in_training` flags.

    `assigned_df` must have `fold` and `pinned` columns. Pinned rows are included in training even
    for the fold in which they are held out.
    """
    return (
        assigned_df.withColumnRenamed("fold", "_own")
        .withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
        .withColumn("held_out", col("fold") == col("_own"))
        .withColumn("in_training", col("pinned") | ~col("held_out"))
        .drop("_own")
    )


def _compute_fold_boundaries(
    sort_keys_df: DataFrame, group_cols: list[str], n_folds: int
) -> DataFrame:
    """Find the first sort key of each fold after fold 0, ranking only buckets with a boundary."""
    bucketed_df = sort_keys_df.withColumn(
        "bucket", shiftright("ticket.lot", 64 - _BUCKET_BITS)
    )
    bucket_counts_df = bucketed_df.groupBy(*group_cols, "bucket").agg(
        count("*").alias("n")
    )
    boundary_ranks = expr(
        f"transform(sequence(1, {n_folds - 1}),"
        f" fold -> (fold * n_total + {n_folds - 1}) div {n_folds} + 1 - (n_upto - n))"
    )
    boundary_buckets_df = (
        running_totals(bucket_counts_df, group_cols, "bucket", ["n"])
        .withColumn(
            "places", F.filter(boundary_ranks, lambda rank: rank.between(1, col("n")))
        )
        .filter(array_size("places") > 0)
        .select(*group_cols, "bucket", "places")
    )
    bucket_window = Window.partitionBy(*group_cols, "bucket").orderBy("ticket")
    return (
        join_lookup(bucketed_df, boundary_buckets_df, [*group_cols, "bucket"], "inner")
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("first_place", explode("places"))
        .filter("place = first_place")
    )
