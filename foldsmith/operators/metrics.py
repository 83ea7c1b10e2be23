"""Evaluation metrics for scores against labels. Rows without a finite score are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from foldsmith.functions.columns import literal_array, finite_or_null, is_finite
from foldsmith.layout import LABEL, PREDICTION
from foldsmith.operators.ranks import (
    cumulative_counts,
    running_totals,
    with_count_below,
)
from foldsmith.operators.skew import join_lookup
from foldsmith.operators.slices import Slice, slice_columns

# Products of row counts overflow 64-bit integers at a few billion rows.
_COUNT_DECIMAL_TYPE = "decimal(18, 0)"


def roc_auc(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL, score: str = PREDICTION
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `auc` per group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counted as half. It is null if either class is absent.
    """
    counts_df = cumulative_counts(
        _select_valid_scores(df, by, label, score), by, "score", _class_weights()
    )
    return counts_df.groupBy(*by).agg(
        *_class_count_aggs(), _auc_from_pair_counts(lit(1)).alias("auc")
    )


def column_aucs(
    df: DataFrame, scores: Column, width: int, label: str = LABEL
) -> DataFrame:
    """Compute the exact `auc` for each `column_no` of `scores`, an array of `width` scores per row.

    With many scores per row, this is much cheaper than exploding them and calling `roc_auc`.
    """

    def count_pairs(column_slice: Slice) -> list[tuple[float, float]]:
        negatives, positives = column_slice.counts
        return [
            (
                positives @ (column_slice.upto[0] - negatives / 2),
                column_slice.total.prod(dtype=float),
            )
        ]

    slices = slice_columns(df, scores, width, col(label) == 1)
    pairs_df = slices.measure(count_pairs, "won double, pairs double")
    return pairs_df.groupBy("column_no").agg(
        expr("try_divide(sum(won), max(pairs)) as auc")
    )


def approx_roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    score: str = PREDICTION,
    max_width: float = 0.002,
) -> DataFrame:
    """Approximate `roc_auc` without ranking the rows; the true AUC lies in [`auc_low`, `auc_high`].

    Scores are binned at and between quantiles of the positive-class scores. Only pairs in the same
    bin between two quantiles have an unknown order, and each such bin holds less than a `max_width`
    fraction of the positives.
    """
    n_bins = int(2 / max_width)
    probabilities = literal_array([i / n_bins for i in range(n_bins + 1)], "double")
    valid_df = _select_valid_scores(df, by, label, score)
    sketch = percentile_approx(
        when(col("is_positive"), col("score")), probabilities, 10 * n_bins
    )
    with_edges_df = join_lookup(
        valid_df, valid_df.groupBy(*by).agg(sketch.alias("cuts")), by
    )
    bin_counts_df = (
        with_count_below(with_edges_df, "gap", "cuts", "score", n_bins + 1)
        .withColumn("slot", expr("2 * gap + int(get(cuts, gap) <=> score)"))
        .groupBy(*by, "slot")
        .agg(*[F.sum(weight).alias(name) for name, weight in _class_weights().items()])
    )
    is_exact_tie = col("slot") % 2
    return (
        running_totals(bin_counts_df, by, "slot", ["negative"])
        .groupBy(*by)
        .agg(
            *_class_count_aggs(),
            _auc_from_pair_counts(lit(1)).alias("auc"),
            _auc_from_pair_counts(is_exact_tie).alias("auc_low"),
            _auc_from_pair_counts(2 - is_exact_tie).alias("auc_high"),
        )
    )


def squared_error(label: str = LABEL, score: str = PREDICTION) -> Column:
    """Return the squared difference between label and score, or null if the score is not finite."""
    error = col(label) - finite_or_null(score)
    return error * error


def mse(
    df: DataFrame, by: Sequence[str] = (), label: str = LABEL, score: str = PREDICTION
) -> DataFrame:
    """Compute `n_rows`, the mean squared error `mse` and its square root `rmse` per group."""
    sq_error = squared_error(label, score)
    return df.groupBy(*by).agg(
        count(sq_error).alias("n_rows"),
        avg(sq_error).alias("mse"),
        sqrt(avg(sq_error)).alias("rmse"),
    )


def _select_valid_scores(
    df: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    return df.filter(is_finite(score) & isnotnull(label)).select(
        *by,
        (col(label) == 1).alias("is_positive"),
        finite_or_null(score).alias("score"),
    )


def _class_weights() -> dict[str, Column]:
    positive = col("is_positive").cast("int")
    return {"positive": positive, "negative": 1 - positive}


def _class_count_aggs() -> list[Column]:
    return [
        coalesce(F.sum(name), lit(0)).alias(f"n_{name}") for name in _class_weights()
    ]


def _auc_from_pair_counts(tie_weight: Column) -> Column:
    """Compute the fraction of concordant pairs, using integer sums so equal AUCs compare equal.

    A concordant pair has weight 2 and a tied pair has weight `tie_weight`.
    """
    weight = 2 * (col("negative_upto") - col("negative")) + tie_weight * col("negative")
    weighted_pairs = col("positive").cast(_COUNT_DECIMAL_TYPE) * weight.cast(
        _COUNT_DECIMAL_TYPE
    )
    weighted_sum = F.sum(when(col("positive") > 0, weighted_pairs))
    n_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return try_divide(weighted_sum.cast("double"), 2 * n_pairs)
