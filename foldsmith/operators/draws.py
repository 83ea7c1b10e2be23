"""Bounded-size random sampling of every column of a table.

The columns are given as one array of doubles per row, such as `feature_array`. If the table has
ids, the sample depends only on the ids and the seed, not on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand

from foldsmith.functions.arrays import Batches, to_feature_major_matrix
from foldsmith.functions.columns import unit_hash
from foldsmith.layout import ID
from foldsmith.operators.partials import Summaries, aggregate_summaries

SAMPLE_ROWS_PER_QUANTILE = 64


def summarise_sample(
    df: DataFrame,
    values: Column,
    rates: np.ndarray,
    summary_fn: Callable[[int, np.ndarray], np.ndarray],
    seed: int = 0,
) -> np.ndarray:
    """Apply `summary_fn(column_no, sorted_values)` to a sample of each column's finite values.

    `rates` holds the sampling fraction for each column. The results must have equal length and are
    stacked in column order.
    """
    sample_key = unit_hash(ID, f"draw {seed}") if ID in df.columns else rand(seed)
    keyed_df = df.select(sample_key.alias("lot"), values.alias("values"))

    def sample_columns(batches: Batches) -> Summaries:
        for batch in batches:
            columns = to_feature_major_matrix(batch["values"])
            is_sampled = np.isfinite(columns) & (
                batch["lot"].to_numpy() < rates[:, None]
            )
            for column_no in np.flatnonzero(is_sampled.any(axis=1)):
                yield column_no, columns[column_no, is_sampled[column_no]]

    summaries = aggregate_summaries(
        keyed_df.filter(col("lot") < float(rates.max(initial=0))),
        len(rates),
        sample_columns,
        merge=lambda _, parts: np.concatenate(list(parts)),
        finish=lambda column_no, sample: summary_fn(column_no, np.sort(sample)),
    )
    return np.array(
        [
            (
                summaries[column_no]
                if column_no in summaries
                else summary_fn(column_no, np.empty(0))
            )
            for column_no in range(len(rates))
        ]
    )


def sample_quantiles(
    df: DataFrame, values: Column, n_cols: int, n_cuts: int, n_rows: int
) -> np.ndarray:
    """Estimate `n_cuts` evenly spaced quantiles, in ascending order, for each of `n_cols` columns.

    Quantiles can repeat, and the last is the sample maximum. `n_rows` is the table's row count.
    """

    def compute_quantiles(_: int, sample: np.ndarray) -> np.ndarray:
        if not len(sample):
            return np.zeros(n_cuts)
        return sample[(np.arange(1, n_cuts + 1) * len(sample) - 1) // n_cuts] + 0.0

    rates = np.full(n_cols, SAMPLE_ROWS_PER_QUANTILE * n_cuts / max(n_rows, 1))
    return summarise_sample(df, values, rates, compute_quantiles).reshape(
        n_cols, n_cuts
    )
