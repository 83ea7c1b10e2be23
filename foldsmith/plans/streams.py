"""Streaming jobs that process all available data, then stop. Reuse `out_dir` to resume a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.layout import RAW_FEATURES, ID, IS_TRAIN, LABEL
from foldsmith.operators.curves import with_row_checksum
from foldsmith.sources.deliveries import LINE_KEYS
from foldsmith.sources.tables import Tables
from foldsmith.sources.workspace import Workspace
from foldsmith.streaming import monitors
from foldsmith.streaming.rows import score_rows, upsert_lines


def stream_csv_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid CSV line for each ID and quarantine invalid lines."""
    target_table, _ = upsert_lines(
        Tables(spark, data_dir).stream("csv_lines"), Workspace(spark, out_dir)
    )
    checksum_df = with_row_checksum(target_table.final(), RAW_FEATURES)
    return checksum_df.select(
        IS_TRAIN, ID, *LINE_KEYS, LABEL, "n_missing", "feature_sum"
    )


def stream_score_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "stumps",
) -> DataFrame:
    """Score incoming test rows with a saved ensemble."""
    tables = Tables(spark, data_dir)
    stream_df = tables.stream("test_rows")
    return score_rows(
        stream_df, tables.models(model), Workspace(spark, out_dir)
    ).final()


def stream_value_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the value counts used for frequency encoding as test rows arrive."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    stream_df = tables.stream("test_rows")
    return monitors.track_value_counts(
        tables.train, stream_df, tables.features, workspace
    ).final()


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor per-feature drift between train and the test rows received so far."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    stream_df = tables.stream("test_rows")
    return monitors.track_drift(
        tables.train, stream_df, tables.features, workspace
    ).final()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each run's per-class error metrics as its scores arrive."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    return monitors.track_errors(
        tables.train, tables.stream("oof_scores"), workspace
    ).final()


def stream_group_aggregate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate payment amounts per merchant and day, handling late and duplicate events."""
    daily_stats = monitors.track_daily_groups(
        Tables(spark, data_dir).stream("card_payments"),
        Workspace(spark, out_dir),
        event_id="payment_id",
        key="merchant_id",
        moment="paid_at",
        value="amount",
    )
    return daily_stats.final().withColumnsRenamed(
        {"day": "paid_on", "n_rows": "n_payments"}
    )
