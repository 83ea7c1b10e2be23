"""Streaming CSV ingestion and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldsmith.layout import RAW_FEATURES, ID, IS_TRAIN, LINE_ORDER, PREDICTION
from foldsmith.models.scoring import mean_prediction
from foldsmith.models.store import FoldModel
from foldsmith.operators.reshape import with_array_columns
from foldsmith.sources.deliveries import (
    LINE_KEYS,
    select_valid_lines,
    parse_lines,
    select_invalid_lines,
)
from foldsmith.sources.workspace import Workspace
from foldsmith.streaming.sink import (
    LiveTable,
    MergedTable,
    hash_partition,
    merge_latest,
    start,
)


def upsert_lines(
    lines_df: DataFrame,
    folder: Workspace,
    features: Sequence[str] = RAW_FEATURES,
    trigger_interval: str | None = None,
) -> tuple[LiveTable, LiveTable]:
    """Upsert the latest valid line for each id, and write invalid lines to a quarantine table.

    Lines are ordered by `written_at`, then file name, then line number, so the result is
    independent of arrival order and the stream is stateless.
    """
    parsed_df = parse_lines(lines_df, len(features))
    merge = merge_latest([IS_TRAIN, ID], LINE_ORDER)
    valid_table = MergedTable(
        folder,
        "rows",
        select_valid_lines(parsed_df).schema,
        merge,
        hash_partition(folder, [ID]),
    )
    quarantine_table = MergedTable(
        folder,
        "quarantine",
        select_invalid_lines(parsed_df).schema,
        lambda invalid_df: invalid_df.dropDuplicates(LINE_KEYS),
        hash_partition(folder, ["file_name"]),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            valid_table.add(select_valid_lines(batch_df), batch_id)
            quarantine_table.add(select_invalid_lines(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def read_wide_rows() -> DataFrame:
        return with_array_columns(valid_table.read(), [(col("values"), features)]).drop(
            "values"
        )

    query = start(
        parsed_df.writeStream.foreachBatch(upsert_batch), folder, trigger_interval
    )
    return LiveTable(query, read_wide_rows), LiveTable(query, quarantine_table.read)


def score_rows(
    stream_df: DataFrame,
    models: Sequence[FoldModel],
    folder: Workspace,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Append each row's mean `prediction` and `predicted_class` (threshold 0.5) to a table."""
    scored_df = stream_df.select(
        ID, mean_prediction(models).alias(PREDICTION)
    ).withColumn("predicted_class", (col(PREDICTION) > 0.5).cast("int"))
    path = folder.path("scores.parquet")
    query = start(
        scored_df.writeStream.format("parquet").option("path", path),
        folder,
        trigger_interval,
    )
    return LiveTable(
        query, lambda: folder.spark.read.schema(scored_df.schema).parquet(path)
    )
