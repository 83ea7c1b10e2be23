"""Merge micro-batches into a Parquet table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foldsmith import storage
from foldsmith.session import ROCKSDB, STATE_STORE, shuffle_partitions
from foldsmith.sources.workspace import Workspace

MergeFunction = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
_INITIAL_BATCH = -1


class LiveTable(NamedTuple):
    """A streaming query and a `current` callable that reads its output table."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.current()


class MergedTable:
    """A plain Parquet table `<name>.parquet` with one row per key and an integer partition column.

    Each batch is combined with the affected partitions using `merge`, and only those partitions
    are overwritten. Merged partitions are written to a staging directory first, so replaying a
    batch after a crash is idempotent: it only republishes the staged data.
    """

    def __init__(
        self,
        folder: Workspace,
        name: str,
        schema: StructType,
        merge: MergeFunction,
        partition_expr: Column,
    ):
        self._spark = folder.spark
        self._path = folder.path(f"{name}.parquet")
        self._next = folder.section(f"{name}_next")
        self._schema = schema
        self._merge = merge
        self._part = partition_expr.cast("int")

    def start_from(self, get_initial_df: Callable[[], DataFrame]) -> None:
        """Seed a new table with its initial rows, leaving an initialized table unchanged."""
        if not storage.exists(self._spark, self._path):
            self._prepare(get_initial_df(), _INITIAL_BATCH)
        if self._is_prepared(_INITIAL_BATCH):
            self._publish()

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of updates into the table."""
        if not self._is_prepared(batch_id):
            self._prepare(updates_df, batch_id)
        self._publish()

    def read(self) -> DataFrame:
        """Read the table as of the last published batch."""
        return self._stored().drop(_PARTITION_COLUMN)

    def _prepare(self, updates_df: DataFrame, batch_id: int) -> None:
        if storage.exists(self._spark, self._path):
            updates_df = storage.materialize(updates_df)
            affected_partitions = [
                partition
                for (partition,) in updates_df.select(self._part).distinct().collect()
            ]
            updates_df = updates_df.unionByName(
                self._stored()
                .filter(col(_PARTITION_COLUMN).isin(affected_partitions))
                .drop(_PARTITION_COLUMN)
            )
        self._next.stage_table(self._merge(updates_df), "parts")
        storage.write_text(self._spark, self._next.path("batch_no"), str(batch_id))

    def _publish(self) -> None:
        staged_df = (
            self._next.table("parts")
            .withColumn(_PARTITION_COLUMN, self._part)
            .hint("rebalance", _PARTITION_COLUMN)
        )
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self._path,
            mode="overwrite",
            partitionBy=_PARTITION_COLUMN,
            compression="zstd",
        )

    def _stored(self) -> DataFrame:
        paths = [self._path] if storage.exists(self._spark, self._path) else []
        schema = StructType(list(self._schema)).add(_PARTITION_COLUMN, "integer")
        return self._spark.read.schema(schema).parquet(*paths)

    def _is_prepared(self, batch_id: int) -> bool:
        spark = self._spark
        marker_path = self._next.path("batch_no")
        return storage.exists(spark, marker_path) and storage.read_text(
            spark, marker_path
        ) == str(batch_id)


def hash_partition(folder: Workspace, keys: Sequence[str]) -> Column:
    """Return an expression that hash-partitions rows by `keys`.

    The partition count is fixed per workspace, using the shuffle partition count at first use.
    """
    n_partitions = folder.remember("n_parts", lambda: shuffle_partitions(folder.spark))
    return pmod(xxhash64(*keys), n_partitions)


def merge_latest(keys: Sequence[str], version_cols: Sequence[str]) -> MergeFunction:
    """Return an upsert merge function that keeps the latest row per key, by `version_cols`."""

    def merge(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct("*"), struct(*version_cols))
        return df.groupBy(*keys).agg(latest_row.alias("_newest")).select("_newest.*")

    return merge


def merge_counts(keys: Sequence[str], count_cols: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums `count_cols` per key."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def start(
    writer: DataStreamWriter, folder: Workspace, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `folder`.

    The query runs every `trigger_interval`, such as "1 minute". Without an interval, it processes
    all available data and stops. State never expires, so it is stored in RocksDB instead of on the
    heap, unless the session already configures a state store provider.
    """
    if folder.spark.conf.get(STATE_STORE, None) is None:
        folder.spark.conf.set(STATE_STORE, ROCKSDB)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", folder.path("progress"))
        .trigger(**trigger)
        .start()
    )


def upsert_groups(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    folder: Workspace,
    trigger_interval: str | None,
) -> LiveTable:
    """Upsert a streaming aggregate into the `groups` table, versioning each row by `batch_no`."""
    schema = aggregated_df.withColumn("batch_no", lit(0).cast("bigint")).schema
    table = MergedTable(
        folder, "groups", schema, merge_latest(keys, ["batch_no"]), partition_expr
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            batch_df.withColumn("batch_no", lit(batch_id).cast("bigint")), batch_id
        )

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(
        start(writer, folder, trigger_interval), lambda: table.read().drop("batch_no")
    )
