"""Helpers to build a Spark session, read library settings, and run actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.arrays import arrow_schema, to_arrow_table

HOT_GROUP_ROWS = "spark.foldsmith.hotGroupRows"
BROADCAST_BYTES = "spark.foldsmith.broadcastBytes"
CORES_PER_MERGE = "spark.foldsmith.coresPerMerge"
TABLE_FORMAT = "spark.foldsmith.tableFormat"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_SETTING_DEFAULTS = {
    HOT_GROUP_ROWS: 50_000,
    BROADCAST_BYTES: 32 << 20,
    CORES_PER_MERGE: 16,
}

_SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    STATE_STORE: ROCKSDB,
}

_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. Omit `master` to let spark-submit set it."""
    builder = SparkSession.builder.appName("foldsmith")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_OPTIONS, **(options or {})}).getOrCreate()


def setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_SETTING_DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow to avoid a Python stage."""
    return spark.createDataFrame(to_arrow_table(rows, arrow_schema(schema)))


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group; return the results."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
