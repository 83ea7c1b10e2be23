"""Aggregation of array-valued summaries, such as histograms and moment matrices.

Each task computes partial aggregates with NumPy and combines them map-side. Spark then shuffles
them by key, and each key's summaries are merged incrementally, so no task holds them all in memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from foldsmith.functions.arrays import Batches, spool_batches, chunk_by_size
from foldsmith.session import CORES_PER_MERGE, setting
from foldsmith.storage import shuffle_cleanup_enabled

Summary = np.ndarray | tuple | list
Summaries = Iterable[tuple[int, Any]]

_SCHEMA = StructType().add("key", "integer").add("summary", "binary")
_COMBINED_BYTES = 128 << 20
_BATCH_BYTES = 1 << 20


def add_up(_: int, summaries: Iterator[np.ndarray]) -> np.ndarray:
    """Sum the summaries element-wise in 64 bits, even if the inputs use narrower dtypes."""
    return sum(summaries, np.int64(0))


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits them, to reduce shuffle size."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def as_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Zigzag-encode integers and split them into as few byte planes as needed, lowest byte first.

    Zigzag encoding puts the sign in the lowest bit, so the upper planes are mostly zeros and
    compress well.
    """
    integers = numbers.astype(np.int64)
    zigzag = (integers << 1) ^ (integers >> 63)
    shifts = range(0, int(zigzag.max(initial=1)).bit_length(), 8)
    return np.array([(zigzag >> shift).astype(np.uint8) for shift in shifts])


def from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Decode the output of `as_byte_planes` back into the original integers."""
    zigzag = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        zigzag <<= 8
        zigzag |= plane
    return (zigzag >> 1) ^ -(zigzag & 1)


def aggregate_summaries(
    df: DataFrame,
    n_keys: int,
    summarise: Callable[[Batches], Iterable[tuple[int, Summary]]],
    merge: Callable[[int, Iterator[Summary]], Summary] = add_up,
    finish: Callable[[int, Summary], Any] = lambda key, summary: summary,
    combine: bool = True,
) -> dict[int, Any]:
    """Summarise each partition, merge by key and collect one final result per key.

    Keys range from 0 to `n_keys` - 1. The size of a summary or result must not grow with the row
    count. On large clusters, an intermediate merge stage salts each key across multiple tasks.
    Disable `combine` if merging doesn't shrink the summaries, to avoid buffering them in tasks.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism

    def summarise_and_combine(batches: Batches) -> Summaries:
        buffer, buffer_bytes = {}, 0
        for key, summary in summarise(batches):
            if key in buffer:
                buffer_bytes -= _size(buffer[key])
                summary = merge(key, iter([buffer[key], summary]))
            buffer[key] = summary
            buffer_bytes += _size(summary)
            if buffer_bytes > _COMBINED_BYTES:
                yield from buffer.items()
                buffer, buffer_bytes = {}, 0
        yield from buffer.items()

    def merge_by_key(batches: Batches) -> Summaries:
        for key, pairs in groupby(_deserialize_summaries(batches), itemgetter(0)):
            yield key, merge(key, (summary for _, summary in pairs))

    def merge_and_finish(batches: Batches) -> Summaries:
        return ((key, finish(key, summary)) for key, summary in merge_by_key(batches))

    summaries = _run(df, summarise_and_combine if combine else summarise)
    n_salts = n_cores // setting(spark, CORES_PER_MERGE)
    if n_salts > 1:
        # Salt by partition ID so that a retried task sends its summaries to the same reducers.
        salted_df = summaries.withColumn("lane", spark_partition_id() % n_salts)
        repartitioned_df = salted_df.repartition(n_cores, "key", "lane")
        summaries = _run(repartitioned_df.sortWithinPartitions("key"), merge_by_key)
    by_key_df = summaries.repartitionById(max(1, min(n_keys, n_cores)), "key")
    with shuffle_cleanup_enabled(spark):
        results = _run(
            by_key_df.sortWithinPartitions("key"), merge_and_finish
        ).toArrow()
    return dict(_deserialize_summaries(results.to_batches()))


def _run(df: DataFrame, partition_fn: Callable[[Batches], Summaries]) -> DataFrame:
    def apply_and_serialize(batches: Batches) -> Batches:
        rows = (
            (key, pickle.dumps(result, pickle.HIGHEST_PROTOCOL))
            for key, result in partition_fn(batches)
        )
        for chunk in chunk_by_size(rows, lambda row: len(row[1]), _BATCH_BYTES):
            keys, payloads = zip(*chunk)
            yield pa.record_batch(
                {"key": np.array(keys, np.int32), "summary": list(payloads)}
            )

    return df.mapInArrow(
        lambda batches: spool_batches(apply_and_serialize(batches)), _SCHEMA
    )


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Summaries:
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["summary"]):
            yield key, pickle.loads(payload.as_buffer())


def _size(summary: Summary) -> int:
    return (
        sum(map(_size, summary))
        if isinstance(summary, (tuple, list))
        else summary.nbytes
    )
