"""Shared DataFrame helpers for corpus operators: row keys, salting and Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from foldsmith.functions.arrays import Batches, arrow_schema
from foldsmith.functions.columns import quote
from foldsmith.llm.texts import run_offsets
from foldsmith.operators.skew import fits_broadcast, join_lookup, find_large_groups
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import materialize

DOC_ID = "doc_id"
TEXT = "text"
KEY = "_key"
SIZE = "_size"

BATCH_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
# A key outside the N most frequent holds less than 1/N of the rows, so it needs no salting.
_MAX_SALTED_KEYS = 100_000


def with_row_key(
    df: DataFrame, id_column: str = DOC_ID, content_column: str = TEXT
) -> DataFrame:
    """Add `_key`, a unique long row key that increases with the id.

    Unique integer ids are used as keys directly. Otherwise the table is sorted and numbered once:
    null ids sort last, and rows with the same id are ordered by a hash of their content.
    """
    if isinstance(df.select(id_column).schema[0].dataType, IntegralType):
        id_counts = df.groupBy(col(id_column).alias("id")).count()
        if id_counts.filter("id is null or count > 1").count() == 0:
            return df.withColumn(KEY, col(id_column).cast("long"))
    # Break ties by partition id to spread identical rows across the sort's range partitions.
    sorted_df = df.withColumn(KEY, spark_partition_id()).orderBy(
        asc_nulls_last(id_column), xxhash64(content_column), KEY
    )
    return materialize(sorted_df.withColumn(KEY, monotonically_increasing_id()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its measured size fits, else hint a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    spread_by: Column | str = KEY,
) -> DataFrame:
    """Join a possibly skewed `df` to a materialized lookup table with one row per key.

    `lookup_df` must include every hot key. Its `_size` column gives the approximate row count per
    key and is dropped from the result. The lookup is broadcast if its measured size fits. Otherwise
    each hot key is salted by `spread_by` into buckets of `HOT_GROUP_ROWS` rows, and its lookup row
    is replicated to each bucket. Either way `df` is scanned once, and null keys never match.
    """
    entries = lookup_df.drop(SIZE)
    if fits_broadcast(entries):
        return df.join(broadcast(entries), keys, how)
    n_buckets = ceil(col(SIZE) / setting(df.sparkSession, HOT_GROUP_ROWS))
    hot_keys = (
        lookup_df.filter(n_buckets > 1)
        .orderBy(desc(SIZE), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = broadcast(hot_keys.select(*keys, n_buckets.alias("_n_parts")))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = side_df.join(hot_keys, keys, "left").fillna(
            1, ["_n_parts"]
        )
        return with_bucket_counts.withColumn("_salt", salt).drop("_n_parts")

    salted_df = add_salt(df, pmod(xxhash64(spread_by), "_n_parts"))
    replicated_df = add_salt(entries, explode(expr("sequence(0, _n_parts - 1)")))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def group_size() -> Column:
    """Return the `_size` row count aggregate that `skew_aware_join` expects."""
    return count("*").alias(SIZE)


def with_salt(df: DataFrame, key: str, spread_by: Column, max_rows: int) -> DataFrame:
    """Add `salt`, which splits groups larger than `max_rows` into buckets of up to about that size.

    The salt is -1 for unsplit groups. Bucket counts are powers of two, so two rows that share a
    bucket in a large group also share one in any smaller group.
    """
    n_buckets = F.pow(2, ceil(log2(col("_size") / max_rows))).cast("long")
    with_sizes = join_lookup(df, find_large_groups(df, [key], max_rows), [key])
    return with_sizes.withColumn(
        "salt", coalesce(pmod(spread_by, n_buckets), lit(-1))
    ).drop("_size")


def add_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    schema: str,
    func: Callable[..., Sequence],
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus those `func` computes from `input_columns`.

    `func` receives one Arrow array per input column, in batches of about `batch_bytes` of the
    first, and returns one array per field of `schema`. These replace columns with the same names.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = arrow_schema(schema).types
    passthrough = (
        (df if keep is None else df.select(*map(quote, keep)))
        .drop(*new_schema.names)
        .columns
    )
    selected = list(dict.fromkeys([*passthrough, *input_columns]))
    input_indices = [selected.index(name) for name in input_columns]
    aliased_df = df.select(
        *[col(quote(name)).alias(f"_{i}") for i, name in enumerate(selected)]
    )
    output_schema = StructType(
        aliased_df.schema.fields[: len(passthrough)] + new_schema.fields
    )

    def append_columns(batches: Batches) -> Batches:
        for batch in split_batches(batches, input_indices[0], batch_bytes):
            new_arrays = map(
                _to_arrow_array, func(*map(batch.column, input_indices)), arrow_types
            )
            yield pa.record_batch(
                [*batch.columns[: len(passthrough)], *new_arrays], output_schema.names
            )

    return (
        limit_arrow_batch_size(aliased_df)
        .mapInArrow(append_columns, output_schema)
        .toDF(*passthrough, *new_schema.names)
    )


def map_batches(
    df: DataFrame,
    content_column: str,
    schema: str,
    func: Callable[[pa.RecordBatch], Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map batches of about `batch_bytes` of `content_column` to output columns with `func`."""
    return _map_in_arrow(
        df,
        schema,
        lambda batches: map(func, split_batches(batches, content_column, batch_bytes)),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    content_column: str,
    schema: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like `map_batches`, but batches hold complete groups and `func` also gets the group offsets.

    `keys` must be numeric and group sizes bounded. Unlike `applyInArrow`, this has no per-group
    overhead, which matters when most groups have two or three rows. If the result depends on row
    order within a group, set `order_by` so that task retries are deterministic.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_groups(batches: Batches) -> Iterable[Sequence]:
        buffer = None
        for batch in split_batches(batches, content_column, BATCH_BYTES):
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            complete_offsets = get_group_offsets(buffer)[:-1]
            if complete_offsets[-1]:
                yield func(buffer[: complete_offsets[-1]], complete_offsets)
                buffer = buffer[complete_offsets[-1] :]
        if buffer is not None:
            yield func(buffer, get_group_offsets(buffer))

    return _map_in_arrow(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        schema,
        process_groups,
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes unless already set, and return `df`.

    Spark's default would buffer a whole file's texts at once, in the JVM and again in Python.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def split_batches(
    batches: Batches, content_column: str | int, batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds at most `batch_bytes` of `content_column`, plus one row."""
    for batch in batches:
        column = batch.column(content_column)
        if pa.types.is_list(column.type):
            sizes = pc.list_value_length(column)
        else:
            sizes = pc.binary_length(column.cast(pa.large_binary()))
        cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        for start, end in pairwise(run_offsets(cumulative_sizes // batch_bytes)):
            yield batch[start:end]


def group_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _map_in_arrow(
    df: DataFrame, schema: str, func: Callable[[Batches], Iterable[Sequence]]
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def build_record_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(_to_arrow_array, columns, output_schema.types)),
                schema=output_schema,
            )

    return limit_arrow_batch_size(df).mapInArrow(build_record_batches, schema)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
