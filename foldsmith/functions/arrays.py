"""Conversions between rows, Arrow batches, fixed-length array columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from tempfile import SpooledTemporaryFile
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_MAX_IN_MEMORY_BYTES = 4 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string such as `a int, b string` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def chunk_by_size(
    items: Iterable, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its size reaches `target_size`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk


def spool_batches(batches: Batches) -> Batches:
    """Buffer a task's entire output before yielding it, spilling to disk beyond a few MB.

    Spark keeps sending input while the worker accepts it, and reads no output in the meantime.
    Writing large output between reads can fill the socket in both directions and stall the task.
    """
    if (batch := next(batches, None)) is None:
        return
    with SpooledTemporaryFile(_MAX_IN_MEMORY_BYTES) as file:
        with pa.ipc.new_stream(file, batch.schema) as writer:
            while batch is not None:
                writer.write_batch(batch)
                batch = next(batches, None)
        file.seek(0)
        yield from pa.ipc.open_stream(file)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array column to a matrix with one row per table row; null elements become NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    flat = arrays.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(arrays), len(flat) // max(len(arrays), 1))


def to_feature_major_matrix(arrays: pa.Array) -> np.ndarray:
    """Copy an array column into a matrix with one contiguous row per feature."""
    return to_matrix(arrays).T.copy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column with one array per matrix row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def solve_linear_system(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a square linear system.

    Uses `lstsq` because `np.linalg.solve` can deadlock in OpenBLAS after a fork, and PySpark
    processes fork.
    """
    return np.linalg.lstsq(matrix, rhs)[0]
