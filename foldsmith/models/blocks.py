"""Training data binned and packed into row blocks for boosting scans.

Each block is stored as one DataFrame row. It stays in the same partition as its source rows and
uses one or two bytes per feature value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from foldsmith.functions.arrays import (
    Batches,
    matrix_to_list_array,
    to_feature_major_matrix,
    spool_batches,
    chunk_by_size,
)
from foldsmith.layout import ID

BLOCK_SCHEMA = (
    "codes binary, labels array<double>, folds array<int>, pinned array<boolean>, lot array<long>,"
    " margins array<double>"
)

_VALUES_PER_BLOCK = 1 << 25
_MAX_BLOCK_ROWS = 1 << 18
_FEATURES_PER_LOOKUP = 8


class Block(NamedTuple):
    """A block of training rows. Matrices have one column per training row.

    `codes` holds a bin index per feature: the number of cut points below the value. `folds` holds
    a fold per repeat, `labels` a label per repeat or one shared label, and `lot` a hash of the id.
    `margins` holds each fit's raw predictions from earlier trees, and is empty until materialized.
    """

    codes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    pinned: np.ndarray
    lot: np.ndarray
    margins: np.ndarray

    def label(self, repeat_no: int) -> np.ndarray:
        """Return the labels for the given repeat."""
        return self.labels[repeat_no if len(self.labels) > 1 else 0]

    def held_out(self, repeat_no: int, fold: int) -> np.ndarray:
        """Return a mask of the fold's validation rows."""
        return self.folds[repeat_no] == fold

    def trains(self, repeat_no: int, fold: int) -> np.ndarray:
        """Return a mask of the fold's training rows."""
        return ~self.held_out(repeat_no, fold) | self.pinned

    def as_row(self, **extra_columns: pa.Array) -> pa.RecordBatch:
        """Serialize the block as one `BLOCK_SCHEMA` row, followed by any extra columns."""
        buffers = np.array([0, self.codes.nbytes], np.int32), self.codes.ravel()
        codes = pa.Array.from_buffers(
            pa.binary(), 1, [None, *map(pa.py_buffer, buffers)]
        )
        arrays = [matrix_to_list_array(field.reshape(1, -1)) for field in self[1:]]
        return pa.record_batch(
            dict(zip(self._fields, [codes, *arrays])) | extra_columns
        )


class RowSelector:
    """Speeds up repeated row selection from a block's `codes` by grouping features per lookup."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes

    def pick(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the selected bin codes as a features-by-rows matrix."""
        groups, offsets = np.divmod(features, _FEATURES_PER_LOOKUP)
        selected = np.empty((len(features), len(rows)), self._codes.dtype)
        for group in np.unique(groups):
            in_group = groups == group
            selected[in_group] = (
                self._side_by_side[group].take(rows, axis=0).T[offsets[in_group]]
            )
        return selected

    @cached_property
    def _side_by_side(self) -> np.ndarray:
        n_features, n_rows = self._codes.shape
        shape = -(-n_features // _FEATURES_PER_LOOKUP), n_rows, _FEATURES_PER_LOOKUP
        grouped = np.zeros(shape, self._codes.dtype)
        for feature, codes in enumerate(self._codes):
            grouped[
                feature // _FEATURES_PER_LOOKUP, :, feature % _FEATURES_PER_LOOKUP
            ] = codes
        return grouped


def missing_code(cuts: np.ndarray) -> int:
    """Return the bin index for null and NaN, one past the highest regular bin."""
    return cuts.shape[1] + 1


def encode_blocks(
    df: DataFrame, cuts: np.ndarray, pinned_col: str | None = None
) -> DataFrame:
    """Encode rows with `labels`, `folds` and feature `values` as blocks, including their `ids`."""
    missing_bin = missing_code(cuts)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, Block]:
        columns = to_feature_major_matrix(batch["values"])
        codes = np.empty(columns.shape, np.min_scalar_type(missing_bin))
        for feature_no, values in enumerate(columns):
            codes[feature_no] = np.searchsorted(cuts[feature_no], values)
        codes[np.isnan(columns)] = missing_bin
        # Copy so the batch can be freed: its raw values are eight times the size of their codes.
        pinned, id_hashes = (np.array(batch[name]) for name in ("pinned", "lot"))
        labels, folds = (
            to_feature_major_matrix(batch[name]) for name in ("labels", "folds")
        )
        empty_margins = np.empty((0, batch.num_rows))
        block = Block(codes, labels, folds, pinned, id_hashes, empty_margins)
        return pa.concat_arrays([batch[ID]]), block

    def estimate_size(encoded: tuple[pa.Array, Block]) -> int:
        ids, part = encoded
        # Labels and folds can be larger than the codes, so count each of their bytes as a value.
        n_values = part.codes.size + part.labels.nbytes + part.folds.nbytes
        return max(n_values, len(ids) * _VALUES_PER_BLOCK // _MAX_BLOCK_ROWS)

    def concat_parts(chunk: list[tuple[pa.Array, Block]]) -> pa.RecordBatch:
        ids, parts = zip(*chunk)
        # Clear the list so the parts don't stay in memory while their block is written.
        chunk.clear()
        block = Block(*map(np.hstack, zip(*parts)))
        id_list = pa.ListArray.from_arrays([0, len(block.lot)], pa.concat_arrays(ids))
        return block.as_row(ids=id_list)

    def build_blocks(batches: Batches) -> Batches:
        return map(
            concat_parts,
            chunk_by_size(map(encode_batch, batches), estimate_size, _VALUES_PER_BLOCK),
        )

    input_df = df.select(
        ID,
        "values",
        col("labels").cast("array<double>"),
        "folds",
        (col(pinned_col).eqNullSafe(True) if pinned_col else lit(False)).alias(
            "pinned"
        ),
        xxhash64(lit("bag"), ID).alias("lot"),
    )
    id_type = input_df.schema[ID].dataType.simpleString()
    schema = f"{BLOCK_SCHEMA}, ids array<{id_type}>"
    return input_df.mapInArrow(
        lambda batches: spool_batches(build_blocks(batches)), schema
    )


def read_blocks(batches: Batches, missing_bin: int) -> Iterator[Block]:
    """Deserialize a partition's blocks one at a time; `missing_bin` is their `missing_code`."""
    for batch in batches:
        for codes, *arrays in zip(*batch.select(Block._fields).columns):
            labels, folds, pinned, id_hashes, margins = (
                np.asarray(array.values) for array in arrays
            )
            codes = np.frombuffer(codes.as_buffer(), np.min_scalar_type(missing_bin))
            matrices = (
                flat.reshape(-1, len(id_hashes))
                for flat in (codes, labels, folds, margins)
            )
            codes, labels, folds, margins = matrices
            yield Block(codes, labels, folds, pinned, id_hashes, margins)
