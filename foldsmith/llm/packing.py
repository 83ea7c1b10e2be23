"""Bin-pack tokenized documents into fixed-length sequences, splitting only oversized documents.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired
greedily: the largest remaining piece with the largest that still fits. Smaller pieces are then
packed using best-fit decreasing. Pieces of equal length are interchangeable, so the plan is built
from the length histogram alone, one run of identical sequences at a time. Its size depends on the
capacity rather than the corpus size, and it is equivalent to a single global pass.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from foldsmith.llm.bpe import ENCODE_BATCH_BYTES, ByteBpe, replace_invalid_utf8
from foldsmith.llm.frames import DOC_ID, TEXT, broadcast_if_small, map_batches
from foldsmith.llm.texts import (
    Texts,
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
)
from foldsmith.operators.ranks import with_rank
from foldsmith.session import create_local_df
from foldsmith.storage import store

TOKEN_TYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """An assignment of equal-length pieces to sequences, from index `first_piece` of that length.

    Each of `n_sequences` consecutive sequences holds `per_sequence` pieces from `first_offset` on.
    """

    length: int
    first_piece: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Tokenize and pack documents by running `split_into_pieces`, then `assign_to_sequences`."""
    return assign_to_sequences(
        split_into_pieces(docs, tokenizer, capacity, separator), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Tokenize documents, append `separator`, and split into `(doc_id, piece, start, length, ids)`.

    Only documents longer than `capacity` are split, and every piece after the first is full. `ids`
    holds little-endian 32-bit token ids. Null or empty text yields only the separator. Rows with
    null or duplicate ids are treated like any other document. Other columns are ignored.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> list:
        ids, offsets = tokenizer.encode(Texts.of(batch[TEXT]))
        ids = np.insert(ids, offsets[1:], separator)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = counts_to_group_ids(n_pieces)
        piece_indices = positions_within_groups(n_pieces)
        ends = (
            doc_lengths[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        token_bytes = Texts(
            ids.astype(TOKEN_TYPE).tobytes(),
            counts_to_offsets(lengths) * TOKEN_TYPE.itemsize,
        )
        return [
            batch[DOC_ID].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            token_bytes.to_arrow(),
        ]

    docs = replace_invalid_utf8(docs.select(col(DOC_ID).alias(DOC_ID), TEXT))
    schema = (
        f"{DOC_ID} {docs.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_batches(docs, TEXT, schema, tokenize_and_split, ENCODE_BATCH_BYTES)


def assign_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a zero-based `sequence_id` and an `offset` to rows with `doc_id`, `piece` and `length`.

    Every sequence is filled contiguously from offset 0. Pieces of equal length are assigned in id
    order, and duplicate rows are placed separately. Other columns pass through, except that any
    existing `sequence_id` and `offset` are replaced. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_struct = struct("*").alias("row")
    materialized = store(
        pieces.select(row_struct, monotonically_increasing_id().alias("row_no"))
    )
    # Compute placements from a narrow projection to keep the token ids out of the sort.
    metadata = materialized.select("row_no", f"row.{DOC_ID}", "row.piece", "row.length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(metadata.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession, plan_sequences(length_counts, capacity), schema
    )
    ranked = with_rank(metadata, ["length"], [DOC_ID, "piece", "row_no"])
    assignments = store(
        ranked.join(broadcast(plan), "length")
        .withColumn("turn", expr("place - 1 - first_piece"))
        .filter("turn >= 0 and turn < n_sequences * per_sequence")
        .selectExpr(
            "row_no",
            "first_sequence + turn div per_sequence as sequence_id",
            "first_offset + turn % per_sequence * length as offset",
        )
    )
    assigned_pieces = materialized.join(broadcast_if_small(assignments), "row_no")
    return assigned_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, and its pieces' `doc_ids` and `offsets` in order."""
    pieces = sort_array(collect_list(struct("offset", DOC_ID, "ids"))).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"pieces.{DOC_ID} as doc_ids",
            "pieces.offset as offsets",
            "aggregate(pieces.ids, x'', (ids, more) -> concat(ids, more)) as ids",
        )
    )


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces from a histogram of piece lengths."""
    plan = _PackingPlan(length_counts, capacity)
    lengths = sorted(length for length, count in length_counts.items() if count)
    n_small = bisect_right(lengths, capacity // 3)
    plan.match_large(lengths[n_small:])
    for length in reversed(lengths[:n_small]):
        plan.fit_small(length)
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = length_counts
        self._left = dict(length_counts)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Allocate sequences for all pieces of the ascending `lengths`, in pairs where two fit."""
        while lengths := [length for length in lengths if self._left[length]]:
            largest = lengths[-1]
            n_remaining = self._left[lengths[-1]]
            candidates = lengths if n_remaining > 1 else lengths[:-1]
            n_fitting = bisect_right(candidates, self._capacity - largest)
            if not n_fitting:
                self._shelve(self._put(self._open(n_remaining), largest, 1))
            elif (best_fit := candidates[n_fitting - 1]) == largest:
                self._shelve(self._put(self._open(n_remaining // 2), largest, 2))
            else:
                run = self._put(
                    self._open(min(n_remaining, self._left[best_fit])), largest, 1
                )
                self._shelve(self._put(run, best_fit, 1))

    def fit_small(self, length: int) -> None:
        """Pack pieces of `length` by best fit, in bulk: a gap stays the best until no more fit."""
        while n_remaining := self._left[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self._open(max(n_remaining // (self._capacity // length), 1))
            per_sequence = min(run.gap // length, n_remaining)
            n_used = min(run.size, n_remaining // per_sequence)
            self._shelve(_SequenceRun(run.gap, run.first + n_used, run.size - n_used))
            self._shelve(self._put(run._replace(size=n_used), length, per_sequence))

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_piece = self._counts[length] - self._left[length]
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, first_piece, run.first, run.size, per_sequence, offset)
        )
        self._left[length] -= run.size * per_sequence
        return run._replace(gap=run.gap - length * per_sequence)

    def _shelve(self, run: _SequenceRun) -> None:
        if run.gap and run.size:
            insort(self._runs, run)
