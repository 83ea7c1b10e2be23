"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Why merging chunk counts is correct: BPE merges only within words, and the word pattern has no
lookbehind, so two scans that start a word at the same byte agree from there on. Its lookahead is
bounded, so once a chunk is aligned, its words match the full document's up to that margin from the
chunk's end. The first chunk is aligned from its start. A word start shared by adjacent chunks
before the margin therefore aligns the later chunk too, and their counts can be merged there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    count,
    expr,
    lead,
    lit,
    octet_length,
    struct,
)

from foldsmith.llm.bpe import ENCODE_BATCH_BYTES, ByteBpe, replace_invalid_utf8
from foldsmith.llm.frames import (
    DOC_ID,
    KEY,
    TEXT,
    add_columns,
    group_to_list_array,
    broadcast_if_small,
    map_batches,
    with_row_key,
)
from foldsmith.llm.texts import (
    Texts,
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
    align_to_char_boundary,
)
from foldsmith.storage import CheckpointStore

_WIDENING_FACTOR = 8


def count_tokens(
    docs: DataFrame, bpe: ByteBpe, chunk_bytes: int = 1 << 16, overlap_bytes: int = 256
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes`, `n_tokens` and `n_chunks`.

    Texts longer than `chunk_bytes + overlap_bytes` are split into chunks. If adjacent chunks share
    no safe word start (e.g. inside a very long word), the document is retried with a larger
    overlap, falling back to a single chunk in the worst case.

    Null and empty texts have zero tokens, and invalid UTF-8 is counted as U+FFFD. Rows with a null
    or duplicate id are counted separately. Other columns are ignored, and empty input produces an
    empty DataFrame.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    docs = replace_invalid_utf8(with_row_key(docs.select(DOC_ID, TEXT)))
    needs_chunking = coalesce(octet_length(TEXT), lit(0)) > chunk_bytes + overlap_bytes
    counts = _count_unchunked(docs.filter(~needs_chunking), bpe)
    with CheckpointStore(docs.sparkSession) as checkpoints:
        pending = checkpoints.store(docs.filter(needs_chunking))
        while not pending.isEmpty():
            chunks = _split_into_chunks(
                pending, chunk_bytes, overlap_bytes
            ).repartition(KEY, "origin")
            merged = _merge_chunk_counts(_encode_chunks(chunks, bpe, overlap_bytes))
            results = checkpoints.store(
                pending.select(KEY, DOC_ID).join(merged, KEY), lasting=True
            )
            counts = counts.unionByName(
                results.filter("aligned").select(counts.columns)
            )
            failed = results.filter("not aligned").select(KEY)
            pending = checkpoints.store(
                pending.join(broadcast_if_small(failed), KEY, "left_semi")
            )
            overlap_bytes *= _WIDENING_FACTOR
            chunk_bytes = max(chunk_bytes, overlap_bytes)
    return counts


def _count_unchunked(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    def count_batch(column: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(column)
        return [
            texts.lengths,
            np.diff(bpe.encode(texts)[1]),
            np.ones(len(texts), np.int64),
        ]

    schema = "n_bytes long, n_tokens long, n_chunks long"
    return add_columns(docs, [TEXT], schema, count_batch, [DOC_ID], ENCODE_BATCH_BYTES)


def _split_into_chunks(
    docs: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split texts into overlapping chunks at character boundaries; `origin` is the byte offset."""

    def chunk_batch(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch[TEXT])
        n_chunks = np.maximum(-((overlap_bytes - texts.lengths) // chunk_bytes), 1)
        doc_idx = counts_to_group_ids(n_chunks)
        starts = (
            texts.offsets[doc_idx] + positions_within_groups(n_chunks) * chunk_bytes
        )
        ends = np.minimum(
            starts + chunk_bytes + overlap_bytes, texts.offsets[doc_idx + 1]
        )
        starts, ends = (
            align_to_char_boundary(texts.codes, bounds, -1) for bounds in (starts, ends)
        )
        contents = texts.spans(starts, ends - starts).to_arrow()
        return [batch[KEY].take(doc_idx), starts - texts.offsets[doc_idx], contents]

    schema = f"{KEY} long, origin long, content binary"
    return map_batches(docs.select(KEY, TEXT), TEXT, schema, chunk_batch)


def _encode_chunks(chunks: DataFrame, bpe: ByteBpe, overlap_bytes: int) -> DataFrame:
    """Count each chunk's tokens and list the safe word starts and token offsets at both ends."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch["content"])
        origins = batch["origin"].to_numpy()
        words, token_ids = bpe.encode_words(texts)
        token_offsets = token_ids.offsets.to_numpy().astype(np.int64)
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:]

        def find_word_starts(low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
            first_idx = words.starts.searchsorted(np.maximum(low, starts))
            counts = np.maximum(
                words.starts.searchsorted(np.minimum(high, ends)) - first_idx, 0
            )
            chunk_idx = counts_to_group_ids(counts)
            offsets = counts_to_offsets(counts)
            word_idx = first_idx[chunk_idx] + positions_within_groups(counts)
            return [
                group_to_list_array(
                    words.starts[word_idx] + (origins - starts)[chunk_idx], offsets
                ),
                group_to_list_array(
                    token_offsets[word_idx] - token_offsets[words.offsets[chunk_idx]],
                    offsets,
                ),
            ]

        head = find_word_starts(starts, starts + overlap_bytes)
        tail = find_word_starts(ends - overlap_bytes, ends - bpe.splitter.lookahead)
        n_tokens = np.diff(token_offsets[words.offsets])
        return [batch[KEY], origins, origins + texts.lengths, n_tokens, *head, *tail]

    schema = (
        f"{KEY} long, origin long, end long, n_tokens long, head_starts array<long>, "
        "head_tokens array<long>, tail_starts array<long>, tail_tokens array<long>"
    )
    return map_batches(chunks, "content", schema, encode_batch, ENCODE_BATCH_BYTES)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Merge each document's chunk counts at the first word start shared by adjacent chunks."""
    window = Window.partitionBy(KEY).orderBy("origin", "end")
    pairs = chunks.withColumn(
        "next", lead(struct("head_starts", "head_tokens")).over(window)
    )
    pairs = pairs.withColumn(
        "at", array_min(array_intersect("tail_starts", "next.head_starts"))
    )

    def tokens_before(side: str) -> str:
        return f"get({side}_tokens, cast(array_position({side}_starts, at) as int) - 1)"

    net_tokens = f"if(next is null, n_tokens, {tokens_before('tail')} - {tokens_before('next.head')})"
    return pairs.groupBy(KEY).agg(
        F.max("end").alias("n_bytes"),
        F.sum(expr(net_tokens)).alias("n_tokens"),
        count("*").alias("n_chunks"),
        expr("every(next is null or at is not null) as aligned"),
    )
