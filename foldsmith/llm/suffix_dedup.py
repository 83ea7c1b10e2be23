"""Exact substring deduplication (Lee et al., 2022): remove long strings seen earlier in the corpus.

Sorting one suffix per byte would shuffle a hundred times the corpus size. Instead, suffixes start
only at the content-defined blocks from `windows`, which splits identical text identically:

1. A block with a unique seed contains no duplicate. The remaining blocks form candidate passages.
2. Prefix doubling ranks the passages' suffixes. If a suffix matches an earlier one through the end
   of its block's last window, all of those windows are duplicates. This resolves the interior of
   every duplicate span.
3. The remaining blocks (first occurrences and the ends of duplicate spans) are grouped by seed and
   compared window by window to find the exact boundaries of each span.

Hashes only select candidates for comparison. Removal always requires a byte-for-byte match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    xxhash64,
)

from foldsmith.llm.doubling import SUFFIX_KEYS, find_duplicate_suffixes
from foldsmith.llm.frames import (
    KEY,
    TEXT,
    add_columns,
    group_to_list_array,
    map_groups,
    map_batches,
    with_row_key,
    with_salt,
)
from foldsmith.llm.texts import (
    Texts,
    counts_to_offsets,
    counts_to_group_ids,
    positions_within_groups,
    run_offsets,
    segment_sums,
    align_to_char_boundary,
)
from foldsmith.llm.windows import Blocks, split_into_blocks, flag_duplicate_windows
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import CheckpointStore

# A passage is a slice of a document: `content` starts at byte offset `origin`.
_PASSAGE_SCHEMA = f"{KEY} long, origin int, content binary"
# Each block expands to dozens of windows in task memory, so block groups need a lower row limit.
_BLOCK_WEIGHT = 8
_NARROWING_FACTOR = 6


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every byte in a substring of length `min_bytes` that also starts at an earlier offset.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document.
    Substrings may overlap, never span documents, and are matched against the original input. Adds
    `n_bytes`, `removed` (maximal removed spans as `(start, end)` UTF-8 byte offsets) and
    `kept_bytes` (the remaining content). With `whole_characters`, a character is removed only if
    all of its bytes are duplicates, so the output stays valid UTF-8.

    Null texts are treated as empty, and texts may be of any length. Null ids sort last. Rows that
    share an id are separate documents in a deterministic order, so one copy of a duplicate row
    keeps its text. Empty input gives empty output. Columns in `keep` (default: all) pass through,
    unless an added column has the same name.
    """
    if min_bytes < 1:
        raise ValueError("a repeat must be at least one byte long")
    keyed_docs = with_row_key(docs.drop("_repeats"))
    keep = keyed_docs.drop(KEY).columns if keep is None else keep
    full_passages = keyed_docs.selectExpr(
        KEY, "0 as origin", f"cast({TEXT} as binary) as content"
    )
    seed_bytes = -(-min_bytes // 3)
    with CheckpointStore(docs.sparkSession) as checkpoints:
        passages = checkpoints.store(
            _find_candidate_passages(full_passages, min_bytes, seed_bytes, checkpoints)
        )
        duplicate_suffixes = find_duplicate_suffixes(
            _build_suffixes(passages, min_bytes, seed_bytes), checkpoints
        )
        blocks = checkpoints.store(
            _blocks(
                _with_block_bitmaps(passages, duplicate_suffixes), min_bytes, seed_bytes
            )
        )
        duplicate_spans = reduce(
            DataFrame.union,
            _find_duplicate_spans(blocks, min_bytes, seed_bytes, checkpoints),
        )
        spans_agg = flatten(collect_list(array("origin", "end"))).alias("_repeats")
        spans_by_doc = checkpoints.store(
            duplicate_spans.groupBy(KEY).agg(spans_agg), lasting=True
        )

    def deduplicate_batch(column: pa.Array, span_lists: pa.Array) -> list:
        return _remove_spans(Texts.of(column), span_lists, whole_characters)

    schema = (
        "n_bytes long, removed array<struct<start: int, end: int>>, kept_bytes binary"
    )
    docs_with_spans = keyed_docs.join(spans_by_doc.hint("merge"), KEY, "left")
    return add_columns(
        docs_with_spans, [TEXT, "_repeats"], schema, deduplicate_batch, keep
    )


def _find_candidate_passages(
    full_passages: DataFrame, width: int, seed_bytes: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Return the passages that remain after dropping blocks with a unique seed."""

    def extract_seeds(batch: pa.RecordBatch) -> list:
        _, blocks, block_indices = _split_passages(batch, width, seed_bytes)
        return [blocks.seeds, batch[KEY].take(blocks.owners), block_indices]

    def extract_passages(batch: pa.RecordBatch) -> list:
        texts, blocks, _ = _split_passages(batch, width, seed_bytes)
        runs = _merge_adjacent_blocks(blocks.take(~_is_in_bitmap(batch, blocks)))
        return [
            *_locate_blocks(batch, texts, runs),
            _extract_block_contents(texts, runs, width),
        ]

    seeds = map_batches(
        full_passages, "content", f"seed long, {KEY} long, block_no int", extract_seeds
    )
    unique_blocks = (
        seeds.groupBy("seed")
        .agg(
            count("*").alias("n"),
            F.min(KEY).alias(KEY),
            F.min("block_no").alias("block_no"),
        )
        .filter("n = 1")
        .withColumn("origin", lit(0))
    )
    with_bitmaps = full_passages.join(
        checkpoints.store(_build_block_bitmaps(unique_blocks)).hint("merge"),
        [KEY, "origin"],
        "left",
    )
    return map_batches(with_bitmaps, "content", _PASSAGE_SCHEMA, extract_passages)


def _build_suffixes(passages: DataFrame, width: int, seed_bytes: int) -> DataFrame:
    """Build one suffix per block; `goal` is the match length needed to cover its last window."""

    def extract_suffixes(batch: pa.RecordBatch) -> list:
        texts, blocks, block_indices = _split_passages(batch, width, seed_bytes)
        return [
            *_locate_blocks(batch, texts, blocks),
            batch["origin"].take(blocks.owners),
            block_indices,
            blocks.n_windows + width - 1,
            blocks.seeds,
            _extract_block_contents(texts, blocks, seed_bytes),
        ]

    schema = f"{KEY} long, start int, origin int, block_no int, goal int, seed long, head binary"
    return map_batches(passages, "content", schema, extract_suffixes)


def _blocks(passages: DataFrame, width: int, seed_bytes: int) -> DataFrame:
    """Return each block as a passage with its `seed`.

    Runs of blocks flagged in the bitmap become duplicate spans, with null `content` and `seed`.
    """

    def extract_blocks(batch: pa.RecordBatch) -> list:
        texts, blocks, _ = _split_passages(batch, width, seed_bytes)
        is_duplicate = _is_in_bitmap(batch, blocks)
        return _build_result_rows(
            batch,
            texts,
            _merge_adjacent_blocks(blocks.take(is_duplicate)),
            blocks.take(~is_duplicate),
            width,
        )

    return map_batches(
        passages, "content", f"{_PASSAGE_SCHEMA}, end int, seed long", extract_blocks
    )


def _find_duplicate_spans(
    blocks: DataFrame, width: int, seed_bytes: int, checkpoints: CheckpointStore
) -> Iterator[DataFrame]:
    """Yield `(key, origin, end)` DataFrames: known duplicates, then those from window comparison.

    Hot seeds are salted, and their blocks are compared within each salt group. Windows with no
    earlier match in their group are split again for the next pass, using longer seeds that fewer
    distinct windows share.
    """
    max_group_rows = max(
        setting(blocks.sparkSession, HOT_GROUP_ROWS) // _BLOCK_WEIGHT, 8
    )
    yield blocks.filter("seed is null").select(KEY, "origin", "end")
    while True:
        salted = with_salt(
            blocks.filter("seed is not null"),
            "seed",
            xxhash64(KEY, "end"),
            max_group_rows,
        )
        results = checkpoints.store(_compare_windows(salted, width))
        yield results.filter("seed is null").select(KEY, "origin", "end")
        unresolved = results.filter("seed is not null").select(KEY, "origin", "content")
        if unresolved.isEmpty():
            return
        seed_bytes = width - (width - seed_bytes) // _NARROWING_FACTOR
        blocks = _blocks(unresolved, width, seed_bytes)


def _compare_windows(blocks: DataFrame, width: int) -> DataFrame:
    def compare_batch(batch: pa.RecordBatch, group_offsets: np.ndarray) -> list:
        group_sizes = np.diff(group_offsets)
        batch = batch.filter(
            np.repeat(group_sizes > 1, group_sizes) | (batch["salt"].to_numpy() >= 0)
        )
        batch = batch.sort_by([(KEY, "ascending"), ("origin", "ascending")])
        texts = Texts.of(batch["content"])
        window_counts = texts.lengths - width + 1
        text_ids = counts_to_group_ids(window_counts)
        starts = texts.offsets[text_ids] + positions_within_groups(window_counts)
        is_duplicate = flag_duplicate_windows(texts, starts, width)
        boundaries = run_offsets(text_ids, is_duplicate)
        run_starts = boundaries[:-1]
        text_ids = text_ids[boundaries[:-1]]
        runs = Blocks(
            text_ids,
            starts[run_starts],
            np.diff(boundaries),
            batch["seed"].to_numpy()[text_ids],
        )
        is_unresolved = ~is_duplicate[run_starts] & (
            batch["salt"].to_numpy()[text_ids] >= 0
        )
        return _build_result_rows(
            batch,
            texts,
            runs.take(is_duplicate[run_starts]),
            runs.take(is_unresolved),
            width,
        )

    schema = f"{_PASSAGE_SCHEMA}, end int, seed long"
    return map_groups(
        blocks.drop("end"), ["seed", "salt"], "content", schema, compare_batch
    )


def _build_block_bitmaps(blocks: DataFrame) -> DataFrame:
    """Build `listed`, a sparse block bitmap per passage, as flat (index, 64-bit word) pairs."""
    bitmap_words = blocks.groupBy(
        KEY, "origin", expr("block_no div 64 as word_no")
    ).agg(expr("bit_or(shiftleft(1L, block_no % 64)) as bits"))
    bitmap = flatten(collect_list(array("word_no", "bits"))).alias("listed")
    return bitmap_words.groupBy(KEY, "origin").agg(bitmap)


def _with_block_bitmaps(passages: DataFrame, blocks: DataFrame) -> DataFrame:
    return passages.join(
        _build_block_bitmaps(blocks.select(SUFFIX_KEYS)).hint("merge"),
        [KEY, "origin"],
        "left",
    )


def _is_in_bitmap(batch: pa.RecordBatch, blocks: Blocks) -> np.ndarray:
    """Return whether each block is set in its passage's bitmap; all false without bitmaps."""
    is_set = np.zeros(len(blocks.owners), bool)
    if "listed" in batch.schema.names:
        text_ids, word_indices, bits = _unpack_pairs(batch["listed"])
        set_bits = np.flatnonzero(
            np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
        )
        base_indices = blocks.owners.searchsorted(text_ids) + 64 * word_indices
        is_set[base_indices[set_bits // 64] + set_bits % 64] = True
    return is_set


def _unpack_pairs(pair_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack lists of flattened pairs into row indices, first values and second values."""
    row_indices = counts_to_group_ids(
        pc.list_value_length(pair_lists).fill_null(0).to_numpy() // 2
    )
    return row_indices, *pair_lists.flatten().to_numpy().reshape(-1, 2).T


def _split_passages(
    batch: pa.RecordBatch, width: int, seed_bytes: int
) -> tuple[Texts, Blocks, np.ndarray]:
    """Return a batch's passages, their blocks, and each block's index within its passage."""
    texts = Texts.of(batch["content"])
    blocks = split_into_blocks(texts, width, seed_bytes)
    return (
        texts,
        blocks,
        positions_within_groups(np.bincount(blocks.owners, minlength=len(texts))),
    )


def _merge_adjacent_blocks(blocks: Blocks) -> Blocks:
    """Merge each run of adjacent blocks into a single block."""
    window_offsets = counts_to_offsets(blocks.n_windows)
    boundaries = run_offsets(blocks.owners, blocks.starts - window_offsets[:-1])
    return blocks.take(boundaries[:-1])._replace(
        n_windows=np.diff(window_offsets[boundaries])
    )


def _locate_blocks(
    batch: pa.RecordBatch, texts: Texts, blocks: Blocks
) -> tuple[pa.Array, np.ndarray]:
    """Return each block's document key and its starting byte offset in that document."""
    shifts = batch["origin"].to_numpy() - texts.offsets[:-1]
    return batch[KEY].take(blocks.owners), blocks.starts + shifts[blocks.owners]


def _extract_block_contents(texts: Texts, blocks: Blocks, width: int) -> pa.Array:
    return texts.spans(blocks.starts, blocks.n_windows + width - 1).to_arrow()


def _build_result_rows(
    batch: pa.RecordBatch,
    texts: Texts,
    duplicates: Blocks,
    unresolved: Blocks,
    width: int,
) -> list:
    """Build rows for duplicate spans (null content and seed), followed by unresolved blocks."""
    all_blocks = Blocks(*map(np.concatenate, zip(duplicates, unresolved)))
    keys, origins = _locate_blocks(batch, texts, all_blocks)
    contents, seeds = (
        pa.concat_arrays([pa.nulls(len(duplicates.owners), values.type), values])
        for values in (
            _extract_block_contents(texts, unresolved, width),
            pa.array(unresolved.seeds),
        )
    )
    return [keys, origins, contents, origins + all_blocks.n_windows + width - 1, seeds]


def _remove_spans(texts: Texts, span_lists: pa.Array, whole_characters: bool) -> list:
    """Return each text's original length, its merged spans, and the bytes outside those spans."""
    text_ids, starts, ends = _unpack_pairs(span_lists)
    starts, ends = starts + texts.offsets[text_ids], ends + texts.offsets[text_ids]
    order = starts.argsort()
    text_ids, starts, max_ends = (
        text_ids[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    span_group_ids = np.cumsum(starts > np.append(0, max_ends)[:-1])
    boundaries = run_offsets(text_ids, span_group_ids)
    text_ids, starts, ends = (
        text_ids[boundaries[:-1]],
        starts[boundaries[:-1]],
        max_ends[boundaries[1:] - 1],
    )
    if whole_characters:
        starts = align_to_char_boundary(texts.codes, starts, 1)
        ends = align_to_char_boundary(texts.codes, ends, -1)
        text_ids, starts, ends = (
            column[starts < ends] for column in (text_ids, starts, ends)
        )

    offsets = text_ids.searchsorted(np.arange(len(texts) + 1))
    span_bounds = [
        (positions - texts.offsets[text_ids]).astype(np.int32)
        for positions in (starts, ends)
    ]
    removed_spans = group_to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]), offsets
    )
    retained_starts = np.append(0, ends)
    retained_spans = texts.spans(
        retained_starts, np.append(starts, len(texts.data)) - retained_starts
    )
    deduplicated = Texts(
        retained_spans.data,
        counts_to_offsets(texts.lengths - segment_sums(ends - starts, offsets)),
    )
    return [texts.lengths, removed_spans, deduplicated.to_arrow()]
