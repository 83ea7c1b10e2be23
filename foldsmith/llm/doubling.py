"""Prefix doubling (Manber and Myers, 1993) over a sparse set of suffixes, as rounds of Spark sorts.

Suffixes start at the block boundaries of a passage and are first ranked by their block's bytes.
Then, for offsets of 1, 2, 4, ... blocks, each is paired with the rank of the suffix at that offset,
and the pairs are sorted and reranked. A suffix is discarded as soon as it is unique (Dementiev et
al., 2008), and is finished once its rank covers the required match length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from foldsmith.llm.frames import KEY, broadcast_if_small, with_salt
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import CheckpointStore

# Composite key of a suffix: document, passage start offset, and block number within the passage.
SUFFIX_KEYS = [KEY, "origin", "block_no"]

_MAX_LEVELS = 64
_BLOCKS_PER_SALT = 1024


def find_duplicate_suffixes(
    suffixes_df: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Return the suffixes verified to share their first `goal` bytes with an earlier suffix.

    Besides its key, each suffix has a `start` offset in its document, a `seed` determined by those
    bytes, and a `head`: its leading bytes, extending a fixed length past the next suffix's start.

    There are no false positives, because ranks come from bytes rather than hashes. Some duplicates
    can be missed: a hot seed's suffixes are ranked in salted groups that each keep their own
    earliest suffix, and the last doubling can overshoot the end of a match.
    """
    # Give runs of consecutive suffixes the same salt, so their ties survive the rank pairing.
    block_range_hash = xxhash64(KEY, expr(f"block_no div {_BLOCKS_PER_SALT}"))
    salted_df = with_salt(
        suffixes_df,
        "seed",
        block_range_hash,
        setting(suffixes_df.sparkSession, HOT_GROUP_ROWS),
    )
    df = salted_df.withColumn("depth", octet_length("head"))
    sort_keys = ["seed", "salt", "head"]
    finished_df = None
    for level in count():
        tied_df = checkpoints.store(_rerank(df, sort_keys, level))
        matched_df = tied_df.filter("depth >= goal")
        active_df = tied_df.filter("depth < goal")
        finished_df = (
            matched_df if finished_df is None else finished_df.union(matched_df)
        )
        if active_df.isEmpty():
            return finished_df.filter("not is_earliest").select(SUFFIX_KEYS)
        df = _join_rank_at_offset(active_df, finished_df.union(active_df), 1 << level)
        sort_keys = ["rank", "next_rank"]


def _rerank(df: DataFrame, sort_keys: Sequence[str], level: int) -> DataFrame:
    """Sort the suffixes, drop unique ones, and rank the rest by their tie group's first position."""
    ordered_window = Window.partitionBy(*sort_keys).orderBy(*SUFFIX_KEYS)
    tie_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The total sort order keeps row ids stable across task retries. Levels never share a rank.
    row_id = monotonically_increasing_id() * _MAX_LEVELS + level
    return (
        df.repartition(*sort_keys)
        .sortWithinPartitions(*sort_keys, *SUFFIX_KEYS)
        .withColumn("place", row_id)
        .withColumns(
            {
                "rank": F.min("place").over(tie_window),
                "n_tied": F.count("*").over(tie_window),
            }
        )
        .filter("n_tied > 1")
        .selectExpr(
            *SUFFIX_KEYS,
            "start",
            "goal",
            "depth",
            "rank",
            "place = rank as is_earliest",
        )
    )


def _join_rank_at_offset(
    active_df: DataFrame, ranked_df: DataFrame, offset: int
) -> DataFrame:
    """Join the rank of the suffix `offset` blocks ahead, dropping unmatched suffixes as unique."""
    next_ranks_df = ranked_df.selectExpr(
        KEY,
        "origin",
        f"block_no - {offset} as block_no",
        "rank as next_rank",
        "start + depth as end",
    )
    active_df = broadcast_if_small(
        active_df.select(*SUFFIX_KEYS, "start", "goal", "rank")
    )
    return (
        active_df.join(next_ranks_df, SUFFIX_KEYS)
        .withColumn("depth", expr("end - start"))
        .drop("end")
    )
