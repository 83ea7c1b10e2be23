"""Tree construction for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples MinHash signature slots, 1 / similarity of them on average, and assigns each of
its documents to one child per sampled slot, keyed by the document's token in that slot. A pair at
the threshold therefore shares one child on average at any depth, while less similar documents
separate quickly. A node stops branching once it is small enough for all-pairs comparison.
Independent trees compensate for the probability that a pair is separated on every path.

Spark splits nodes that are too large for one task, at the cost of one shuffle per level. Each
remaining node is sent to a task as a subtree, where branching continues on a short sketch per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from foldsmith.llm.frames import (
    KEY,
    SIZE,
    broadcast_if_small,
    group_size,
    skew_aware_join,
    map_groups,
)
from foldsmith.llm.texts import GOLDEN_RATIO_64, Texts, mix64, run_offsets
from foldsmith.operators.components import local_connected_components
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import CheckpointStore

_SKETCH_BITS = 4
# Probability that a pair at the threshold matches in too few slots to become a candidate.
_SIGNATURE_MISS_PROBABILITY = 1e-6
# Comparisons per row in an oversized node, to check if it is a single connected component.
_NUM_PROBES = 4


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and search parameters for the similarity join.

    `recall` is the worst-case probability of finding a match. It applies to a pair exactly at the
    threshold whose nodes remain oversized down to `max_depth`. Most pairs need only one or two
    levels and are almost certain to be found.
    """

    similarity_percent: int = 80
    shingle_words: int = 5
    recall: float = 0.999
    n_slots: int = 128
    small_node: int = 256
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (50 <= self.similarity_percent <= 100 and 0 < self.recall <= 0.9999):
            raise ValueError(
                "the similarity must be 50 to 100 percent, the recall at most 0.9999"
            )
        if self.n_slots < 64 or self.n_slots % 64:
            raise ValueError("the number of slots must be a multiple of 64")

    @property
    def second_pick(self) -> float:
        """The probability that a node samples a second slot."""
        return 100 / self.similarity_percent - 1

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching slots for a candidate pair."""
        return int(
            np.cumsum(self._agreement_chances()).searchsorted(
                _SIGNATURE_MISS_PROBABILITY
            )
        )

    @property
    def n_trees(self) -> int:
        """The minimum tree count for `recall`, from the branching process's extinction probability."""
        match_counts = np.arange(self.min_agreement, self.n_slots + 1)
        p_extinct = np.zeros(len(match_counts))
        for _ in range(self.max_depth):
            p_path_miss = 1 - match_counts / self.n_slots * (1 - p_extinct)
            p_extinct = p_path_miss * (1 - self.second_pick * (1 - p_path_miss))
        match_pmf = self._agreement_chances()[match_counts]
        n_trees = 1
        while match_pmf @ (1 - p_extinct**n_trees) < self.recall:
            n_trees += 1
        return n_trees

    def _agreement_chances(self) -> np.ndarray:
        n, p = self.n_slots, self.similarity_percent / 100
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def compute_sketches(signatures: np.ndarray) -> pa.Array:
    """Pack the low bits of each signature token into a binary column of consecutive bit planes."""
    planes = [np.packbits(signatures >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
    packed = np.hstack(planes)
    return Texts(
        packed.tobytes(), np.arange(len(packed) + 1) * packed.shape[1]
    ).to_arrow()


def build_path_trees(
    signatures_df: DataFrame, settings: JoinSettings, checkpoints: CheckpointStore
) -> DataFrame:
    """Return the subtrees with at least two documents, as rows `(node, _key, size, pivot, depth)`.

    `signatures_df` has one `signature` per `_key`. A node's pivot is its minimum key. An oversized
    node also stops branching if all its documents are similar to the pivot, since no token would
    separate them.
    """
    roots = explode(sequence(lit(1), lit(settings.n_trees)))
    members_df = signatures_df.select(KEY, "signature", roots.alias("node"))
    members_df = members_df.withColumn("node", xxhash64("node", lit(settings.seed)))
    is_small = _fits_in_task(signatures_df)
    subtree_dfs = []
    for depth in range(1, settings.max_depth + 1):
        children_df = _branch(members_df, settings)
        sizes_df = children_df.groupBy("node").agg(
            count("*").alias("size"), F.min(KEY).alias("pivot")
        )
        nodes_df = checkpoints.store(
            sizes_df.filter("size > 1").withColumn("depth", lit(depth))
        )
        assigned_df = checkpoints.store(
            skew_aware_join(
                children_df, nodes_df.withColumn(SIZE, col("size")), ["node"]
            )
        )
        if depth == settings.max_depth or nodes_df.filter(~is_small).isEmpty():
            subtree_dfs.append(assigned_df)
            break
        oversized_df = broadcast_if_small(assigned_df.filter(~is_small))
        oversized_df = checkpoints.store(
            signatures_df.select(KEY, "signature").join(oversized_df, KEY)
        )
        node_flags_df = checkpoints.store(_flag_mixed_nodes(oversized_df, settings))
        flagged_df = skew_aware_join(oversized_df, node_flags_df, ["node"])
        subtree_dfs += [
            assigned_df.filter(is_small),
            flagged_df.filter("not is_mixed").select(assigned_df.columns),
        ]
        members_df = flagged_df.filter("is_mixed")
        if node_flags_df.filter("is_mixed").isEmpty():
            break
    return reduce(DataFrame.unionByName, subtree_dfs)


def find_candidate_edges(
    subtrees_df: DataFrame, signatures_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return edges `(a, b)` connecting all documents in a leaf with similar enough `sketch` values.

    A subtree produces fewer edges than it has documents, regardless of how many pairs match.
    """

    def find_batch_edges(batch: pa.RecordBatch, _: np.ndarray) -> list:
        keys, nodes, depths = (
            batch[name].to_numpy() for name in (KEY, "node", "depth")
        )
        search = _SubtreeSearch(
            Texts.of(batch["sketch"]).codes.reshape(len(keys), -1), settings
        )
        component_roots = search.run(nodes.view(np.uint64), depths)
        non_roots = np.flatnonzero(component_roots != np.arange(len(keys)))
        return [keys[non_roots], keys[component_roots[non_roots]]]

    is_small = _fits_in_task(subtrees_df)
    small_df = (
        subtrees_df.filter(is_small)
        .select("node", KEY, "depth")
        .join(signatures_df.select(KEY, "sketch"), KEY)
    )
    pivot_edges_df = subtrees_df.filter(~is_small).select(KEY, "pivot")
    return map_groups(
        small_df, ["node"], "sketch", "a long, b long", find_batch_edges, [KEY]
    ).union(pivot_edges_df)


def _fits_in_task(df: DataFrame) -> Column:
    return col("size") <= setting(df.sparkSession, HOT_GROUP_ROWS)


def _branch(members_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each document to its child nodes. The sampled slots depend only on the node id."""
    has_second_slot = pmod(xxhash64("node"), lit(1 << 30)) < settings.second_pick * (
        1 << 30
    )
    sample_no = explode(when(has_second_slot, lit([1, 2])).otherwise(lit([1])))
    slot = pmod(F.hash("node", "pick"), lit(settings.n_slots))
    child = xxhash64("node", "pick", get("signature", slot))
    return members_df.withColumn("pick", sample_no).select(child.alias("node"), KEY)


def _flag_mixed_nodes(members_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute `is_mixed` for each node: whether any of its documents is dissimilar to the pivot."""
    pivots_df = members_df.filter(f"{KEY} = pivot")
    pivots_df = pivots_df.selectExpr(
        "node", "signature as pivot_signature", f"size as {SIZE}"
    )
    n_matches = array_size(array_intersect("signature", "pivot_signature"))
    is_mixed = bool_or(n_matches < settings.min_agreement).alias("is_mixed")
    return (
        skew_aware_join(members_df, pivots_df, ["node"])
        .groupBy("node")
        .agg(is_mixed, group_size())
    )


class _SubtreeSearch:
    """Vectorized search of multiple subtrees. A row appears once for each node that contains it."""

    def __init__(self, sketches: np.ndarray, settings: JoinSettings):
        self._sketches = sketches
        self._settings = settings
        self._max_differences = settings.n_slots - settings.min_agreement
        self._first = np.arange(len(sketches))

    def run(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the first row index in each row's connected component, given rows sorted by node."""
        rows = np.arange(len(nodes))
        levels_left = self._settings.max_depth - depths
        while len(rows):
            sizes = np.diff(run_offsets(nodes))
            is_small = np.repeat(sizes <= self._settings.small_node, sizes)
            is_leaf = is_small | (levels_left[rows] == 0)
            self._compare(rows[is_leaf], nodes[is_leaf], len(rows))
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            self._compare(rows, nodes, _NUM_PROBES)
            is_component_boundary = (nodes[1:] == nodes[:-1]) & (
                np.diff(self._first[rows]) != 0
            )
            is_mixed = np.isin(nodes, nodes[1:][is_component_boundary])
            rows, nodes = self._branch(rows[is_mixed], nodes[is_mixed])
            levels_left = levels_left - 1
        return self._first

    def _branch(
        self, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        has_second_slot = mix64(nodes) < self._settings.second_pick * 2.0**64
        rows = np.concatenate([rows, rows[has_second_slot]])
        slot_hashes = mix64(
            np.concatenate(
                [nodes + GOLDEN_RATIO_64, nodes[has_second_slot] - GOLDEN_RATIO_64]
            )
        )
        slots = (slot_hashes % np.uint64(self._settings.n_slots)).astype(np.int64)
        planes = self._sketches.reshape(len(self._sketches), _SKETCH_BITS, -1)[
            rows, :, slots // 8
        ]
        tokens = (planes >> slots[:, None] % 8 & 1) @ (1 << np.arange(_SKETCH_BITS))
        children = mix64(slot_hashes + tokens.astype(np.uint64))
        order = children.argsort(kind="stable")
        return rows[order], children[order]

    def _compare(self, rows: np.ndarray, nodes: np.ndarray, max_distance: int) -> None:
        """Connect matching rows within each node that are at most `max_distance` positions apart."""
        offsets = run_offsets(nodes)
        packed_sketches = self._sketches.view(np.uint64)
        positions = np.arange(len(rows))
        ends = np.repeat(offsets[1:], np.diff(offsets))
        for distance in range(1, max_distance + 1):
            if not len(positions := positions[positions + distance < ends[positions]]):
                return
            pairs = rows[[positions, positions + distance]]
            pairs = pairs.compress(np.not_equal(*self._first[pairs]), axis=1)
            planes = np.bitwise_xor(*packed_sketches.take(pairs, axis=0)).T.copy()
            mismatches = np.bitwise_count(
                reduce(np.bitwise_or, np.split(planes, _SKETCH_BITS))
            )
            pairs = pairs.compress(
                mismatches.sum(axis=0) <= self._max_differences, axis=1
            )
            if pairs.size:
                self._first = local_connected_components(
                    len(self._first), *self._first[pairs]
                )[self._first]
