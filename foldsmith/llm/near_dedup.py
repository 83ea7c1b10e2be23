"""Near-duplicate detection using connected components of documents with similar shingle sets.

Documents with identical sets are deduplicated first. Chosen-path trees then cluster the rest into
high-recall candidate groups, linking documents whose signature similarity comes near the threshold.
Each group's texts are shuffled together once and compared on their full sets to verify every edge.

No step enumerates all pairs in a group. A group too large for one task is partitioned into tiles,
which usually yield one large component; only documents outside it are then compared with the rest
of the group.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from foldsmith.functions.arrays import matrix_to_list_array
from foldsmith.llm.chosen_path import (
    JoinSettings,
    find_candidate_edges,
    build_path_trees,
    compute_sketches,
)
from foldsmith.llm.frames import (
    DOC_ID,
    KEY,
    SIZE,
    TEXT,
    add_columns,
    broadcast_if_small,
    group_size,
    skew_aware_join,
    map_groups,
    with_row_key,
)
from foldsmith.llm.shingles import ShingleSets
from foldsmith.llm.texts import Texts
from foldsmith.operators.components import connected_components
from foldsmith.storage import CheckpointStore

# A document's weight is its shingle count plus this overhead, which also caps documents per tile.
_DOCUMENT_WEIGHT = 1000
# One in N documents is replicated to a second tile to connect the tiles of a large group.
_GUEST_ODDS = 16
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), docs_per_tile: int = 600
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold in `settings`. `component_id` is the id of the first document in the connected
    component, and only that document is `kept`. A task compares at most about twice `docs_per_tile`
    documents, and fewer if they are long.

    Texts that are null, empty or without words have no shingles and no edges. Texts may be of any
    length. Null ids sort last. Rows with the same id are separate documents, so one copy of a
    duplicated row with words is kept. Other columns are ignored, and empty input gives empty
    output.
    """
    keyed_docs = with_row_key(docs.select(DOC_ID, TEXT))
    with CheckpointStore(docs.sparkSession) as checkpoints:
        signatures = checkpoints.store(_sign(keyed_docs, settings))
        duplicates = checkpoints.store(
            _find_duplicate_keys(
                keyed_docs, signatures, settings, docs_per_tile, checkpoints
            )
        )
        canonical_keys = broadcast_if_small(
            checkpoints.store(duplicates.groupBy("first").agg(group_size()))
        )
        canonical_ids = signatures.selectExpr(
            f"{KEY} as first", f"{DOC_ID} as first_id"
        ).join(canonical_keys, "first")
        id_mapping = checkpoints.store(
            skew_aware_join(duplicates, checkpoints.store(canonical_ids), ["first"])
        )
        result = signatures.join(
            broadcast_if_small(id_mapping), KEY, "left"
        ).selectExpr(
            DOC_ID,
            "n_shingles",
            f"if(first is null, {DOC_ID}, first_id) as component_id",
            "first is null as kept",
        )
        return checkpoints.store(result, lasting=True)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), docs_per_tile: int = 600
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    keyed_docs = with_row_key(docs)
    with CheckpointStore(docs.sparkSession) as checkpoints:
        signatures = checkpoints.store(_sign(keyed_docs, settings))
        duplicates = _find_duplicate_keys(
            keyed_docs, signatures, settings, docs_per_tile, checkpoints
        )
        duplicate_keys = checkpoints.store(duplicates.select(KEY), lasting=True)
    return keyed_docs.join(broadcast_if_small(duplicate_keys), KEY, "left_anti").drop(
        KEY
    )


def _find_duplicate_keys(
    docs: DataFrame,
    signatures: DataFrame,
    settings: JoinSettings,
    docs_per_tile: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return each duplicate's key with the key of its component's canonical document, `first`."""
    non_empty = signatures.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy(_DIGEST_COLUMNS).agg(
        F.min(KEY).alias("first"), group_size()
    )
    duplicate_groups = checkpoints.store(digest_groups.filter(col(SIZE) > 1))
    exact_duplicates = skew_aware_join(
        non_empty, duplicate_groups, _DIGEST_COLUMNS
    ).filter(f"{KEY} <> first")
    exact_duplicates = checkpoints.store(exact_duplicates.select(KEY, "first"))
    distinct = non_empty.join(
        broadcast_if_small(exact_duplicates.select(KEY)), KEY, "left_anti"
    )

    tree_nodes = build_path_trees(distinct, settings, checkpoints)
    candidates = connected_components(
        find_candidate_edges(tree_nodes, signatures, settings)
    )
    candidates = candidates.union(
        candidates.select("component", "component").distinct()
    ).toDF(KEY, "group")
    weights = signatures.selectExpr(KEY, f"n_shingles + {_DOCUMENT_WEIGHT} as weight")
    verifier = _CandidateVerifier(
        docs, settings, docs_per_tile * _DOCUMENT_WEIGHT, checkpoints
    )
    components = verifier.components(
        checkpoints.store(candidates.join(weights, KEY)), tree_nodes
    )

    key_mapping = duplicate_groups.drop(*_DIGEST_COLUMNS).join(
        components.toDF("first", "earlier"), "first", "left"
    )
    exact_duplicates = skew_aware_join(
        exact_duplicates, checkpoints.store(key_mapping), ["first"]
    )
    return exact_duplicates.selectExpr(KEY, "coalesce(earlier, first) as first").union(
        components
    )


def _sign(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def compute_signatures(column: pa.Array) -> list:
        sets = ShingleSets.of(Texts.of(column), settings.shingle_words)
        signatures = sets.signatures(settings.n_slots, settings.seed)
        return [
            sets.sizes,
            *sets.digests(),
            matrix_to_list_array(signatures),
            compute_sketches(signatures),
        ]

    schema = "n_shingles long, digest_a long, digest_b long, signature array<int>, sketch binary"
    return add_columns(docs, [TEXT], schema, compute_signatures, [KEY, DOC_ID])


class _CandidateVerifier:
    """Exact similarity checks in candidate groups of any size, given as `(group, _key, weight)`."""

    def __init__(
        self,
        docs: DataFrame,
        settings: JoinSettings,
        tile_weight: int,
        checkpoints: CheckpointStore,
    ):
        self._texts = docs.select(KEY, TEXT)
        self._settings = settings
        self._tile_weight = tile_weight
        self._steps = checkpoints

    def components(self, members: DataFrame, tree_nodes: DataFrame) -> DataFrame:
        """Return `(node, component)` from verified edges between members sharing a tree node."""
        n_tiles = self._n_parts(lit(True)).alias("n_tiles")
        group_sizes = members.groupBy("group").agg(n_tiles, group_size())
        large_groups = self._steps.store(group_sizes.filter("n_tiles > 1"))
        with_tile_counts = skew_aware_join(
            members, large_groups, ["group"], "left"
        ).fillna(1, ["n_tiles"])
        primary_tile, replica_tile = (
            pmod(xxhash64(KEY, lit(seed)), "n_tiles") for seed in (1, 2)
        )
        is_replicated = pmod(F.hash(KEY), lit(_GUEST_ODDS)) == 0
        tiles = array_distinct(
            array(
                primary_tile, when(is_replicated, replica_tile).otherwise(primary_tile)
            )
        )
        components = connected_components(self._links(with_tile_counts, tiles))
        if large_groups.isEmpty():
            return components
        tiled_members = with_tile_counts.filter("n_tiles > 1").drop("n_tiles")
        tiled_members = tiled_members.join(
            components.toDF(KEY, "component"), KEY, "left"
        )
        tiled_members = self._steps.store(
            tiled_members.withColumn("component", coalesce("component", KEY))
        )
        return self._settle_strays(tiled_members, tree_nodes, components)

    def _settle_strays(
        self, tiled_members: DataFrame, tree_nodes: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Compare outliers (members outside their group's main component) with the whole group."""
        unresolved = self._contested(tiled_members)
        if unresolved.isEmpty():
            return components
        # With many outliers, as in a long chain, grouping by tree node is cheaper.
        is_sparse = col("n_stray_parts") > self._settings.n_trees
        if not unresolved.filter(is_sparse).isEmpty():
            by_node = unresolved.filter(is_sparse).join(
                tree_nodes.select("node", KEY), KEY
            )
            by_node = by_node.withColumn("group", xxhash64("group", "node")).select(
                tiled_members.columns
            )
            by_node = self._contested(self._steps.store(by_node))
            unresolved = unresolved.filter(~is_sparse).unionByName(by_node)
        # Outlier buckets come first. A tile is a pair of buckets, at least one holding outliers.
        bucket_expr = (
            f"if(is_stray, pmod(xxhash64({KEY}), n_stray_parts), "
            f"n_stray_parts + pmod(xxhash64({KEY}), n_main_parts))"
        )
        n_buckets_expr = "n_stray_parts + if(is_stray, n_main_parts, 0)"
        other_buckets_expr = f"array_remove(sequence(0, {n_buckets_expr} - 1), part)"
        tiles_expr = (
            f"transform({other_buckets_expr}, other -> array_sort(array(part, other)))"
        )
        edges = self._links(
            unresolved.withColumn("part", expr(bucket_expr)), expr(tiles_expr)
        )
        return connected_components(edges.union(components))

    def _contested(self, members: DataFrame) -> DataFrame:
        """Return multi-component groups, with `is_stray` and the outlier and main bucket counts."""
        weight = F.sum("weight").alias("weight")
        component_weights = members.groupBy("group", "component").agg(
            weight, group_size()
        )
        main_component = when(
            count("*") > 1, F.max(struct("weight", "component"))["component"]
        )
        main_by_group = component_weights.groupBy("group").agg(
            main_component.alias("main"), F.sum(SIZE).alias(SIZE)
        )
        members = skew_aware_join(
            members, self._steps.store(main_by_group), ["group"]
        ).filter("main is not null")
        members = members.withColumn("is_stray", expr("component <> main"))
        bucket_counts = members.groupBy("group").agg(
            self._n_parts(col("is_stray")).alias("n_stray_parts"),
            self._n_parts(~col("is_stray")).alias("n_main_parts"),
            group_size(),
        )
        return skew_aware_join(members, self._steps.store(bucket_counts), ["group"])

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Shuffle texts to their `tiles`; return edges `(a, b)` spanning each tile's components."""
        settings = self._settings

        def find_verified_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> list:
            keys = batch[KEY].to_numpy()
            sets = ShingleSets.of(Texts.of(batch[TEXT]), settings.shingle_words)
            roots = np.concatenate(
                [
                    start
                    + sets.between(start, end).first_linked(settings.similarity_percent)
                    for start, end in pairwise(offsets)
                ]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(keys)))
            return [keys[non_roots], keys[roots[non_roots]]]

        assignments = members.select(KEY, "group", explode(tiles).alias("tile"))
        assignments = self._steps.store(
            assignments.select(KEY, xxhash64("group", "tile").alias("tile"))
        )
        texts = self._texts.join(broadcast_if_small(assignments), KEY)
        return self._steps.store(
            map_groups(texts, ["tile"], TEXT, "a long, b long", find_verified_edges)
        )

    def _n_parts(self, condition: Column) -> Column:
        """Count the buckets needed for members matching `condition`, at most one per member."""
        weight = F.sum(when(condition, least("weight", lit(self._tile_weight))))
        return ceil(weight / self._tile_weight)
