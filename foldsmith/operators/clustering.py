"""Exact density clustering (DBSCAN; Ester et al., 1996) without an all-pairs comparison.

Space is partitioned into grid cells, and each point is replicated to every cell within `eps` of it,
so a point's own cell contains all its neighbours. Cells too sparse to hold a core point are
skipped. The rest are clustered in bounded blocks, and the results merged via connected components.

A block yields *edges*: rows `(point, name, is_core)`, recording that the point is a neighbour of a
core point connected to the core point `name`, and whether it is known to be core itself. Edges
found in any subset of the points are globally valid, so an oversized cell can be split into blocks.
Points that end up in the cell's largest cluster are resolved, and only the rest are compared with
the whole cell. Large groups of duplicates or near-duplicates therefore take linear time. Oversized
cells whose spread the grid did not capture are first subdivided by a grid fitted to their points.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zip_with,
)

from foldsmith.functions.arrays import to_matrix
from foldsmith.functions.columns import unit_hash
from foldsmith.layout import ID
from foldsmith.operators.components import connected_components
from foldsmith.operators.grid import fit_grid
from foldsmith.operators.skew import join_lookup
from foldsmith.storage import materialize

NOISE = "-1"

_EVIDENCE_SCHEMA = "point string, name string, is_core boolean"
# Fan-in of an oversized cell's block tree; each block replicates some points to its parent.
_BLOCK_FAN_IN = 16
# Floating-point tolerances for grid assignment and for distance comparison.
_GRID_MARGIN = 1e-4
_ROUNDING_MARGIN = 1e-9
# Subdivide oversized cells up to this many times, as long as at most this fraction of their point
# pairs would still share a cell.
_MAX_RESPLITS = 4
_WORTHWHILE_MEETING = 0.25


def dbscan(
    points: DataFrame,
    coordinates: str,
    eps: float = 0.3,
    min_samples: int = 10,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster the points, replacing the array column `coordinates` with `cluster` and `is_core`.

    Points within Euclidean distance `eps` are neighbours. A core point has at least `min_samples`
    neighbours, including itself. Each cluster is labelled with its smallest core id. A non-core
    point takes the smallest label among its core neighbours, or `NOISE` if it has none.
    Coordinates must be finite. `points` is read several times, so it should be materialized.
    """
    if eps <= 0:
        raise ValueError("eps must be positive")
    coords_df = points.select(col(ID).alias("point"), col(coordinates).alias("at"))
    assignments = _assign_to_dense_cells(coords_df, eps, min_samples, block_rows)
    edges = materialize(
        _replicate_to_parent_blocks(assignments)
        .groupBy("cell", "block")
        .applyInArrow(
            lambda block: _cluster_block(block, eps, min_samples), _EVIDENCE_SCHEMA
        )
    )
    labels = _resolve_clusters(edges)
    oversized = assignments.filter("n_blocks > 1")
    if not oversized.isEmpty():
        new_edges = _compare_unresolved_points(
            oversized, materialize(labels), eps, min_samples, block_rows
        )
        labels = _resolve_clusters(materialize(edges.unionByName(new_edges)))
    return (
        points.drop(coordinates)
        .join(labels.withColumnRenamed("point", ID), ID, "left")
        .fillna({"cluster": NOISE, "is_core": False})
    )


def dbscan_summary(labels: DataFrame) -> DataFrame:
    """Return `n_core`, `n_non_core` and the overall `n_clusters` per `cluster`, including noise."""
    sizes = materialize(
        labels.groupBy("cluster").agg(
            count_if("is_core").alias("n_core"),
            count_if(~col("is_core")).alias("n_non_core"),
        )
    )
    n_clusters = sizes.filter(col("cluster") != NOISE).count()
    return sizes.withColumn("n_clusters", lit(n_clusters).cast("bigint"))


def _assign_to_dense_cells(
    points: DataFrame, eps: float, min_samples: int, block_rows: int
) -> DataFrame:
    """Assign each point to a `block` in every `cell` within `eps` that could hold a core point."""
    radius = eps * (1 + _GRID_MARGIN)
    cells = explode(fit_grid(points, "at", eps).cells_within("at", radius))
    assignments = _keep_dense(points.withColumn("cell", cells), min_samples, block_rows)
    completed = []
    while (
        len(completed) < _MAX_RESPLITS
        and not (oversized := assignments.filter("n_blocks > 1")).isEmpty()
    ):
        # Centre each oversized cell on one of its own points so that one grid fits them all.
        anchors = oversized.groupBy("cell").agg(min_by("at", "point").alias("anchor"))
        centred = join_lookup(oversized, anchors, ["cell"])
        centred = centred.withColumn(
            "apart", zip_with("at", "anchor", lambda x, y: x - y)
        )
        subgrid = fit_grid(centred, "apart", eps)
        if subgrid.meeting > _WORTHWHILE_MEETING:
            break
        completed.append(assignments.filter("n_blocks = 1"))
        subdivided = centred.withColumn(
            "inner", explode(subgrid.cells_within("apart", radius))
        )
        subdivided = subdivided.select(
            "point", "at", xxhash64("cell", "inner").alias("cell")
        )
        assignments = _keep_dense(subdivided, min_samples, block_rows)
    return reduce(DataFrame.unionByName, completed, assignments)


def _keep_dense(visits: DataFrame, min_samples: int, block_rows: int) -> DataFrame:
    dense_cells = (
        visits.groupBy("cell")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_samples)
        .select("cell", ceil(col("n") / block_rows).alias("n_blocks"))
    )
    block = floor(unit_hash("point", "block") * col("n_blocks"))
    dense_assignments = join_lookup(visits, dense_cells, ["cell"], "inner")
    return materialize(dense_assignments.withColumn("block", block))


def _replicate_to_parent_blocks(visits: DataFrame) -> DataFrame:
    """Replicate a sample of each block to its parent so that clusters connect across blocks."""
    is_replicated = (col("block") > 0) & (
        unit_hash("point", "lent") < 1 / _BLOCK_FAN_IN
    )
    parent = when(is_replicated, floor((col("block") - 1) / _BLOCK_FAN_IN))
    return visits.withColumn("block", explode(array_compact(array("block", parent))))


def _resolve_clusters(edges: DataFrame) -> DataFrame:
    """Return `cluster` and `is_core` for each `point` in `edges`."""
    point_window = Window.partitionBy("point")
    core_edges = edges.select(
        col("name").alias("a"),
        F.min("name").over(point_window).alias("b"),
        F.max("is_core").over(point_window).alias("is_core"),
    ).filter("is_core")
    components = connected_components(core_edges).withColumnRenamed("node", "name")
    return (
        join_lookup(edges, components, ["name"])
        .groupBy("point")
        .agg(
            F.min(coalesce("component", "name")).alias("cluster"),
            F.max("is_core").alias("is_core"),
        )
    )


def _compare_unresolved_points(
    oversized: DataFrame,
    labels: DataFrame,
    eps: float,
    min_samples: int,
    block_rows: int,
) -> DataFrame:
    """Find missed cross-block edges by comparing unresolved points with every block in their cell.

    `name` is the cluster label for a known core point, and the point's own id otherwise.
    """
    core_labels = labels.filter("is_core").select("point", "cluster")
    members = materialize(
        oversized.join(core_labels, "point", "left").withColumn(
            "name", coalesce("cluster", "point")
        )
    )
    largest = F.max(when(isnotnull("cluster"), struct("count", "cluster")))
    n_unresolved = F.sum("count") - coalesce(largest["count"], lit(0))
    unresolved_cells = (
        members.groupBy("cell", "cluster")
        .count()
        .groupBy("cell")
        .agg(
            largest["cluster"].alias("main"),
            ceil(n_unresolved / block_rows).alias("n_parties"),
        )
        .filter("n_parties > 0")
    )
    cell_members = join_lookup(members, unresolved_cells, ["cell"], "inner")
    queries = (
        cell_members.filter("cluster is null or cluster <> main")
        .withColumn("party", floor(unit_hash("point", "party") * col("n_parties")))
        .selectExpr(
            "cell",
            "party",
            "explode(sequence(0, n_blocks - 1)) as block",
            "point",
            "at",
        )
    )
    candidates = cell_members.selectExpr(
        "cell as host_cell",
        "explode(sequence(0, n_parties - 1)) as party",
        "block",
        "at as host_at",
        "name",
        "cluster is not null as name_is_core",
    )
    neighbour_counts = materialize(
        queries.groupBy("cell", "party", "block")
        .cogroup(candidates.groupBy("host_cell", "party", "block"))
        .applyInArrow(
            lambda left, right: _count_neighbours(left, right, eps),
            "cell long, point string, name string, name_is_core boolean, n long",
        )
        .groupBy("cell", "point", "name", "name_is_core")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "is_core",
            F.sum("n").over(Window.partitionBy("cell", "point")) >= min_samples,
        )
    )
    known_core_edges = neighbour_counts.filter("name_is_core").select(
        "point", "name", "is_core"
    )
    new_core_edges = neighbour_counts.filter("is_core and not name_is_core").selectExpr(
        "name as point", "point as name", "name = point as is_core"
    )
    self_edges = neighbour_counts.filter("is_core").selectExpr(
        "point", "point as name", "is_core"
    )
    return known_core_edges.union(new_core_edges).union(self_edges).distinct()


def _cluster_block(block: pa.Table, eps: float, min_samples: int) -> pa.Table:
    """Run DBSCAN locally on one block and return its edges."""
    block = block.sort_by("point")
    coords = to_matrix(block["at"])
    adjacency = _neighbour_mask(coords, coords, eps)
    is_core = adjacency.sum(axis=1) >= min_samples
    unvisited = is_core.copy()
    members, roots = [], []
    while unvisited.any():
        root = unvisited.argmax()
        reached = adjacency[root].copy()
        while (frontier := reached & unvisited).any():
            unvisited &= ~frontier
            reached |= adjacency[frontier].any(axis=0)
        members.extend(np.flatnonzero(reached))
        roots.extend([root] * reached.sum())
    members = np.array(members, int)
    roots = np.array(roots, int)
    ids = block["point"]
    return pa.table(
        {
            "point": ids.take(members),
            "name": ids.take(roots),
            "is_core": is_core[members],
        }
    )


def _count_neighbours(queries: pa.Table, candidates: pa.Table, eps: float) -> pa.Table:
    """Count each query point's neighbours among the candidates, grouped by candidate `name`."""
    candidates = candidates.sort_by("name")
    group_starts = np.unique(candidates["name"].to_numpy(), return_index=True)[1]
    counts = np.zeros((0, 0), np.int64)
    if queries.num_rows and candidates.num_rows:
        adjacency = _neighbour_mask(
            to_matrix(queries["at"]), to_matrix(candidates["host_at"]), eps
        )
        counts = np.add.reduceat(adjacency, group_starts, axis=1, dtype=np.int64)
    query_idx, group_idx = np.nonzero(counts)
    return pa.table(
        {
            "cell": queries["cell"].take(query_idx),
            "point": queries["point"].take(query_idx),
            "name": candidates["name"].take(group_starts[group_idx]),
            "name_is_core": candidates["name_is_core"].take(group_starts[group_idx]),
            "n": counts[query_idx, group_idx],
        }
    )


def _neighbour_mask(left: np.ndarray, right: np.ndarray, eps: float) -> np.ndarray:
    """Flag pairs within `eps` using a matrix product, rechecking borderline distances directly."""
    a, b = left - left[0], right - left[0]
    squared_norms = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1)
    excess = squared_norms - 2 * a @ b.T - eps**2
    adjacency = excess <= 0
    i, j = np.nonzero(abs(excess) <= _ROUNDING_MARGIN * (squared_norms + eps**2))
    adjacency[i, j] = np.linalg.norm(left[i] - right[j], axis=1) <= eps
    return adjacency
