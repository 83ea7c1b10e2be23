"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldsmith.functions.arrays import Batches, chunk_by_size
from foldsmith.operators.skew import with_group_totals
from foldsmith.session import HOT_GROUP_ROWS, setting
from foldsmith.storage import materialize

# Edges are just id pairs, so a task can hold this multiple of the per-group row limit.
_LINKS_TO_GROUP = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in edges `(a, b)` with its `component`, the smallest node connected to it.

    A component's smallest node has no row of its own. The large-star and small-star steps of
    Kiveris et al. (2014) flatten a chain of any length in about log(length) iterations, and
    contracting the edges within large batches usually saves most of those.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as component"
    )
    batch_size = _LINKS_TO_GROUP * setting(edges.sparkSession, HOT_GROUP_ROWS)
    while True:
        links = materialize(links.distinct())
        n_batches = 1 + links.count() // batch_size
        links = materialize(_contract_batches(links.coalesce(n_batches), batch_size))
        if n_batches == 1 or _all_stars(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node in their component, in memory."""
    parents = np.arange(n_nodes)
    while (unmerged := parents[a] != parents[b]).any():
        a, b = parents[a[unmerged]], parents[b[unmerged]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, component, component, node) as (centre, node)"
    )
    return (
        with_group_totals(symmetric_edges, ["centre"], {"lowest": F.min("node")})
        .filter("node > centre")
        .selectExpr("node", "least(centre, lowest) as component")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return with_group_totals(
        edges, ["node"], {"lowest": F.min("component")}
    ).selectExpr(
        "if(component = lowest, node, component) as node", "lowest as component"
    )


def _all_stars(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) as (node, hangs)"
    )
    nodes = endpoints.groupBy("node").agg(expr("any(hangs) and count(*) > 1 as bent"))
    return nodes.filter("bent").isEmpty()


def _contract_batches(edges: DataFrame, batch_size: int) -> DataFrame:
    def contract_edges(batches: Batches) -> Batches:
        for chunk in chunk_by_size(batches, len, batch_size):
            batch = pa.concat_batches(chunk)
            endpoints = pa.concat_arrays(batch.columns)
            nodes = endpoints.unique().sort()
            roots = local_connected_components(
                len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            columns = [nodes.take(non_roots), nodes.take(roots[non_roots])]
            yield pa.record_batch(columns, schema=batch.schema)

    return edges.mapInArrow(contract_edges, edges.schema)
