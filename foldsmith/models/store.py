"""Fitted fold models and their storage format, a node table with one row per tree node."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldsmith.models.params import BINARY
from foldsmith.models.trees import NODE_DTYPE, Forest, Tree, is_split

MODEL_KEYS = ("model_name", "repeat_no", "fold")

# Models are shipped to every task, so their size is capped; this many nodes take about 200 MB.
MAX_NODES = 5_000_000


@dataclass(frozen=True)
class FoldModel:
    """One fold's boosted trees, one per boosting round; their nodes index into `features`."""

    model_name: str
    repeat_no: int
    fold: int
    features: Sequence[str]
    trees: Sequence[Tree]
    objective: str = BINARY

    def up_to(self, round_no: int) -> FoldModel:
        """Return a copy of the model with only its first `round_no` trees."""
        return replace(self, trees=self.trees[:round_no])

    def split_features(self) -> set[str]:
        """Return the features used in at least one split."""
        nodes = Forest(self.trees).nodes
        return {
            self.features[idx] for idx in np.unique(nodes["feature"][is_split(nodes)])
        }

    def trees_on(self, features: Sequence[str]) -> list[Tree]:
        """Return the trees reindexed against `features`, which must include every split feature."""
        if missing := self.split_features() - set(features):
            raise ValueError(f"the model needs the features {sorted(missing)}")
        index_by_name = {name: idx for idx, name in enumerate(features)}
        new_indices = np.array(
            [index_by_name.get(name, 0) for name in self.features] or [0]
        )
        forest = Forest(self.trees)
        nodes = forest.nodes.copy()
        nodes["feature"] = new_indices[nodes["feature"]]
        return np.split(nodes, forest.roots[1:])


def load_models(nodes: DataFrame, objective: str = BINARY) -> list[FoldModel]:
    """Load the fold models from a node table, ordered by name, repeat and fold."""
    sort_keys = [*MODEL_KEYS, "round_no", "node_no"]
    arrow_table = (
        nodes.select(*sort_keys, *NODE_DTYPE.names).limit(MAX_NODES + 1).toArrow()
    )
    if arrow_table.num_rows > MAX_NODES:
        raise ValueError(
            f"more than {MAX_NODES} nodes: load and apply fewer models at a time"
        )
    models = []
    sorted_nodes = arrow_table.to_pandas().sort_values(sort_keys)
    for (name, repeat_no, fold), group in sorted_nodes.groupby(list(MODEL_KEYS)):
        features = sorted(set(group.feature[group.left_no >= 0]))
        group["feature"] = np.searchsorted(features, group.feature) * (
            group.left_no >= 0
        )
        records = np.asarray(
            group[list(NODE_DTYPE.names)].to_records(index=False), NODE_DTYPE
        )
        tree_starts = np.flatnonzero(np.diff(group.round_no)) + 1
        trees = np.split(records, tree_starts)
        for tree, node_no in zip(
            trees, np.split(group.node_no.to_numpy(), tree_starts)
        ):
            for side in ("left_no", "right_no"):
                tree[side] = np.where(
                    tree[side] < 0, -1, np.searchsorted(node_no, tree[side])
                )
        models.append(
            FoldModel(name, int(repeat_no), int(fold), features, trees, objective)
        )
    return models


def to_node_table(spark: SparkSession, models: Sequence[FoldModel]) -> DataFrame:
    """Serialise the models to a node table that `load_models` can read."""
    nodes = pa.concat_tables(map(_node_rows, models))
    return spark.createDataFrame(
        nodes.add_column(0, "node_id", [np.arange(nodes.num_rows) + 1])
    )


def _node_rows(model: FoldModel) -> pa.Table:
    forest = Forest(model.trees)
    nodes = forest.nodes
    columns = {
        "model_name": pa.repeat(model.model_name, len(nodes)),
        "repeat_no": np.full(len(nodes), model.repeat_no, np.int32),
        "fold": np.full(len(nodes), model.fold, np.int32),
        "round_no": (forest.tree_no + 1).astype(np.int32),
        "node_no": (np.arange(len(nodes)) - forest.roots[forest.tree_no]).astype(
            np.int32
        ),
        **{field: nodes[field].copy() for field in NODE_DTYPE.names},
    }
    names = np.array([*model.features, ""])
    return pa.table(
        columns | {"feature": names[np.where(is_split(nodes), nodes["feature"], -1)]}
    )
