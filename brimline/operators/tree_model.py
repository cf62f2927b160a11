"""Convert regression trees to an MLlib model with standard persistence and feature importances."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brimline.session import scratch_folder
from brimline.sources.files import Folder

# MLlib models can only be created by fitting or loading. Later versions can still load this format.
_FORMAT_VERSION = "4.1.0"
_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Node(NamedTuple):
    """A leaf or split node. Values at or below ``threshold`` go to the left (first) child."""

    rows: int
    mean: float
    feature: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: tuple[Node, ...] = ()


def build_gbt_model(
    spark: SparkSession,
    roots: Sequence[Node],
    weights: Sequence[float],
    num_features: int,
) -> GBTRegressionModel:
    """Build a GBT model that returns the weighted sum of the trees' predictions."""
    nodes = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in _flatten_tree(root, 0)
    ]
    tree_metadata = [
        (tree_id, _metadata_json("DecisionTreeRegressionModel"), weight)
        for tree_id, weight in enumerate(weights)
    ]
    with Folder(spark, scratch_folder(spark, "trees")).created_for_block() as folder:
        for name, rows, ddl in (
            ("data", nodes, _NODE_SCHEMA),
            ("treesMetadata", tree_metadata, _TREE_METADATA_SCHEMA),
        ):
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            table = pa.Table.from_arrays(
                [list(column) for column in zip(*rows)], schema=schema
            )
            spark.createDataFrame(table).coalesce(1).write.parquet((folder / name).path)
        metadata = _metadata_json(
            "GBTRegressionModel", numFeatures=num_features, numTrees=len(roots)
        )
        (folder / "metadata" / "part-00000").write_text(metadata)
        return GBTRegressionModel.load(folder.path)


def _flatten_tree(node: Node, node_id: int) -> list[tuple]:
    """Flatten a subtree into MLlib node records, with IDs assigned in pre-order."""
    descendants, child_ids = [], [-1, -1]
    for side, child in enumerate(node.children):
        child_ids[side] = node_id + 1 + len(descendants)
        descendants += _flatten_tree(child, child_ids[side])
    impurity_stats = [
        float(node.rows),
        node.rows * node.mean,
        node.rows * node.mean * node.mean,
    ]
    split = (node.feature, [node.threshold] if node.children else [], -1)
    return [
        (
            node_id,
            node.mean,
            0.0,
            impurity_stats,
            node.rows,
            node.gain,
            *child_ids,
            split,
        ),
        *descendants,
    ]


def _metadata_json(class_name: str, **extra_metadata: Any) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": _FORMAT_VERSION,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
