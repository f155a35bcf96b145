"""Forests of a smaller depth, cut from a deeper one instead of being grown again."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from sentiflow.session import new_run_dir

# What a saved forest holds for a node without children: gain, children and split.
NO_SPLIT = {"gain": -1.0, "leftChild": -1, "rightChild": -1,
            "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}


def cut_tree(nodes: dict[int, dict], max_depth: int) -> list[dict]:
    """The nodes of a tree down to ``max_depth``, numbered anew from the root on.

    A node whose two leaves predict the same becomes a leaf, as in a grown tree.
    """
    kept: list[dict] = []

    def keep(number: int, depth: int) -> dict:
        place = len(kept)
        node = {**nodes[number], "id": place}
        kept.append(node)
        if depth < max_depth and node["leftChild"] >= 0:
            left, right = keep(node["leftChild"], depth + 1), keep(node["rightChild"], depth + 1)
            node.update(leftChild=left["id"], rightChild=right["id"])
            if left["leftChild"] >= 0 or right["leftChild"] >= 0 or left["prediction"] != right["prediction"]:
                return node
            del kept[place + 1:]
        node.update(NO_SPLIT)
        return node

    keep(0, 0)
    return kept


def cut_forest(spark: SparkSession, forest: RandomForestClassificationModel, max_depth: int) -> RandomForestClassificationModel:
    """The forest that the same settings grow with a limit of ``max_depth``, taken from one grown deeper.

    Trees grow level by level and choose each split without regard to the
    limit, so the upper levels are the same.  The nodes are edited in a saved
    copy of the forest; their number depends on its settings, not on the rows.
    """
    copy = f"{new_run_dir(spark, 'cut_forest')}/forest"
    forest.save(copy)
    saved = spark.read.parquet(f"{copy}/data")
    trees: dict[int, dict[int, dict]] = {}
    for row in saved.collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData.asDict(recursive=True)
    nodes = [{"treeID": tree, "nodeData": node} for tree in sorted(trees) for node in cut_tree(trees[tree], max_depth)]
    spark.createDataFrame(nodes, saved.schema).write.mode("overwrite").parquet(f"{copy}/data")
    cut = RandomForestClassificationModel.load(copy)
    return cut.copy({cut.maxDepth: max_depth})
