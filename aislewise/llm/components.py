"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aislewise.scaling.sized import measured
from aislewise.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of the edges ``(a, b)``; a component is its least node.

    Every node hooks on to its least neighbour, pointer jumping flattens the resulting trees, and
    the trees are contracted. Two such steps at least halve the graph. Hubs are only aggregated and
    joined, so they are thinned before a shuffle or split by adaptive execution.
    """
    ends = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("low")
    )
    trees = _compress_paths(
        materialize(ends.groupBy("node").agg(F.min("low").alias("component")))
    )
    between = edges.join(trees.toDF("a", "left"), "a").join(
        trees.toDF("b", "right"), "b"
    )
    between = measured(
        between.where("left != right").selectExpr("left a", "right b").distinct()
    )
    return (
        _relabel_components(trees, connected_components(between.frame))
        if between.rows
        else trees
    )


def _compress_paths(trees: DataFrame) -> DataFrame:
    while True:
        progress = Observation()
        jumped = trees.join(trees.toDF("component", "next"), "component")
        jumped = jumped.observe(
            progress, F.expr("count_if(next != component) as moved")
        )
        jumped = materialize(jumped.selectExpr("node", "next as component"))
        if not progress.get["moved"]:
            return trees
        trees = jumped


def _relabel_components(trees: DataFrame, roots: DataFrame) -> DataFrame:
    followed = trees.join(roots.toDF("component", "root"), "component", "left")
    return followed.selectExpr("node", "coalesce(root, component) as component")
