"""Cutting lineage, and connected components over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once into the shared checkpoint folder. Later reads
    survive lost executors, and Spark removes the files once unused."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``, both
    bigint): the smallest node reachable from it.

    Each round points every node to its smallest neighbour, follows the pointers
    to their roots, and joins the edges between different roots to a smaller
    graph. No two neighbours are both roots, so every round at least halves the
    nodes left. A node with very many edges is only ever a join key (which
    adaptive execution splits) or a partially aggregated group. Edges with a NULL
    end and loops are ignored; an empty edge table has no nodes.
    """
    left = checkpointed(edges.where("a <> b").select("a", "b").distinct())
    labels = None
    while labels is None or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        roots = _roots(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                       .select("node", F.least("node", "b").alias("component")))
        labels = roots if labels is None else checkpointed(_relabelled(labels, "component", roots))
        left = checkpointed(_relabelled(_relabelled(left, "a", roots), "b", roots).where("a <> b").distinct())
    return labels


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow ``component`` from node to node until it points to itself."""
    pointers = checkpointed(pointers)
    total, before = _component_sum(pointers), None
    while total != before:
        pointers = checkpointed(_relabelled(pointers, "component", pointers))
        # Pointers only ever fall, so an unchanged sum means that none changed.
        before, total = total, _component_sum(pointers)
    return pointers


def _component_sum(pointers: DataFrame):
    return pointers.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]


def _relabelled(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its component, if it has one."""
    new = labels.select(F.col("node").alias(column), F.col("component").alias("_component"))
    return rows.join(new, column, "left").withColumn(column, F.coalesce("_component", column)).select(*rows.columns)
