"""Distributed and task-local connected components over an edge list."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.frames import hint_shuffle_hash, temporary_tables
from cordonlens.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `component`, the smallest node ID reachable from it.

    Each iteration reattaches a node's smaller neighbours to the smallest of them and then does one pointer-jumping
    step, following Kiveris et al. (2014), until only stars remain. Path lengths halve with each iteration, and the edge
    count never grows. No adjacency lists are collected: minima use partial aggregation, and are checkpointed before the
    join so that adaptive query execution can split the skewed partition of a high-degree node.
    """
    high = F.col("high")
    low = F.col("low")
    parent = F.col("parent")
    edges = input_edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    child = F.when(low == parent, high).otherwise(low)
    with temporary_tables(input_edges.sparkSession) as write_temp_table:
        # Checkpoints retain the optimizer's size estimate, which every join multiplies. Writing a table resets it.
        for truncate_lineage in cycle([materialize] * 4 + [write_temp_table]):
            edges = truncate_lineage(edges.distinct())
            endpoints = edges.unionByName(
                edges.select(low.alias("high")), allowMissingColumns=True
            )
            nodes = endpoints.groupBy("high").agg(
                F.min("low").alias("parent"), F.count("*").alias("degree")
            )
            nodes = materialize(nodes.where(parent.isNotNull()))
            if not nodes.where(F.col("degree") > 1).count():
                return nodes.select(high.alias("node"), parent.alias("component"))
            reparented = edges.join(hint_shuffle_hash(nodes), "high").select(
                child.alias("high"), "parent"
            )
            grandparents = hint_shuffle_hash(
                nodes.select(high.alias("parent"), parent.alias("above"))
            )
            edges = reparented.join(grandparents, "parent", "left").select(
                "high", F.coalesce("above", "parent").alias("low")
            )


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from `a` to `b`.

    This lets a task replace all the edges it found with a single edge from each node to its root.
    """
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
