"""Graph algorithms implemented as iterative joins over an edge table with ``source`` and ``target`` columns.

Intermediate state is written to the cluster's shared storage, and only the final result is retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from meterlake.operators.frames import (
    Workspace,
    materialize,
    union_all,
    iterate_until_converged,
)

_ITERATIONS_PER_WRITE = 5


def compute_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning ``weight_out``, ``weight_in`` and ``score`` for each ``node``.

    ``edges`` must have one row per node pair, with a positive ``weight``. Scores are initialized uniformly, and
    a dangling node (one with no outgoing edges) distributes its score evenly across all nodes.
    """
    with Workspace() as workspace:
        edges = workspace.store(edges)
        endpoints = edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        )
        metrics = Observation()
        nodes = workspace.store(
            endpoints.groupBy("node")
            .agg(
                F.sum("weight_out").alias("weight_out"),
                F.sum("weight_in").alias("weight_in"),
            )
            .observe(
                metrics,
                count("*").alias("nodes"),
                expr("count_if(weight_out = 0)").alias("dead_ends"),
            )
        )
        uniform_prob = 1 / max(metrics.get["nodes"], 1)
        transitions = workspace.store(
            _build_transition_edges(edges, nodes, uniform_prob, damping)
        )

        virtual_node = nodes.sparkSession.range(1).select(
            lit(metrics.get["dead_ends"] * uniform_prob).alias("score")
        )
        scores = union_all(
            [nodes.select("node", lit(uniform_prob).alias("score")), virtual_node]
        )
        stored = None
        for iteration in range(1, iterations + 1):
            scores = (
                scores.join(transitions, expr("node <=> source"))
                .groupBy(col("target").alias("node"))
                .agg(expr("sum(restart + share * score)").alias("score"))
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 and iteration < iterations:
                scores = stored = workspace.store(scores, superseding=stored)
        return materialize(nodes.join(scores, "node"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    ``edges`` must have one row per node pair, with no self-loops or negative lengths. Each iteration joins the
    newly improved paths to all shortest paths found so far. This doubles the number of hops covered, so a
    path of n edges takes about log2(n) iterations.
    """

    def relax_paths(paths: DataFrame) -> DataFrame:
        suffixes = paths.selectExpr(
            "source AS via", "target", "length AS onward_length"
        )
        candidates = (
            paths.filter("changed")
            .selectExpr("source", "target AS via", "length")
            # The join has a high fan-out. Partitioning by source lets its output be aggregated locally.
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "source")
            .join(suffixes, "via")
            .filter("source != target")
            .groupBy("source", "target")
            .agg(expr("min(length + onward_length)").alias("length"))
        )
        known_paths = paths.selectExpr(
            "source", "target", "length", "length AS known_length"
        )
        return (
            union_all([known_paths, candidates])
            .groupBy("source", "target")
            .agg(
                F.min("length").alias("length"),
                expr("NOT min(length) <=> min(known_length)").alias("changed"),
            )
        )

    return iterate_until_converged(
        edges.select("source", "target", "length", lit(True).alias("changed")),
        relax_paths,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its connected ``component``.

    ``edges`` must list every edge in both directions, and each isolated node as a self-loop. In each iteration
    a node and its parent both adopt the smallest neighbouring label, followed by one step of pointer jumping.
    This lets labels propagate along a path by multiple hops per iteration.
    """

    def propagate_labels(labels: DataFrame) -> DataFrame:
        labels = labels.drop("changed")
        parent_labels = labels.selectExpr("node AS component", "component AS offer")
        with_parent_labels = labels.join(parent_labels, "component")
        neighbour_labels = (
            edges.join(
                with_parent_labels.selectExpr("node AS target", "offer"), "target"
            )
            .join(labels.withColumnRenamed("node", "source"), "source")
            .filter("offer < component")
            .selectExpr("explode(array(source, component)) AS node", "offer")
        )
        return (
            union_all([with_parent_labels, neighbour_labels])
            .groupBy("node")
            .agg(
                F.min("offer").alias("offer"),
                expr("min(offer) < min(component)").alias("changed"),
            )
            .withColumnRenamed("offer", "component")
        )

    with Workspace() as workspace:
        edges = workspace.store(edges)
        min_label = F.min(least("source", "target")).alias("component")
        initial_labels = edges.groupBy(col("source").alias("node")).agg(
            min_label, lit(True).alias("changed")
        )
        return iterate_until_converged(initial_labels, propagate_labels)


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float, damping: float
) -> DataFrame:
    """Build transition edges that each contribute ``restart + share * source score`` to their target per iteration.

    A virtual node with a null ID holds the total score of the dangling nodes, because it receives a copy of
    their incoming edges. It has an edge to every node, which also carries the restart probability. An iteration
    therefore needs no separate global aggregate and no outer join.
    """
    normalized_edges = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        "target",
        (damping * expr("weight / weight_out")).alias("share"),
        lit(0.0).alias("restart"),
    )
    virtual_out_edges = nodes.select(
        col("node").alias("target"),
        lit(damping * uniform_prob).alias("share"),
        lit((1 - damping) * uniform_prob).alias("restart"),
    )
    transitions = union_all([normalized_edges, virtual_out_edges])
    dangling_nodes = nodes.filter("weight_out = 0").selectExpr("node AS target")
    virtual_in_edges = transitions.join(dangling_nodes, "target", "left_semi").drop(
        "target"
    )
    # A zero-weight self-loop keeps the virtual node from being dropped when there are no dangling nodes.
    virtual_self_loop = nodes.sparkSession.range(1).selectExpr(
        "0D AS share", "0D AS restart"
    )
    return union_all([transitions, virtual_in_edges, virtual_self_loop])
