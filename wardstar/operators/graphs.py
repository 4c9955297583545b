"""Iterative graph algorithms. Every iteration is saved to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.columns import zero_if_null
from wardstar.operators.joins import Salting, lookup, union_all
from wardstar.operators.sizing import is_small, reusable
from wardstar.scratch import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node id in its `component`, omitting those root nodes.

    `edges` has two columns of node ids. This is the alternating large-star, small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). It needs only each
    node's smallest neighbour, so adjacency lists are never collected.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        # Large star: connect a node's larger neighbours to the minimum of it and its neighbours.
        # Materializing the minimum neighbours lets Spark split the skewed join on a star's centre.
        min_neighbours = current_edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("smallest")
        )
        joined = lookup(current_edges, reusable(min_neighbours), "low", "left")
        current_edges = materialize(
            _canonicalize_edges(joined.select("high", F.coalesce("smallest", "low")))
        )

        # Small star: connect a node and its smaller neighbours to the smallest of them.
        min_neighbours = current_edges.groupBy("high").agg(
            F.min("low").alias("smallest")
        )
        source_node = F.when(
            F.col("low") == F.col("smallest"), F.col("high")
        ).otherwise(F.col("low"))
        joined = lookup(current_edges, min_neighbours, "high")
        current_edges = materialize(
            _canonicalize_edges(joined.select(source_node, "smallest"))
        )
    return current_edges.toDF("node", "component")


def resolve_chain_ends(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to the `end` of its acyclic pointer chain, with the hop count as `steps`.

    `pointers` has two columns, a node and its successor, and no row for terminal nodes. Pointer
    jumping doubles the distance covered per iteration, and only unresolved chains are reprocessed.
    """
    unresolved = pointers.toDF("node", "end").withColumn("steps", F.lit(1))
    resolved = []
    while True:
        next_hops = union_all([unresolved, *resolved]).toDF(
            "end", "further_end", "further_steps"
        )
        advanced = materialize(
            lookup(unresolved, next_hops, "end", "left").select(
                "node",
                F.coalesce("further_end", "end").alias("end"),
                (F.col("steps") + zero_if_null("further_steps")).alias("steps"),
                # A second jump shorter than the first must have reached the end of the chain.
                (zero_if_null("further_steps") < F.col("steps")).alias("done"),
            )
        )
        resolved.append(advanced.filter("done").drop("done"))
        unresolved = advanced.filter(~F.col("done")).drop("done")
        if unresolved.isEmpty():
            return union_all(resolved)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in a fixed number of iterations; scores sum to 1.

    `edges` is a materialized table of `source`, `target` and `weight`. A dangling node distributes
    its score evenly over all nodes. Only each node's incoming edge contributions are checkpointed
    between iterations: the remainder is a base score that is the same for all nodes.
    """
    node_count = nodes.count()
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup(edges, out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    # Partition the edges once so that each iteration shuffles only scores. If the scores can be
    # broadcast, no shuffle is needed because the edges are partitioned by target; the size check
    # on the nodes also bounds the number of edges per target.
    salting = Salting(edges, ["source"])
    can_broadcast = is_small(nodes)
    join_hint, partition_cols = (
        ("broadcast", ["target"]) if can_broadcast else ("merge", salting.join_keys)
    )
    num_partitions = max(
        len(edges.inputFiles()), edges.sparkSession.sparkContext.defaultParallelism
    )
    transitions = salting.spread(transitions).repartition(
        num_partitions, *partition_cols
    )
    transitions = transitions.sortWithinPartitions(*partition_cols).persist()

    base_score = 1 / max(node_count, 1)
    contributions = edges.select("source", F.lit(0.0).alias("received")).filter(
        F.lit(False)
    )
    try:
        for _ in range(iterations):
            score = base_score + zero_if_null("received")
            contributions = checkpoint(
                transitions.join(
                    salting.copy(contributions).hint(join_hint),
                    salting.join_keys,
                    "left",
                )
                .groupBy(F.col("target").alias("source"))
                .agg(F.sum(score * F.col("share")).alias("received"))
            )
            total_contribution = contributions.agg(F.sum("received")).first()[0] or 0.0
            base_score = (1 - total_contribution) / max(node_count, 1)
    finally:
        transitions.unpersist()
    scores = nodes.toDF("node").join(
        contributions.toDF("node", "received"), "node", "left"
    )
    return scores.select("node", (base_score + zero_if_null("received")).alias("score"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges as (`high`, `low`), excluding self-loops."""
    high = F.greatest(*edges.columns)
    low = F.least(*edges.columns)
    return (
        edges.filter(high != low)
        .select(high.alias("high"), low.alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
