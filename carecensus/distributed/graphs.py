"""Graph algorithms implemented as iterative joins, materialized after each iteration."""

from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carecensus.distributed.joins import HotKeys, spread_join
from carecensus.sources.workspace import (
    cached,
    input_bytes,
    materialize,
    release,
    stores_result,
)

# Number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 100

_BYTES_PER_TASK = 4 << 20


@stores_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected ``(src, dst)`` edges.

    The component ID is one of its nodes. Each iteration contracts every node into the
    lowest-ranked node connected to it within a task. Ranks are rehashed per iteration, so even a
    path graph halves each time, and the total work stays linear in the number of edges.
    """
    edges, root_mappings = materialize(edges), []
    for iteration in count():
        roots = materialize(_assign_local_roots(edges, iteration))
        converged = roots.where(F.col("disputed")).isEmpty()
        roots = roots.drop("disputed")
        root_mappings.append(roots)
        if converged:
            break
        contracted = edges
        for endpoint in ("src", "dst"):
            hot_keys = HotKeys.find(edges, [endpoint])
            contracted = hot_keys.join(
                contracted, roots.toDF(endpoint, f"new_{endpoint}")
            )
        edges = materialize(
            contracted.select(
                F.col("new_src").alias("src"), F.col("new_dst").alias("dst")
            )
            .where(F.col("src") != F.col("dst"))
            .select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            )
            .distinct()
        )

    components = root_mappings.pop().toDF("node", "component")
    for roots in reversed(root_mappings):
        joined = spread_join(
            roots, components.toDF("leader", "component"), ["leader"], "left"
        )
        component_id = F.coalesce("component", "leader").alias("component")
        components = materialize(joined.select("node", component_id))
    return components


def _assign_local_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Run union-find on each chunk of edges and return ``(node, leader, disputed)``.

    ``leader`` is the node's root, and ``disputed`` is true if chunks assigned it different roots.
    Edges aren't shuffled, so a high-degree node doesn't overload a single task.
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(iteration))

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_roots_per_chunk(batches):
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            src, dst, src_rank, dst_rank = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
            nodes = endpoints.dictionary
            indices = endpoints.indices.to_numpy()
            ranks = np.empty(len(nodes), dtype=np.int64)
            ranks[indices] = np.concatenate([src_rank.to_numpy(), dst_rank.to_numpy()])
            # Index nodes by rank, then make each edge's lower endpoint the parent of the higher.
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[indices], 2)
            parent = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                a, b = parent[a], parent[b]
            sorted_nodes = nodes.take(rank_order)
            yield pa.record_batch(
                {"node": sorted_nodes, "leader": sorted_nodes.take(parent)}
            )

    node_type = edges.schema["src"].dataType.simpleString()
    # Coalesce small files, since a task with more edges merges more nodes.
    num_partitions = min(input_bytes(edges) // _BYTES_PER_TASK + 1, 2**31 - 1)
    return (
        edges.coalesce(num_partitions)
        .select(
            "src", "dst", rank("src").alias("src_rank"), rank("dst").alias("dst_rank")
        )
        .mapInArrow(find_roots_per_chunk, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(
            F.min_by("leader", rank("leader")).alias("leader"),
            (F.min("leader") != F.max("leader")).alias("disputed"),
        )
    )


@stores_result
def follow_links(links: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links, one per node, to their terminal nodes.

    Returns ``(node, target, hops)``, where ``target`` is the first node with no outgoing link.
    ``target`` and ``hops`` are null for a node in or leading into a cycle. Pointer jumping
    resolves a chain of length n in about log2(n) iterations. Once an iteration resolves no new
    nodes, only cycles remain.
    """
    initial = links.select("node", "target", F.lit(1).cast("long").alias("hops"))
    pending = materialize(initial.withColumn("ended", F.lit(False)))
    resolved_dfs = []
    while True:
        next_hops = reduce(DataFrame.union, resolved_dfs, pending).select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        updated = materialize(
            spread_join(pending, next_hops, ["target"], "left").select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.coalesce("onward.ended", F.lit(True)).alias("ended"),
            )
        )
        resolved, pending = updated.where("ended"), updated.where(~F.col("ended"))
        if resolved.isEmpty():
            break
        resolved_dfs.append(resolved)

    cyclic = pending.withColumns(
        {
            name: F.lit(None).cast(pending.schema[name].dataType)
            for name in ("target", "hops")
        }
    )
    return reduce(DataFrame.union, resolved_dfs, cyclic).drop("ended")


@stores_result
def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the PageRank ``score`` to ``nodes``, given distinct ``(src, dst, weight)`` edges.

    Scores start uniform and sum to 1. A dangling node's score is redistributed to all nodes.
    Each score is the node's incoming contributions plus an equal share of the residual mass. Only
    the contributions are materialized, since the residual can be derived from their total.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))

    hot_keys = HotKeys.find(edges, ["src"])
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = hot_keys.scatter(
        materialize(hot_keys.join(edges, out_weights).select("src", "dst", share))
    )
    contribs = nodes.select(
        F.col("node").alias("src"), F.lit(0.0).alias("received")
    ).limit(0)
    score = F.lit(1 / node_count)

    # Partition and sort the edges once so that each iteration only shuffles scores.
    keys = hot_keys.join_keys
    num_partitions = transitions.rdd.getNumPartitions() + 1
    with cached(
        transitions.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as partitioned:
        for _ in range(iterations):
            observation = Observation()
            previous_contribs, contribs = contribs, materialize(
                partitioned.join(
                    hot_keys.replicate(contribs).hint("merge"), keys, "left"
                )
                .select("dst", (F.col("share") * score).alias("passed"))
                .groupBy(F.col("dst").alias("src"))
                .agg(F.sum("passed").alias("received"))
                .observe(observation, F.sum("received").alias("received"))
            )
            release(previous_contribs)
            residual = 1 - (observation.get.get("received") or 0)
            score = F.coalesce("received", F.lit(0.0)) + residual / node_count

    scored = nodes.join(contribs.withColumnRenamed("src", "node"), "node", "left")
    return scored.withColumn("score", score).drop("received")
