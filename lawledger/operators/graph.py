"""Connected components, pointer jumping and shortest paths, implemented as iterative joins.

Each iteration is materialized to scratch space, which keeps query plans short and limits recomputation after an
executor loss to the current iteration. All algorithms run to convergence, so chains may have any length.
"""

import sys
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr

from lawledger.operators.frames import skew_join
from lawledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_folder,
    observed,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 400
_PASSES_BEFORE_FOLDING = 16


def group_by_shared_keys(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `component`, the minimum node connected through shared keys, and `size` to rows with a bigint `node`.

    `keys` has the columns node and key. Each node is linked only to the minimum node with the same key, so the
    number of edges per key is linear rather than quadratic in its number of nodes.
    """
    shared_keys = (
        keys.groupBy("key")
        .agg(F.min("node").alias("low"), F.max("node").alias("last"))
        .where("low < last")
    )
    edges = (
        skew_join(keys, shared_keys, "key")
        .where("node > low")
        .selectExpr("node as high", "low")
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("size")
    )
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return skew_join(labelled_nodes, component_sizes, "component", "left").fillna(
        {"size": 1}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the edges (high, low). `component` is the minimum node, which gets no row itself.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which takes a logarithmic
    number of iterations. Each task also contracts the edges in its own partition, which saves most of the iterations.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each node's pointer (node, target) until the target is null or has no pointer of its own.

    Returns node, the final target, hops and has_end, which is false for chains that run into a cycle.
    Each iteration doubles the jump length, so if one resolves no further chains, only cycles remain.
    """
    chains, metrics = materialize_with_metrics(
        pointers.selectExpr(
            "node", "target", "1L as hops", "target is null as has_end"
        ),
        ended=count_if("has_end"),
    )
    prev_ended_count = None
    while metrics["ended"] not in (prev_ended_count, metrics["rows"]):
        prev_ended_count = metrics["ended"]
        successors = chains.selectExpr(
            "node as target", "struct(target, hops, has_end) as onward"
        )
        extended_chains = (
            chains.where("not has_end")
            .join(successors, "target", "left")
            .selectExpr(
                "node",
                "if(onward is null, target, onward.target) as target",
                "hops + coalesce(onward.hops, 0) as hops",
                "coalesce(onward.has_end, true) as has_end",
            )
        )
        chains, metrics = materialize_with_metrics(
            chains.where("has_end").union(extended_chains), ended=count_if("has_end")
        )
    return chains


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return (node, hops, goal) for each node that can reach a goal along the edges (source, target).

    hops is the shortest distance (0 for the goals themselves) and goal is the minimum goal at that distance.
    This is a multi-source breadth-first search backwards from the goals. Each iteration advances one edge and writes
    only its frontier, the nodes whose path improved. If convergence is slow, non-branching paths are contracted into
    single edges, so that only branch points cost iterations, and the edges of settled nodes are periodically pruned.
    """
    spark = edges.sparkSession
    frontiers_dir = new_folder(edges.sparkSession, "frontiers")
    edges = materialize(edges.selectExpr("source", "target", "1 as length"))
    improved_paths = goals.selectExpr("node", "(0 as hops, node as goal) as way")
    shortest_path = F.min("way").alias("way")
    for iteration in count():
        improved_paths, observation = observed(
            improved_paths, nearest=F.min("way.hops")
        )
        improved_paths.write.parquet(f"{frontiers_dir}/{iteration}")
        reader = spark.read.schema(improved_paths.schema).option(
            "recursiveFileLookup", True
        )
        frontier = reader.parquet(f"{frontiers_dir}/{iteration}")
        visited = reader.parquet(frontiers_dir)
        if not observation.get["rows"]:
            return visited.groupBy("node").agg(shortest_path).select("node", "way.*")
        if iteration >= _PASSES_BEFORE_FOLDING and iteration.bit_count() == 1:
            settled_nodes = visited.where(
                col("way.hops") <= observation.get["nearest"]
            ).selectExpr("node as source")
            edges = materialize(edges.join(settled_nodes, "source", "left_anti"))
            if iteration == _PASSES_BEFORE_FOLDING:
                edges = _contract_paths(edges)
        candidate_paths = edges.join(
            frontier.selectExpr("node as target", "way"), "target"
        ).selectExpr(
            "source as node", "(way.hops + length as hops, way.goal as goal) as way"
        )
        best_paths = candidate_paths.groupBy("node").agg(shortest_path)
        known_paths = visited.join(best_paths, "node", "left_semi").toDF(
            "known_node", "known_way"
        )
        improved_paths = best_paths.join(
            known_paths, expr("node = known_node and way >= known_way"), "left_anti"
        )


def _contract_paths(edges: DataFrame) -> DataFrame:
    """Extend each unit-length edge through the nodes that have exactly one successor."""
    successors = edges.groupBy("source").agg(
        F.min("target").alias("target"), F.max("target").alias("other")
    )
    chains = resolve_pointer_chains(
        successors.where("target = other").selectExpr("source as node", "target")
    ).where("has_end")
    extended_edges = edges.join(
        chains.selectExpr("node as target", "target as end", "hops"), "target", "left"
    )
    return materialize(
        extended_edges.selectExpr(
            "source",
            "coalesce(end, target) as target",
            "1 + int(coalesce(hops, 0)) as length",
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it has a lower one."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return (
        skew_join(edges, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) as low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return skew_join(edges, min_neighbours, "high").selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node that points to a lower node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) and count(*) > 1 as tangled"))
        .where("tangled")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.select("high", "low")
        .distinct()
        .mapInArrow(_contract_edge_batches, "high bigint, low bigint")
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with stars that connect the same nodes, using a vectorized union-find."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk)
        nodes, endpoint_indices = np.unique(
            np.concatenate([table["high"], table["low"]]), return_inverse=True
        )
        left, right = np.split(endpoint_indices, 2)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        is_non_root = parent != np.arange(len(nodes))
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[parent[is_non_root]]}
        )
