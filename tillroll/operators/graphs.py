"""Graph algorithms that handle paths of any length in a number of iterations logarithmic in that length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup, estimate_row_bytes
from tillroll.workspace import stage, stage_with

# Broadcast joins need no shuffle, so each iteration takes several hops before materialising the paths.
HOPS_PER_STEP = 3
TASK_BYTES = 32 * 1024 * 1024


def connected_components(edges: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Both are an aggregation and a lookup join, so a high-degree node's neighbours never end up in one
    task. Between steps, each partition of about ``task_bytes`` of edges is contracted locally, saving most iterations.
    """
    src, dst = (F.col(name) for name in edges.columns)
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges, metrics = stage_with(
            edges.filter("node > root").distinct(),
            size=F.sum(estimate_row_bytes(edges)),
        )
        num_tasks = math.ceil((metrics["size"] or 1) / task_bytes)
        stars = stage(
            edges.repartition(num_tasks).mapInArrow(_contract_partition, edges.schema)
        )
        if num_tasks == 1 or _is_star_forest(stars):
            return stars
        edges = _small_star(stage(_large_star(stars)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("root")).alias("least")
    )
    return Lookup.of(min_neighbours, "node").join(edges, "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return _with_min_neighbour(edges).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star per local component, rooted at the component's smallest node."""
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        roots = union_components(
            np.arange(len(nodes)),
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
        )
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
        )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return ``roots``, the smallest node index in each node's component, updated for the edges ``src`` to ``dst``."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("node", "true AS leaf").union(
        edges.selectExpr("root", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("leaf").alias("leaf"), F.count("*").alias("links")
    )
    return degrees.filter("leaf AND links > 1").isEmpty()


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to the end of its path, given one successor (second column) per node (first column).

    Returns ``node``, ``end`` and ``in_cycle``. A path ends at a node without a successor or enters a cycle, which is
    represented by its smallest node. A node with a self-loop is terminal and is omitted.

    Uses pointer jumping: each iteration extends every unfinished path with the paths that start at its end, so lengths
    multiply. Each path tracks the smallest node visited in ``least``. When two consecutive segments have the same
    smallest node, the path has traversed a whole cycle, and that node is the cycle's smallest.
    """
    edges = edges.toDF("node", "end").filter("node <> end")
    paths = edges.selectExpr(
        "node", "end", "node AS least", "false AS finished", "false AS in_cycle"
    )
    while True:
        paths, metrics = stage_with(
            paths,
            open=F.count_if(~F.col("finished")),
            size=F.sum(estimate_row_bytes(paths)),
        )
        if not metrics["open"]:
            return paths.select("node", "end", "in_cycle")
        next_paths = Lookup(
            paths.toDF("end", *(f"next_{name}" for name in paths.columns[1:])),
            ("end",),
            metrics["size"],
        )
        active_paths = paths.filter("NOT finished")
        for _ in range(HOPS_PER_STEP if next_paths.is_broadcast else 1):
            active_paths = _extend_paths(next_paths.join(active_paths))
        paths = active_paths.union(paths.filter("finished"))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Concatenate each path with the path in its ``next_*`` columns."""
    is_terminal = F.col("finished") | F.col("next_end").isNull()
    closes_cycle = ~F.col("next_finished") & (F.col("least") == F.col("next_least"))
    return paths.select(
        "node",
        F.when(is_terminal, F.col("end"))
        .when(closes_cycle, F.col("least"))
        .otherwise(F.col("next_end"))
        .alias("end"),
        F.least("least", "next_least").alias("least"),
        (is_terminal | closes_cycle | F.col("next_finished")).alias("finished"),
        F.when(is_terminal, F.col("in_cycle"))
        .otherwise(closes_cycle | F.col("next_in_cycle"))
        .alias("in_cycle"),
    )
