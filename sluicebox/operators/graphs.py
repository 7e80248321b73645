"""Iterative graph algorithms, checkpointed to shared storage so executor loss costs one step."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from sluicebox.operators.joins import counted_broadcasts, lookup_join, many_to_many_join
from sluicebox.sources.code import distribute_package
from sluicebox.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def resolve_chains(
    edges: DataFrame, node_col: str, next_col: str, value_col: str
) -> DataFrame:
    """Resolve each node to the end of its chain by pointer jumping. The graph must be acyclic.

    Adds the terminal node's ``value_col`` as ``final`` and the number of nodes visited as ``hops``.
    Each iteration doubles the distance covered, so a chain of a million edges takes 20 iterations.
    """
    state = materialize(edges.withColumns({"final": col(value_col), "hops": lit(1)}))
    resolved = state.filter(isnull(next_col))
    while not (pending := state.filter(isnotnull(next_col))).isEmpty():
        nodes = resolved.unionByName(pending).select(
            struct(next_col, "final", "hops").alias("_ahead"),
            col(node_col).alias(next_col),
        )
        successors = nodes.join(
            pending.select(next_col).distinct(), next_col, "left_semi"
        )
        updates = {
            next_col: col(f"_ahead.{next_col}"),
            "final": col("_ahead.final"),
            "hops": col("hops") + col("_ahead.hops"),
        }
        state = materialize(
            lookup_join(pending, successors, [next_col], "inner")
            .withColumns(updates)
            .drop("_ahead")
        )
        resolved = resolved.unionByName(state.filter(isnull(next_col)))
    return resolved.drop(next_col)


def shortest_paths(
    edges: DataFrame, group_cols: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Return all reachable node pairs in each group, with the shortest path length as ``depth``.

    A node on a cycle reaches itself. Each iteration extends the paths at the current maximum depth
    by all known paths, doubling the depth covered.
    """
    path_keys = [*group_cols, src, dst]
    paths = materialize(edges.select(*path_keys).distinct().withColumn("depth", lit(1)))
    new_paths, max_depth = paths, 1
    while not (frontier := new_paths.filter(col("depth") == max_depth)).isEmpty():
        prefixes = frontier.select(*group_cols, src, col(dst).alias("_via"))
        suffixes = paths.withColumnRenamed(src, "_via")
        new_paths = materialize(
            many_to_many_join(prefixes, suffixes, [*group_cols, "_via"])
            .groupBy(*path_keys)
            .agg((F.min("depth") + max_depth).alias("depth"))
            .join(paths, path_keys, "left_anti")
        )
        paths = paths.unionByName(new_paths)
        max_depth = 2 * max_depth
    return paths


@counted_broadcasts()
def connected_components(
    edges: DataFrame, chunk_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum node as ``root``.

    Edges are range-partitioned and contracted in chunks of at most ``chunk_edges``. A node that
    appears in several chunks links their roots, and those edges form the next, much smaller graph.
    """
    distribute_package(edges.sparkSession)
    remaining_edges = materialize(edges.toDF("node", "root").dropna().distinct())
    levels = []
    while True:
        partitioned = remaining_edges.repartitionByRange("node", "root")
        local_roots = materialize(
            partitioned.mapInArrow(
                partial(_contract_edges, chunk_edges), partitioned.schema
            )
        )
        min_roots = materialize(
            local_roots.groupBy("node").agg(F.min("root").alias("root"))
        )
        levels.append(min_roots)
        remaining_edges = materialize(
            lookup_join(
                local_roots.withColumnRenamed("root", "_local"),
                min_roots,
                ["node"],
                "inner",
            )
            .filter(col("_local") != col("root"))
            .select(col("_local").alias("node"), "root")
            .distinct()
        )
        if remaining_edges.isEmpty():
            break
    roots = levels.pop()
    for level in reversed(levels):
        merged = lookup_join(level, roots.toDF("root", "_merged"), ["root"])
        roots = merged.select("node", coalesce("_merged", "root").alias("root"))
    return roots


def least_connected(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges as 0-based indices."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_edges):
            batch_slice = batch.slice(start, chunk_edges)
            if num_edges + batch_slice.num_rows > chunk_edges:
                yield _compute_chunk_components(chunk)
                chunk, num_edges = [], 0
            chunk.append(batch_slice)
            num_edges += batch_slice.num_rows
    if chunk:
        yield _compute_chunk_components(chunk)


def _compute_chunk_components(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in chunk]
    )
    nodes = pc.unique(endpoints).sort()
    roots = least_connected(
        *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
    )
    return pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])
