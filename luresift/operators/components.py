"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node is relabelled to the neighbour with the lowest random priority, which shrinks the graph by a
constant factor per iteration regardless of its diameter. This implementation considers every node
reachable within a task's chunk of edges, not just direct neighbours, which saves most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64
from pyspark.sql.types import StructType

from luresift.operators.joins import salted_join
from luresift.runtime import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each string or numeric node in the ``(node, other)`` edges.

    Each component is identified by an arbitrary one of its nodes.
    """
    return _contract(materialize(edges.select("node", "other")), seed=0)


def find_min_reachable_nodes(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node reachable from each node of an in-memory graph with 0-based node ids."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    n_partitions = max(math.ceil(edges.count() / EDGES_AT_ONCE), 1)
    star_edges = materialize(
        _build_local_star_edges(edges.coalesce(n_partitions), seed)
    )
    if n_partitions == 1:
        return star_edges.select("node", col("other").alias("component"))
    mapping = materialize(
        star_edges.groupBy("node").agg(min_by("other", "lot").alias("component"))
    )
    relabelled = _relabel_nodes(
        materialize(_relabel_nodes(star_edges.drop("lot"), "node", mapping)),
        "other",
        mapping,
    )
    remaining_edges = materialize(
        relabelled.filter(col("node") != col("other")).distinct()
    )
    return materialize(
        _relabel_nodes(mapping, "component", _contract(remaining_edges, seed + 1))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        col("node").alias(column), col("component").alias("_new")
    )
    return (
        salted_join(df, new_labels, [column], "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield chunk
            chunk, n_rows = [], 0
    if chunk:
        yield chunk


def _build_local_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node to the locally reachable node with the lowest priority (``lot``), preserving components."""

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, EDGES_AT_ONCE):
            endpoints = pa.concat_arrays(
                [batch[i] for i in (0, 1) for batch in chunk]
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[codes] = np.concatenate(
                [batch[i].to_numpy() for i in (2, 3) for batch in chunk]
            )
            sort_order = np.argsort(priorities)
            root = find_min_reachable_nodes(
                len(priorities), *np.split(np.argsort(sort_order)[codes], 2)
            )
            nodes = endpoints.dictionary.take(sort_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "other": nodes.take(root),
                    "lot": priorities[sort_order[root]],
                }
            )

    hashed_edges = edges.select(
        "node", "other", xxhash64(lit(seed), "node"), xxhash64(lit(seed), "other")
    )
    dtype = edges.schema["node"].dataType
    return hashed_edges.mapInArrow(
        to_star_edges,
        StructType().add("node", dtype).add("other", dtype).add("lot", "long"),
    )
