"""Cluster sets by exact Jaccard similarity without enumerating all similar pairs.

Candidates come from prefix, length and position filters (Xiao, Wang, Lin and Yu, "Efficient similarity
joins for near duplicate detection", 2008): with items ordered by ascending frequency, two similar sets share
a prefix item. The sets indexed under one such item form a posting list, and posting lists are compared in tiles
of bounded size. Each tile reapplies the prefix filter using local item frequencies and emits only enough edges
to connect its similar members.

A posting list only has to find the pairs that share no rarer item, so only a member's suffix (``tail``) matters:
the set's size and its items from the indexed one onwards. Sets from the same template differ in rare items and
have few distinct suffixes. Sets with the same suffix are therefore indexed as one surrogate node, and a set that
is similar to the surrogate is similar to each of them.

A posting list can still be dominated by one cluster. A first pass therefore compares each list only within its
blocks, which finds the large components at linear cost. A second pass covers the remaining pairs, skipping those
within a list's largest component because they are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from luresift.operators.components import connected_components, find_min_reachable_nodes
from luresift.operators.joins import lookup_join
from luresift.runtime import materialize

# Approximate number of sets per block. A tile consists of one or two blocks.
BLOCK_SETS = 16_384

# Batch size within a tile: up to this many sets are compared pairwise without filtering.
_SETS_AT_ONCE = 512

# Tiles smaller than this fraction of the batch size are batched together.
_SMALL_TILE = 1 / 8

_SETS_PER_TASK = 256_000
_ITEMS_AT_ONCE = 4096

# To bound surrogate size, a set uses surrogates for at most this many items and is indexed directly under the rest.
_STAND_INS_PER_SET = 32

# An item's rank packs a log-scale frequency bucket above a unique id. These set the buckets per doubling and id bits.
_CLASSES_PER_DOUBLING = 8
_ID_BITS = 54


def cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, component)`` for each set whose Jaccard similarity to another is at least ``threshold``.

    ``sets`` has a unique 64-bit ``node`` and ``items``, an array without nulls or duplicates; it is read several
    times. Clusters are the connected components of the similarity graph. Empty sets never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    # Checkpointing keeps the generated ids stable: non-negative for sets, negative for surrogates.
    ranked = _rank_items_by_frequency(sets).withColumnRenamed("node", "given")
    ranked = materialize(ranked.withColumn("node", monotonically_increasing_id()))
    suffixes = _explode_suffixes(ranked, threshold)
    distinct_suffixes = materialize(_deduplicate_suffixes(suffixes))
    surrogates = distinct_suffixes.filter(col("node") < 0)
    suffix_length = col("n_left")
    representatives = surrogates.join(
        ranked.select(col("node").alias("example"), "shared"), "example"
    )
    surrogate_sets = materialize(
        representatives.select(
            "node",
            "size",
            F.slice("shared", -suffix_length, suffix_length).alias("shared"),
        )
    )
    all_sets = surrogate_sets.unionByName(ranked.drop("given"))
    clusters = _cluster_candidates(
        materialize(_build_posting_lists(distinct_suffixes, threshold)),
        all_sets,
        threshold,
    )

    is_connected = col("component").isNotNull() | (
        _max_candidate_size(threshold) == col("size")
    )
    suffix_components = (
        surrogates.join(clusters, "node", "left")
        .filter(is_connected)
        .select("tail", coalesce("component", "node"))
    )
    suffix_edges = lookup_join(
        suffixes.select("node", "tail"),
        suffix_components.toDF("tail", "other"),
        ["tail"],
        row_id=["node"],
    ).drop("tail")
    components = connected_components(
        suffix_edges.distinct().union(clusters.filter(col("node") >= 0))
    )
    members = materialize(
        components.join(ranked.select("node", "given"), "node").drop("node")
    )
    component_ids = members.groupBy("component").agg(F.min("given").alias("name"))
    return (
        lookup_join(members, component_ids, ["component"], row_id=["given"])
        .select("given", "name")
        .toDF("node", "component")
    )


def _cluster_candidates(
    postings: DataFrame, ranked: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(node, component)`` for each posting list member that is similar to another member."""
    within_block_tiles = postings.select(
        "node", array("list", _block(col("n_members"))).alias("tile")
    )
    clusters = connected_components(_links(within_block_tiles, ranked, threshold))
    multi_block_postings = postings.filter(col("n_members") > BLOCK_SETS)
    if multi_block_postings.isEmpty():
        return clusters
    cross_block_edges = _links(
        _assign_remaining_tiles(multi_block_postings, clusters), ranked, threshold
    )
    return connected_components(cross_block_edges.union(clusters))


def _rank_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return ``(node, size, shared)``, where ``shared`` holds the sorted ranks of items found in multiple sets."""
    set_items = sets.select("node", F.size("items").cast("long").alias("size"), "items")
    set_items = set_items.select("node", "size", explode("items").alias("item"))
    frequency_bits = shiftleft(floor(_CLASSES_PER_DOUBLING * log2("count")), _ID_BITS)
    item_rank = (frequency_bits + monotonically_increasing_id()).alias("number")
    shared_items = (
        set_items.groupBy("item")
        .count()
        .filter(col("count") > 1)
        .select("item", item_rank)
    )
    ranked_items = lookup_join(set_items, shared_items, ["item"], row_id=["node"])
    return ranked_items.groupBy("node", "size").agg(
        sort_array(collect_list("number")).alias("shared")
    )


def _min_candidate_size(threshold: Fraction) -> Column:
    return ceil(col("size") * threshold.numerator / threshold.denominator)


def _max_candidate_size(threshold: Fraction) -> Column:
    """Return the largest candidate size that passes the position filter, capped at the set's own size.

    If a suffix starts at the first item that two sets share, their overlap is limited to its ``n_left`` items.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("size")
    return least(
        size,
        floor(col("n_left").cast("long") * (numerator + denominator) / numerator)
        - size,
    )


def _explode_suffixes(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, size, item, n_left, tail)`` for each prefix item. ``tail`` is a 128-bit hash of its suffix."""
    position = col("place")
    suffix_length = F.size("shared") - col("place")
    prefix = F.slice(
        "shared",
        1,
        greatest(F.size("shared") - _min_candidate_size(threshold) + 1, lit(0)).cast(
            "int"
        ),
    )
    unique_sentinel = array(-1 - col("node"))
    hash_input = when(
        position < _STAND_INS_PER_SET, F.slice("shared", position + 1, suffix_length)
    ).otherwise(unique_sentinel)
    suffix_hash = struct(
        *(
            xxhash64(lit(half), "size", suffix_length, hash_input).alias(half)
            for half in ("high", "low")
        )
    )
    prefix_items = ranked.select(
        "node", "size", "shared", posexplode(prefix).alias("place", "item")
    )
    return prefix_items.select(
        "node", "size", "item", suffix_length.alias("n_left"), suffix_hash.alias("tail")
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return one row per suffix with an ``example`` set. ``node`` is that set's id, or a surrogate id if shared."""
    grouped_suffixes = suffixes.groupBy("tail", "size", "item", "n_left")
    suffix_counts = grouped_suffixes.agg(
        F.min("node").alias("example"), count("*").alias("n")
    )
    node_id = when(col("n") == 1, col("example")).otherwise(
        -1 - monotonically_increasing_id()
    )
    return suffix_counts.withColumns(
        {"node": node_id, "tail": when(col("n") > 1, col("tail"))}
    ).drop("n")


def _build_posting_lists(
    distinct_suffixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build an inverted index of ``(list, node, n_members)`` rows.

    Two similar sets share the list keyed by their rarest common item and the smaller set's size band.
    """
    size = col("size")

    def get_size_band(n_items: Column) -> Column:
        return length(F.bin(n_items))

    postings = (
        distinct_suffixes.withColumn("reach", _max_candidate_size(threshold))
        .withColumn(
            "band",
            explode(
                sequence(
                    get_size_band(_min_candidate_size(threshold)),
                    get_size_band(col("reach")),
                )
            ),
        )
        .withColumn("list", xxhash64("item", "band"))
    )
    can_be_smaller_set = (col("reach") == size) & (col("band") == get_size_band(size))
    min_set_sizes = (
        postings.filter(can_be_smaller_set)
        .groupBy("list")
        .agg(F.min(size).alias("smallest"))
    )
    eligible_postings = lookup_join(
        postings, min_set_sizes, ["list"], row_id=["node"]
    ).filter(col("reach") >= col("smallest"))
    list_sizes = (
        eligible_postings.groupBy("list")
        .agg(count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    return lookup_join(
        eligible_postings.select("list", "node"), list_sizes, ["list"], row_id=["node"]
    )


def _n_blocks(n_sets: Column) -> Column:
    return ceil(n_sets / BLOCK_SETS)


def _block(n_sets: Column) -> Column:
    """Hash-partition sets into blocks, differently for each posting list so that components merge across blocks."""
    return pmod(xxhash64("list", "node"), _n_blocks(n_sets))


def _assign_remaining_tiles(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(node, tile)``, pairing each block outside a list's largest component with every block of that list."""
    clustered_postings = materialize(
        postings.join(clusters, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    largest_components = (
        clustered_postings.groupBy("list", "n_members", "component")
        .count()
        .groupBy("list", "n_members")
        .agg(F.max(struct("count", "component")).alias("largest"))
        .filter(col("largest.count") < col("n_members"))
        .drop("n_members")
    )
    is_in_largest = col("component") == col("largest.component")
    n_in_largest = col("largest.count")
    n_outside = col("n_members") - n_in_largest
    block_id = when(
        is_in_largest, _n_blocks(n_outside) + _block(n_in_largest)
    ).otherwise(_block(n_outside))
    n_paired_blocks = _n_blocks(n_outside) + when(is_in_largest, 0).otherwise(
        _n_blocks(n_in_largest)
    )
    return (
        lookup_join(clustered_postings, largest_components, ["list"], row_id=["node"])
        .withColumn("met", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            "node",
            array("list", least(block_id, "met"), greatest(block_id, "met")).alias(
                "tile"
            ),
        )
    )


def _links(tiled: DataFrame, ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, other)`` edges connecting similar sets per tile. Tiles are deduplicated before joining items."""
    nodes_by_tile = tiled.groupBy("tile").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    tiles = materialize(
        nodes_by_tile.filter(F.size("nodes") > 1).select("nodes").distinct()
    )
    batch_size = min(_SETS_AT_ONCE, BLOCK_SETS)
    is_small = F.size("nodes") < _SMALL_TILE * batch_size
    tile_hash = xxhash64("nodes")
    n_sets, n_small_tile_sets = tiles.select(
        F.sum(F.size("nodes")), F.sum(when(is_small, F.size("nodes")))
    ).first()
    batch_id = when(
        is_small,
        pmod(tile_hash, lit(math.ceil(2 * (n_small_tile_sets or 1) / batch_size))),
    ).otherwise(tile_hash)
    n_partitions = max(
        tiled.sparkSession.sparkContext.defaultParallelism,
        (n_sets or 0) // _SETS_PER_TASK,
    )
    return (
        tiles.select(batch_id.alias("bundle"), explode("nodes").alias("node"))
        .join(ranked, "node")
        .repartition(n_partitions, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            lambda members: _spanning_links(members, threshold),
            "node BIGINT, other BIGINT",
        )
    )


def _spanning_links(members: pa.Table, threshold: Fraction) -> pa.Table:
    node_ids = members["node"].to_numpy()
    size = members["size"].to_numpy()
    shared_items = members["shared"].combine_chunks()
    sets = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(shared_items.value_lengths())),
        _renumber_by_frequency(shared_items.flatten()),
    )
    roots = np.arange(len(node_ids))
    for pending in _candidates(sets, size, threshold):
        # Compare sets outside the largest component with all pending sets until only that component remains.
        while len(
            outside_largest := pending[
                roots[pending] != np.bincount(roots[pending]).argmax()
            ]
        ):
            probe_batch = outside_largest[:_SETS_AT_ONCE]
            pending = np.setdiff1d(pending, probe_batch, assume_unique=True)
            for candidate_batch in np.array_split(
                pending, math.ceil(len(pending) / (4 * _SETS_AT_ONCE))
            ):
                set_indices = np.append(probe_batch, candidate_batch)
                left_roots, right_roots = (
                    roots[set_indices[positions]]
                    for positions in _similar(
                        sets.take(set_indices),
                        size[set_indices],
                        len(probe_batch),
                        threshold,
                    )
                )
                if (needs_merge := left_roots != right_roots).any():
                    roots = find_min_reachable_nodes(
                        len(node_ids), left_roots[needs_merge], right_roots[needs_merge]
                    )[roots]
    return pa.table({"node": node_ids, "other": node_ids[roots]}).filter(
        node_ids != node_ids[roots]
    )


def _renumber_by_frequency(items: pa.Array) -> np.ndarray:
    """Re-encode items as dense ids from 0, in ascending order of local frequency."""
    _, item_indices, item_counts = np.unique(
        items.to_numpy(), return_inverse=True, return_counts=True
    )
    return np.argsort(np.argsort(item_counts, kind="stable"))[item_indices]


def _candidates(
    sets: pa.ListArray, size: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield groups of set indices such that every similar pair in the tile shares at least one group."""
    if len(sets) <= _SETS_AT_ONCE:
        yield np.arange(len(sets))
        return
    set_indices, item_ids = np.divmod(
        np.sort(
            pc.list_parent_indices(sets).to_numpy() << 32 | sets.flatten().to_numpy()
        ),
        2**32,
    )
    suffix_lengths = sets.offsets.to_numpy()[set_indices + 1] - np.arange(len(item_ids))
    in_prefix = (
        suffix_lengths * threshold.denominator
        >= size[set_indices] * threshold.numerator
    )
    in_prefix &= np.bincount(item_ids, in_prefix)[item_ids] > 1
    item_ids, set_indices = np.divmod(
        np.sort(item_ids[in_prefix] << 32 | set_indices[in_prefix]), 2**32
    )
    group_ids = np.searchsorted(item_ids, item_ids) * 2 // _SETS_AT_ONCE
    yield from (
        np.unique(group)
        for group in np.split(set_indices, np.flatnonzero(np.diff(group_ids)) + 1)
        if len(group)
    )


def _similar(
    sets: pa.ListArray, size: np.ndarray, n_first: int, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the indices of the similar pairs that include at least one of the first ``n_first`` sets."""
    item_ids = sets.flatten().to_numpy()
    is_shared = np.bincount(item_ids) > 1
    shared_mask = is_shared[item_ids]
    set_indices = pc.list_parent_indices(sets).to_numpy()[shared_mask]
    column_indices = np.cumsum(is_shared)[item_ids[shared_mask]] - 1
    overlap = np.zeros((n_first, len(sets)), np.int64)
    for start in range(0, column_indices.max(initial=-1) + 1, _ITEMS_AT_ONCE):
        in_chunk = column_indices // _ITEMS_AT_ONCE == start // _ITEMS_AT_ONCE
        incidence_matrix = np.zeros(
            (len(sets), column_indices[in_chunk].max() - start + 1), np.float32
        )
        incidence_matrix[set_indices[in_chunk], column_indices[in_chunk] - start] = 1
        overlap += (incidence_matrix[:n_first] @ incidence_matrix.T).astype(np.int64)
    overlap *= threshold.numerator + threshold.denominator
    overlap -= threshold.numerator * size[:n_first, None]
    return np.nonzero(np.triu(overlap >= threshold.numerator * size, 1))
