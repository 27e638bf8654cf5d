"""Find near-duplicate vectors with a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in almost the same order (Amato and Savino, 2008;
Tellez, Chavez and Navarro, 2013). A vector's signature is its nearest pivots in order, and it is added to
the posting lists of the first few. Vectors that share a posting list and enough pivots are candidate
pairs, which are verified by cosine similarity.

Pairs are never shuffled: posting lists are compared in tiles of bounded size, and a tile emits only each
vector's link count and one reachable vector. A vector is replicated to every tile of its block, so a
list with many blocks is first split by a second pivot.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from luresift.llm.frames import bounded_sample, min_per_component
from luresift.operators.components import find_min_reachable_nodes
from luresift.operators.joins import lookup_join, salted_join
from luresift.runtime import materialize

_LIST = ["space", "list", "branch"]

_NO_CORE = _UNDIVIDED = -1
_MIN_PIVOTS = 16
_SAMPLE_PER_PIVOT = 4

# Minimum pivot separation, in multiples of the threshold angle. Near duplicates would rank closer pivots at random.
_PIVOT_SPACING = 3

# A pivot with this many sampled vectors within the similarity threshold marks a dense cluster of near duplicates.
_CROWD = 4

_ROWS_AT_ONCE = 512
_BLOCK_BITS = 32


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. They affect recall and cost but never cause false positives.

    The pivot count is about twice the square root of the vector count, capped at ``max_pivots``, and
    pivots are chosen from a sample four times as large. A vector's signature has ``n_described`` pivots,
    and candidates must share ``min_shared``. A vector is indexed under every combination of
    ``pivots_per_list`` among its nearest ``n_posted``; pivot pairs keep posting lists short for billions
    of vectors. A tile compares two blocks of about ``block_size`` vectors.
    """

    max_pivots: int = 8192
    n_described: int = 12
    min_shared: int = 5
    n_posted: int = 4
    pivots_per_list: int = 1
    block_size: int = 1024


class _Pivots(NamedTuple):
    directions: np.ndarray
    crowded: np.ndarray


def find_near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each input row ``(vec_id, embedding, label)``.

    Two rows are linked if their labels match and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component; that row is marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Repeated rows are linked like
    any other duplicates. ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored, and empty input gives empty output.
    """
    hashed = vectors.select("vec_id", "label", "embedding").withColumn(
        "copy_of", _content_hash()
    )
    nodes = materialize(
        hashed.dropna(subset="copy_of")
        .groupBy("copy_of")
        .agg(
            first(struct("label", size("embedding"))).alias("space"),
            first("embedding").alias("embedding"),
            count("*").alias("n_copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    signatures = materialize(
        _assign_pivots(nodes, _choose_pivots(nodes, threshold, index), threshold, index)
    )
    links = materialize(
        _find_posting_list_links(signatures, threshold, index).unionByName(
            _find_core_links(signatures)
        )
    )
    node_results = (
        nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(
            min_per_component(nodes, links.filter(col("node") != col("other"))),
            "node",
            "left",
        )
        .select(
            "copy_of",
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            coalesce("least", "first").alias("least"),
        )
    )
    component_id = coalesce("least", "vec_id").cast("long")
    members = materialize(hashed.select("vec_id", "copy_of"))
    return salted_join(members, node_results, ["copy_of"], "left", ["vec_id"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and vector, or null for a row that cannot be linked."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    can_link = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return when(
        can_link,
        struct(*(xxhash64(lit(salt), "label", vector).alias(salt) for salt in "ab")),
    )


def _as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors truncated or padded to ``dim`` and their full norms, both scaled so squaring cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = np.cumsum(lengths) - lengths
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    values = np.ldexp(
        values,
        -np.repeat(np.frexp(np.maximum.reduceat(np.abs(values), starts))[1], lengths),
    )
    columns = np.arange(dim)
    matrix = np.where(
        columns < lengths[:, None],
        values.take(starts[:, None] + columns, mode="clip"),
        0.0,
    )
    return matrix, np.sqrt(np.add.reduceat(values**2, starts))


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix, norms = _as_matrix(vectors, dim)
    return matrix / norms[:, None]


def _choose_pivots(nodes: DataFrame, threshold: float, index: IndexSettings) -> _Pivots:
    """Select well-separated vectors from a sample and move each to the centroid of its sampled near duplicates."""
    n_pivots = min(max(2 * math.isqrt(nodes.count()), _MIN_PIVOTS), index.max_pivots)
    sample = bounded_sample(nodes, _SAMPLE_PER_PIVOT * n_pivots, "copy_of").toArrow()[
        "embedding"
    ]
    if not len(sample):
        return _Pivots(np.ones((1, 1)), np.zeros(1, bool))
    lengths = pc.list_value_length(sample).to_numpy()
    dim = np.bincount(lengths).argmax()
    remaining = _to_unit_vectors(sample.filter(lengths == dim), dim)
    max_cosine = math.cos(min(_PIVOT_SPACING * math.acos(threshold), math.pi / 3))
    centroids, is_dense = [], []
    while len(remaining) and len(centroids) < n_pivots:
        cosines = remaining @ remaining[0]
        cosines[0] = 1.0
        centroids.append(remaining[cosines >= threshold].sum(axis=0))
        is_dense.append(np.count_nonzero(cosines >= threshold) >= _CROWD)
        remaining = (
            remaining[cosines < max_cosine]
            if (cosines[1:] >= max_cosine).any()
            else remaining[1:]
        )
    return _Pivots(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), np.array(is_dense)
    )


def _assign_pivots(
    nodes: DataFrame, pivots: _Pivots, threshold: float, index: IndexSettings
) -> DataFrame:
    """Add ``nearest`` (the vector's nearest pivots, in order) and ``core``.

    The core of a dense cluster holds the vectors within half the threshold angle of its pivot. By the triangle
    inequality any two of them are linked, so their links are counted without pairwise comparison.
    """
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    signature_size = min(index.n_described, len(pivots.directions))

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        cosines = (
            _to_unit_vectors(vectors, pivots.directions.shape[1]) @ pivots.directions.T
        )
        nearest = np.argpartition(-cosines, signature_size - 1)[:, :signature_size]
        nearest = np.take_along_axis(
            nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1)), 1
        )
        in_core = pivots.crowded[nearest[:, 0]] & (cosines.max(axis=1) >= core_cosine)
        pivot_lists = pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), signature_size
        ).cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [pivot_lists, np.where(in_core, nearest[:, 0], _NO_CORE)],
            ["nearest", "core"],
        )

    @arrow_udf("nearest ARRAY<INT>, core BIGINT")
    def signature_udf(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _ROWS_AT_ONCE)
        return pa.concat_arrays(
            [
                compute_signatures(vectors.slice(start, _ROWS_AT_ONCE))
                for start in starts
            ]
        )

    signatures = nodes.withColumn("description", signature_udf("embedding"))
    return signatures.select("node", "space", "embedding", "n_copies", "description.*")


def _find_core_links(signatures: DataFrame) -> DataFrame:
    members = signatures.filter(col("core") != _NO_CORE).select(
        "space", "core", "node", "n_copies"
    )
    cores = members.groupBy("space", "core").agg(
        F.min("node").alias("other"), F.sum("n_copies").alias("size")
    )
    joined = salted_join(members, cores, ["space", "core"], row_id=["node"])
    return joined.select(
        "node", "other", (col("size") - col("n_copies")).alias("n_links")
    )


def _find_posting_list_links(
    signatures: DataFrame, threshold: float, index: IndexSettings
) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold, index)

    tiles = _assign_tiles(signatures, index).groupBy(*_LIST, "low", "high")
    return tiles.applyInArrow(compare, "node BIGINT, other BIGINT, n_links BIGINT")


def _with_branches(postings: DataFrame, index: IndexSettings) -> DataFrame:
    """Add ``branch``, an extra pivot that splits a long posting list when doing so shuffles fewer vectors.

    This is prefix filtering: candidates share ``min_shared`` pivots, so their lowest shared pivot outside the
    list key is among the lowest few of both. Indexing a vector under those few loses no candidates.
    """
    if min(index.min_shared, index.n_described) <= index.pivots_per_list:
        return postings.withColumn("branch", lit(_UNDIVIDED))
    n_branches = greatest(size("nearest") - index.min_shared + 1, lit(1))
    branches = F.slice(array_sort(array_except("nearest", "list")), 1, n_branches)
    n_shuffled = col("count") * ceil(col("count") / index.block_size)
    is_branch = col("branch") != _UNDIVIDED
    split_lists = (
        postings.select(
            "space", "list", explode(array_append(branches, _UNDIVIDED)).alias("branch")
        )
        .groupBy(_LIST)
        .count()
        .groupBy("space", "list")
        .agg(
            (
                F.sum(when(is_branch, n_shuffled)) < F.sum(when(~is_branch, n_shuffled))
            ).alias("is_divided")
        )
        .filter("is_divided")
    )
    branch = explode(when(col("is_divided"), branches).otherwise(lit([_UNDIVIDED])))
    return lookup_join(
        postings, split_lists, ["space", "list"], "left", ["node"]
    ).withColumn("branch", branch)


def _assign_tiles(signatures: DataFrame, index: IndexSettings) -> DataFrame:
    """Build the posting lists, split each into blocks, and replicate the blocks to one tile per block pair."""
    combos = combinations(range(index.n_posted), index.pivots_per_list)
    list_keys = (
        array_sort(array_compact(array(*(get("nearest", i) for i in combo))))
        for combo in combos
    )
    is_complete = size("list") == least(lit(index.pivots_per_list), size("nearest"))
    postings = signatures.withColumn(
        "list", explode(array_distinct(array(*list_keys)))
    ).filter(is_complete)
    postings = _with_branches(postings, index)
    layouts = (
        postings.groupBy(*_LIST, "core")
        .agg(ceil(count("*") / index.block_size).alias("n_blocks"))
        .groupBy(_LIST)
        .agg(map_from_entries(collect_list(struct("core", "n_blocks"))).alias("layout"))
    )
    core = col("core")
    other_core = col("other_core")
    own_block = shiftleft(core, _BLOCK_BITS) + pmod(
        xxhash64("node"), col("layout")[core]
    )
    other_block = shiftleft(other_core, _BLOCK_BITS) + col("number")
    return (
        salted_join(postings, layouts, _LIST, row_id=["node"])
        .select(
            "*",
            own_block.alias("block"),
            explode("layout").alias("other_core", "n_blocks"),
        )
        .filter((core == _NO_CORE) | (core != other_core))
        .withColumn("number", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", other_block), "high": greatest("block", other_block)}
        )
        .select(
            *_LIST, "low", "high", "block", "node", "embedding", "n_copies", "nearest"
        )
    )


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by each left/right pair, given one row of ``pivots`` per vector."""
    distinct, codes = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(distinct), len(right)), np.uint8)
    membership[codes[right], np.arange(len(right))[:, None]] = 1
    return sum(membership[pivot] for pivot in codes[left].T)


def _candidates(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, index: IndexSettings
) -> np.ndarray:
    """Return a mask of pairs that share enough pivots but no earlier posting list, so each pair is counted once."""
    nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(tile.num_rows, -1)
    list_key = tile["list"][0].as_py()
    indexed = nearest[:, : index.n_posted]
    sentinels = -1 - np.arange(tile.num_rows)[:, None]
    branch = tile["branch"][0].as_py()
    is_first_match = _count_shared_pivots(
        np.where(indexed <= list_key[-1], indexed, sentinels), left, right
    ) == len(list_key)
    if branch != _UNDIVIDED:
        earlier_branches = np.where(
            (nearest < branch) & ~np.isin(nearest, list_key), nearest, sentinels
        )
        is_first_match &= _count_shared_pivots(earlier_branches, left, right) == 0
    has_min_shared = _count_shared_pivots(nearest, left, right) >= min(
        index.min_shared, nearest.shape[1]
    )
    return is_first_match & has_min_shared & (left[:, None] != right)


def _compare_tile(tile: pa.Table, threshold: float, index: IndexSettings) -> pa.Table:
    block, node, n_copies = (
        tile[name].to_numpy() for name in ("block", "node", "n_copies")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_candidate = _candidates(tile, left, right, index)
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    adjacency = is_candidate[np.ix_(left_mask, right_mask)]
    if adjacency.size:
        matrix, norms = _as_matrix(tile["embedding"], len(tile["embedding"][0]))
        adjacency &= (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
    n_links = np.zeros(tile.num_rows, np.int64)
    n_links[left], n_links[right] = (
        adjacency @ n_copies[right],
        n_copies[left] @ adjacency,
    )
    src, dst = np.nonzero(adjacency)
    roots = find_min_reachable_nodes(tile.num_rows, left[src], right[dst])
    return pa.table({"node": node, "other": node[roots], "n_links": n_links}).filter(
        n_links > 0
    )
