"""Detect near-duplicate documents with SimHash fingerprints.

Candidate pairs are generated from deletion variants (Zhang et al., "HmSearch", 2013). When two
fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs by at most one bit. Those segments share a variant with one bit masked, so an equi-join on the
variants has no false negatives, and the segments are long enough to keep false positives rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    to_json,
)

from luresift.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    positions_within_rows,
    offsets_to_row_indices,
    split_words,
)
from luresift.llm.frames import (
    document_key,
    join_documents,
    apply_with_passthrough,
    min_per_component,
    sanitized_text,
    with_computed_columns,
)
from luresift.operators.components import find_min_reachable_nodes
from luresift.operators.joins import salted_join
from luresift.runtime import materialize

BITS = 64
SHINGLE_SEED = 42

# Maximum fingerprints per side of a comparison. Larger groups sharing a segment value are split.
BLOCK_SIZE = 1024

# Tiles (pairs of blocks) with at most this many fingerprint pairs are compared natively in Spark.
_SMALL_TILE = 16

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of the text's XXH64 shingle hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, weighted by frequency. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null texts and texts with no words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"fingerprint": _majority_bits(*_shingle_hashes(texts, shingle_words))}

    return with_computed_columns(
        docs, sanitized_text(), compute_fingerprints, "fingerprint BIGINT"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents by their full text and return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest ID in the connected component. Null texts and texts with no words share a component, as do
    duplicate rows. ``component_id`` is null only if every ID in the component is null.

    Other columns are ignored, and empty input produces empty output. Text is never shuffled, and
    fingerprints are deduplicated before the search.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance)
    return clustered.select(
        "document.doc_id",
        "fingerprint",
        col("representative.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest ID is kept, with ties broken by text hash. If it is duplicated, one copy is kept.
    """
    clustered = _with_representatives(docs, shingle_words, max_distance)
    representatives = (
        clustered.filter(col("document") == col("representative"))
        .select("document")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(to_json("others"))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        matched = join_documents(
            df.withColumn("document", document_key()), representatives, "left_semi"
        )
        return (
            matched.withColumn("number", row_number)
            .filter(col("number") == 1)
            .select(df.columns)
        )

    return apply_with_passthrough(docs, deduplicate)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a reduced set of ``(node, other)`` edges between distinct fingerprints.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    n_segments = max_distance // 2 + 1
    bounds = [BITS * i // n_segments for i in range(n_segments + 1)]
    blocks = materialize(_build_segment_blocks(fingerprints, bounds))
    values = blocks.select("low", "high", "value").distinct()
    value_pairs = _find_one_bit_neighbours(values).unionByName(
        values.select("low", "value", col("value").alias("other_value"))
    )
    left_blocks = blocks.select("low", "value", "block", "members")
    right_blocks = left_blocks.toDF(
        "low", "other_value", "other_block", "other_members"
    )
    is_cross_block = (col("value") != col("other_value")) | (
        col("block") < col("other_block")
    )
    is_within_block = (col("block") == col("other_block")) & (size("members") > 1)
    tiles = (
        value_pairs.join(left_blocks, ["low", "value"])
        .join(right_blocks, ["low", "other_value"])
        .filter(is_cross_block | is_within_block)
    )

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                (members.values.to_numpy() for members in column)
                for column in batch.columns
            )
            edges = np.hstack(
                [
                    _spanning_links(left, right, max_distance)
                    for left, right in zip(*sides, strict=True)
                ]
            )
            yield pa.record_batch({"node": edges[0], "other": edges[1]})

    def is_linked(left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)).between(1, max_distance)

    # Nearly all tiles are false positives between single fingerprints. Drop them here, before another shuffle.
    is_small = size("members") * size("other_members") <= _SMALL_TILE
    has_link = exists(
        "members",
        lambda left: exists("other_members", lambda right: is_linked(left, right)),
    )
    candidates = materialize(
        tiles.select("members", "other_members").filter(~is_small | has_link)
    )
    small_tile_pairs = candidates.filter(is_small).select(
        explode("members").alias("node"), explode("other_members").alias("other")
    )
    large_tile_edges = (
        candidates.filter(~is_small)
        .repartition(*candidates.columns)
        .mapInArrow(compute_edges, "node BIGINT, other BIGINT")
    )
    return small_tile_pairs.filter(is_linked(col("node"), col("other"))).union(
        large_tile_edges
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted_docs = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(
        fingerprinted_docs.select(document_key().alias("document"), "fingerprint")
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    nodes = nodes.withColumn("node", col("fingerprint"))
    component_mins = min_per_component(
        nodes, link_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    representative = coalesce("least", "first").alias("representative")
    representatives = nodes.join(component_mins, "node", "left").select(
        "fingerprint", representative
    )
    return salted_join(
        fingerprints, representatives, ["fingerprint"], row_id=["document"]
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = as_bytes(
        pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    )
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = np.repeat(offsets[:-1], n_shingles) + positions_within_rows(
        n_shingles
    )
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = map(
        slice,
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(word_bytes.tobytes().__getitem__, spans),
        repeat(SHINGLE_SEED),
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), lengths_to_offsets(
        n_shingles
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, using byte histograms to take 8 passes instead of 64."""
    n_texts = len(offsets) - 1
    bin_offsets = offsets_to_row_indices(offsets) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=n_texts * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(n_texts, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(
            2 * bit_counts > np.diff(offsets)[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _build_segment_blocks(fingerprints: DataFrame, bounds: list[int]) -> DataFrame:
    """Group fingerprints into bounded-size blocks by the ``value`` of each bit segment ``[low, high)``."""
    segments = (
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            shiftrightunsigned(
                shiftleft("fingerprint", BITS - high), BITS - high + low
            ).alias("value"),
        )
        for low, high in pairwise(bounds)
    )
    sort_keys = ["low", "value", "fingerprint"]
    return (
        fingerprints.select("fingerprint", inline(array(*segments)))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("block", expr(f"monotonically_increasing_id() DIV {BLOCK_SIZE}"))
        .groupBy("low", "high", "value", "block")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_one_bit_neighbours(values: DataFrame) -> DataFrame:
    """Find segment values that differ by one bit by joining on their deletion variants.

    At most two distinct values share a variant, so the join has no skewed keys.
    """
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("position"))
    positions = explode(sequence(lit(0), col("high") - col("low") - 1)).alias(
        "position"
    )
    variants = values.select("low", "value", positions).withColumn(
        "variant", col("value").bitwiseOR(bit_mask)
    )
    with_bit_unset = variants.filter(col("value") != col("variant"))
    with_bit_set = variants.filter(col("value") == col("variant"))
    join_keys = ["low", "position", "variant"]
    matched = with_bit_unset.select(join_keys).join(
        with_bit_set.select(join_keys).hint("merge"), join_keys
    )
    return matched.select("low", col("variant").bitwiseXOR(bit_mask), "variant").toDF(
        "low", "value", "other_value"
    )


def _spanning_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of edges from each linked fingerprint to its component's minimum within the tile."""
    left_idx, right_idx = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    if not len(left_idx):
        return np.empty((2, 0), np.int64)
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_min_reachable_nodes(
            len(nodes), node_ids[left_idx], node_ids[len(left) + right_idx]
        )
    ]
    return np.array([nodes, roots])[:, nodes != roots]
