"""Pack documents into training sequences of several lengths.

Based on Yao et al., "Hierarchical balance packing" (2025). Short documents do not benefit from a long
context window, so each is assigned to the shortest tier it fits. Tiers are packed longest first, with
segments from shorter tiers filling the gaps. Each training step then batches sequences of the same tier
and similar attention cost to balance the load across devices.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from luresift.llm.arrays import ROW_BYTES, to_binary_array, as_bytes, rebatch_by_bytes
from luresift.llm.bpe import ID_TYPE, Codec
from luresift.llm.frames import estimate_num_partitions, sanitized_text
from luresift.operators.joins import find_skewed_keys
from luresift.runtime import MEGABYTE

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, tier BIGINT, step_id BIGINT"
)

# Sequence and step ids store the pool id in their high bits, shifted left by this amount.
_POOL_SHIFT = 32


class DocumentSegment(NamedTuple):
    """A contiguous range of tokens from one document."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context lengths, tokens per training step, and the end-of-document token id."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    step_tokens: int = 16_384
    end_id: int = 1

    def __post_init__(self) -> None:
        if not self.tiers or any(
            low >= high
            for low, high in pairwise([0, *self.tiers, self.step_tokens + 1])
        ):
            raise ValueError(
                "Tiers must be positive, ascending and no longer than a step."
            )


def pack(
    docs: DataFrame,
    codec: Codec,
    layout: PackingConfig = PackingConfig(),
    pool_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Pack documents into sequences and return one row per segment; each token is in exactly one segment.

    A segment covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, encoded in ``ids``.
    It begins at ``offset`` in sequence ``sequence_id``, which has size ``tier`` and belongs to ``step_id``.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which mixes the sources and
    keeps the result deterministic across task retries. File layout only affects rows duplicated often
    enough to cause skew, which are salted with their partition id. Every sequence is completely filled,
    except the last one in each pool.

    Null or empty text yields only the end token, and text exceeding the longest tier is split. Each row is
    packed separately, including duplicates and rows with a null id. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    n_bytes = texts.select(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_pools = math.ceil(n_bytes / pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids, step_ids = (
            count(key[0].as_py() << _POOL_SHIFT) for _ in range(2)
        )
        for batch in rebatch_by_bytes(batches, "text", 2 * pool_bytes):
            yield _pack_texts(batch, codec, layout, sequence_ids, step_ids)

    return (
        texts.withColumn("lot", _shuffle_key(texts))
        .withColumn("pool", pmod("lot", lit(n_pools)).cast("int"))
        .repartitionById(
            estimate_num_partitions(docs.sparkSession, n_pools, pool_bytes), "pool"
        )
        .sortWithinPartitions("pool", "lot")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def pack_into_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[DocumentSegment]]]:
    """Bin-pack documents with the given token counts and return the sequences for each tier."""
    max_length = tiers[-1]
    pending = _PendingSegments(max_length)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, max_length):
            pending.add(
                DocumentSegment(doc_index, start, min(max_length, length - start))
            )
    sequences = {tier: [] for tier in tiers}
    for lower_tier, tier in reversed(list(pairwise([0, *tiers]))):
        while (first_length := pending.longest()) > lower_tier:
            sequence = [pending.take(first_length)]
            gap = tier - first_length
            while gap and (segment := pending.take_for(gap)):
                sequence.append(segment)
                gap -= segment.length
            sequences[tier].append(sequence)
    return sequences


def attention_cost(sequence: Sequence[DocumentSegment]) -> int:
    """Estimate the self-attention cost as the sum of squared segment lengths."""
    return sum(segment.length**2 for segment in sequence)


def _shuffle_key(texts: DataFrame) -> Column:
    """Return the hash that determines a row's pool and sort order, salted for skewed rows."""
    key_columns = ["doc_id", "text"]
    row_hash = xxhash64(*key_columns)
    # Heavily duplicated rows imply a skewed doc_id, which can be checked without scanning the text column.
    if not find_skewed_keys(texts, ["doc_id"]):
        return row_hash
    is_skewed = row_hash.isin(
        [skewed_hash for skewed_hash, _ in find_skewed_keys(texts, key_columns)]
    )
    return when(is_skewed, xxhash64(row_hash, spark_partition_id())).otherwise(row_hash)


class _PendingSegments:
    """Unassigned segments, indexed by length. Each belongs to the shortest tier it fits."""

    def __init__(self, longest: int) -> None:
        self._pieces = defaultdict(list)
        self._counts = np.zeros(longest + 1, np.int64)

    def add(self, segment: DocumentSegment) -> None:
        self._pieces[segment.length].append(segment)
        self._counts[segment.length] += 1

    def take(self, length: int) -> DocumentSegment:
        self._counts[length] -= 1
        return self._pieces[length].pop()

    def longest(self) -> int:
        return int(np.flatnonzero(self._counts > 0).max(initial=0))

    def take_for(self, gap: int) -> DocumentSegment | None:
        """Pop the longest segment that fills ``gap`` alone or in a pair, else the longest that fits, else split off a prefix."""
        lengths = np.flatnonzero(self._counts > 0)
        candidates = lengths[lengths <= gap]
        if len(candidates):
            remainders = gap - candidates
            exact_fits = candidates[
                (remainders == 0)
                | (self._counts[remainders] > (remainders == candidates))
            ]
            return self.take((exact_fits if len(exact_fits) else candidates)[-1])
        if not len(lengths):
            return None
        doc_index, start, length = self.take(lengths[0])
        self.add(DocumentSegment(doc_index, start + gap, length - gap))
        return DocumentSegment(doc_index, start, gap)


def _pack_texts(
    docs: pa.RecordBatch,
    codec: Codec,
    layout: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> pa.RecordBatch:
    data, byte_offsets = as_bytes(codec.encode(docs["text"]))
    token_ids = np.insert(
        data.view(ID_TYPE), byte_offsets[1:] // ID_TYPE.itemsize, layout.end_id
    )
    offsets = byte_offsets // ID_TYPE.itemsize + np.arange(len(byte_offsets))

    assignments = []
    for tier, sequences in pack_into_tiers(
        np.diff(offsets).tolist(), layout.tiers
    ).items():
        steps = batched(
            sorted(sequences, key=attention_cost, reverse=True),
            layout.step_tokens // tier,
        )
        for step, step_id in zip(steps, step_ids, strict=False):
            for sequence, sequence_id in zip(step, sequence_ids, strict=False):
                offset = 0
                for segment in sequence:
                    assignments.append((*segment, sequence_id, offset, tier, step_id))
                    offset += segment.length

    doc_index, start, length, sequence_id, offset, tier, step_id = np.array(
        sorted(assignments)
    ).T
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "ids": to_binary_array(
                token_ids, np.append(offsets[doc_index] + start, len(token_ids))
            ).cast(pa.binary()),
            "doc_tokens": np.diff(offsets)[doc_index],
            "sequence_id": sequence_id,
            "offset": offset,
            "tier": tier,
            "step_id": step_id,
        }
    )
