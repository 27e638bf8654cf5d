"""Aggregate key counts across the corpus and return the global totals to each sender.

Keys are 64-bit hashes, range-partitioned across reducers (hubs). They are shuffled as packed arrays, one
per sender and hub, which is much cheaper than one Spark row per key. With millions of senders and hubs each
array would hold a single key, so at that scale the hubs form a butterfly network: a key is routed in a few
hops of bounded fan-out, with partial aggregation at every hop, and its total returns along the same path.
Regardless of skew, a hub receives a key at most once from each of its senders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from luresift.llm.arrays import lengths_to_offsets

REQUEST_SCHEMA = "hub BIGINT, sender BIGINT, key_steps BINARY, counts BINARY"

# Summed over all responses, the last two columns give the total count of odd keys and how many have a nonzero count.
_RESPONSE_SCHEMA = (
    "hub BIGINT, sender BIGINT, totals BINARY, odd_total BIGINT, odd_keys BIGINT"
)


@dataclass(frozen=True)
class CountExchange:
    """A butterfly network of ``fan_out ** hops`` hubs. Each hop resolves one digit of the destination hub id."""

    fan_out: int
    hops: int

    @classmethod
    def with_hubs(cls, n_hubs: int, max_fan_out: int) -> CountExchange:
        """Create a network of at least ``n_hubs`` hubs with the fewest hops."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_hubs)
        return cls(math.ceil(n_hubs ** (1 / hops)), hops)

    def request(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.RecordBatch:
        """Build a sender's rows in ``REQUEST_SCHEMA``. Keys are sorted and delta-encoded."""
        sort_order = np.argsort(keys)
        keys, counts = keys[sort_order], counts[sort_order]
        destination = ((keys >> 32) * self.fan_out**self.hops >> 32).astype(np.int64)
        stride = self.fan_out ** (self.hops - hop)
        origin = sender if hop > 1 else np.random.default_rng(sender).integers(stride)
        hub = destination - destination % stride + origin % stride
        split_points = np.flatnonzero(np.diff(hub)) + 1
        return pa.record_batch(
            {
                "hub": hub[np.append(0, split_points)],
                "sender": np.full(len(split_points) + 1, sender),
                "key_steps": [
                    pack_integers(np.diff(chunk, prepend=np.uint64(0)))
                    for chunk in np.split(keys, split_points)
                ],
                "counts": [
                    pack_integers(chunk) for chunk in np.split(counts, split_points)
                ],
            }
        )

    def answer(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Return one response per request; ``resolve_key_totals`` decodes the responses for one ``sender``."""

        def compute_totals(hub_requests: pa.Table) -> pa.Table:
            keys, totals, key_indices = _aggregate_requests(hub_requests)
            odd_totals = totals[keys & 1 == 1]
            return _build_responses(
                hub_requests,
                totals,
                key_indices,
                odd_totals.sum(),
                np.count_nonzero(odd_totals),
            )

        def forward_requests(hub_requests: pa.Table) -> pa.Table:
            keys, counts, _ = _aggregate_requests(hub_requests)
            return pa.table(
                self.request(hub_requests["hub"][0].as_py(), keys, counts, hop + 1)
            )

        def relay_responses(hub_requests: pa.Table, responses: pa.Table) -> pa.Table:
            keys, _, key_indices = _aggregate_requests(hub_requests)
            odd_stats = (
                pc.sum(responses[name]).as_py() for name in ("odd_total", "odd_keys")
            )
            return _build_responses(
                hub_requests,
                resolve_key_totals(keys, responses),
                key_indices,
                *odd_stats,
            )

        by_hub = requests.groupBy("hub")
        if hop == self.hops:
            return by_hub.applyInArrow(compute_totals, _RESPONSE_SCHEMA)
        next_hop_responses = self.answer(
            by_hub.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return by_hub.cogroup(next_hop_responses.groupBy("sender")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )


def resolve_key_totals(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into the total for each key it requested."""
    totals = np.empty(len(keys), np.int64)
    totals[np.argsort(keys)] = np.concatenate(
        [unpack_integers(packed) for packed in responses.sort_by("hub")["totals"]]
    )
    return totals


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, omitting unused high bytes."""
    planes = (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T[: max(-(-int(values.max()).bit_length() // 8), 1)]
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    packed = bytes([len(planes)])
    for plane in planes:
        packed += compressor.compress(plane.tobytes()) + compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return packed + compressor.flush()


def unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode the output of ``pack_integers`` into unsigned integers."""
    payload = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a hub's distinct keys, their summed counts, and each request's indices into those keys."""
    counts = [unpack_integers(packed) for packed in requests["counts"]]
    key_indices, keys = pd.factorize(
        np.concatenate(
            [np.cumsum(unpack_integers(packed)) for packed in requests["key_steps"]]
        )
    )
    sums = np.bincount(key_indices, np.concatenate(counts)).astype(np.int64)
    return (
        keys,
        sums,
        np.split(key_indices, lengths_to_offsets(list(map(len, counts)))[1:-1]),
    )


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    odd_total: int,
    odd_keys: int,
) -> pa.Table:
    is_first = np.arange(requests.num_rows) == 0
    return pa.table(
        {
            "hub": requests["hub"],
            "sender": requests["sender"],
            "totals": [pack_integers(totals[indices]) for indices in key_indices],
            "odd_total": is_first * odd_total,
            "odd_keys": is_first * odd_keys,
        }
    )
