"""Tests that sequence packing preserves every token and needs minimal padding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import shiftright, spark_partition_id

from luresift.llm import frames
from luresift.llm.packing import PackingConfig, DocumentSegment, pack_into_tiers, pack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def group_pieces(pieces, group_key: str, sort_key: str) -> dict[int, list]:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_contiguous(pieces, offset_col: str) -> None:
    assert [piece[offset_col] for piece in pieces] == [
        0,
        *accumulate(piece.length for piece in pieces[:-1]),
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, int(rng.lognormvariate(4.5, 1))) for _ in range(1500)),
    ]


@pytest.fixture(scope="module")
def pieces(spark, codec, texts) -> list:
    return pack(documents(spark, enumerate(texts)), codec, pool_bytes=1 << 20).collect()


def test_pieces_reconstruct_document_token_ids_with_eos(pieces, texts, library):
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        doc_pieces, expected_ids = by_document[doc_id], [
            *library.encode(text or "").ids,
            1,
        ]
        assert_contiguous(doc_pieces, "start")
        assert (
            np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4").tolist()
            == expected_ids
        )
        assert all(
            piece.doc_tokens == len(expected_ids)
            and len(piece.ids) == 4 * piece.length > 0
            for piece in doc_pieces
        )


def test_at_most_one_sequence_per_pool_needs_padding(pieces):
    padding = []
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        assert_contiguous(sequence, "offset")
        padding.append(sequence[0].tier - sum(piece.length for piece in sequence))
    assert min(padding) == 0
    assert (
        np.count_nonzero(padding)
        <= len({piece.sequence_id >> 32 for piece in pieces})
        == 2
    )
    assert {piece.tier for piece in pieces} == {512, 1024, 2048}


def test_each_step_has_one_tier_and_balanced_sequence_costs(pieces):
    allocated_cost = useful_cost = 0
    for step in group_pieces(pieces, "step_id", "offset").values():
        (tier,) = {piece.tier for piece in step}
        costs = [
            sum(piece.length**2 for piece in sequence)
            for sequence in group_pieces(step, "sequence_id", "offset").values()
        ]
        assert len(costs) * tier <= PackingConfig().step_tokens
        allocated_cost = allocated_cost + max(costs) * len(costs)
        useful_cost = useful_cost + sum(costs)
    assert useful_cost > 0.9 * allocated_cost


def test_result_is_independent_of_input_order_and_partitioning(
    spark, codec, texts, pieces
):
    reordered = documents(spark, reversed(list(enumerate(texts)))).repartition(7)
    assert sorted(pack(reordered, codec, pool_bytes=1 << 20).collect()) == sorted(
        pieces
    )


def test_task_count_scales_with_pool_count(spark, codec, monkeypatch):
    monkeypatch.setattr(frames, "SPLIT_BYTES", 20_000)
    docs = documents(spark, enumerate(["a few words to pack " * 10] * 600))
    pools = pack(docs, codec, pool_bytes=10_000).select(
        spark_partition_id(), shiftright("sequence_id", 32)
    )
    pools_per_task = Counter(task for task, _ in set(pools.collect()))
    assert len(pools_per_task) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(pools_per_task.values()) == 2


def test_longer_tiers_are_packed_first_and_filled_from_shorter_tiers():
    assert pack_into_tiers([13, 2, 1, 4, 2, 2], tiers=[4, 8]) == {
        8: [
            [DocumentSegment(0, 0, 8)],
            [
                DocumentSegment(0, 8, 5),
                DocumentSegment(5, 0, 2),
                DocumentSegment(2, 0, 1),
            ],
        ],
        4: [
            [DocumentSegment(3, 0, 4)],
            [DocumentSegment(4, 0, 2), DocumentSegment(1, 0, 2)],
        ],
    }
    assert pack_into_tiers([6, 6], tiers=[4, 8]) == {
        8: [[DocumentSegment(1, 0, 6), DocumentSegment(0, 0, 2)]],
        4: [[DocumentSegment(0, 2, 4)]],
    }


def test_packs_duplicate_rows_and_null_ids_when_pool_overflows(spark, codec):
    rows = [*[(1, "the same text")] * 400, (None, "no id"), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "start", "length", "ids")
    packed = pack(
        docs, codec, PackingConfig(tiers=(8, 16), step_tokens=32), pool_bytes=2000
    ).collect()
    token_counts = Counter()
    for sequence in group_pieces(packed, "sequence_id", "offset").values():
        assert_contiguous(sequence, "offset")
        for piece in sequence:
            token_counts[piece.doc_id] += piece.length
    assert token_counts == {1: 400 * 4, None: 3 + 1}


@pytest.mark.parametrize("tiers", [(), (0, 8), (8, 8), (16, 8), (2**20,)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError, match="Tiers"):
        PackingConfig(tiers)
