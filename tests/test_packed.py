"""Tests for packing texts into blocks."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from luresift.model import packed, term_index

# Synthetic vocabulary.
WORDS = [f"w{i}" for i in range(600)]


def build_word_index() -> term_index.TermIndex:
    terms = {
        "block": ["word"] * len(WORDS) + ["char"],
        "term": [*WORDS, "w1"],
        "idf": np.arange(len(WORDS) + 1) + 1.0,
    }
    return term_index.TermIndex(pa.table(terms), "-")


def test_blocks_are_independent_of_chunk_boundaries(monkeypatch):
    rows = [(" ".join(WORDS[i % 50 :][: i % 7] * (i % 3)), i % 2) for i in range(700)]
    expected = list(packed.pack_blocks(build_word_index(), rows))
    monkeypatch.setattr(term_index, "_PIECE_BYTES", 30)
    np.testing.assert_equal(
        list(packed.pack_blocks(build_word_index(), rows)), expected
    )
    assert [len(block.label) for block in expected] == [256, 256, 188]


def test_peak_memory_overhead_stays_bounded_with_more_long_texts(monkeypatch):
    monkeypatch.setattr(term_index, "_PIECE_BYTES", 100_000)

    def measure_peak_bytes(n_rows: int) -> int:
        blocks = packed.pack_blocks(build_word_index(), rows[:n_rows])
        baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            return max(
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline
                for _ in blocks
            )
        finally:
            tracemalloc.stop()

    rows = [(" ".join([*WORDS, str(i)]), i % 2) for i in range(2048)]
    assert measure_peak_bytes(2048) - sum(
        len(text) for text, _ in rows
    ) < 1.2 * measure_peak_bytes(512)
