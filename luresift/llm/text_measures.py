"""Text statistics. Each metric takes an array of non-null texts and returns one count per text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from luresift.llm.arrays import (
    as_bytes,
    count_per_row,
    offsets_to_row_indices,
    splitmix64,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def n_words(texts: pa.Array) -> np.ndarray:
    """Count words delimited by ASCII whitespace."""
    data, offsets = as_bytes(texts)
    in_word = _is_word_byte(data)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    return count_per_row(in_word & after_boundary[:-1], offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    data, offsets = as_bytes(texts)
    return pc.utf8_length(texts).to_numpy() - count_per_row(
        ~_is_word_byte(data), offsets
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count occurrences of the ``SYMBOLS`` characters, which are typical of markup and spam."""
    data, offsets = as_bytes(texts)
    return count_per_row(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
    )


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count uppercase ASCII letters (A-Z)."""
    data, offsets = as_bytes(texts)
    return count_per_row((data >= ord("A")) & (data <= ord("Z")), offsets)


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines."""
    lines = pc.split_pattern(texts, "\n")
    return count_per_row(_has_word(lines.values), lines.offsets.to_numpy())


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    return count_per_row(
        pd.Index(_factorize_per_text(lines.values, offsets)).duplicated()
        & _has_word(lines.values),
        offsets,
    )


def n_stutters(texts: pa.Array) -> np.ndarray:
    """Count words that repeat the immediately preceding word."""
    words, offsets = split_words(texts)
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(False)
    is_repeat[offsets] = False
    return count_per_row(is_repeat, offsets)


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by a ``WINDOW_WORDS``-gram that repeats within the text, including its first occurrence."""
    words, offsets = split_words(texts)
    row_indices = offsets_to_row_indices(offsets)
    word_ids = _factorize_per_text(words, offsets)
    starts = np.flatnonzero(
        np.arange(len(words)) + WINDOW_WORDS <= offsets[row_indices + 1]
    )
    window_hashes = np.zeros(len(starts), np.uint64)
    for i in range(WINDOW_WORDS):
        window_hashes = splitmix64(window_hashes) + word_ids[starts + i]
    duplicate_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
    is_covered = np.zeros(len(words), bool)
    for i in range(WINDOW_WORDS):
        is_covered[duplicate_starts + i] = True
    return count_per_row(is_covered, offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def _has_word(lines: pa.Array) -> np.ndarray:
    return pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0


def _factorize_per_text(items: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode items as integer IDs that match if and only if the items are equal and belong to the same text."""
    return (
        offsets_to_row_indices(offsets) << 32
        | items.dictionary_encode().indices.to_numpy()
    ).view(np.uint64)
