"""Fixed-size sliding word windows over a batch of texts: hashing, anchor selection and text extraction."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from luresift.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    positions_within_rows,
    offsets_to_row_indices,
    splitmix64,
    split_words,
)


class KeyCounts(NamedTuple):
    """Distinct ``keys`` and their ``counts``. ``of_window`` maps windows to key indices, with one row per key type."""

    keys: np.ndarray
    counts: np.ndarray
    of_window: np.ndarray

    def recurring(self, total_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the windows whose keys all have a total count greater than one."""
        return (total_counts > 1)[self.of_window].all(axis=0)


class WordWindows:
    """All sliding windows of ``size`` words, each identified by its start index in the flattened ``words`` array."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        self.size, (self.words, self.offsets) = size, split_words(texts)
        self.per_text = np.maximum(np.diff(self.offsets) - size + 1, 0)
        self.starts = np.repeat(
            self.offsets[:-1], self.per_text
        ) + positions_within_rows(self.per_text)

    def anchors(self) -> KeyCounts:
        """Return each window's anchor, its minimum n-gram hash for n of about half ``size``, and its count in the batch.

        Identical windows share an anchor, as do most adjacent windows (Schleimer, Wilkerson and Aiken,
        "Winnowing", 2003). A window whose anchor occurs once in the corpus cannot be a duplicate.
        """
        ngram_size = self.size // 2 + 1
        ngram_hashes = _rolling_reduce(self._word_hashes(), ngram_size, _combine_hashes)
        key_indices, keys = pd.factorize(
            _rolling_reduce(ngram_hashes, self.size - ngram_size + 1, np.minimum)[
                self.starts
            ]
        )
        match_indices = pd.Index(keys).get_indexer(ngram_hashes)
        return KeyCounts(
            keys,
            np.bincount(match_indices[match_indices >= 0], minlength=len(keys)),
            key_indices[None],
        )

    def fingerprints(self, text_counts: np.ndarray) -> KeyCounts:
        """Return two 64-bit hashes per window, with counts weighted by each text's occurrences in ``text_counts``."""
        hashes = self._word_hashes()
        window_hashes = [
            _rolling_reduce(seeded, self.size, _combine_hashes)[self.starts]
            for seeded in (hashes, splitmix64(~hashes))
        ]
        key_indices, keys = pd.factorize(np.concatenate(window_hashes))
        counts = np.bincount(
            key_indices,
            np.tile(np.repeat(text_counts, self.per_text), len(window_hashes)),
        )
        return KeyCounts(
            keys, counts.astype(np.int64), key_indices.reshape(len(window_hashes), -1)
        )

    def wording(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of each span, with its words joined by single spaces."""
        words = self.words.take(
            np.repeat(starts, lengths) + positions_within_rows(lengths)
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words),
            pa.scalar(" ", words.type),
        )

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``starts``, ignoring any that cross a text boundary."""
        row_indices = offsets_to_row_indices(self.offsets)
        starts = starts[row_indices[starts] == row_indices[starts + self.size - 1]]
        n_boundaries = len(row_indices) + 1
        deltas = np.bincount(starts, minlength=n_boundaries) - np.bincount(
            starts + self.size, minlength=n_boundaries
        )
        return np.cumsum(deltas)[:-1] > 0

    def _word_hashes(self) -> np.ndarray:
        encoded = self.words.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def find_consecutive_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and the length of each run of consecutive integers in an ascending array."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-2) != 1)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64(first) + second


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by applying ``combine`` to two halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
