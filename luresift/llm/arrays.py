"""NumPy and Arrow helpers for work inside tasks.

A ragged array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row costs besides its text, so that runs of empty texts are bounded too.
ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """The position of each element within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def chunk_rows(offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the rows into stretches of at most ``longest`` elements; returns their rows and flat positions."""
    n_stretches = -(-np.diff(offsets) // longest)
    rows = offsets_to_row_indices(lengths_to_offsets(n_stretches))
    return rows, offsets[rows] + positions_within_rows(n_stretches) * longest


def count_per_row(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many elements of each row are true."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries without nulls as a ragged array of bytes, which are not copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array, which are not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_row_binaries(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each row of a ragged array of binaries as one binary."""
    data, starts = as_bytes(pieces)
    return to_binary_array(data, starts[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts as a ragged array."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the SplitMix64 step."""
    mixed = numbers.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the row by which ``column`` reaches ``n_bytes``."""
    held, room = [], n_bytes
    for batch in batches:
        used = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while (end := np.searchsorted(used, used[start] + room)) <= batch.num_rows:
            yield pa.concat_batches([*held, batch[start:end]])
            held, room, start = [], n_bytes, end
        if start < batch.num_rows:
            # A copy, so that the few rows left over do not keep their whole batch in memory.
            held.append(pa.concat_batches([batch[start:]]))
            room -= used[-1] - used[start]
    if held:
        yield pa.concat_batches(held)
