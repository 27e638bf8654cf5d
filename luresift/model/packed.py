"""Block-packed TF-IDF vectors, about a fifth of the size of Spark ML vectors. This module runs on executors.

Each weight is the product of the term's idf, a normalization factor per text and term type (word or character),
and a sublinear term frequency that is almost always 1. A block therefore stores little more than each text's term
ids, with no loss of precision. Models with different vocabularies and training rows can share a block, since only
the idf and the normalization factors are model-specific.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from luresift.model.term_index import TermMatches, TermIndex

BLOCK_ROWS = 256

_BLOCKS_PER_BATCH = 16

# Matrix products process this many runs at a time, so that intermediate arrays fit in the CPU cache.
_RUNS_PER_BATCH = 224


class Block(NamedTuple):
    """A packed batch of labelled texts, split into runs that each hold one text's word or character terms.

    ``is_member`` and ``run_scale`` have one row per model. Texts outside a model's training set are zero vectors.
    ``run_repeats`` counts each run's terms with tf > 1; ``repeated`` holds their ids and ``repeats`` their frequencies.
    """

    label: np.ndarray
    term: np.ndarray
    run_row: np.ndarray
    run_length: np.ndarray
    is_member: np.ndarray
    run_scale: np.ndarray
    run_repeats: np.ndarray
    repeated: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(
        cls,
        index: TermIndex,
        matches: TermMatches,
        labels: np.ndarray,
        is_member: np.ndarray,
        idfs: np.ndarray,
    ) -> Block:
        """Build a block from term ``matches`` and one label per text."""
        starts = np.flatnonzero(
            np.diff(2 * matches.row + index.is_char[matches.term], prepend=-1) != 0
        )
        run_row = matches.row[starts]
        repeated_idx = np.flatnonzero(matches.tf > 1)
        sublinear_tf = 1 + np.log(matches.tf[repeated_idx])
        run_scale = np.zeros((len(idfs), len(starts)))
        for idf, train_mask, scale in zip(idfs, is_member, run_scale, strict=True):
            tfidf = idf.take(matches.term)
            tfidf[repeated_idx] *= sublinear_tf
            norms = np.sqrt(np.add.reduceat(tfidf * tfidf, starts))
            np.divide(train_mask[run_row], norms, out=scale, where=norms > 0)
        return cls(
            *map(
                _downcast_counts,
                (
                    labels,
                    matches.term,
                    run_row,
                    np.diff(starts, append=len(matches.term)),
                ),
            ),
            is_member,
            run_scale,
            _downcast_counts(
                np.diff(np.searchsorted(repeated_idx, starts), append=len(repeated_idx))
            ),
            *map(
                _downcast_counts, (matches.term[repeated_idx], matches.tf[repeated_idx])
            ),
        )


def pack_blocks(
    index: TermIndex, rows: Iterable[tuple], idfs: np.ndarray | None = None
) -> Iterator[Block]:
    """Pack ``(processed, label)`` rows into blocks of ``BLOCK_ROWS``, by default for one model with the index's idf.

    For multiple models, pass ``idfs`` with one row per model and 0 for out-of-vocabulary terms. Each input row must
    then end with one flag per model, indicating whether the row is in that model's training set.
    """
    idfs = index.column("idf")[None] if idfs is None else idfs
    for batch in batched(map(tuple, rows), _BLOCKS_PER_BATCH * BLOCK_ROWS):
        # Sort each block by its flags, so that the rows a model skips form a few contiguous ranges.
        sorted_rows = (
            row
            for block in batched(batch, BLOCK_ROWS)
            for row in sorted(block, key=lambda row: row[:1:-1])
        )
        texts, labels, *flags = zip(*sorted_rows, strict=True)
        is_member = np.array(flags or [[True] * len(batch)], bool)
        yield from _iter_blocks(
            index,
            pa.array(texts, pa.string()),
            np.array(labels, np.uint8),
            is_member,
            idfs,
        )


def _iter_blocks(
    index: TermIndex,
    texts: pa.Array,
    labels: np.ndarray,
    is_member: np.ndarray,
    idfs: np.ndarray,
) -> Iterator[Block]:
    """Yield each block as soon as it is complete, to limit the unpacked data in memory even for long texts."""
    chunks = []
    for first_row, matches in index.pieces(texts):
        for start in range(
            first_row - first_row % BLOCK_ROWS, first_row + matches.n_rows, BLOCK_ROWS
        ):
            block_labels = labels[start : start + BLOCK_ROWS]
            offset = start - first_row
            block_slice = slice(
                *np.searchsorted(matches.row, [offset, offset + BLOCK_ROWS])
            )
            chunks.append(
                (
                    matches.row[block_slice] - offset,
                    matches.term[block_slice],
                    matches.tf[block_slice],
                )
            )
            if offset + len(block_labels) <= matches.n_rows:
                flags = is_member[:, start : start + BLOCK_ROWS]
                yield Block.of(
                    index,
                    TermMatches(
                        len(block_labels),
                        *map(np.concatenate, zip(*chunks, strict=True)),
                    ),
                    block_labels,
                    flags,
                    idfs,
                )
                chunks = []


class BlockMatrix:
    """A matrix view of a block for its first model, with one row per text and a trailing intercept column of ones.

    The caller must apply the idf. Products are computed in the dtype of the per-term array.
    """

    def __init__(self, block: Block) -> None:
        self.label, self._block = block.label, block
        self._term, self._row, self._lengths, self._repeated = (
            array.astype(np.intp)
            for array in (block.term, block.run_row, block.run_length, block.repeated)
        )
        self._bounds = np.concatenate([[0], self._lengths.cumsum()])
        self._repeating_run = np.arange(len(self._row)).repeat(block.run_repeats)
        self._surplus = np.log(block.repeats, dtype=np.float64)
        self._select(0)

    def of_model(self, model_idx: int) -> BlockMatrix:
        """Return a view for the given model without unpacking the block again."""
        view = copy(self)
        view._select(model_idx)
        return view

    def _select(self, model_idx: int) -> None:
        self.is_member, self._scale = (
            self._block.is_member[model_idx],
            self._block.run_scale[model_idx],
        )
        is_active, bounds, self._stretches = (
            np.concatenate([[False], self._scale > 0, [False]]),
            self._bounds,
            [],
        )
        for range_start, range_end in (
            np.flatnonzero(is_active[1:] != is_active[:-1]).reshape(-1, 2).tolist()
        ):
            for start in range(range_start, range_end, _RUNS_PER_BATCH):
                runs = slice(start, min(start + _RUNS_PER_BATCH, range_end))
                terms = self._term[bounds[start] : bounds[runs.stop]]
                self._stretches.append(
                    (runs, terms, bounds[runs] - bounds[start], self._lengths[runs])
                )

    def times(self, term_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``term_weights``."""
        dtype = term_weights.dtype.type
        run_sums = np.zeros(len(self._row), dtype)
        row_sums = np.full(len(self.label), term_weights[-1], dtype)
        for runs, terms, starts, _ in self._stretches:
            np.add.reduceat(
                term_weights.take(terms, mode="clip"), starts, out=run_sums[runs]
            )
        _add_at(
            run_sums,
            self._repeating_run,
            term_weights.take(self._repeated, mode="clip")
            * self._surplus.astype(dtype),
        )
        _add_at(row_sums, self._row, self._scale * run_sums)
        return row_sums

    def add_up(self, row_weights: np.ndarray, out: np.ndarray) -> None:
        """Add the sum of the rows, weighted by ``row_weights``, to ``out`` in place."""
        run_weights = self._scale * row_weights[self._row]
        for runs, terms, _, lengths in self._stretches:
            np.add.at(out, terms, run_weights[runs].astype(out.dtype).repeat(lengths))
        _add_at(
            out,
            self._repeated,
            run_weights.take(self._repeating_run, mode="clip") * self._surplus,
        )
        out[-1] += row_weights.sum()


def _add_at(out: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Cast and scatter-add ``values``. ``np.add.at`` is fast only with a shared dtype object, which unpickling breaks."""
    np.add.at(out, indices, values.astype(out.dtype))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
