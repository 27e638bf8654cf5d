"""Vectorised term lookup for batches of cleaned text against an in-memory vocabulary.

A message has about three character n-grams per letter. Exploding them into rows to join and regroup
is far more expensive than matching them in the arrays of an Arrow batch, and Spark has no function
that looks up array elements in a large map. This module is shipped to the executors with the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from luresift.functions.text import CHAR_TERM_LENGTHS, MIN_TOKEN_LENGTH

# Batches are processed in chunks of about this many bytes to bound memory usage.
_PIECE_BYTES = 1_000_000

# Within a chunk, terms are sorted and yielded for this many texts at a time so they stay in the CPU cache.
_TEXTS_AT_ONCE = 256


def _group_into_lists(
    n_lists: int, parent_indices: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def _explode_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the lists at ``indices`` into key and value arrays, repeating each selection's key per element."""
    offsets = lists.offsets.to_numpy()
    stops = offsets[indices + 1]
    sizes = (stops - offsets[indices]).astype(np.intp)
    value_indices = (stops - sizes.cumsum()).repeat(sizes)
    value_indices += np.arange(len(value_indices))
    return keys.repeat(sizes), lists.values.to_numpy().take(value_indices, mode="clip")


def _count_distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order and their counts. Sorts ``values`` in place."""
    values.sort()
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return values.take(boundaries[:-1], mode="clip").astype(np.intp), np.diff(
        boundaries
    )


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of integers into one int64 key, which is negative if either input is."""
    return first.astype(np.int64) << 32 | second


class TermMatches(NamedTuple):
    """Vocabulary matches for ``n_rows`` texts: one entry per (row, term), sorted by row and then term."""

    n_rows: int
    row: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    def as_lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Group per-entry ``values`` into one list per text."""
        return _group_into_lists(self.n_rows, self.row, values)

    def strongest(self, scores: np.ndarray, top_k: int) -> np.ndarray:
        """Return the indices of each text's ``top_k`` entries by descending score, breaking ties by term order."""
        row_starts = np.searchsorted(self.row, np.arange(self.n_rows))[self.row]
        # Prefilter with a fast sort on an approximate key, leaving only a few candidates for the exact sort.
        approx_key = self.row + 0.5 / (1 + scores)
        cutoff = np.sort(approx_key)[
            np.minimum(row_starts + top_k, len(approx_key)) - 1
        ]
        candidates = np.flatnonzero(approx_key <= cutoff)
        ranked = candidates[np.lexsort((-scores[candidates], self.row[candidates]))]
        row = self.row[ranked]
        return ranked[np.arange(len(row)) - np.searchsorted(row, row) < top_k]


class TermIndex:
    """Lookup index over a table with ``block`` and ``term`` columns. Term IDs are row positions; -1 means unknown.

    Tokens are split on spaces and ``separators``, so the index needs no Unicode tables of its own.
    """

    def __init__(self, table: pa.Table, separators: str) -> None:
        self.table, self._separators = table, separators
        self.is_char = pc.equal(table["block"], "char").to_numpy()
        terms = table["term"].combine_chunks()

        # Dictionary-encode tokens so word terms can be looked up by ID without building a string for every bigram.
        term_ids = np.flatnonzero(~self.is_char)
        term_ids = term_ids[~terms.take(term_ids).to_pandas().duplicated().to_numpy()]
        token_lists = pc.split_pattern(terms.take(term_ids), " ")
        tokens = token_lists.flatten().dictionary_encode()
        sizes = token_lists.value_lengths().to_numpy()
        self._tokens = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        starts = sizes.cumsum() - sizes
        self._token_terms = np.full(len(self._tokens) + 1, -1, np.int32)
        self._token_terms[token_ids[starts[sizes == 1]]] = term_ids[sizes == 1]
        self._pairs = pd.Index(
            pair_key(token_ids[starts[sizes == 2]], token_ids[starts[sizes == 2] + 1])
        )
        self._pair_terms = np.append(term_ids[sizes == 2], -1).astype(np.int32)

        # Build a trie of character n-grams: for each length, the edges (node, next code point) and their term IDs.
        term_ids = np.flatnonzero(
            self.is_char & np.asarray(pc.match_substring_regex(terms, "^ ?[^ ]+ ?$"))
        )
        lengths = pc.utf8_length(terms).to_numpy()[term_ids]
        max_len = max(CHAR_TERM_LENGTHS)
        code_points = (
            np.array(terms.take(term_ids).to_pylist(), f"U{max_len}")
            .view(np.uint32)
            .reshape(-1, max_len)
        )
        nodes, self._trie = code_points[:, 0], []
        for length in CHAR_TERM_LENGTHS:
            nodes, edges = pd.factorize(pair_key(nodes, code_points[:, length - 1]))
            node_to_term = np.full(len(edges) + 1, -1, np.int32)
            node_to_term[nodes[lengths == length]] = term_ids[lengths == length]
            self._trie.append((pd.Index(edges), node_to_term))

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column of the table as a NumPy array."""
        return self.table[name].to_numpy()

    def apply(
        self,
        aggregate_fn: Callable[[TermIndex, TermMatches], pa.Array],
        texts: pa.Array,
    ) -> pa.Array:
        """Compute one value per text by applying ``aggregate_fn`` to its vocabulary matches."""
        encoded = texts.dictionary_encode()
        values = [
            aggregate_fn(self, matches)
            for _, matches in self.pieces(encoded.dictionary)
        ]
        return pa.concat_arrays(values).take(encoded.indices)

    def pieces(self, texts: pa.Array) -> Iterator[tuple[int, TermMatches]]:
        """Yield the start offset and vocabulary matches for each chunk of ``texts``, which must not contain nulls."""
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _PIECE_BYTES
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        ):
            for offset, matches in self._find(texts[start:stop]):
                yield start + offset, matches

    def weights(self, matches: TermMatches) -> np.ndarray:
        """Compute each entry's sublinear TF-IDF weight, L2-normalised per text and block."""
        tfidf = self.column("idf")[matches.term]
        repeated = np.flatnonzero(matches.tf > 1)
        tfidf[repeated] *= 1 + np.log(matches.tf[repeated])
        groups = 2 * matches.row + self.is_char[matches.term]
        return tfidf / np.sqrt(np.bincount(groups, tfidf * tfidf))[groups]

    def dot_products(self, matches: TermMatches) -> np.ndarray:
        """Compute each text's dot product of ``weights`` and ``coef``, normalising each block once after summing."""
        summands = self._summands.take(matches.term, mode="clip")
        repeated = np.flatnonzero(matches.tf > 1)
        sublinear_tf = 1 + np.log(matches.tf[repeated])
        summands.real[repeated] *= sublinear_tf
        summands.imag[repeated] *= sublinear_tf * sublinear_tf
        is_char = self.is_char.take(matches.term, mode="clip")
        is_run_start = np.ones(len(summands), bool)
        is_run_start[1:] = (matches.row[1:] != matches.row[:-1]) | (
            is_char[1:] != is_char[:-1]
        )
        starts = np.flatnonzero(is_run_start)
        sums = np.add.reduceat(summands, starts)
        groups = 2 * matches.row[starts] + is_char[starts]
        return np.bincount(
            groups >> 1,
            sums.real / np.sqrt(np.bincount(groups, sums.imag))[groups],
            matches.n_rows,
        )

    @cached_property
    def _summands(self) -> np.ndarray:
        """Each term's contribution to the dot product (real part) and the squared norm (imaginary part)."""
        return self.column("idf") * (self.column("coef") + 1j * self.column("idf"))

    def extend(
        self, level: int, nodes: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the trie by one code point and return child nodes and term IDs. Level 0 nodes are code points."""
        edges, node_to_term = self._trie[level]
        nodes = edges.get_indexer(pair_key(nodes, code_points))
        return nodes, node_to_term[nodes]

    def _find(self, texts: pa.Array) -> Iterator[tuple[int, TermMatches]]:
        # Extract tokens and n-grams once per distinct word, then copy them to each occurrence.
        # Pack each term occurrence into one integer, row << bits | term, for fast sorting.
        word_lists = pc.split_pattern(texts, " ")
        words = word_lists.flatten().dictionary_encode()
        bits = self.table.num_rows.bit_length()
        dtype = np.int32 if (len(texts) + _TEXTS_AT_ONCE) << bits < 2**31 else np.int64
        word_ids = words.indices.to_numpy()
        row = pc.list_parent_indices(word_lists).to_numpy().astype(dtype) << bits
        char_ngrams = self._char_terms_of(words.dictionary)
        word_row, word_term = self._word_terms_of(
            *_explode_selected_lists(self._tokens_of(words.dictionary), word_ids, row)
        )
        for offset in range(0, max(len(texts), 1), _TEXTS_AT_ONCE):
            bounds = np.array([offset, offset + _TEXTS_AT_ONCE], dtype) << bits
            word_slice, term_slice = (
                slice(*rows.searchsorted(bounds)) for rows in (row, word_row)
            )
            char_row, char_term = _explode_selected_lists(
                char_ngrams, word_ids[word_slice], row[word_slice]
            )
            occurrences = np.concatenate(
                [char_row | char_term, word_row[term_slice] | word_term[term_slice]]
            )
            keys, tf = _count_distinct_values(occurrences - bounds[0])
            yield offset, TermMatches(
                min(len(texts) - offset, _TEXTS_AT_ONCE),
                keys >> bits,
                keys & (1 << bits) - 1,
                tf,
            )

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        tokens = pc.split_pattern_regex(words, f"[{self._separators}]+")
        is_valid = pc.utf8_length(tokens.flatten()).to_numpy() >= MIN_TOKEN_LENGTH
        token_ids = pc.index_in(
            tokens.flatten().filter(is_valid).cast(self._tokens.type), self._tokens
        ).fill_null(-1)
        return _group_into_lists(
            len(words), pc.list_parent_indices(tokens).to_numpy()[is_valid], token_ids
        )

    def _word_terms_of(
        self, row: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_ids = np.full((len(token_ids), 2), -1, np.int32)
        starts = np.flatnonzero(row[:-1] == row[1:])
        term_ids[:, 0] = self._token_terms[token_ids]
        term_ids[starts, 1] = self._pair_terms[
            self._pairs.get_indexer(pair_key(token_ids[starts], token_ids[starts + 1]))
        ]
        matched = np.flatnonzero(term_ids >= 0)
        return row[matched >> 1], term_ids.ravel()[matched]

    def _char_terms_of(self, words: pa.Array) -> pa.ListArray:
        # No n-gram in the trie has an interior space, so matches cannot span the padded words.
        padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        nodes = code_points
        term_ids = np.full((len(code_points), len(self._trie)), -1, np.int32)
        for level in range(len(self._trie)):
            nodes, level_term_ids = self.extend(
                level, nodes[:-1], code_points[level + 1 :]
            )
            term_ids[: len(nodes), level] = level_term_ids
        word_ids = np.repeat(
            np.arange(len(words)),
            (pc.utf8_length(words).to_numpy() + 2) * len(self._trie),
        )
        matched = np.flatnonzero(term_ids >= 0)
        return _group_into_lists(
            len(words), word_ids[matched], term_ids.ravel()[matched]
        )
