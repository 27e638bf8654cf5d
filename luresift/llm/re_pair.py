"""Build a shared grammar for many sequences with Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

The most frequent pair of adjacent symbols is replaced with a new symbol until no pair repeats. Non-overlapping
pairs of similar frequency are replaced in the same iteration, so each iteration is a few vectorized operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from luresift.llm.arrays import positions_within_rows, offsets_to_row_indices

_PAIR_KEY_BASE = 1 << 32


class Grammar(NamedTuple):
    """A Re-Pair grammar, with the root symbol of each input sequence in ``roots``.

    Each rule is a ``(left, right)`` row in one of the ``levels`` and references only terminals and rules from
    earlier levels. Rule ids are assigned in level order, starting after the terminals.
    """

    levels: list[np.ndarray]
    roots: np.ndarray


def compress(symbols: np.ndarray, offsets: np.ndarray, n_terminals: int) -> Grammar:
    """Compress a ragged array of terminals into a grammar. All rows must be non-empty."""
    symbols = symbols.astype(np.int64)
    row_indices = offsets_to_row_indices(offsets)
    levels, n_symbols = [], n_terminals
    while len(symbols) >= len(offsets):
        is_same_row = row_indices[:-1] == row_indices[1:]
        starts = _most_frequent_pairs(symbols, is_same_row)
        if not len(starts):
            # No pair repeats, so merge the remaining symbols pairwise to keep the grammar shallow.
            starts = np.flatnonzero(
                is_same_row
                & (positions_within_rows(np.bincount(row_indices))[:-1] % 2 == 0)
            )
        pairs, rule_indices = np.unique(
            symbols[starts] * _PAIR_KEY_BASE + symbols[starts + 1], return_inverse=True
        )
        levels.append(np.column_stack(divmod(pairs, _PAIR_KEY_BASE)))
        symbols[starts] = n_symbols + rule_indices
        symbols = np.delete(symbols, starts + 1)
        row_indices = np.delete(row_indices, starts + 1)
        n_symbols = n_symbols + len(pairs)
    return Grammar(levels, symbols)


def _most_frequent_pairs(symbols: np.ndarray, is_same_row: np.ndarray) -> np.ndarray:
    """Return the start indices of the non-overlapping pairs to replace."""
    positions = np.arange(len(is_same_row))
    is_repeat = is_same_row & (symbols[:-1] == symbols[1:])
    run_positions = positions - np.maximum.accumulate(
        np.where(is_repeat, 0, positions + 1)
    )
    starts = np.flatnonzero(is_same_row & ~(is_repeat & (run_positions % 2 == 1)))
    pairs, pair_indices, counts = np.unique(
        symbols[starts] * _PAIR_KEY_BASE + symbols[starts + 1],
        return_inverse=True,
        return_counts=True,
    )
    candidates = np.flatnonzero(counts >= max(2, counts.max() / 2))
    is_selected = np.zeros(len(pairs), bool)
    left_symbols = set()
    right_symbols = set()
    for candidate in candidates[np.argsort(-counts[candidates], kind="stable")]:
        left, right = divmod(int(pairs[candidate]), _PAIR_KEY_BASE)
        if left not in right_symbols and right not in left_symbols:
            left_symbols.add(left)
            right_symbols.add(right)
            is_selected[candidate] = True
    return starts[is_selected[pair_indices]]
