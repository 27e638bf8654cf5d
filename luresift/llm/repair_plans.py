"""Find the minimum-cost edits that make a conversation well-formed, using dynamic programming over a grammar.

A well-formed conversation is either empty or an optional system turn followed by user/assistant turn
pairs. A four-state automaton accepts these conversations. For each pair of states, the transfer matrix
of a segment of turns holds the minimum edit cost for that segment to transition between them. The matrix
of two consecutive segments is the min-plus product of their matrices, so each grammar rule is evaluated
once, regardless of how many conversations use it.

Edit scripts are never copied during the bottom-up pass. Each matrix entry's script is a rope: the left
child's script up to state ``via``, then the right child's. Scripts are not compared directly either.
An insert is attached to the following turn, so no audit string of a segment is a prefix of another,
and their lexicographic ranks are enough to break ties.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from luresift.llm import re_pair
from luresift.llm.arrays import as_bytes, concat_row_binaries, lengths_to_offsets

REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

# Each turn is encoded as its role's initial ("o" for any other role), in uppercase if its text is truncated.
ROLE_SYMBOLS = "sua"
OTHER_ROLE = "o"
UNUSABLE = "x"
END = "$"
_TERMINALS = (
    ROLE_SYMBOLS + OTHER_ROLE + (ROLE_SYMBOLS + OTHER_ROLE).upper() + UNUSABLE + END
)

# Edit scripts are audit strings that also record the assigned role: "u"/"a" for an insert, "U"/"A" for a role change.
SCRIPT_LETTERS, AUDIT_LETTERS = "uaUA", "IIRR"

# Automaton states and transitions. END transitions from each accepting state back to START.
START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = {
    (START, "s"): _AFTER_SYSTEM,
    (START, "u"): _AFTER_USER,
    (START, END): START,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
    (_AFTER_ASSISTANT, END): START,
}
N_STATES = len(_STATES)

_INFINITE_COST = 1 << 58


class TransferMatrices(NamedTuple):
    """Transfer matrices indexed by ``[segment, source, target]``; ``rank`` orders audit strings per source state."""

    cost: np.ndarray
    rank: np.ndarray

    def take(self, indices: np.ndarray | list[int]) -> TransferMatrices:
        """Return the matrices for the segments at ``indices``."""
        return TransferMatrices(self.cost[indices], self.rank[indices])

    def then(self, other: TransferMatrices) -> tuple[TransferMatrices, np.ndarray]:
        """Return each matrix's min-plus product with its counterpart in ``other``, and the intermediate states."""
        costs = self.cost[:, :, :, None] + other.cost[:, None, :, :]
        via = np.argmin(costs * N_STATES + self.rank[:, :, :, None], axis=2)
        sort_keys = np.take_along_axis(
            self.rank, via, 2
        ) * N_STATES + np.take_along_axis(other.rank, via, 1)
        return (
            TransferMatrices(
                np.minimum(costs.min(axis=2), _INFINITE_COST),
                sort_keys.argsort(2).argsort(2),
            ),
            via,
        )


class RepairPlanner:
    """Plan repairs for non-empty symbol sequences by computing transfer matrices over their shared grammar."""

    def __init__(self, sequences: pa.Array) -> None:
        encoded = sequences.dictionary_encode()
        char_codes, offsets = as_bytes(encoded.dictionary)
        terminal_ids = np.array([_TERMINALS.find(chr(code)) for code in range(128)])
        levels, roots = re_pair.compress(
            terminal_ids[char_codes], offsets, len(_TERMINALS)
        )
        self._roots = roots[encoded.indices.to_numpy()]
        self._offsets = as_bytes(sequences)[1]
        self._rules = np.concatenate(
            [np.zeros((len(_TERMINALS), 2), np.int64), *levels]
        )

        cost, rank, self._via = np.zeros(
            (3, len(self._rules), N_STATES, N_STATES), np.int64
        )
        self._matrices = TransferMatrices(cost, rank)
        n_computed = len(_TERMINALS)
        (cost[:n_computed], rank[:n_computed]), self._leaves = (
            _build_terminal_matrices()
        )
        for level in levels:
            level_slice = slice(n_computed, n_computed + len(level))
            n_computed = n_computed + len(level)
            (cost[level_slice], rank[level_slice]), self._via[level_slice] = (
                TransferMatrices.then(*map(self._matrices.take, level.T))
            )

    def transfers(self) -> TransferMatrices:
        """Return the transfer matrix for each sequence."""
        return self._matrices.take(self._roots)

    def cheapest(
        self, source: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each sequence's minimum cost and edit script from its ``source`` state to its ``target`` state."""
        symbols, cost = self._roots, self._matrices.cost[self._roots, source, target]
        while (is_rule := symbols >= len(_TERMINALS)).any():
            children = self._rules[symbols[is_rule]]
            via = self._via[symbols, source, target][is_rule]
            left_indices = lengths_to_offsets(1 + is_rule)[:-1][is_rule]
            symbols, source, target = (
                np.repeat(values, 1 + is_rule) for values in (symbols, source, target)
            )
            symbols[left_indices], symbols[left_indices + 1] = children.T
            target[left_indices] = source[left_indices + 1] = via
        return cost, concat_row_binaries(
            self._leaves.take((symbols * N_STATES + source) * N_STATES + target),
            self._offsets,
        )


def find_boundary_states(segments: TransferMatrices) -> list[int]:
    """Return the state before each segment in a conversation's minimum-cost repair, then the state after ``END``."""
    prefix, backpointers = segments.take([0]), []
    for i in range(1, len(segments.cost)):
        prefix, via = prefix.then(segments.take([i]))
        backpointers.append(via[0, START])
    _, via = prefix.then(_build_terminal_matrices()[0].take([_TERMINALS.index(END)]))
    state, states = via[0, START, START], [START]
    for via in reversed(backpointers):
        states.append(state := int(via[state]))
    return [START, *reversed(states)]


def _candidate_edits(symbol: str, state: int) -> list[tuple[int, str, int]]:
    """Return ``(cost, script, next state)`` for each way to consume ``symbol`` after up to two inserts."""
    candidates = []
    inserts = ""
    truncation_cost = TRUNCATED_COST * symbol.isupper()
    for insert_cost in (0, INSERT_COST, 2 * INSERT_COST):
        expected_role = "a" if state == _AFTER_USER else "u"
        if (state, symbol.lower()) in _TRANSITIONS:
            candidates.append(
                (
                    insert_cost + truncation_cost,
                    inserts + "K" * (symbol != END),
                    _TRANSITIONS[state, symbol.lower()],
                )
            )
        if symbol != END:
            candidates.append((insert_cost + DELETE_COST, inserts + "D", state))
        if symbol not in (END, UNUSABLE):
            candidates.append(
                (
                    insert_cost + REROLE_COST + truncation_cost,
                    inserts + expected_role.upper(),
                    _TRANSITIONS[state, expected_role],
                )
            )
        inserts = inserts + expected_role
        state = _TRANSITIONS[state, expected_role]
    return candidates


def _build_terminal_matrices() -> tuple[TransferMatrices, pa.Array]:
    """Build the terminal symbols' transfer matrices and the edit script for each entry (the rope leaves)."""
    shape = (len(_TERMINALS), N_STATES, N_STATES)
    script_to_audit = str.maketrans(SCRIPT_LETTERS, AUDIT_LETTERS)
    cost = np.full(shape, _INFINITE_COST)
    scripts = np.full(shape, "", "U3")
    audits = np.full(shape, "", "U3")
    for terminal_id, source in np.ndindex(shape[:2]):
        for edit_cost, script, target in _candidate_edits(
            _TERMINALS[terminal_id], source
        ):
            entry = (terminal_id, source, target)
            audit = script.translate(script_to_audit)
            if (edit_cost, audit) < (cost[entry], audits[entry]):
                cost[entry], scripts[entry], audits[entry] = edit_cost, script, audit
    return TransferMatrices(cost, audits.argsort(2).argsort(2)), pa.array(
        scripts.ravel()
    )
