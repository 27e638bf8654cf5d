"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

The structure follows Allauzen, Mohri and Roark (2003). Each state is a context seen in training and has an
arc for each token observed after it. For any other token, a failure arc applies the context's backoff
weight and transitions to the context without its oldest token.

Smoothing interpolates each order with the next lower one under a Dirichlet prior (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + a(h) P(w | h')) / (c(h) + a(h)),    a(h) = 4 c(h) ** (2 / 3)

The prior mass grows with the context count to approximate the number of distinct continuations, so a weight
depends only on counts within its own n-gram. Any part of the automaton can therefore be built independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from luresift.llm.arrays import splitmix64, chunk_rows

# Ids of the start-of-text and end-of-text tokens. START is used as context but is never predicted.
START, END = 0, 1

ADDITIVE_SMOOTHING = 0.1

_PRIOR_MASS = 4.0
_PRIOR_GROWTH = 2 / 3
_ROOT_STATE = 0
_LANE_TOKENS = 256


class CorpusTotals(NamedTuple):
    """Total and distinct token counts of the training corpus."""

    n_tokens: int
    n_distinct: int

    def unigram(self, counts: np.ndarray | int) -> np.ndarray:
        """Return smoothed unigram probabilities, treating all out-of-vocabulary tokens as one token."""
        return (counts + ADDITIVE_SMOOTHING) / (
            self.n_tokens + ADDITIVE_SMOOTHING * (self.n_distinct + 1)
        )


class NGrams(NamedTuple):
    """The distinct n-grams of a single order in a batch of texts.

    ``prefix`` and ``suffix`` index the (n-1)-grams obtained by dropping the last and the first token,
    respectively. ``key`` identifies an n-gram across the corpus; only predicted unigrams have odd keys.
    """

    key: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    count: np.ndarray


def extract_ngrams(
    tokens: np.ndarray, token_keys: np.ndarray, is_counted: np.ndarray, order: int
) -> list[NGrams]:
    """Extract n-grams up to ``order`` from texts that each begin with ``START``.

    Only occurrences that end at a position where ``is_counted`` is true are counted.
    """
    n_tokens = len(token_keys)
    zeros = np.zeros(n_tokens, np.int32)
    counts = np.bincount(tokens[is_counted], minlength=n_tokens)
    ngrams_by_order = [
        NGrams(token_keys, zeros, zeros, np.arange(n_tokens, dtype=np.int32), counts)
    ]
    ngram_ending_at = tokens
    for _ in range(order - 1):
        positions = (
            np.flatnonzero((ngram_ending_at[:-1] >= 0) & (tokens[1:] != START)) + 1
        )
        ngram_ids, unique_ngrams = pd.factorize(
            ngram_ending_at[positions - 1].astype(np.int64) * n_tokens
            + tokens[positions]
        )
        prefix, token = (
            part.astype(np.int32) for part in np.divmod(unique_ngrams, n_tokens)
        )
        suffix = np.empty(len(unique_ngrams), np.int32)
        suffix[ngram_ids] = ngram_ending_at[positions]
        keys = (
            splitmix64(splitmix64(ngrams_by_order[-1].key)[prefix] + token_keys[token])
            << 1
        )
        ngrams_by_order.append(
            NGrams(
                keys,
                prefix,
                suffix,
                token,
                np.bincount(
                    ngram_ids[is_counted[positions]], minlength=len(unique_ngrams)
                ),
            )
        )
        ngram_ending_at = np.full(len(tokens), -1, np.int32)
        ngram_ending_at[positions] = ngram_ids
    return ngrams_by_order


class BackoffAutomaton:
    """A backoff automaton over a set of n-grams, whose counts must come from the full training corpus."""

    def __init__(self, ngrams_by_order: Sequence[NGrams], totals: CorpusTotals) -> None:
        self._order = len(ngrams_by_order)
        self._n_tokens = len(ngrams_by_order[0].token)
        self._unknown_weight = np.log10(totals.unigram(0))
        arcs, failure_arcs = [], [([_ROOT_STATE], [0.0])]
        lower_ngrams = None
        lower_states = np.array([_ROOT_STATE])
        n_states = 1
        for ngrams in ngrams_by_order:
            if lower_ngrams is None:
                probability = totals.unigram(ngrams.count)
            else:
                mass = _prior_mass(lower_ngrams.count)
                pseudocounts = mass[ngrams.prefix] * probability[ngrams.suffix]
                probability = (ngrams.count + pseudocounts) / (
                    lower_ngrams.count + mass
                )[ngrams.prefix]
            seen = np.flatnonzero(ngrams.count)
            states = lower_states[ngrams.suffix]
            if ngrams is not ngrams_by_order[-1]:
                mass = _prior_mass(ngrams.count[seen])
                failure_arcs.append(
                    (states[seen], np.log10(mass / (ngrams.count[seen] + mass)))
                )
                states[seen] = n_states + np.arange(len(seen))
                n_states += len(seen)
            label = (
                lower_states[ngrams.prefix[seen]] * self._n_tokens + ngrams.token[seen]
            )
            arcs.append((label, states[seen], np.log10(probability[seen])))
            lower_ngrams, lower_states = ngrams, states
        labels, self._arc_target, self._arc_weight = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._failure_target, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )
        self._arcs = pd.Index(labels)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token in each state and return the next states and log10 probabilities."""
        targets = np.full(len(states), _ROOT_STATE)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self._arcs.get_indexer(states * self._n_tokens + tokens[pending])
            has_arc = arc >= 0
            targets[pending[has_arc]] = self._arc_target[arc[has_arc]]
            weights[pending[has_arc]] += self._arc_weight[arc[has_arc]]
            weights[pending[~has_arc & (states == _ROOT_STATE)]] += self._unknown_weight
            needs_backoff = ~has_arc & (states != _ROOT_STATE)
            pending = pending[needs_backoff]
            states = states[needs_backoff]
            weights[pending] += self._failure_weight[states]
            states = self._failure_target[states]
        return targets, weights

    def score(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each text in one left-to-right pass.

        Texts are split into bounded-length chunks (lanes) for vectorized scoring. A state depends only on the
        last ``order - 1`` tokens, so a lane that starts mid-text replays just those to recover its state.
        """
        text_indices, lane_starts = chunk_rows(offsets, _LANE_TOKENS)
        relative_starts = offsets[text_indices] - lane_starts
        relative_ends = offsets[text_indices + 1] - lane_starts
        states = np.full(len(lane_starts), _ROOT_STATE)
        log_probs = np.zeros(len(lane_starts))
        for pos in range(1 - self._order, _LANE_TOKENS):
            active_lanes = np.flatnonzero(
                (relative_starts <= pos) & (pos < relative_ends)
            )
            current_tokens = tokens[lane_starts[active_lanes] + pos]
            states[active_lanes], weights = self.step(
                states[active_lanes], current_tokens
            )
            if pos >= 0:
                log_probs[active_lanes] += np.where(
                    current_tokens == START, 0.0, weights
                )
        return np.bincount(text_indices, log_probs, len(offsets) - 1)


def _prior_mass(counts: np.ndarray) -> np.ndarray:
    return _PRIOR_MASS * np.maximum(counts, 1) ** _PRIOR_GROWTH
