"""Vectorized BPE merging using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of that
pair's bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap candidate encoding
can therefore be verified pairwise, and only words with an invalid pair need the full merge algorithm.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from luresift.llm.arrays import (
    as_bytes,
    count_per_row,
    lengths_to_offsets,
    positions_within_rows,
    chunk_rows,
)

NO_TOKEN = -1

_NO_MERGE_RANK = 1 << 30

# Words are processed in lockstep, which takes one array pass per byte of the longest word.
_MAX_VECTORIZED_WORD_BYTES = 128


class BpeMerges:
    """Merge rules for a byte-level BPE vocabulary.

    Words are passed as a ragged byte array. Their encoding is an array with one entry per byte:
    the id of the token that starts at that byte, or ``NO_TOKEN``.
    """

    def __init__(
        self, ids: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self._n_ids = max(ids.values()) + 1
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        table = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int64,
        )
        self._left, self._right, self._merged = table.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(self._left * self._n_ids + self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(self._n_ids, -1)
        self._made_at[self._merged] = ranks
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, which follows the merges of its parts."
            )
        self._build_trie(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of non-empty words."""
        token_at = self.propose(data, offsets)
        is_invalid = ~self.verify(token_at, offsets)
        self.merge(
            data, offsets[:-1][is_invalid], np.diff(offsets)[is_invalid], token_at
        )
        return token_at

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a candidate encoding using greedy left-to-right longest matching."""
        token_at = np.full(len(data), NO_TOKEN, np.int32)
        start = chunk_rows(offsets, _MAX_VECTORIZED_WORD_BYTES)[1]
        end = np.append(start, len(data))[1:]
        while len(start):
            node = self._longest_match(data, start, end)
            token_at[start] = self._node_token[node]
            start = start + self._node_depth[node]
            start, end = start[start < end], end[start < end]
        return token_at

    def verify(self, token_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose adjacent tokens are all compatible."""
        starts = np.flatnonzero(token_at != NO_TOKEN)
        tokens = token_at[starts].astype(np.int64)
        pair_ids, unique_pairs = pd.factorize(tokens[:-1] * self._n_ids + tokens[1:])
        is_incompatible = np.zeros(len(token_at), bool)
        is_incompatible[starts[1:]] = ~self.compatible(
            *np.divmod(unique_pairs, self._n_ids)
        )[pair_ids]
        is_incompatible[offsets[:-1]] = False
        return count_per_row(is_incompatible, offsets) == 0

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the bytes of each token pair encode back to the same pair.

        Undoes the merges that produced the two tokens in reverse order. A pair is incompatible if, at any
        step, the symbols on either side of the boundary would have merged before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending, min_allowed_rank = np.arange(len(left)), np.full(
            len(left), _NO_MERGE_RANK
        )
        while len(pending):
            is_compatible[pending] = self._rank(left, right) >= min_allowed_rank
            left_rank, right_rank = self._made_at[left], self._made_at[right]
            is_active = is_compatible[pending] & (
                np.maximum(left_rank, right_rank) >= 0
            )
            pending, left, right, left_rank, right_rank = (
                arr[is_active] for arr in (pending, left, right, left_rank, right_rank)
            )
            undo_left = left_rank > right_rank
            # Merges of equal rank are applied left to right.
            min_allowed_rank = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Apply merges to the given words, lowest rank first, updating ``token_at`` in place."""
        is_short = lengths <= _MAX_VECTORIZED_WORD_BYTES
        self._merge_in_lockstep(data, starts[is_short], lengths[is_short], token_at)
        for start, end in zip(
            starts[~is_short], (starts + lengths)[~is_short], strict=True
        ):
            token_at[start:end] = self._merge_by_heap(data[start:end])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._n_ids + right)
        rank[rank < 0] = _NO_MERGE_RANK
        return rank

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        """Build a trie of the tokens that encode to themselves; others are unreachable. Node ``b`` is byte ``b``."""
        data, offsets = as_bytes(pa.array(list(ids), pa.binary()))
        token_at = np.empty(len(data), np.int32)
        self.merge(data, offsets[:-1], np.diff(offsets), token_at)
        reachable_tokens = [
            token
            for token, first_id in zip(ids, token_at[offsets[:-1]], strict=True)
            if ids[token] == first_id
        ]
        multibyte_prefixes = dict.fromkeys(
            token[:end]
            for token in reachable_tokens
            for end in range(2, len(token) + 1)
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                [*(bytes([byte]) for byte in range(256)), *multibyte_prefixes]
            )
        }
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in multibyte_prefixes],
            np.int64,
        )
        self._node_depth = np.array([len(prefix) for prefix in nodes], np.int32)
        self._node_token = np.full(len(nodes), NO_TOKEN, np.int32)
        self._node_token[[nodes[token] for token in reachable_tokens]] = [
            ids[token] for token in reachable_tokens
        ]

    def _longest_match(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        match_nodes = data[start].astype(np.int64)
        active_words = np.flatnonzero(start + 1 < end)
        depth = 1
        node = match_nodes[active_words]
        while len(active_words):
            edge = self._edges.get_indexer(
                node * 256 + data[start[active_words] + depth]
            )
            active_words = active_words[edge >= 0]
            node = edge[edge >= 0] + 256
            depth = depth + 1
            is_token = self._node_token[node] != NO_TOKEN
            match_nodes[active_words[is_token]] = node[is_token]
            has_more = start[active_words] + depth < end[active_words]
            active_words = active_words[has_more]
            node = node[has_more]
        return match_nodes

    def _merge_in_lockstep(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        byte_pos = np.repeat(starts, lengths) + positions_within_rows(lengths)
        token_at[byte_pos] = symbols = self._byte_ids[data[byte_pos]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE_RANK
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE_RANK
            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            token_at[byte_pos[merge_idx]] = symbols[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            token_at[byte_pos[merge_idx + 1]] = NO_TOKEN
            idx_with_next = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
            idx_with_prev = merge_idx[merge_idx > offsets[:-1][has_merge]]
            ranks[merge_idx] = _NO_MERGE_RANK
            ranks[idx_with_next] = self._rank(
                symbols[idx_with_next], symbols[idx_with_next + 2]
            )
            ranks[idx_with_prev - 1] = self._rank(
                symbols[idx_with_prev - 1], symbols[idx_with_prev]
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            byte_pos = byte_pos[keep_idx]
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            lengths = lengths[has_merge] - 1

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(
                zip(self._left.tolist(), self._right.tolist(), strict=True)
            )
        }

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        # The trailing entry is a sentinel for both ends of the linked list and never merges.
        symbols = [*self._byte_ids[word].tolist(), NO_TOKEN]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        ranks, heap = self._rank_by_pair, []

        def push_candidate(pos: int) -> None:
            if (rank := ranks.get((symbols[pos], symbols[next_pos[pos]]))) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            right_pos = next_pos[pos]
            if ranks.get((symbols[pos], symbols[right_pos])) == rank:
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), NO_TOKEN
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]
