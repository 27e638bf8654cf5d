"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are lowercased ASCII,
so one index serves patterns in either case. A query may return false positives, but never false
negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# Disjunctive normal form: each alternative is a set of trigrams that must all occur.
TrigramQuery = frozenset[frozenset[str]]

FULL_SCAN: TrigramQuery = frozenset([frozenset()])

# Subpatterns that exceed these limits are treated as wildcards, which only makes the query less selective.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_PATHS = 128
_MAX_REPEATS = 3

# Syntax that differs between Java, which executes the patterns, and Python, which analyzes them.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0-9]|\(\?[a-z]*[ux]")


class _MatchPath(NamedTuple):
    """One path through a pattern: its required trigrams and its known trailing characters."""

    trigrams: frozenset[str] = frozenset()
    tail: str = ""

    def then(self, char: str) -> _MatchPath:
        suffix = self.tail + char
        return _MatchPath(
            self.trigrams | {suffix} if len(suffix) == 3 else self.trigrams, suffix[-2:]
        )


def derive_query(pattern: str) -> TrigramQuery:
    """Return the trigram query for a pattern, or ``FULL_SCAN`` if no required trigrams can be derived."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return FULL_SCAN
    try:
        nodes = _parser.parse(pattern)
    except re.error:
        return FULL_SCAN
    return frozenset(
        path.trigrams
        for path in _advance_wildcard(_advance_sequence({_MatchPath()}, nodes))
    )


def _advance_sequence(
    paths: set[_MatchPath], nodes: Iterable[tuple]
) -> set[_MatchPath]:
    for node in nodes:
        next_paths = _advance_node(paths, node)
        paths = (
            next_paths if len(next_paths) <= _MAX_PATHS else _advance_wildcard(paths)
        )
    return paths


def _advance_node(paths: set[_MatchPath], node: tuple) -> set[_MatchPath]:
    match node:
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return paths
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _advance_sequence(paths, body)
        case (syntax.BRANCH, (_, branches)):
            return set().union(
                *(_advance_sequence(paths, branch) for branch in branches)
            )
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_count, max_count, body),
        ):
            if (min_count, max_count) == (0, 1):
                return paths | _advance_sequence(paths, body)
            paths = _advance_sequence(paths, list(body) * min(min_count, _MAX_REPEATS))
            return (
                paths
                if max_count == min_count <= _MAX_REPEATS
                else _advance_wildcard(paths)
            )
    chars = _matching_chars(node)
    return (
        {path.then(char) for path in paths for char in chars}
        if chars
        else _advance_wildcard(paths)
    )


def _matching_chars(node: tuple) -> set[str] | None:
    """Return the lowercased ASCII characters that a node matches, or ``None`` if unknown or too many."""
    match node:
        case (syntax.LITERAL, code) if code < 128:
            return {chr(code).lower()}
        case (syntax.RANGE, (low, high)) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case (syntax.IN, members):
            char_sets = [_matching_chars(member) for member in members]
            if (
                all(char_sets)
                and len(chars := set().union(*char_sets)) <= _MAX_CHAR_CLASS_SIZE
            ):
                return chars
    return None


def _advance_wildcard(paths: set[_MatchPath]) -> set[_MatchPath]:
    """Reset each path's tail and prune paths whose trigrams are a strict superset of another path's."""
    clauses = {path.trigrams for path in paths}
    return {
        _MatchPath(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    }
