"""Unicode-aware helpers for building Java regular expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from string import ascii_letters

from luresift.functions.text import WORD_CHARACTERS

# A Java lookbehind steps back by whole code points only if it contains a literal character outside the
# Basic Multilingual Plane. This one is both a digit and a word character, so it widens neither class.
_ASTRAL_DIGIT = "\N{MATHEMATICAL BOLD DIGIT ZERO}"

DIGIT = r"\p{Nd}"
NOT_AFTER_DIGIT = f"(?<![{DIGIT}{_ASTRAL_DIGIT}])"
_NOT_AFTER_WORD = f"(?<![{WORD_CHARACTERS}{_ASTRAL_DIGIT}])"

# Non-ASCII characters that match an ASCII letter case-insensitively.
_UNICODE_CASE_VARIANTS = {
    "i": "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{LATIN SMALL LETTER DOTLESS I}",
    "k": "\N{KELVIN SIGN}",
    "s": "\N{LATIN SMALL LETTER LONG S}",
}
CASE_VARIANT_CHARS = "".join(_UNICODE_CASE_VARIANTS.values())


def _case_insensitive_class(letters: Iterable[str]) -> str:
    return f"[{''.join(letter + letter.upper() + _UNICODE_CASE_VARIANTS.get(letter, '') for letter in sorted(set(letters)))}]"


def build_prefix_lookahead(pattern: str) -> str:
    """Build a lookahead for a case-insensitive pattern whose alternatives each start with three literal letters.

    Java tries every alternative at every position. Checking the first three letters up front rejects
    most positions in about a third of the time, without changing what matches.
    """
    prefixes = re.findall("[(|]+([a-z]{3}(?![?*{]))?", pattern)
    if not all(prefixes):
        raise ValueError(
            f"Every alternative must open with three plain letters: {pattern}"
        )
    return f"(?={''.join(map(_case_insensitive_class, zip(*prefixes, strict=True)))})"


def build_phrase_pattern(pattern: str) -> str:
    r"""Build a Java regex from a pattern that starts with ``\b`` and has a Latin letter next to every ``\b``.

    The result is case-insensitive and ``.`` matches anything except a line feed. Word boundaries are
    defined by ``WORD_CHARACTERS``, because the behaviour of Java's ``\b`` depends on the JDK version.
    """
    body = pattern.removeprefix(r"\b").replace(
        r"\b", f"(?:(?![{WORD_CHARACTERS}])|{_NOT_AFTER_WORD})"
    )
    return f"{build_prefix_lookahead(pattern)}(?iud){_NOT_AFTER_WORD}{body}"


def extract_phrase_prefixes(pattern: str) -> list[str]:
    """Extract the literal prefix of each alternative in a phrase pattern, excluding those after a wildcard gap."""
    leading_pattern = re.sub(r"}(?:\\b)?\([a-z|]+\)", "}", pattern)
    return re.findall("[(|]+([a-z]*)(?![?*{])", leading_pattern)


def build_word_prefix_pattern(prefixes: Iterable[str]) -> str:
    """Build a pattern whose successive matches capture, in group 1, the ``prefixes`` that start a run of ASCII letters.

    Matching is case-insensitive for ASCII only, and the final matches capture empty strings. Scanning word by word
    is much cheaper than searching at every position, and atomic groups prevent stack growth. Enumerated letters
    match faster than character ranges.
    """
    groups = groupby(sorted(set(prefixes)), key=itemgetter(0))
    alternatives = "|".join(
        f"{initial}(?:{'|'.join(prefix[1:] for prefix in group)})"
        for initial, group in groups
    )
    separator = f"[^{ascii_letters}]*"
    return (
        rf"\G(?>{separator})(?>[{ascii_letters}]+{separator})*?((?i){alternatives}|\z)"
    )


def build_skip_prefix(start_chars: str) -> str:
    """Build a regex prefix that skips ahead to each occurrence of ``start_chars``, for boolean matching only."""
    return rf"\A(?>[^{start_chars}]*)(?>[{start_chars}][^{start_chars}]*)*?"
