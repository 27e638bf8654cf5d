"""Hostname parsing and homoglyph normalization for detecting lookalike domains."""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
)

# Maps confusable characters and character pairs to the letter they resemble.
HOMOGLYPHS = {
    "0": "o",
    "1": "l",
    "3": "e",
    "4": "a",
    "5": "s",
    "i": "l",
    "rn": "m",
    "vv": "w",
}

# Second-level labels that form a public suffix with a country-code TLD, as in example.co.in.
PUBLIC_SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "nic", "org")

# Maps accented lowercase letters in Latin-1 and Latin Extended-A to their ASCII base letter.
ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}

_PUBLIC_SUFFIX_PATTERN = (
    rf"(?:\.(?:{'|'.join(PUBLIC_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|(?:^|\.)[^.]*)$"
)


def extract_domain_labels(host: Column) -> Column:
    """Return the labels before the public suffix: any subdomains, followed by the registered name."""
    return split(regexp_replace(host, _PUBLIC_SUFFIX_PATTERN, ""), r"\.")


def registered_domain(host: Column) -> Column:
    """Return the registered name plus its public suffix, which is the same for all its subdomains."""
    return concat(
        element_at(extract_domain_labels(host), -1),
        regexp_extract(host, _PUBLIC_SUFFIX_PATTERN, 0),
    )


def skeleton(name: Column) -> Column:
    """Normalize a lowercase name to a match key by removing accents and hyphens and replacing homoglyphs."""
    normalized = translate(
        name, "".join(ACCENT_FOLDING_MAP) + "-", "".join(ACCENT_FOLDING_MAP.values())
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), HOMOGLYPHS.items(), normalized
    )
