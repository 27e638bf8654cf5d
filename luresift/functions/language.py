"""Detect a message's language from the Unicode scripts it uses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    regexp_replace,
    when,
)

ENGLISH = "English"

# Code point ranges for each language's script.
SCRIPTS = {
    "Hindi": r"\u0900-\u097F",
    "Telugu": r"\u0C00-\u0C7F",
    "Tamil": r"\u0B80-\u0BFF",
    "Kannada": r"\u0C80-\u0CFF",
    "Gujarati": r"\u0A80-\u0AFF",
    "Bengali": r"\u0980-\u09FF",
    ENGLISH: "a-zA-Z",
}

# Languages in order of precedence, each mapped to the tag used when Latin letters are also present.
_CORPUS_TAGS = {"Hindi": "Mixed-Hindi", "Telugu": "Mixed-Telugu", "Tamil": "Mixed"}
_MESSAGE_TAGS = {
    "Hindi": "Mixed (Hindi + English)",
    "Telugu": "Mixed (Telugu + English)",
    "Tamil": "Mixed (Tamil + English)",
}

MESSAGE_LANGUAGES = (ENGLISH, *_MESSAGE_TAGS, *_MESSAGE_TAGS.values())

# Require this many code points so that an isolated symbol or abbreviation does not determine the language.
_MIN_SCRIPT_CHARS = 6


def count_script_chars(text: Column, language: str) -> Column:
    """Count the code points in ``text`` that belong to the script of ``language``."""
    return length(regexp_replace(text, f"[^{SCRIPTS[language]}]+", ""))


def uses_script(
    text: Column, language: str, at_least: int = _MIN_SCRIPT_CHARS
) -> Column:
    """Return whether ``count_script_chars`` would reach ``at_least``, short-circuiting at that threshold."""
    script = SCRIPTS[language]
    return text.rlike(rf"\A(?:(?>[^{script}]*)[{script}]){{{at_least}}}")


def _detect_language(
    text: Column, mixed_tags: Mapping[str, str], at_least: int
) -> Column:
    has_latin = uses_script(text, ENGLISH, at_least)
    candidates = (
        when(
            uses_script(text, language, at_least),
            when(has_latin, mixed_tag).otherwise(language),
        )
        for language, mixed_tag in mixed_tags.items()
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, ENGLISH).otherwise(coalesce(*candidates, lit(ENGLISH)))


def detect_corpus_language(text: Column) -> Column:
    """Return the language tag for a corpus row, requiring only one code point per script."""
    return _detect_language(text, _CORPUS_TAGS, at_least=1)


def detect_message_language(text: Column) -> Column:
    """Return the language shown with a verdict, requiring at least six code points per script."""
    return _detect_language(text, _MESSAGE_TAGS, _MIN_SCRIPT_CHARS)


def detect_script_language(text: Column) -> Column:
    """Return the first language in ``SCRIPTS`` with at least six code points, defaulting to English."""
    candidates = (
        when(uses_script(text, language), language)
        for language in SCRIPTS
        if language != ENGLISH
    )
    return coalesce(*candidates, lit(ENGLISH))
