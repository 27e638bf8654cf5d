"""Phonetic keys that match spelling variants of a word across Devanagari, Tamil, Telugu and Latin scripts.

Romanised spellings of these languages vary in the vowel "a", in "h" after a consonant, and in doubled letters,
so each word is transliterated character by character and those differences are normalised away. No dictionary
is used. Tamil script does not distinguish voiced from unvoiced stops, and keys follow the spelling: உடனே
matches "utane" but not "udane".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Character ranges for each script's letters and signs, excluding digits and punctuation.
SCRIPTS = {"Latin": "a-z", "Devanagari": "ऀ-ॣ", "Tamil": "஀-௥", "Telugu": "ఀ-ౣ"}

# Devanagari letters and signs keyed by ISO 15919 transliteration, without diacritics or the "h" of aspirates.
# A vowel sign never starts a word, so the signs for "ai" and "au" map to just their second letter.
_TRANSLITERATIONS = {
    "a": "ऄअआा",
    "ai": "ऐ",
    "au": "औ",
    "b": "बभ",
    "c": "चछ",
    "d": "डढदध",
    "e": "ऍऎएॅॆे",
    "g": "गघ",
    "h": "हः",
    "i": "इईिीै",
    "j": "जझ",
    "k": "कख",
    "l": "लळऴऌॡॢॣ",
    "m": "मँं",
    "n": "ङञणनऩ",
    "o": "ऑऒओॉॊो",
    "om": "ॐ",
    "p": "पफ",
    "r": "रऱऋॠृॄ",
    "s": "शषस",
    "t": "टठतथ",
    "u": "उऊुूौ",
    "v": "व",
    "y": "य",
}

# The Tamil and Telugu Unicode blocks mirror the Devanagari layout at these code point offsets.
_UNICODE_BLOCK_OFFSETS = (0, 0x280, 0x300)

# Exceptions to the shared layout: Devanagari nukta letters, the Tamil aytham and three Telugu letters.
_SCRIPT_TRANSLITERATIONS = {
    "c": "\N{TELUGU LETTER TSA}",
    "f": "\N{DEVANAGARI LETTER FA}",
    "g": "\N{DEVANAGARI LETTER GHHA}",
    "k": "\N{DEVANAGARI LETTER KHHA}\N{TAMIL SIGN VISARGA}",
    "q": "\N{DEVANAGARI LETTER QA}",
    "r": "\N{DEVANAGARI LETTER DDDHA}\N{DEVANAGARI LETTER RHA}\N{TELUGU LETTER RRRA}",
    "y": "\N{DEVANAGARI LETTER YYA}",
    "z": "\N{DEVANAGARI LETTER ZA}\N{TELUGU LETTER DZA}",
}

# Two-character sequences that are pronounced differently from their first character.
_PAIR_TRANSLITERATIONS = {
    "[डढ]\N{DEVANAGARI SIGN NUKTA}": "r",
    "[\N{TAMIL VOWEL SIGN E}\N{TAMIL VOWEL SIGN EE}]\N{TAMIL VOWEL SIGN AA}": "o",
    "\N{TAMIL VOWEL SIGN E}\N{TAMIL AU LENGTH MARK}": "u",
    "\N{TELUGU VOWEL SIGN E}\N{TELUGU AI LENGTH MARK}": "i",
}

# Interchangeable Latin letters and their canonical forms.
_VARIANT_LETTERS, _USUAL_LETTERS = "fqwz", "pkvj"


def _build_transliteration_map() -> dict[str, str]:
    base_map = {
        chr(ord(char) + offset): latin
        for latin, chars in _TRANSLITERATIONS.items()
        for char in chars
        for offset in _UNICODE_BLOCK_OFFSETS
    }
    return base_map | {
        char: latin
        for latin, chars in _SCRIPT_TRANSLITERATIONS.items()
        for char in chars
    }


def tokenize_by_script(cleaned_text: Column) -> Column:
    """Split cleaned text into maximal runs of letters from a single script."""
    return regexp_extract_all(
        cleaned_text,
        lit("|".join(f"[{char_range}]+" for char_range in SCRIPTS.values())),
        0,
    )


def detect_script(word: Column) -> Column:
    """Return the script name of the word's first character."""
    return coalesce(
        *(
            when(word.rlike(f"^[{char_range}]"), script)
            for script, char_range in SCRIPTS.items()
        )
    )


def sound_key(word: Column) -> Column:
    """Return the phonetic key of a ``tokenize_by_script`` token, e.g. "prci" for both पर्ची and parchi.

    The key is empty if no character maps to a Latin letter.
    """
    char_map = _build_transliteration_map()
    single_char_map = {
        char: latin for char, latin in char_map.items() if len(latin) == 1
    }
    multi_char_rules = _PAIR_TRANSLITERATIONS | {
        char: latin for char, latin in char_map.items() if len(latin) > 1
    }
    replaced = reduce(
        lambda text, rule: regexp_replace(text, *rule), multi_char_rules.items(), word
    )
    romanised = regexp_replace(
        translate(
            replaced, "".join(single_char_map), "".join(single_char_map.values())
        ),
        "[^a-z]",
        "",
    )
    normalised = translate(
        regexp_replace(romanised, "(?<!^)[ah]", ""), _VARIANT_LETTERS, _USUAL_LETTERS
    )
    # ISO 15919 transliterates the anusvara as "m", but it is usually written "n" before a consonant.
    return _collapse_repeated_chars(
        regexp_replace(_collapse_repeated_chars(normalised), "(?<!^)m(?=[^eiou])", "n")
    )


def _collapse_repeated_chars(text: Column) -> Column:
    return regexp_replace(text, r"(.)(?=\1)", "")
