"""Text cleaning, tokenization and n-gram extraction for the model."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    trim,
    when,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Defined explicitly because Java's \w would include combining marks and exclude fractions.
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Devanagari, Bengali, Gurmukhi and Gujarati; Tamil, Telugu, Kannada and Malayalam.
INDIC_RANGES = (range(0x0900, 0x0B00), range(0x0B80, 0x0D80))
_INDIC_BLOCKS = "".join(f"{chr(block[0])}-{chr(block[-1])}" for block in INDIC_RANGES)

# Cleaning detects links by prefix and replaces them with a placeholder token.
_LINK_PREFIXES = ("http", "www.", "bit.ly/")
_LINK_PATTERN = "|".join(rf"{re.escape(prefix)}\S+" for prefix in _LINK_PREFIXES)
_LINK_TOKEN = "urltoken"

# Match an already clean run of single-spaced words and the separator after it. The first two character
# classes are fast paths for common subsets of the third, which is several times slower to match.
_ALLOWED_CHARS = f"{WORD_CHARACTERS}{_INDIC_BLOCKS}"
_SEGMENT_PATTERN = rf"((?> ?(?:[{ascii_lowercase}{digits}]+|[{_INDIC_BLOCKS}]+|[{_ALLOWED_CHARS}]+))*+)(?:[^{_ALLOWED_CHARS}]+|\z)"

# Placeholder passed to the model for null text.
_NULL_TEXT = "nan"

MIN_TOKEN_LENGTH = 2
CHAR_TERM_LENGTHS = (2, 3, 4)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return false for null, empty or whitespace-only text."""
    return text.isNotNull() & text.rlike(r"(?U)\S")


def clean(text: Column) -> Column:
    """Normalise text for the model: lowercase it, replace links with a token and single-space the words.

    Entire Indic blocks are preserved so that vowel signs stay attached to their words. The result can be
    empty but is never null.
    """
    lowered = lower(coalesce(text, lit(_NULL_TEXT)))
    has_link_prefix = reduce(or_, map(lowered.contains, _LINK_PREFIXES))
    masked = when(
        has_link_prefix,
        regexp_replace(lowered, f"(?U){_LINK_PATTERN}", f" {_LINK_TOKEN} "),
    ).otherwise(lowered)
    return trim(regexp_replace(masked, _SEGMENT_PATTERN, "$1 "))


def tokens(cleaned_text: Column) -> Column:
    """Extract tokens of two or more word characters from cleaned text."""
    return regexp_extract_all(
        cleaned_text, lit(f"[{WORD_CHARACTERS}]{{{MIN_TOKEN_LENGTH},}}"), 0
    )


def extract_word_ngrams(words: Column) -> Column:
    """Return all unigrams and bigrams of the token array ``words``, including duplicates."""
    # The lookahead captures two tokens and the match consumes one. Unlike zip_with, this supports codegen.
    bigram_pattern = lit(r"\G(?=([^ ]+ [^ ]+))[^ ]+ ")
    return concat(words, regexp_extract_all(array_join(words, " "), bigram_pattern, 1))


def extract_char_ngrams(cleaned_text: Column) -> Column:
    """Return all n-grams of 2 to 4 code points within the space-padded words of cleaned text.

    A lookahead extracts overlapping n-grams in a single scan, regardless of word length.
    """
    padded = concat(lit(" "), cleaned_text, lit(" "))
    patterns = (f"(?!  )(?=(.[^ ]{{{length - 2}}}.))." for length in CHAR_TERM_LENGTHS)
    return concat(
        *(regexp_extract_all(padded, lit(pattern), 1) for pattern in patterns)
    )


def count_word_ngrams(cleaned_text: Column) -> Column:
    """Count the ``extract_word_ngrams`` terms without building them: k unigrams and k - 1 bigrams."""
    return greatest(2 * size(tokens(cleaned_text)).cast("long") - 1, lit(0))


def count_char_ngrams(cleaned_text: Column) -> Column:
    """Count the ``extract_char_ngrams`` terms without building them: 3k per word of k code points."""
    return 3 * F.length(replace(cleaned_text, lit(" "))).cast("long")
