"""Extract phone numbers and links from message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
)

from luresift.functions.patterns import DIGIT, NOT_AFTER_DIGIT, build_prefix_lookahead

# Patterns for an Indian mobile number and the recognised link prefixes.
MOBILE_NUMBER = f"[6-9]{DIGIT}{{9}}"
_LINK_PREFIX = r"(https?://|www\.|bit\.ly/|tinyurl\.com)"

PHONE_PATTERN = f"(?=[6-9]){NOT_AFTER_DIGIT}{MOBILE_NUMBER}(?!{DIGIT})"
LINK_PATTERN = rf"{build_prefix_lookahead(_LINK_PREFIX)}(?iU){_LINK_PREFIX}\S+"

_HOST_PATTERN = r"\A(?:https?://)?+(?:www\.)?+([a-z0-9.-]*[a-z0-9-])"


def extract_phones(text: Column) -> Column:
    """Extract mobile numbers from ``text`` in order of appearance, ignoring longer digit sequences."""
    return regexp_extract_all(text, lit(PHONE_PATTERN), 0)


def extract_links(text: Column) -> Column:
    """Extract links from ``text`` in order of appearance; each link ends at the next whitespace."""
    return regexp_extract_all(text, lit(LINK_PATTERN), 0)


def link_host(link: Column) -> Column:
    """Return the lowercase host of a link without ``www.`` or trailing dots, or null if it has no host."""
    return nullif(regexp_extract(lower(link), _HOST_PATTERN, 1), lit(""))


def expand_parent_domains(host: Column) -> Column:
    """Return ``host`` and all its parent domains: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    label_offsets = sequence(-size(split(host, r"\.")), lit(-1))
    return transform(
        label_offsets,
        lambda offset: call_function("substring_index", host, lit("."), offset),
    )


def contacts(text: Column) -> Column:
    """Return distinct ``(contact_kind, contact)`` structs for the phone numbers and link hosts in ``text``."""

    def to_contact_structs(kind: str, values: Column) -> Column:
        return transform(
            array_distinct(values),
            lambda value: struct(
                lit(kind).alias("contact_kind"), value.alias("contact")
            ),
        )

    hosts = array_compact(transform(extract_links(text), link_host))
    return concat(
        to_contact_structs("phone", extract_phones(text)),
        to_contact_structs("host", hosts),
    )
