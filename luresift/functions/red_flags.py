"""Eight rule-based red flags that detect scam tactics in raw text without a model.

Flags are used only in explanations for the recipient. They never affect the verdict.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    nullif,
    regexp_extract_all,
    regexp_substr,
)

from luresift.functions.common import filter_strings
from luresift.functions.contacts import LINK_PATTERN, PHONE_PATTERN
from luresift.functions.patterns import (
    CASE_VARIANT_CHARS,
    extract_phrase_prefixes,
    build_phrase_pattern,
    build_skip_prefix,
    build_word_prefix_pattern,
)

# The pattern that triggers each phrase flag. Stems such as "suspend" match only as whole words.
PHRASES = {
    "urgency": r"\b(urgent|immediately|now|asap|hurry|expire[sd]?|last.?chance|today.?only)\b",
    "otp_pin": (
        r"\b(share.{0,20}(otp|pin|cvv|password)|(send|enter|provide|give).{0,20}(otp|pin)|confirm.{0,20}pin"
        r"|otp.{0,30}(share|send|required|verify|claim|transfer|receive|unlock|activate)"
        r"|pin.{0,20}(share|send|required|verify|unlock|activate)|upi.{0,10}pin|cvv\b)"
    ),
    "kyc_block": r"\b(kyc|blocked?|suspend|deactivat|frozen?|locked?)\b",
    "prize": r"\b(won|winner|prize|lottery|reward|congratul|claim|lucky)\b",
    "call_action": (
        r"\b(call|contact|click|tap|visit|open|download|install)\b.{0,30}(link|here|now|below|number|app)\b"
    ),
    "refund_trick": r"\b(refund|cashback|electricity.?bill|gas.?bill)\b.{0,40}\b(upi|pay|send|transfer)\b",
}

_PATTERNS = {name: build_phrase_pattern(phrase) for name, phrase in PHRASES.items()} | {
    "phone": PHONE_PATTERN,
    "url": LINK_PATTERN,
}

# Variants of the same patterns for boolean matching, where the match position is not needed.
_DETECTION_PATTERNS = _PATTERNS | {
    "phone": build_skip_prefix("6-9") + PHONE_PATTERN,
    "url": build_skip_prefix("bhtwBHTW") + LINK_PATTERN,
}

_PHRASE_PREFIXES = {
    name: extract_phrase_prefixes(phrase) for name, phrase in PHRASES.items()
}


@dataclass(frozen=True)
class RedFlag:
    """A scam indicator with its severity, explanation and options for displaying matches."""

    name: str
    severity: str
    why: str
    lists_every_match: bool = False
    quotable: bool = True

    def raised(self, text: Column) -> Column:
        """Return whether ``text`` triggers the flag; false for null text."""
        return text.isNotNull() & text.rlike(_DETECTION_PATTERNS[self.name])

    def match(self, text: Column) -> Column:
        """Return the matched text verbatim, or null if there is no match."""
        pattern = lit(_PATTERNS[self.name])
        if self.lists_every_match:
            return nullif(
                array_join(regexp_extract_all(text, pattern, 0), ", "), lit("")
            )
        return regexp_substr(text, pattern)


# In checklist order. Links are not quoted, so that a warning never spreads them.
RED_FLAGS = (
    RedFlag("urgency", "high", "A deadline is meant to keep you from checking."),
    RedFlag("otp_pin", "high", "Whoever has your code or PIN can move your money."),
    RedFlag("kyc_block", "high", "Talk of losing your account is meant to scare."),
    RedFlag("prize", "high", "Winnings from a draw you never entered are bait."),
    RedFlag(
        "phone",
        "medium",
        "Ring a number only if you already know it.",
        lists_every_match=True,
    ),
    RedFlag(
        "url",
        "high",
        "The message holds a link, which may lead to a forged page.",
        quotable=False,
    ),
    RedFlag("call_action", "medium", "You are being steered to act at once."),
    RedFlag("refund_trick", "high", "Getting money back never takes a payment."),
)

FLAG_BY_NAME = {flag.name: flag for flag in RED_FLAGS}


def detect_red_flags(text: Column) -> Column:
    """Return the names of the flags that ``text`` triggers, in ``RED_FLAGS`` order; empty for null text.

    A single prefilter scan finds all phrase prefixes, and each phrase regex runs only if it could match.
    """
    matched_prefixes = array_join(
        regexp_extract_all(
            text, lit(build_word_prefix_pattern(chain(*_PHRASE_PREFIXES.values()))), 1
        ),
        "",
    )
    has_case_variant = reduce(or_, map(text.contains, CASE_VARIANT_CHARS))
    prefilters = {
        name: has_case_variant | matched_prefixes.rlike(f"(?i){'|'.join(prefixes)}")
        for name, prefixes in _PHRASE_PREFIXES.items()
    }
    return filter_strings(
        (prefilters.get(flag.name, lit(True)) & flag.raised(text), flag.name)
        for flag in RED_FLAGS
    )


def has_red_flag(text: Column) -> Column:
    """Return whether ``text`` triggers any flag, short-circuiting on the first match."""
    return reduce(or_, (flag.raised(text) for flag in RED_FLAGS))
