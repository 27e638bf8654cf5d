"""Rules that score a sender by its format, its header prefix and whether its brand is registered."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    substring,
    substring_index,
    upper,
    when,
)

from luresift.functions.common import lookup_by_key, filter_strings
from luresift.functions.contacts import MOBILE_NUMBER
from luresift.functions.patterns import DIGIT
from luresift.functions.text import strip

GENUINE_SENDER = "Legitimate"
UNVERIFIED_SENDER = "Suspicious"
FAKE_SENDER = "Likely Fake"
NO_SENDER = "Unknown"

BRAND_CODE = "[A-Z0-9]+"

# Sender formats; the first that matches the whole sender applies.
_FORMATS = {
    "mobile": MOBILE_NUMBER,
    "short_code": f"{DIGIT}{{4,6}}",
    "dlt_header": f"[A-Z]{{2}}-{BRAND_CODE}",
    "alphanumeric": BRAND_CODE,
}

# The operator prefixes accepted in a registered (DLT) header such as VM-ABCDEF.
HEADER_PREFIXES = (
    "VM",
    "VD",
    "AD",
    "DM",
    "BK",
    "TM",
    "IM",
    "TA",
    "TB",
    "JD",
    "JK",
    "CP",
    "BP",
    "FP",
    "HP",
)

# Minimum scores for a sender to be rated genuine or unverified.
_MIN_GENUINE_SCORE = 3
_MIN_UNVERIFIED_SCORE = 0


@dataclass(frozen=True)
class Finding:
    """The result of a ``check`` on ``subject``, which adds ``points`` to the sender score when ``holds`` is true."""

    check: str
    subject: Column
    holds: Column
    points: int
    predicate: str

    @property
    def wording(self) -> Column:
        """The finding formatted as a sentence that quotes its subject."""
        return concat(lit('"'), self.subject, lit(f'" {self.predicate}.'))


def sender_key(sender: Column) -> Column:
    """Trim and uppercase the sender, returning null if the result is empty."""
    return nullif(upper(strip(sender)), lit(""))


def is_brand_code(code: Column) -> Column:
    """Return whether ``code`` matches the registry's brand code format."""
    return code.rlike(rf"\A{BRAND_CODE}\z")


def sender_format(key: Column) -> Column:
    """Return the format name of a sender key, ``other`` if no format matches, or null for a null key."""
    matches = (
        when(key.rlike(rf"\A{pattern}\z"), name) for name, pattern in _FORMATS.items()
    )
    return when(key.isNotNull(), coalesce(*matches, lit("other")))


def brand_part(key: Column, format_name: Column) -> Column:
    """Extract the brand part of a sender key, or return null for formats without one."""
    return lookup_by_key(
        format_name, {"dlt_header": substring_index(key, "-", -1), "alphanumeric": key}
    )


def build_sender_findings(
    key: Column, format_name: Column, has_registry_code: Column
) -> list[Finding]:
    """Build the findings used to score a sender; ``has_registry_code`` refers to the sender's brand part."""
    is_dlt_header = format_name == "dlt_header"
    has_brand = format_name.isin("dlt_header", "alphanumeric")
    prefix = substring(key, 1, 2)
    brand = brand_part(key, format_name)
    is_known_prefix = prefix.isin(*HEADER_PREFIXES)
    return [
        Finding(
            "format",
            key,
            format_name == "mobile",
            -4,
            "is a private mobile number, which banks do not write from",
        ),
        Finding(
            "format",
            key,
            format_name == "short_code",
            1,
            "is a short code, such as registered services often use",
        ),
        Finding(
            "prefix",
            prefix,
            is_dlt_header & is_known_prefix,
            2,
            "is the header prefix of a recognised operator",
        ),
        Finding(
            "prefix",
            prefix,
            is_dlt_header & ~is_known_prefix,
            -1,
            "is the header prefix of no recognised operator",
        ),
        Finding(
            "code",
            brand,
            has_brand & has_registry_code,
            3,
            "contains a brand code from the registry",
        ),
        Finding(
            "code",
            brand,
            has_brand & ~has_registry_code,
            -1,
            "contains no brand code from the registry",
        ),
        Finding(
            "format",
            key,
            format_name == "other",
            -2,
            "looks like no regular kind of sender",
        ),
    ]


def score(findings: list[Finding]) -> Column:
    """Sum the points of all applicable findings."""
    return reduce(
        add, (when(finding.holds, finding.points).otherwise(0) for finding in findings)
    )


def reasons(findings: list[Finding]) -> Column:
    """Return descriptions of the findings that raised the score."""
    return filter_strings(
        (finding.holds, finding.wording) for finding in findings if finding.points > 0
    )


def warnings(findings: list[Finding]) -> Column:
    """Return descriptions of the findings that lowered the score."""
    return filter_strings(
        (finding.holds, finding.wording) for finding in findings if finding.points < 0
    )


def sender_verdict(sender_score: Column) -> Column:
    """Map a sender score to a verdict; a null score means the sender is missing."""
    return (
        when(sender_score.isNull(), NO_SENDER)
        .when(sender_score >= _MIN_GENUINE_SCORE, GENUINE_SENDER)
        .when(sender_score >= _MIN_UNVERIFIED_SCORE, UNVERIFIED_SENDER)
        .otherwise(FAKE_SENDER)
    )
