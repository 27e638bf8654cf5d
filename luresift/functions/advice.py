"""Recipient-facing explanations and safety tips for each verdict."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, concat_ws, lit, when

from luresift.functions.common import lookup_by_key
from luresift.functions.sender import (
    FAKE_SENDER,
    GENUINE_SENDER,
    NO_SENDER,
    UNVERIFIED_SENDER,
)
from luresift.functions.verdict import LEGITIMATE, SCAM, SUSPICIOUS


@dataclass(frozen=True)
class _AdviceCase:
    name: str
    headline: str
    reasons: list[str]


_SCAM_CONTENT_REASON = "The wording is close to that of known scams."
_LEGITIMATE_CONTENT_REASON = "The wording is close to that of everyday messages."
_FAKE_SENDER_REASON = "The sender is not one that a bank or payment service would use."
_UNVERIFIED_SENDER_REASON = (
    "The sender could be only partly matched to a registered service."
)
_GENUINE_SENDER_REASON = "The sender's name carries a registered brand code."
_NO_SENDER_REASON = "The message came without a sender, so its origin was not checked."

_ADVICE_CASES = {
    (SCAM, FAKE_SENDER): _AdviceCase(
        "fake_sender_scam",
        "Sender and wording both point to fraud, so do not answer.",
        [_FAKE_SENDER_REASON, _SCAM_CONTENT_REASON],
    ),
    (SCAM, UNVERIFIED_SENDER): _AdviceCase(
        "unverified_sender_scam",
        "This reads like fraud and nobody vouches for its sender.",
        [_UNVERIFIED_SENDER_REASON, _SCAM_CONTENT_REASON],
    ),
    (SCAM, GENUINE_SENDER): _AdviceCase(
        "possible_spoofing",
        "This reads like fraud, even though it shows a trusted name.",
        [_GENUINE_SENDER_REASON, _SCAM_CONTENT_REASON, "Sender names can be forged."],
    ),
    (SCAM, NO_SENDER): _AdviceCase(
        "no_sender_scam",
        "This reads like fraud, whoever sent it.",
        [_NO_SENDER_REASON, _SCAM_CONTENT_REASON],
    ),
    (SUSPICIOUS, FAKE_SENDER): _AdviceCase(
        "fake_sender",
        "The text seems harmless, but its sender should not be trusted.",
        [
            _FAKE_SENDER_REASON,
            _LEGITIMATE_CONTENT_REASON,
            "A friendly first message can prepare a later request for money.",
        ],
    ),
    (SUSPICIOUS, UNVERIFIED_SENDER): _AdviceCase(
        "unverified_sender",
        "The text seems harmless, but confirm it in your bank's own app.",
        [_UNVERIFIED_SENDER_REASON, _LEGITIMATE_CONTENT_REASON],
    ),
    (LEGITIMATE, GENUINE_SENDER): _AdviceCase(
        "genuine",
        "Neither sender nor wording gives cause for concern.",
        [_GENUINE_SENDER_REASON, _LEGITIMATE_CONTENT_REASON],
    ),
    (LEGITIMATE, NO_SENDER): _AdviceCase(
        "no_sender",
        "No alarm is raised for a message without a sender.",
        [
            _NO_SENDER_REASON,
            "Go by the scam probability, which rests on the wording alone.",
        ],
    ),
}

_TIPS = {
    "no_call": "Ring your bank only on the number printed on your card, never on one from the message.",
    "no_link": "Leave its links unopened and go to your bank's app yourself.",
    "no_secrets": "Keep one-time codes, PINs and card codes to yourself, whoever asks.",
    "report": "Report the message to the cybercrime helpline on 1930 or at cybercrime.gov.in.",
    "block": "Block the sender and mark the message as spam.",
}


def advice_case(verdict: Column, sender_verdict: Column) -> Column:
    """Return the advice case name for a combination of message verdict and sender verdict."""
    lookup_key = concat_ws("/", verdict, sender_verdict)
    return lookup_by_key(
        lookup_key, {"/".join(key): case.name for key, case in _ADVICE_CASES.items()}
    )


def headline(case_name: Column) -> Column:
    """Return the one-sentence summary of an advice case."""
    return lookup_by_key(
        case_name, {case.name: case.headline for case in _ADVICE_CASES.values()}
    )


def reasons(case_name: Column) -> Column:
    """Return two or three sentences that support the headline."""
    return lookup_by_key(
        case_name, {case.name: case.reasons for case in _ADVICE_CASES.values()}
    )


def _empty_if_legitimate(verdict: Column, values: list[str]) -> Column:
    return when(verdict != LEGITIMATE, lit(values)).otherwise(array())


def tip_topics(verdict: Column) -> Column:
    """Return the safety tip topics, or an empty array for a legitimate message."""
    return _empty_if_legitimate(verdict, list(_TIPS))


def tips(verdict: Column) -> Column:
    """Return one safety tip for each topic in ``tip_topics``."""
    return _empty_if_legitimate(verdict, list(_TIPS.values()))


def as_percent(share: Column) -> Column:
    """Format a fraction from 0 to 1 as a percentage with one decimal place, such as ``7.0%``."""
    return concat((100 * share).cast("decimal(4,1)").cast("string"), lit("%"))
