"""Column expressions that derive a verdict from a scam probability and a sender rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, when

from luresift.functions.sender import FAKE_SENDER, NO_SENDER, UNVERIFIED_SENDER

SCAM = "SCAM"
SUSPICIOUS = "SUSPICIOUS"
LEGITIMATE = "LEGITIMATE"

CLASS_NAMES = {0: "Legitimate", 1: "Scam"}

# Exclusive probability thresholds for classifying content as scam, high risk and medium risk.
SCAM_THRESHOLD = 0.5
_HIGH_RISK_THRESHOLD = 0.70
_MEDIUM_RISK_THRESHOLD = 0.40

# Inclusive probability range in which a message needs manual review.
_UNCERTAIN_RANGE = (0.40, 0.60)


def is_valid_label(label: Column) -> Column:
    """Return whether ``label`` is 0 (legitimate) or 1 (scam)."""
    return label.isin(*CLASS_NAMES)


def probability(margin: Column) -> Column:
    """Convert a linear model's margin to a probability with the logistic function."""
    return 1 / (1 + exp(-margin))


def prediction(scam_prob: Column) -> Column:
    """Return 1 for scam content, else 0. A probability equal to the threshold counts as legitimate."""
    return (scam_prob > SCAM_THRESHOLD).cast("int")


def content_label(pred: Column) -> Column:
    """Return the display name of the predicted class."""
    return when(pred == 1, "Scam Content").otherwise("Legit Content")


def confidence(scam_prob: Column) -> Column:
    """Return the probability of the predicted class."""
    return greatest(scam_prob, 1 - scam_prob)


def risk_band(scam_prob: Column) -> Column:
    """Bucket the scam probability into ``High``, ``Medium`` or ``Low``."""
    return (
        when(scam_prob > _HIGH_RISK_THRESHOLD, "High")
        .when(scam_prob > _MEDIUM_RISK_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def is_doubtful(scam_prob: Column) -> Column:
    """Return whether the prediction is uncertain enough to need manual review."""
    return scam_prob.between(*_UNCERTAIN_RANGE)


def final_verdict(pred: Column, sender_verdict: Column, strict: bool = False) -> Column:
    """Return ``SCAM`` for scam content, ``SUSPICIOUS`` for a fake or unverified sender, else ``LEGITIMATE``.

    By default, a message with no sender is ``LEGITIMATE`` regardless of its content. With ``strict``,
    it is classified on content alone.
    """
    is_scam = pred == 1 if strict else (pred == 1) & (sender_verdict != NO_SENDER)
    is_suspicious_sender = sender_verdict.isin(FAKE_SENDER, UNVERIFIED_SENDER)
    return (
        when(is_scam, SCAM).when(is_suspicious_sender, SUSPICIOUS).otherwise(LEGITIMATE)
    )
