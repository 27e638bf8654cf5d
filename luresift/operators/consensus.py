"""Aggregate conflicting reviewer votes into one consensus label per message.

Uses the one-coin Dawid-Skene model (1979), in which each reviewer is correct with a class-independent
probability. Reviewer reliability and each message's scam probability are estimated by expectation-maximisation (EM).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    log,
    max_by,
    struct,
    when,
)

from luresift.functions.verdict import is_valid_label, probability
from luresift.operators.joins import plan_repeated_lookup, salted_join
from luresift.runtime import materialize

ROUNDS = 20

# Consensus thresholds, applied to scam_belief after rounding to six decimals.
_SCAM_ABOVE, _LEGITIMATE_BELOW = 0.60, 0.40


class Consensus(NamedTuple):
    """``messages`` with vote counts, scam belief and consensus; ``reviewers`` with vote counts and reliability."""

    messages: DataFrame
    reviewers: DataFrame


def get_latest_votes(reviews: DataFrame, inbox: DataFrame) -> DataFrame:
    """Return each reviewer's latest valid vote on each inbox message as ``(sms_id, reviewer_id, label)``."""
    latest_label = max_by("label", struct("reviewed_at", "review_id")).alias("label")
    votes = materialize(
        reviews.filter(is_valid_label(col("label")))
        .groupBy("sms_id", "reviewer_id")
        .agg(latest_label)
    )
    return salted_join(
        votes,
        inbox.select("sms_id").distinct(),
        ["sms_id"],
        "left_semi",
        ["reviewer_id"],
    )


def estimate_consensus(votes: DataFrame, rounds: int = ROUNDS) -> Consensus:
    """Run EM for a fixed number of ``rounds``, initialised with each message's fraction of scam votes.

    Scales to many reviewers and many votes per message. Each round is checkpointed, so the query plan
    does not grow and a lost executor costs at most one round.
    """
    if rounds < 1:
        raise ValueError("Votes need at least one round.")
    votes = materialize(votes)
    is_scam_vote = col("label") == 1
    n_messages, n_reviewers = votes.select(
        count_distinct("sms_id"), count_distinct("reviewer_id")
    ).first()
    join_belief = plan_repeated_lookup(
        votes, "sms_id", n_messages, row_id=["reviewer_id"]
    )
    join_reliability = plan_repeated_lookup(
        votes, "reviewer_id", n_reviewers, row_id=["sms_id"]
    )

    belief = col("scam_belief")
    reliability = col("reliability")
    n_votes = count("*").alias("n_votes")
    # Laplace smoothing (one correct and one incorrect vote) keeps a new reviewer's weight small and finite.
    new_reliability = (1 + F.sum(when(is_scam_vote, belief).otherwise(1 - belief))) / (
        2 + count("*")
    )
    new_belief = probability(
        F.sum(
            when(is_scam_vote, 1).otherwise(-1) * log(reliability / (1 - reliability))
        )
    )
    vote_counts = n_votes, count_if(is_scam_vote).alias("n_scam_votes")

    messages = votes.groupBy("sms_id").agg(avg("label").alias("scam_belief"))
    for _ in range(rounds):
        by_reviewer = join_belief(messages.select("sms_id", belief)).groupBy(
            "reviewer_id"
        )
        reviewers = materialize(
            by_reviewer.agg(n_votes, new_reliability.alias("reliability"))
        )
        by_message = join_reliability(
            reviewers.select("reviewer_id", reliability)
        ).groupBy("sms_id")
        messages = by_message.agg(*vote_counts, new_belief.alias("scam_belief"))

    rounded_belief = F.round(belief, 6)
    consensus = when(rounded_belief > _SCAM_ABOVE, "scam").when(
        rounded_belief < _LEGITIMATE_BELOW, "legitimate"
    )
    return Consensus(
        messages.withColumn("consensus", consensus.otherwise("unsettled")), reviewers
    )
