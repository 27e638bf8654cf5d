"""Propose registry codes for legitimate senders that are not yet listed.

Every message from a new brand is marked suspicious until its code is listed. Listing a code by mistake is worse,
because any sender containing it as a substring then passes. A code is therefore proposed only if its traffic is
established and its scam share is within the limit at 95% confidence, both on its own and combined with all other
traffic that the code would match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    transform,
    when,
)

from luresift.errors import JobError
from luresift.functions.common import utc_day
from luresift.functions.contacts import link_host, extract_links
from luresift.functions.metrics import wilson_interval
from luresift.operators.links import MALICIOUS, rate_links
from luresift.operators.reviews import get_latest_decisions
from luresift.operators.senders import join_contained_codes
from luresift.runtime import materialize

DECISION_LIST = "list"


@dataclass(frozen=True)
class ListingPolicy:
    """Thresholds for listing a brand: minimum active days, minimum recipients and maximum scam share."""

    min_days: int = 7
    min_recipients: int = 20
    max_scam_share: float = 0.15

    def __post_init__(self) -> None:
        if not 0 < self.max_scam_share < 1:
            raise JobError("The tolerated share of scams must lie between 0 and 1.")


def is_unlisted() -> Column:
    """Return whether a rated sender has a brand part that contains no registry code."""
    return col("brand_part").isNotNull() & ~col("brand_known")


def summarize_brand_traffic(
    classified: DataFrame, reviews: DataFrame, link_checks: DataFrame
) -> DataFrame:
    """Aggregate volume, reach and scam counts per brand part (as ``code``) from deduplicated, classified messages.

    A message is a scam if its latest review labels it one, in which case it also counts towards ``n_reported``.
    An unreviewed message is a scam if the model predicts so or if it links to a malicious host, which catches
    wordings that the model misses.
    """
    hosts = transform(extract_links(col("text")), link_host).alias("hosts")
    day = utc_day(col("arrived_at")).alias("day")
    messages = materialize(
        classified.select("sms_id", "brand_part", "recipient_id", day, "pred", hosts)
    )
    rated_links = rate_links(
        messages.select("sms_id", posexplode("hosts").alias("link_no", "host")),
        link_checks,
    )
    malicious_link_flags = (
        rated_links.filter(col("rating") == MALICIOUS)
        .select("sms_id", lit(1).alias("bait"))
        .distinct()
    )
    label = col("review.label")
    return (
        messages.join(get_latest_decisions(reviews), "sms_id", "left")
        .join(malicious_link_flags, "sms_id", "left")
        .groupBy(col("brand_part").alias("code"))
        .agg(
            count("*").alias("n_messages"),
            count_distinct("day").alias("n_days"),
            count_distinct("recipient_id").alias("n_recipients"),
            count_if(coalesce(label, "bait", "pred") == 1).alias("n_scams"),
            count(label).alias("n_reviewed"),
            count_if(label == 1).alias("n_reported"),
        )
    )


def propose(traffic: DataFrame, policy: ListingPolicy = ListingPolicy()) -> DataFrame:
    """Add a listing ``decision`` to the ``summarize_brand_traffic`` output for all unlisted senders.

    The decision is ``list`` or the first rejection reason that applies: ``too_new``; ``reported`` by reviewers;
    ``sends_scams``; ``undecided``, where the confidence interval of the scam share spans the limit; and
    ``shelters_scams``. The last check includes other brand parts that contain the code, whose message and scam
    counts are ``n_sheltered`` and ``n_sheltered_scams`` (null if too new).
    """
    traffic = materialize(traffic)
    n_messages = col("n_messages")
    n_scams = col("n_scams")
    is_established = (col("n_days") >= policy.min_days) & (
        col("n_recipients") >= policy.min_recipients
    )
    is_other_brand = (col("brand_part") != col("code")).cast("int")
    other_brand_counts = (
        join_contained_codes(
            traffic.withColumnRenamed("code", "brand_part"),
            traffic.filter(is_established).select("code"),
        )
        .groupBy("code")
        .agg(
            F.sum(is_other_brand * n_messages).alias("n_sheltered"),
            F.sum(is_other_brand * n_scams).alias("n_sheltered_scams"),
        )
    )
    reported_lower_bound, _ = wilson_interval(col("n_reported"), col("n_reviewed"))
    scam_lower_bound, scam_upper_bound = wilson_interval(n_scams, n_messages)
    _, combined_upper_bound = wilson_interval(
        n_scams + col("n_sheltered_scams"), n_messages + col("n_sheltered")
    )
    decision = (
        when(~is_established, "too_new")
        .when(reported_lower_bound > policy.max_scam_share, "reported")
        .when(scam_lower_bound > policy.max_scam_share, "sends_scams")
        .when(scam_upper_bound > policy.max_scam_share, "undecided")
        .when(combined_upper_bound > policy.max_scam_share, "shelters_scams")
        .otherwise(DECISION_LIST)
    )
    return traffic.join(other_brand_counts, "code", "left").withColumns(
        {"scam_share_at_most": scam_upper_bound, "decision": decision}
    )


def add_proposed_codes(registry: DataFrame, proposals: DataFrame) -> DataFrame:
    """Append the accepted codes to the registry, leaving brand and sector null for manual entry."""
    return registry.unionByName(
        proposals.filter(col("decision") == DECISION_LIST).select("code"),
        allowMissingColumns=True,
    )


def summarize_by_decision(proposals: DataFrame) -> DataFrame:
    """Aggregate code, message and review counts per decision."""
    totals = (
        F.sum(name).alias(name)
        for name in ("n_messages", "n_scams", "n_reviewed", "n_reported")
    )
    return proposals.groupBy("decision").agg(count("*").alias("n_codes"), *totals)
