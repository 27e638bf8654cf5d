"""Queries for red flags, phone numbers and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from luresift.functions.contacts import extract_phones
from luresift.functions.red_flags import FLAG_BY_NAME
from luresift.jobs.hosts import recall_links
from luresift.operators import flags, impersonation, links
from luresift.operators.messages import (
    extract_message_attributes,
    explode_message_items,
)
from luresift.operators.splits import filter_valid_labels
from luresift.plans.inputs import load_labelled_texts
from luresift.runtime import new_work_dir
from luresift.sources.tables import HOST_CHECKS, INBOX


def _extract_flag_matches(inbox: DataFrame, *flag_names: str) -> DataFrame:
    return extract_message_attributes(
        inbox, **{name: FLAG_BY_NAME[name].match(col("text")) for name in flag_names}
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first urgency, account threat and prize keyword matches, if any."""
    return _extract_flag_matches(
        INBOX.load(spark, data_dir), "urgency", "kyc_block", "prize"
    )


def action_lure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first call-to-action and refund scam matches, if any."""
    return _extract_flag_matches(
        INBOX.load(spark, data_dir), "call_action", "refund_trick"
    )


def credential_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that request an OTP, PIN, CVV or password, with the matched phrase."""
    matches = array(FLAG_BY_NAME["otp_pin"].match(col("text")))
    return explode_message_items(
        INBOX.load(spark, data_dir), matches, "position", "otp_pin"
    ).drop("position")


def embedded_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all mobile numbers from each message."""
    return explode_message_items(
        INBOX.load(spark, data_dir), extract_phones(col("text")), "phone_no", "phone"
    )


def embedded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links and their hosts from each message."""
    return links.message_links(INBOX.load(spark, data_dir))


def link_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link with the latest rating of its host or nearest checked parent domain."""
    return links.rate_links(
        embedded_links(spark, data_dir), HOST_CHECKS.load(spark, data_dir)
    )


def link_reputation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recall job and return each link's rating as of arrival and its current rating.

    Malicious links that were missed on arrival also get a detection timestamp.
    """
    return recall_links(
        spark,
        INBOX.under(data_dir),
        HOST_CHECKS.under(data_dir),
        new_work_dir(spark, "recall"),
    )


def lookalike_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unrated link hosts to checked hosts at an edit distance of 1 or 2."""
    return links.find_lookalike_hosts(
        links.summarize_linked_hosts(INBOX.load(spark, data_dir)),
        HOST_CHECKS.load(spark, data_dir),
    )


def impersonating_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrated link hosts that use a clean site's name with altered spelling, extra words or as a subdomain."""
    hosts = links.summarize_linked_hosts(INBOX.load(spark, data_dir))
    return impersonation.find_impersonations(hosts, HOST_CHECKS.load(spark, data_dir))


def red_flag_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the red flags raised by each message, with severity, evidence and an explanation."""
    return flags.explode_raised_flags(INBOX.load(spark, data_dir))


def red_flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flag's match rate by language and label (scam or legitimate)."""
    labelled = filter_valid_labels(load_labelled_texts(spark, data_dir)).fillna(
        {"language": "unknown"}
    )
    return flags.prevalence(labelled, ["language", "label"])
