"""Detect scam campaign patterns: shared contacts, sender rings and trust-building messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    floor,
    inline,
    inline_outer,
    lit,
    struct,
    unix_micros,
    when,
)

from luresift.functions.sender import FAKE_SENDER, UNVERIFIED_SENDER
from luresift.functions.verdict import SCAM
from luresift.operators.components import connected_components
from luresift.operators.joins import lookup_join
from luresift.runtime import materialize


def summarize_scam_contacts(classified: DataFrame) -> DataFrame:
    """Aggregate usage statistics for each phone number and link host seen in scam messages."""

    def when_scam(column: str) -> Column:
        return when(col("verdict") == SCAM, col(column))

    # An inner explode would make Catalyst add a filter that extracts the contacts a second time.
    return (
        classified.select("*", inline_outer("contacts"))
        .dropna(subset="contact")
        .groupBy("contact_kind", "contact")
        .agg(
            count("*").alias("n_messages"),
            count(when_scam("sms_id")).alias("n_scam"),
            count_distinct(when_scam("sender_key")).alias("n_senders"),
            count_distinct(when_scam("recipient_id")).alias("n_recipients"),
            F.min(when_scam("arrived_at")).alias("first_seen"),
            F.max(when_scam("arrived_at")).alias("last_seen"),
        )
        .filter(col("n_scam") > 0)
    )


def find_sender_rings(classified: DataFrame) -> DataFrame:
    """Group fake or unverified scam senders into connected components by shared phone numbers or hosts.

    Senders are linked to their contacts rather than to each other, so a contact used by n senders
    produces n edges instead of n squared.
    """
    is_suspicious = (col("pred") == 1) & col("sender_verdict").isin(
        FAKE_SENDER, UNVERIFIED_SENDER
    )
    sender_node = concat(lit("sender:"), "sender_key").alias("node")
    scams = materialize(
        classified.filter(is_suspicious).select("sender_key", "contacts")
    )
    edges = (
        scams.select("sender_key", inline("contacts"))
        .select(sender_node, concat_ws(":", "contact_kind", "contact").alias("other"))
        .distinct()
    )
    senders = scams.groupBy("sender_key").count().withColumn("node", sender_node)
    members = materialize(
        senders.join(connected_components(edges), "node", "left").select(
            "sender_key", "count", coalesce("component", "node").alias("component")
        )
    )
    rings = members.groupBy("component").agg(
        F.min("sender_key").alias("ring_key"),
        count("*").alias("ring_senders"),
        F.sum("count").alias("ring_messages"),
    )
    return lookup_join(members, rings, ["component"], row_id=["sender_key"]).drop(
        "component", "count"
    )


def find_trust_building_pairs(classified: DataFrame) -> DataFrame:
    """Find sender-recipient pairs where a fake sender sent benign messages before the first scam."""
    pair_keys = ["sender_key", "recipient_id"]
    fake_sender_messages = classified.filter(
        col("sender_verdict") == FAKE_SENDER
    ).dropna(subset=["recipient_id", "sent_at"])
    messages = materialize(
        fake_sender_messages.select(*pair_keys, "sms_id", "sent_at", "pred")
    )
    scam_event = when(col("pred") == 1, struct("sent_at", "sms_id"))
    trust_building_pairs = (
        messages.groupBy(*pair_keys)
        .agg(F.min(scam_event).alias("strike"), F.min("sent_at").alias("opened_at"))
        .filter(col("opened_at") < col("strike.sent_at"))
    )
    lead_seconds = floor(
        (unix_micros("strike_at") - unix_micros(F.min("sent_at"))) / 1_000_000
    )
    return (
        lookup_join(messages, trust_building_pairs, pair_keys, row_id=["sms_id"])
        .filter(col("sent_at") < col("strike.sent_at"))
        .withColumns(
            {"strike_sms_id": col("strike.sms_id"), "strike_at": col("strike.sent_at")}
        )
        .groupBy(*pair_keys, "strike_sms_id", "strike_at")
        .agg(count("*").alias("n_openers"), lead_seconds.alias("lead_seconds"))
    )
