"""Queries for senders, the sender registry and scam campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from luresift.functions.sender import (
    FAKE_SENDER,
    GENUINE_SENDER,
    UNVERIFIED_SENDER,
    sender_key,
)
from luresift.jobs import registry as registry_job
from luresift.operators import campaigns, registry, sender_reports, senders
from luresift.operators.joins import lookup_join
from luresift.operators.messages import deduplicate_messages, get_readable_messages
from luresift.plans.inputs import load_deployed_analyzer, load_inbox_with_verdicts
from luresift.runtime import materialize, new_work_dir
from luresift.sources.tables import (
    HOST_CHECKS,
    INBOX,
    MODEL_TERMS,
    REGISTRY,
    REGISTRY_CHANGES,
    REVIEWS,
)


def _load_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.build_changelog(
        REGISTRY.load(spark, data_dir), REGISTRY_CHANGES.load(spark, data_dir)
    )


def sender_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each message's sender by format, header prefix and registry match, with reasons and warnings."""
    rated = senders.SenderRater(REGISTRY.load(spark, data_dir)).rate(
        deduplicate_messages(INBOX.load(spark, data_dir))
    )
    explanation_cols = col("sender_reasons").alias("reasons"), col(
        "sender_warnings"
    ).alias("warnings")
    return rated.select(
        "sms_id",
        "sender_key",
        "sender_format",
        "score",
        "sender_verdict",
        *explanation_cols,
    )


def sender_check_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each message's sender against the registry as of the message's arrival time."""
    rated = senders.rate_as_of(
        INBOX.load(spark, data_dir), _load_registry_entries(spark, data_dir)
    )
    return rated.select("sms_id", "sender_key", "score", "sender_verdict").distinct()


def sender_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks that make up each sender's rating, with their points and descriptions."""
    rater = senders.SenderRater(REGISTRY.load(spark, data_dir))
    return senders.explode_sender_findings(
        deduplicate_messages(INBOX.load(spark, data_dir)), rater
    )


def sender_registry_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registry codes contained in each sender ID to distinguish genuine brands from lookalikes."""
    return senders.find_registry_matches(
        deduplicate_messages(INBOX.load(spark, data_dir)),
        REGISTRY.load(spark, data_dir),
    )


def sync_sender_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registry sync job and return the active codes after all valid inserts, updates and deletes."""
    output_dir = new_work_dir(spark, "registry")
    return registry_job.sync(
        spark, REGISTRY_CHANGES.under(data_dir), output_dir, REGISTRY.under(data_dir)
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each registry code, with validity intervals and their opening and closing changes."""
    output_dir = new_work_dir(spark, "registry")
    return registry_job.trace(
        spark, REGISTRY_CHANGES.under(data_dir), output_dir, REGISTRY.under(data_dir)
    )


def registry_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the proposal job and return, for each unregistered brand, a recommendation to add it or a reason not to."""
    input_paths = (
        table.under(data_dir) for table in (INBOX, REVIEWS, HOST_CHECKS, MODEL_TERMS)
    )
    return registry_job.propose(
        spark, *input_paths, new_work_dir(spark, "proposals"), REGISTRY.under(data_dir)
    )


def registry_sync_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders whose rating changes after a registry sync, with the number of changed verdicts.

    Only messages from those senders are scored.
    """
    inbox = INBOX.load(spark, data_dir)
    analyzer = load_deployed_analyzer(spark, data_dir)
    synced_rater = senders.SenderRater(
        registry.build_registry_snapshot(
            registry.latest_entries(_load_registry_entries(spark, data_dir))
        )
    )
    changed_ratings = materialize(
        senders.find_changed_ratings(inbox, analyzer.senders, synced_rater)
    )
    keyed_inbox = inbox.withColumn("sender_key", sender_key(col("sender")))
    affected_messages = lookup_join(
        keyed_inbox, changed_ratings, ["sender_key"], "left_semi", ["sms_id"]
    )
    return sender_reports.count_revised_verdicts(
        analyzer.judge(get_readable_messages(affected_messages)), changed_ratings
    )


def sender_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, reach, verdicts and mean score per sender to support blocking or registering it."""
    return sender_reports.build_risk_profiles(load_inbox_with_verdicts(spark, data_dir))


def brand_spoofing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scam content sent under each registry code or its lookalikes."""
    return sender_reports.summarize_brand_spoofing(
        load_inbox_with_verdicts(spark, data_dir, GENUINE_SENDER),
        REGISTRY.load(spark, data_dir),
    )


def scam_contact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the callback numbers and link hosts in scam messages and how widely each is used."""
    return campaigns.summarize_scam_contacts(load_inbox_with_verdicts(spark, data_dir))


def scam_sender_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scam senders into fraud rings by shared phone numbers and hosts."""
    return campaigns.find_sender_rings(
        load_inbox_with_verdicts(spark, data_dir, FAKE_SENDER, UNVERIFIED_SENDER)
    )


def trust_building_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fake senders that sent a recipient benign messages before their first scam."""
    return campaigns.find_trust_building_pairs(
        load_inbox_with_verdicts(spark, data_dir, FAKE_SENDER)
    )
