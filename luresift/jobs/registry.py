"""Registry jobs: sync the brand code registry with its change feed and propose missing codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luresift.analysis import MessageAnalyzer
from luresift.jobs.reporting import log_table
from luresift.operators import proposals
from luresift.operators import registry as entries
from luresift.operators.messages import transform_distinct_messages
from luresift.operators.proposals import ListingPolicy
from luresift.runtime import run_concurrently
from luresift.sources.literals import read_registry
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import HOST_CHECKS, INBOX, REGISTRY_CHANGES, REVIEWS
from luresift.sources.versions import publish


def quarantine_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of all invalid changes received so far, each with its ``reason``."""
    return MergeTable(
        spark,
        f"{output}/quarantine",
        f"{REGISTRY_CHANGES.schema}, reason STRING",
        DataFrame.distinct,
    )


def sync(
    spark: SparkSession, changes: str, output: str, registry: str | None = None
) -> DataFrame:
    """Merge a batch of changes, then publish the current snapshot to ``<output>/registry`` and return it.

    ``registry`` seeds the first run. Batches may overlap or arrive out of order: ``<output>/entries``
    stores the latest change for each code, including tombstones for deleted codes.
    """
    change_feed = REGISTRY_CHANGES.read(spark, changes)
    state_table = MergeTable(
        spark, f"{output}/entries", entries.ENTRY_SCHEMA, entries.latest_entries
    )

    def apply_valid_changes() -> DataFrame:
        state_table.merge(
            entries.registry_to_entries(read_registry(spark, registry)), load="seed"
        )
        state_table.merge(
            entries.latest_entries(entries.changes_to_entries(change_feed))
        )
        return publish(
            entries.build_registry_snapshot(state_table.read()), f"{output}/registry"
        )

    def quarantine_invalid_changes() -> None:
        quarantine = quarantine_table(spark, output)
        quarantine.merge(entries.get_invalid_changes(change_feed))
        log_table("Changes in quarantine", quarantine.read().groupBy("reason").count())

    return run_concurrently(spark, [apply_valid_changes, quarantine_invalid_changes])[0]


def trace(
    spark: SparkSession, changes: str, output: str, registry: str | None = None
) -> DataFrame:
    """Write and return ``<output>/history``: every version of each listing with its validity interval (SCD Type 2).

    ``changes`` must be the full change feed since ``registry``, in any order. Invalid changes are excluded.
    """
    changelog = entries.build_changelog(
        read_registry(spark, registry), REGISTRY_CHANGES.read(spark, changes)
    )
    history = publish(entries.build_listing_history(changelog), f"{output}/history")
    log_table("Versions of listings", history.groupBy("opened_as", "closed_as").count())
    return history


def propose(
    spark: SparkSession,
    inbox: str,
    reviews: str,
    host_checks: str,
    model: str,
    output: str,
    registry: str | None = None,
    min_days: int = ListingPolicy.min_days,
    min_recipients: int = ListingPolicy.min_recipients,
    max_scam_share: float = ListingPolicy.max_scam_share,
) -> DataFrame:
    """Propose unlisted sender codes with sustained legitimate traffic, without modifying the registry.

    Writes under ``output``: ``proposals`` (returned), with a decision and its evidence for each unlisted brand;
    ``decisions``, the totals per decision; and ``proposed_registry``, usable as any job's registry input.
    """
    policy = ListingPolicy(min_days, min_recipients, max_scam_share)
    analyzer = MessageAnalyzer.load(spark, model, registry)
    messages = INBOX.read(spark, inbox)
    unlisted_verdicts = transform_distinct_messages(
        messages, lambda df: analyzer.judge(df).filter(proposals.is_unlisted())
    )
    traffic = proposals.summarize_brand_traffic(
        unlisted_verdicts,
        REVIEWS.read(spark, reviews),
        HOST_CHECKS.read(spark, host_checks),
    )
    brand_proposals = publish(proposals.propose(traffic, policy), f"{output}/proposals")
    publish(
        proposals.add_proposed_codes(read_registry(spark, registry), brand_proposals),
        f"{output}/proposed_registry",
    )
    log_table(
        "Unlisted brands",
        publish(
            proposals.summarize_by_decision(brand_proposals), f"{output}/decisions"
        ),
    )
    return brand_proposals
