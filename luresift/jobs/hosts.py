"""Host jobs: detect unchecked hosts that imitate checked ones, and links flagged as malicious after delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from luresift.jobs.reporting import log_table
from luresift.operators.impersonation import summarize_by_site, find_impersonations
from luresift.operators.link_history import (
    summarize_daily_missed_links,
    build_late_warnings,
    rate_links_as_of,
)
from luresift.operators.links import summarize_linked_hosts, find_lookalike_hosts
from luresift.runtime import materialize
from luresift.sources.tables import HOST_CHECKS, INBOX
from luresift.sources.versions import publish


def watch(spark: SparkSession, inbox: str, host_checks: str, output: str) -> DataFrame:
    """Find linked hosts with no reputation that typosquat a checked host or contain a clean site's name.

    Writes under ``output``: ``lookalikes``; ``impersonations`` (returned); and ``imitated_sites``, for
    notifying site owners.
    """
    hosts = materialize(summarize_linked_hosts(INBOX.read(spark, inbox)))
    checks = HOST_CHECKS.read(spark, host_checks)
    publish(find_lookalike_hosts(hosts, checks), f"{output}/lookalikes")
    impersonations = publish(
        find_impersonations(hosts, checks), f"{output}/impersonations"
    )
    imitated_sites = publish(
        summarize_by_site(impersonations), f"{output}/imitated_sites"
    )
    log_table("Most imitated sites", imitated_sites.orderBy(desc("n_mentions"), "site"))
    return impersonations


def recall_links(
    spark: SparkSession, inbox: str, host_checks: str, output: str
) -> DataFrame:
    """Find links flagged as malicious after delivery, and the recipients to warn.

    Writes under ``output``: ``links`` (returned), each with its rating as of arrival and its current rating;
    ``warnings``, one row per recipient and domain; and ``blind_spots``, a daily summary of missed links.
    """
    rated_links = publish(
        rate_links_as_of(
            INBOX.read(spark, inbox), HOST_CHECKS.read(spark, host_checks)
        ),
        f"{output}/links",
    )
    publish(build_late_warnings(rated_links), f"{output}/warnings")
    daily_misses = publish(
        summarize_daily_missed_links(rated_links), f"{output}/blind_spots"
    )
    log_table(
        "Malicious links that no check had exposed on arrival",
        daily_misses.orderBy(desc("arrival_day")),
    )
    return rated_links
