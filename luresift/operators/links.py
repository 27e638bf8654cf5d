"""Extract links from messages and look up the reputation of their hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    when,
)

from luresift.functions.contacts import expand_parent_domains, link_host, extract_links
from luresift.functions.text import has_content, strip
from luresift.operators.edit_distance import find_pairs_within_two_edits
from luresift.operators.joins import lookup_join
from luresift.operators.messages import explode_message_items, repartition_if_tiny
from luresift.runtime import materialize

MALICIOUS, UNRATED = "malicious", "unknown"


def message_links(inbox: DataFrame) -> DataFrame:
    """Return ``(sms_id, link_no, link, host)`` for each link in each distinct message."""
    return explode_message_items(
        inbox, extract_links(col("text")), "link_no", "link"
    ).withColumn("host", link_host(col("link")))


def filter_successful_checks(checks: DataFrame) -> DataFrame:
    """Keep checks with a non-blank host and a rating, normalising the host as ``listed_host``."""
    valid_checks = checks.filter(has_content(col("host")) & col("rating").isNotNull())
    return valid_checks.select(
        lower(strip(col("host"))).alias("listed_host"),
        "rating",
        "checked_at",
        "check_id",
    )


def get_latest_ratings(checks: DataFrame) -> DataFrame:
    """Return ``(listed_host, rating)`` from the most recent successful check of each host."""
    latest_rating = max_by("rating", struct("checked_at", "check_id")).alias("rating")
    return filter_successful_checks(checks).groupBy("listed_host").agg(latest_rating)


def rate_links(links: DataFrame, checks: DataFrame) -> DataFrame:
    """Rate each link by its host, falling back to the nearest checked parent domain.

    Exploding each host into its few parent domains turns the suffix match into an equi-join.
    """
    link_cols = ["sms_id", "link_no", "host"]
    domains = links.select(
        *link_cols,
        explode_outer(expand_parent_domains(col("host"))).alias("listed_host"),
    )
    domain_match = when(
        col("rating").isNotNull(),
        struct(length("listed_host"), "listed_host", "rating"),
    )
    return (
        lookup_join(
            domains, get_latest_ratings(checks), ["listed_host"], "left", ["sms_id"]
        )
        .groupBy(*link_cols)
        .agg(F.max(domain_match).alias("nearest"))
        .select(
            *link_cols,
            "nearest.listed_host",
            coalesce("nearest.rating", lit(UNRATED)).alias("rating"),
        )
    )


def summarize_linked_hosts(inbox: DataFrame) -> DataFrame:
    """Return ``(host, n_messages, first_seen)`` for each host that a message links to."""
    links = repartition_if_tiny(inbox).select(
        "sms_id", "arrived_at", explode(extract_links(col("text"))).alias("link")
    )
    mentions = links.select(
        "sms_id", "arrived_at", link_host(col("link")).alias("host")
    ).dropna(subset="host")
    aggregations = count_distinct("sms_id").alias("n_messages"), F.min(
        "arrived_at"
    ).alias("first_seen")
    return mentions.groupBy("host").agg(*aggregations)


def filter_unrated_hosts(hosts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep hosts from ``summarize_linked_hosts`` with no exact or parent-domain match in ``get_latest_ratings``."""
    hosts = materialize(hosts)
    domains = hosts.select(
        "host", explode(expand_parent_domains(col("host"))).alias("listed_host")
    )
    return materialize(
        hosts.join(
            lookup_join(domains, ratings, ["listed_host"], "left_semi"),
            "host",
            "left_anti",
        )
    )


def find_lookalike_hosts(hosts: DataFrame, checks: DataFrame) -> DataFrame:
    """Pair each unrated host from ``summarize_linked_hosts`` with all checked hosts one or two edits away.

    A match with a clean host suggests typosquatting; a match with a malicious host suggests a variant that
    evades the blocklist. ``match_rank`` ranks each host's matches by ascending edit distance.
    """
    ratings = materialize(get_latest_ratings(checks))
    unrated = filter_unrated_hosts(hosts, ratings)
    pairs = find_pairs_within_two_edits(
        unrated.select("host"), ratings.select("listed_host")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("host").orderBy("distance", "checked_host"))
        .alias("match_rank")
    )
    matches = materialize(pairs.toDF("host", "checked_host", "distance"))
    rated_matches = lookup_join(
        matches,
        ratings.toDF("checked_host", "rating"),
        ["checked_host"],
        row_id=["host"],
    )
    return rated_matches.join(unrated, "host").select(
        *matches.columns, "rating", rank, "n_messages", "first_seen"
    )
