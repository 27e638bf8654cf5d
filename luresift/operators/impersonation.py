"""Detect hosts that impersonate a clean site by reusing its name.

Edit distance finds misspellings, but ``acmebank-kyc.test`` and ``acmebank.example.login.test`` are many edits
from ``acmebank.example``. Such hosts are tokenised into words, then equi-joined to the clean sites on the
skeletons of those words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    element_at,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    reverse,
    split,
    struct,
    when,
)

from luresift.functions.disguises import (
    extract_domain_labels,
    registered_domain,
    skeleton,
)
from luresift.operators.joins import lookup_join
from luresift.operators.links import get_latest_ratings, filter_unrated_hosts
from luresift.runtime import materialize

# Shorter names are common words that appear in hosts by chance.
MIN_NAME_LENGTH = 5

# Where the impersonated name appears in a host, ordered from closest to loosest match.
IMPERSONATION_TECHNIQUES = ("own_name", "added_words", "subdomain")


def find_impersonations(hosts: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per unrated host from ``summarize_linked_hosts`` and clean site name it impersonates.

    ``worn_as`` is the matching token of the host, ``is_respelled`` marks a lookalike rather than an exact match,
    and ``trick`` is the technique: the registered name itself, that name with added words, or a subdomain. Sites
    with the same skeleton are grouped to limit join fan-out; ``site`` is the first of those ``n_sites``.
    Hosts that share a registered domain with a clean site have the same owner and are excluded.
    """
    ratings = materialize(get_latest_ratings(checks))
    clean_sites = ratings.filter(col("rating") == "clean")
    clean_domains = clean_sites.select(
        registered_domain(col("listed_host")).alias("domain")
    ).distinct()
    unrated = filter_unrated_hosts(hosts, ratings).withColumn(
        "domain", registered_domain(col("host"))
    )
    candidates = lookup_join(unrated, clean_domains, ["domain"], "left_anti", ["host"])
    matches = lookup_join(
        _words(candidates),
        _group_sites_by_skeleton(clean_sites),
        ["skeleton"],
        row_id=["host"],
    )
    is_respelled = (col("worn_as") != col("name")).alias("is_respelled")
    return (
        matches.groupBy(*hosts.columns, "site", "n_sites")
        .agg(F.min(struct("trick_no", is_respelled, "worn_as")).alias("closest"))
        .select(
            "host",
            "site",
            "n_sites",
            "closest.worn_as",
            "closest.is_respelled",
            lit(list(IMPERSONATION_TECHNIQUES))[col("closest.trick_no")].alias("trick"),
            "n_messages",
            "first_seen",
        )
    )


def summarize_by_site(impersonations: DataFrame) -> DataFrame:
    """Aggregate the host count, mention count and first-seen time for each impersonated site."""
    return impersonations.groupBy("site").agg(
        count("*").alias("n_hosts"),
        F.sum("n_messages").alias("n_mentions"),
        F.min("first_seen").alias("first_seen"),
    )


def _group_sites_by_skeleton(sites: DataFrame) -> DataFrame:
    site = col("listed_host")
    named_sites = sites.withColumn("name", element_at(extract_domain_labels(site), -1))
    return (
        named_sites.groupBy(skeleton(col("name")).alias("skeleton"))
        .agg(
            F.min(site).alias("site"),
            min_by("name", site).alias("name"),
            count("*").alias("n_sites"),
        )
        .filter(length("skeleton") >= MIN_NAME_LENGTH)
    )


def _words(hosts: DataFrame) -> DataFrame:
    """Explode each host into tokens: its domain labels and their hyphen-separated parts."""
    label, token = col("label"), col("worn_as")
    technique_index = when(col("depth") > 0, 2).when(token != label, 1).otherwise(0)
    return (
        hosts.select(
            "*",
            posexplode(reverse(extract_domain_labels(col("host")))).alias(
                "depth", "label"
            ),
        )
        .withColumn("worn_as", explode(array_union(array(label), split(label, "-"))))
        .withColumns({"skeleton": skeleton(token), "trick_no": technique_index})
    )
