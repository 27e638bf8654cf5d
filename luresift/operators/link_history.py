"""Point-in-time link ratings: the rating when a message arrived, compared with the current rating.

Scam hosts are often used before they have been checked. Applying current ratings to old links hides that
detection lag; rating them as of arrival measures it, and identifies recipients who need a retroactive warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    max_by,
    posexplode,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from luresift.functions.common import SECONDS_PER_HOUR, utc_day
from luresift.functions.contacts import expand_parent_domains, link_host, extract_links
from luresift.operators.joins import lookup_join
from luresift.operators.links import (
    MALICIOUS,
    UNRATED,
    get_latest_ratings,
    filter_successful_checks,
)
from luresift.operators.messages import repartition_if_tiny
from luresift.operators.timelines import (
    first_after,
    last_before,
    get_max_rows_per_key,
    with_window_scans,
)
from luresift.runtime import materialize

_LINK_KEY = ["sms_id", "link_no"]


def rate_links_as_of(inbox: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each distinct message's links with their ratings at arrival (``rating_then``) and now (``rating_now``).

    Each rating comes from the most specific domain checked by that time; ``listed_host`` is the current one.
    Checks at exactly the arrival time are included. If a link is malicious now but was not at arrival,
    ``exposed_at`` is the time of the first subsequent malicious check of ``listed_host``.
    """
    exploded_links = posexplode(extract_links(col("text"))).alias("place", "link")
    link_no = (col("place") + 1).alias("link_no")
    host = link_host(col("link")).alias("host")
    links = (
        repartition_if_tiny(inbox)
        .select("*", exploded_links)
        .select("sms_id", link_no, host, "recipient_id", "arrived_at")
    )
    distinct_links = materialize(links.distinct())
    specificity = length("listed_host")
    rating_then = col("rating_then")
    best_matches = (
        _join_checks_as_of(distinct_links.drop("recipient_id"), checks)
        .groupBy(_LINK_KEY)
        .agg(
            max_by(rating_then, when(rating_then.isNotNull(), specificity)).alias(
                "rating_then"
            ),
            max_by(
                struct("listed_host", "rating_now", "exposed_at"), specificity
            ).alias("today"),
        )
        .select(*_LINK_KEY, rating_then, "today.*")
    )
    rated_links = distinct_links.join(best_matches, _LINK_KEY, "left").fillna(
        UNRATED, ["rating_then", "rating_now"]
    )
    was_missed = (col("rating_now") == MALICIOUS) & (rating_then != MALICIOUS)
    return rated_links.withColumn("exposed_at", when(was_missed, col("exposed_at")))


def _join_checks_as_of(links: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per link and matching checked domain, with its as-of rating and next malicious check time.

    Links and checks are unioned into one sorted timeline per domain. A direct join would produce the cross
    product of a link shortener's links and checks.
    """
    event_time = col("moment")
    rating = col("rating")
    domain = explode(expand_parent_domains(col("host"))).alias("listed_host")
    domains = links.select(*_LINK_KEY, col("arrived_at").alias("moment"), domain)
    current_ratings = get_latest_ratings(checks).withColumnRenamed(
        "rating", "rating_now"
    )
    check_history = (
        filter_successful_checks(checks)
        .withColumnRenamed("checked_at", "moment")
        .distinct()
    )
    matched_links = lookup_join(
        domains, current_ratings, ["listed_host"], row_id=_LINK_KEY
    )
    timeline = materialize(
        matched_links.unionByName(check_history, allowMissingColumns=True)
    )
    # Checks have a null sms_id, so they sort before links with the same timestamp.
    order_by = ["moment", *_LINK_KEY, "check_id"]
    max_rows_per_key = get_max_rows_per_key(timeline, ["listed_host"])
    scans = {
        "rating_then": last_before(rating),
        "exposed_at": first_after(when(rating == MALICIOUS, event_time)),
    }
    return with_window_scans(
        timeline, ["listed_host"], order_by, max_rows_per_key, **scans
    ).dropna(subset="sms_id")


def build_late_warnings(rated_links: DataFrame) -> DataFrame:
    """Build one warning per known recipient and malicious domain they received before it was detected."""
    return (
        rated_links.dropna(subset=["exposed_at", "recipient_id"])
        .groupBy("recipient_id", "listed_host")
        .agg(
            count_distinct("sms_id").alias("n_messages"),
            F.min("arrived_at").alias("first_received"),
            F.min("exposed_at").alias("warn_from"),
        )
    )


def summarize_daily_missed_links(rated_links: DataFrame) -> DataFrame:
    """Count the currently malicious links missed per arrival day, with their mean detection lag in hours.

    ``n_cleared`` counts the opposite case: links that were malicious on arrival but no longer are.
    """
    is_malicious, was_malicious = (
        col(name) == MALICIOUS for name in ("rating_now", "rating_then")
    )
    daily_stats = rated_links.groupBy(
        utc_day(col("arrived_at")).alias("arrival_day")
    ).agg(
        count("*").alias("n_links"),
        count_if(is_malicious).alias("n_malicious"),
        count("exposed_at").alias("n_missed"),
        count_if(was_malicious & ~is_malicious).alias("n_cleared"),
        avg(
            (unix_seconds("exposed_at") - unix_seconds("arrived_at")) / SECONDS_PER_HOUR
        ).alias("mean_hours_missed"),
    )
    return daily_stats.withColumn("missed_share", try_divide("n_missed", "n_malicious"))
