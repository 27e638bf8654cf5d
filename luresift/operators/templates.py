"""Detect message templates in the inbox and identify those missing from the labelled corpus.

A model is only reliable on wordings it was trained on. Clustering the inbox and corpus into families together
reveals coverage gaps: predictions for a template with no labelled examples are unreliable, and labelling a few
of its messages covers the rest.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from luresift.functions.common import utc_day
from luresift.functions.metrics import is_significant_lead, safe_divide
from luresift.functions.sender import sender_key
from luresift.operators.families import (
    MIN_SIMILARITY,
    cluster_wordings,
    wording,
    split_wording,
)
from luresift.operators.joins import lookup_join
from luresift.operators.messages import with_processed
from luresift.operators.reviews import get_latest_decisions
from luresift.operators.splits import filter_valid_labels
from luresift.runtime import materialize

UNSEEN = "unseen"

_WILDCARD = "*"


def union_with_families(
    scored_df: DataFrame,
    labelled_df: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Union distinct scored messages with the rows labelled 0 or 1, and assign each row a ``family``.

    Rows are clustered as in ``with_family_leakage``, except that all rows with no words form a single family.
    """
    sender = sender_key(col("sender")).alias("sender_key")
    inbox_df = with_processed(scored_df).select(
        "sms_id", sender, "arrived_at", "pred", "processed"
    )
    corpus_df = with_processed(filter_valid_labels(labelled_df)).select(
        "msg_id", "label", "processed"
    )
    combined_df = inbox_df.unionByName(corpus_df, allowMissingColumns=True)
    wordings_df = materialize(
        combined_df.withColumn("wording", wording(col("processed")))
    )
    return materialize(
        lookup_join(
            wordings_df,
            cluster_wordings(wordings_df, min_similarity),
            ["wording"],
            row_id=["sms_id", "msg_id"],
        )
    )


def describe_templates(clustered_df: DataFrame) -> DataFrame:
    """Return one row per ``family`` with an inbox message, using its lowest ``sms_id`` as the ``template_id``.

    ``known_as`` is the majority label of its labelled rows, ``disputed`` on a tie, or ``unseen`` if it has none.
    ``pattern`` is the cleaned text of the message with that id, with ``*`` replacing each run of words that do
    not appear in a majority of the template's messages.
    """
    n_labelled = col("n_labelled")
    n_scams = col("n_labelled_scams")
    family_stats_df = clustered_df.groupBy("family").agg(
        F.min("sms_id").alias("template_id"),
        count("sms_id").alias("n_messages"),
        count_distinct("sender_key").alias("n_senders"),
        count_if(col("pred") == 1).alias("n_flagged"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        count("label").alias("n_labelled"),
        count_if(col("label") == 1).alias("n_labelled_scams"),
    )
    known_as = (
        when(n_labelled == 0, UNSEEN)
        .when(2 * n_scams > n_labelled, "scam")
        .when(2 * n_scams < n_labelled, "legitimate")
        .otherwise("disputed")
    )
    templates_df = materialize(
        family_stats_df.filter(col("n_messages") > 0).withColumn("known_as", known_as)
    )
    return templates_df.join(
        _extract_patterns(_filter_inbox_messages(clustered_df), templates_df), "family"
    )


def assignments(clustered_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each message's ``pred``, ``template_id`` and ``known_as``, and the day its template was first seen."""
    lookup_df = templates_df.select(
        "family",
        "template_id",
        "known_as",
        utc_day(col("first_seen")).alias("first_day"),
    )
    messages_df = _filter_inbox_messages(clustered_df).select(
        "sms_id", "pred", utc_day(col("arrived_at")).alias("arrival_day"), "family"
    )
    return lookup_join(messages_df, lookup_df, ["family"], row_id=["sms_id"]).drop(
        "family"
    )


def summarize_daily_novelty(assignments_df: DataFrame) -> DataFrame:
    """Count active templates, new templates and messages not covered by the corpus for each day."""
    template_counts_df = assignments_df.groupBy(
        "arrival_day", "template_id", "known_as", "first_day"
    ).count()
    daily_df = template_counts_df.groupBy("arrival_day").agg(
        count("*").alias("n_templates"),
        count_if(col("first_day") == col("arrival_day")).alias("n_new_templates"),
        F.sum("count").alias("n_messages"),
        F.sum(when(col("known_as") == UNSEEN, col("count")).otherwise(0)).alias(
            "n_unseen"
        ),
    )
    return daily_df.withColumn(
        "unseen_share", safe_divide(col("n_unseen"), col("n_messages"))
    )


def propagate_review_labels(
    assignments_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Derive ``template_pred`` for each ``assignments`` row from its template's reviews, falling back to ``pred``.

    The latest decision on each reviewed message counts as one vote. Votes override the model only if they pass a
    sign test, which takes at least four unanimous votes. A message's own ``label`` is excluded from its votes,
    so comparing ``label`` with ``template_pred`` gives a leave-one-out evaluation.
    """
    label = col("label")
    n_votes = col("n_votes")
    n_scam_votes = col("n_scam_votes")
    decisions_df = get_latest_decisions(reviews_df).select("sms_id", "review.label")
    messages_df = materialize(
        assignments_df.select("sms_id", "template_id", "pred").join(
            decisions_df, "sms_id", "left"
        )
    )
    vote_aggs = count("*").alias("n_votes"), F.sum(label).alias("n_scam_votes")
    votes_df = messages_df.dropna(subset="label").groupBy("template_id").agg(*vote_aggs)
    leave_one_out_cols = {
        "n_votes": zeroifnull(n_votes) - label.isNotNull().cast("int"),
        "n_scam_votes": zeroifnull(n_scam_votes) - zeroifnull(label),
    }
    n_legit_votes = n_votes - n_scam_votes
    voted_label = when(is_significant_lead(n_scam_votes, n_legit_votes), 1).when(
        is_significant_lead(n_legit_votes, n_scam_votes), 0
    )
    joined_df = lookup_join(
        messages_df, votes_df, ["template_id"], "left", ["sms_id"]
    ).withColumns(leave_one_out_cols)
    return joined_df.select(
        *messages_df.columns,
        *leave_one_out_cols,
        coalesce(voted_label, "pred").alias("template_pred"),
    )


def _filter_inbox_messages(clustered_df: DataFrame) -> DataFrame:
    return clustered_df.dropna(subset="sms_id")


def _extract_patterns(messages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return ``(family, pattern)``. To limit skew, word counts are pre-aggregated and joined to one text per family."""
    words_df = messages_df.select(
        "family", explode(split_wording(col("wording"))).alias("word")
    )
    word_counts_df = words_df.groupBy("family", "word").count()
    representatives_df = messages_df.join(
        templates_df.select(col("template_id").alias("sms_id"), "n_messages"), "sms_id"
    )
    pattern_token = (
        when(2 * col("count") > col("n_messages"), col("word"))
        .otherwise(_WILDCARD)
        .alias("shown")
    )
    raw_pattern = array_join(
        sort_array(collect_list(struct("place", pattern_token)))["shown"], " "
    )
    return (
        representatives_df.select(
            "family",
            "n_messages",
            posexplode(split("processed", " ")).alias("place", "word"),
        )
        .join(word_counts_df, ["family", "word"], "left")
        .groupBy("family")
        .agg(
            regexp_replace(raw_pattern, f"(?<=[{_WILDCARD}]) [{_WILDCARD}]", "").alias(
                "pattern"
            )
        )
    )
