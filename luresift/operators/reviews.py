"""Queue messages for human review and merge the review labels into the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from luresift.functions.common import utc_day
from luresift.functions.language import detect_corpus_language
from luresift.functions.text import has_content
from luresift.functions.verdict import SCAM_THRESHOLD, is_valid_label
from luresift.operators.corpus import curated_candidates
from luresift.operators.joins import salted_join
from luresift.operators.ordering import with_row_number
from luresift.runtime import materialize

# The label evidence for a text is its first hand-labelled row, its latest review, or both.
_CURATED_SCHEMA = "STRUCT<origin_id: BIGINT, label: INT, language: STRING>"
_REVIEW_SCHEMA = "STRUCT<reviewed_at: TIMESTAMP, review_id: BIGINT, label: INT>"
EVIDENCE_SCHEMA = f"text STRING, curated {_CURATED_SCHEMA}, review {_REVIEW_SCHEMA}"


def _review_struct() -> Column:
    return struct("reviewed_at", "review_id", "label")


def get_latest_decisions(reviews: DataFrame) -> DataFrame:
    """Return ``(sms_id, review)`` for each message's latest review with a valid label."""
    return (
        reviews.filter(is_valid_label(col("label")))
        .groupBy("sms_id")
        .agg(F.max(_review_struct()).alias("review"))
    )


def build_review_queue(uncertain_messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank the messages that have no review decision, least confident first. Expects deduplicated messages."""
    pending = uncertain_messages.select("sms_id", "scam_prob", "text").join(
        get_latest_decisions(reviews), "sms_id", "left_anti"
    )
    margin = F.round(F.abs(col("scam_prob") - SCAM_THRESHOLD), 6)
    ranked = with_row_number(
        materialize(pending), [margin, "sms_id"], "queue_no", start=1
    )
    return ranked.select("sms_id", "queue_no", "scam_prob", "text")


def summarize_verdict_agreement(classified: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review counts, scam share and model agreement per arrival day and verdict."""
    label = col("review.label")
    return (
        classified.join(get_latest_decisions(reviews), "sms_id", "left")
        .groupBy(utc_day(col("arrived_at")).alias("arrival_day"), "verdict")
        .agg(
            count("*").alias("n_messages"),
            count(label).alias("n_reviewed"),
            count_if(label == 1).alias("n_scam"),
            count_if(label == col("pred")).alias("n_model_right"),
        )
        .withColumn("scam_share", try_divide("n_scam", "n_reviewed"))
    )


def with_reviewed_text(reviews: DataFrame, inbox: DataFrame) -> DataFrame:
    """Deduplicate reviews and add the message ``text``, plus a rejection ``reason`` for unusable reviews."""
    reviews = reviews.dropDuplicates(["review_id"])
    # Message ids are nearly unique, so this join needs no salting.
    reviewed = inbox.select("sms_id", "text").join(
        reviews.select("sms_id").distinct(), "sms_id", "left_semi"
    )
    messages = reviewed.dropDuplicates(["sms_id"]).withColumn(
        "readable", has_content(col("text"))
    )
    rejection_reason = (
        when(col("label").isNull() | ~is_valid_label(col("label")), "undecided")
        .when(col("readable").isNull(), "unknown_message")
        .when(~col("readable"), "blank_message")
    )
    joined = salted_join(reviews, messages, ["sms_id"], "left", ["review_id"])
    return joined.withColumn("reason", rejection_reason).drop("readable")


def build_curated_evidence(labelled: DataFrame) -> DataFrame:
    """Convert the hand-labelled rows to ``EVIDENCE_SCHEMA``."""
    curated = struct("origin_id", "label", "language").alias("curated")
    return curated_candidates(labelled).select(
        "text", curated, lit(None).cast(_REVIEW_SCHEMA).alias("review")
    )


def build_review_evidence(reviewed_texts: DataFrame) -> DataFrame:
    """Convert the valid rows from ``with_reviewed_text`` to ``EVIDENCE_SCHEMA``."""
    valid_reviews = reviewed_texts.filter(col("reason").isNull())
    return valid_reviews.select(
        "text",
        lit(None).cast(_CURATED_SCHEMA).alias("curated"),
        _review_struct().alias("review"),
    )


def deciding_evidence(evidence: DataFrame) -> DataFrame:
    """Merge evidence into one row per text, keeping the first curated row and latest review. This is idempotent."""
    return evidence.groupBy("text").agg(
        F.min("curated").alias("curated"), F.max("review").alias("review")
    )


def build_reviewed_corpus(merged_evidence: DataFrame) -> DataFrame:
    """Build the corpus with each text's ``outcome``. Review labels take precedence over curated labels."""
    is_new = col("curated").isNull()
    outcome = (
        when(is_new, "added")
        .when(col("review").isNull(), "kept")
        .when(col("review.label") == col("curated.label"), "confirmed")
        .otherwise("relabelled")
    )
    return merged_evidence.select(
        "text",
        coalesce("review.label", "curated.label").alias("label"),
        when(is_new, detect_corpus_language(col("text")))
        .otherwise(col("curated.language"))
        .alias("language"),
        "review.review_id",
        outcome.alias("outcome"),
    )
