"""Queries for the manual review workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luresift.jobs import families, review_desk, risk
from luresift.runtime import new_work_dir
from luresift.sources.tables import INBOX, LABELLED, MODEL_TERMS, REVIEWS


def diverse_review_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 uncertain messages that represent the review queue and assign each queued message to the nearest."""
    input_paths = (table.under(data_dir) for table in (INBOX, REVIEWS, MODEL_TERMS))
    return review_desk.pick_batch(
        spark, *input_paths, new_work_dir(spark, "review-batch")
    )


def review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus label for each reviewed message, weighting votes by reviewer reliability."""
    return review_desk.settle(
        spark,
        INBOX.under(data_dir),
        REVIEWS.under(data_dir),
        new_work_dir(spark, "votes"),
    )


def triage_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the triage job to mark each message as block, pass or review.

    Thresholds are calibrated per language for a 1% false positive rate and a 5% false negative rate.
    """
    input_paths = (
        table.under(data_dir) for table in (INBOX, LABELLED, REVIEWS, MODEL_TERMS)
    )
    return risk.triage(spark, *input_paths, new_work_dir(spark, "triage"))


def template_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message, overriding the model with conclusive reviews of other messages from its template."""
    input_paths = (
        table.under(data_dir) for table in (INBOX, LABELLED, REVIEWS, MODEL_TERMS)
    )
    return families.judge_by_template(
        spark, *input_paths, new_work_dir(spark, "templates")
    )


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the label audit to mark each row as keep, review or relabel, using its family's vote and a held-out score."""
    return families.audit_labels(
        spark, LABELLED.under(data_dir), new_work_dir(spark, "label-audit")
    )
