"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from luresift.analysis import MessageAnalyzer, analyze_content
from luresift.model.scoring import Model, load_model
from luresift.operators.messages import (
    transform_distinct_messages,
    get_readable_messages,
)
from luresift.operators.splits import filter_valid_labels
from luresift.runtime import repartition_if_small
from luresift.sources.tables import INBOX, LABELLED, MODEL_TERMS, REGISTRY


def load_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled messages, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(LABELLED.load(spark, data_dir), "msg_id")


def load_readable_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated inbox messages with non-blank text."""
    return get_readable_messages(INBOX.load(spark, data_dir))


def load_deployed_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the deployed model from ``model_terms``."""
    return load_model(spark, MODEL_TERMS.under(data_dir))


def load_deployed_analyzer(spark: SparkSession, data_dir: str) -> MessageAnalyzer:
    """Load an analyzer from the deployed model and the sender registry."""
    return MessageAnalyzer.load(
        spark, MODEL_TERMS.under(data_dir), REGISTRY.under(data_dir)
    )


def load_scored_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-blank messages and add the content analysis columns."""
    model = load_deployed_model(spark, data_dir)
    return transform_distinct_messages(
        INBOX.load(spark, data_dir), lambda messages: analyze_content(messages, model)
    )


def load_inbox_with_verdicts(
    spark: SparkSession, data_dir: str, *sender_verdicts: str
) -> DataFrame:
    """Load non-blank messages with all signals and their verdicts.

    If ``sender_verdicts`` are given, messages are filtered to those sender ratings before scoring.
    """
    analyzer = load_deployed_analyzer(spark, data_dir)
    sender_filter = (
        col("sender_verdict").isin(*sender_verdicts) if sender_verdicts else lit(True)
    )
    return transform_distinct_messages(
        INBOX.load(spark, data_dir),
        lambda messages: analyzer.judge(messages).filter(sender_filter),
    )


def load_scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows labelled 0 or 1 and add ``scam_prob`` and ``pred`` from the deployed model."""
    return load_deployed_model(spark, data_dir).score(
        filter_valid_labels(load_labelled_texts(spark, data_dir))
    )
