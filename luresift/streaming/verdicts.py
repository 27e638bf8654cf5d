"""Streaming classification of incoming messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from luresift.analysis import MessageAnalyzer
from luresift.operators.messages import get_rejected_messages, drop_blank_messages
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.runner import first_deliveries, run_batches

_SCHEMA = (
    "sms_id BIGINT, language STRING, scam_prob DOUBLE, pred INT, risk_band STRING, flags ARRAY<STRING>, "
    "sender_verdict STRING, verdict STRING"
)


def verdicts_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the verdicts table, which has one row per classified message."""
    return MergeTable(spark, f"{output}/verdicts", _SCHEMA)


def rejects_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of messages rejected for null or blank text, each with its ``reason``."""
    return MergeTable(spark, f"{output}/rejects", f"{INBOX.schema}, reason STRING")


def start(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
    strict: bool = False,
    interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each message's verdict exactly once, using the same code as the batch job."""
    analyzer = MessageAnalyzer.load(spark, model, registry, strict)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        verdicts_table(spark, output).merge(
            analyzer.judge(drop_blank_messages(batch_df)), load_id
        )
        rejects_table(spark, output).merge(get_rejected_messages(batch_df), load_id)

    return run_batches(
        first_deliveries(INBOX.stream(spark, inbox), forget_after),
        process_batch,
        output,
        interval,
    )
