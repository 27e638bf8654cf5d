"""Deduplicate redelivered messages using bounded state.

Duplicates share the same ``arrived_at``, so an ID can be evicted once the stream has advanced one window
past that timestamp. Spark silently drops rows behind its watermark; this job routes them to a separate table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from luresift.errors import JobError
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.runner import run_batches, with_first_seen_flag


def deliveries_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of deduplicated messages."""
    return MergeTable(spark, f"{output}/deliveries", INBOX.schema)


def stragglers_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of messages that arrived behind the watermark and may duplicate earlier output."""
    return MergeTable(spark, f"{output}/stragglers", INBOX.schema, DataFrame.distinct)


def _get_latest_arrival(rows: DataFrame) -> DataFrame:
    return rows.select(F.max("arrived_at").alias("arrived_at"))


def start(
    spark: SparkSession,
    inbox: str,
    output: str,
    window_minutes: int = 60,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each message once; files may land out of order by less than the window."""
    if window_minutes <= 0:
        raise JobError("The window must be positive.")
    latest_arrival_table = MergeTable(
        spark, f"{output}/clock", "arrived_at TIMESTAMP", _get_latest_arrival
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        first_seen_df = batch_df.filter("is_first")
        arrival_micros = unix_micros("arrived_at")
        deliveries_table(spark, output).merge(first_seen_df, load_id)
        watermark_micros = (
            latest_arrival_table.read()
            .select(arrival_micros - window_minutes * 60_000_000)
            .first()[0]
        )
        late_df = batch_df.filter(arrival_micros <= lit(watermark_micros))
        if not late_df.isEmpty():
            stragglers_table(spark, output).merge(
                late_df.join(first_seen_df.select("sms_id"), "sms_id", "left_anti"),
                load_id,
            )
        # Update the latest arrival time last so that a retried batch sees the same watermark.
        latest_arrival_table.merge(_get_latest_arrival(batch_df), load_id)

    messages_df = INBOX.stream(spark, inbox, whole_backlog=True)
    marked_df = with_first_seen_flag(
        messages_df, col("arrived_at"), f"{window_minutes} minutes"
    )
    return run_batches(marked_df, process_batch, output, interval, bounded_state=True)
