"""Deduplicate messages by text, keeping the first occurrence so that a bulk send is processed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from luresift.functions.common import digest
from luresift.operators.messages import drop_blank_messages
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.runner import run_batches


def get_first_seen_ids(messages_df: DataFrame) -> DataFrame:
    """In update mode, emit the ``sms_id`` of each text's earliest message in the micro-batch where it first appears.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates to one task. An aggregation
    picks the earliest and combines duplicates map-side; a text is new while it has appeared in only one batch.
    The state holds a digest and four numbers per text, regardless of text length.
    """
    return (
        messages_df.withColumn("batch", current_timestamp())
        .groupBy(digest(col("text")))
        .agg(
            F.min(struct("arrived_at", "sms_id")).alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter("is_new")
        .select("first.sms_id")
    )


def sightings_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table holding the first occurrence of each text."""
    return MergeTable(
        spark,
        f"{output}/sightings",
        "sms_id BIGINT, text STRING, sender STRING, arrived_at TIMESTAMP",
    )


def start(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first message for each distinct text; files must land in arrival order."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        first_ids_df = batch_df.filter(col("text").isNull()).select("sms_id")
        first_seen_df = (
            batch_df.dropna(subset="text")
            .join(first_ids_df, "sms_id", "left_semi")
            .dropDuplicates(["sms_id"])
        )
        sightings_table(spark, output).merge(first_seen_df, load_id)

    messages_df = drop_blank_messages(
        INBOX.stream(spark, inbox, whole_backlog=True)
    ).drop("recipient_id", "sent_at")
    # Full messages bypass the state store and reach the micro-batch alongside the aggregation's ID-only rows.
    messages_and_ids_df = messages_df.unionByName(
        get_first_seen_ids(messages_df), allowMissingColumns=True
    )
    return run_batches(
        messages_and_ids_df, process_batch, output, interval, output_mode="update"
    )
