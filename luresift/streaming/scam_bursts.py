"""Streaming detection of senders that send scam messages in bursts.

Spark's session windows emit a burst only after the watermark closes it, and cannot retract it when
a late message merges two bursts. Instead, each micro-batch recomputes the bursts its messages affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from luresift.analysis import MessageAnalyzer
from luresift.functions.verdict import SCAM
from luresift.operators import bursts
from luresift.operators.messages import drop_blank_messages
from luresift.runtime import materialize
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.runner import first_deliveries, run_batches


def bursts_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of current bursts, including those still open."""
    return MergeTable(
        spark,
        f"{output}/bursts",
        bursts.BURST_SCHEMA,
        bursts.drop_outgrown,
        bursts.days_of_burst,
    )


def start(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
    interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the bursts table, replacing bursts that a late message extends or merges."""
    analyzer = MessageAnalyzer.load(spark, model, registry)
    counts_table = MergeTable(
        spark, f"{output}/tallies", bursts.TALLY_SCHEMA, partition=bursts.day_of_tally
    )
    output_table = bursts_table(spark, output)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_counts = materialize(
            bursts.count_messages_by_slot(
                analyzer.judge(batch_df).filter(col("verdict") == SCAM)
            )
        )
        counts_table.merge(new_counts, load_id)
        output_table.merge(
            bursts.find_bursts(
                bursts.load_adjacent_counts(
                    new_counts,
                    counts_table.read_uncombined,
                    output_table.read_uncombined,
                )
            ),
            load_id,
        )

    timestamped_df = (
        INBOX.stream(spark, inbox).drop("arrived_at").dropna(subset="sent_at")
    )
    return run_batches(
        first_deliveries(drop_blank_messages(timestamped_df), forget_after),
        process_batch,
        output,
        interval,
    )
