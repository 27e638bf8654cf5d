"""Maintain running verdict counts per hour of send time.

A watermark would close each hourly window and drop late data. These windows must stay open indefinitely,
so each micro-batch adds its counts to the stored totals instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from luresift.analysis import MessageAnalyzer
from luresift.functions.common import utc_hour
from luresift.operators.messages import drop_blank_messages
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.runner import first_deliveries, run_batches

_SCHEMA = "hour_start TIMESTAMP, verdict STRING, n_messages BIGINT, n_flagged BIGINT, mean_scam_prob DOUBLE"


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "verdict").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_flagged").alias("n_flagged"),
        (F.sum(col("mean_scam_prob") * col("n_messages")) / F.sum("n_messages")).alias(
            "mean_scam_prob"
        ),
    )


def hourly_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table with one row per UTC hour of ``sent_at`` and verdict."""
    return MergeTable(spark, f"{output}/hourly", _SCHEMA, _aggregate_hourly_counts)


def start(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
    interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Keep the hourly counts up to date, correcting earlier hours when late messages arrive."""
    analyzer = MessageAnalyzer.load(spark, model, registry)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        increments_df = analyzer.judge(batch_df).select(
            utc_hour(col("sent_at")).alias("hour_start"),
            "verdict",
            lit(1).alias("n_messages"),
            col("flagged").cast("int").alias("n_flagged"),
            col("scam_prob").alias("mean_scam_prob"),
        )
        hourly_table(spark, output).merge(
            _aggregate_hourly_counts(increments_df), load_id
        )

    timestamped_df = (
        INBOX.stream(spark, inbox)
        .select("sms_id", "sender", "text", "sent_at")
        .dropna(subset="sent_at")
    )
    return run_batches(
        first_deliveries(drop_blank_messages(timestamped_df), forget_after),
        process_batch,
        output,
        interval,
    )
