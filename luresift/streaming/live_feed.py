"""Filter late-arriving messages out of the live feed and count them per day.

A day's cutoff is the latest send time seen on earlier days, minus a grace period. It acts as a watermark
that advances once per arrival day. Spark's built-in watermark advances every micro-batch and silently
drops late rows, which would make both the feed and the counts depend on micro-batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from luresift.operators.traffic import arrival_day
from luresift.runtime import materialize
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.runner import first_deliveries, run_batches

GRACE = timedelta(minutes=10)

_STANDINGS = ("accepted", "late", "untimed")
_DAY_SCHEMA = "arrival_day DATE, cutoff TIMESTAMP, n_accepted BIGINT, n_late BIGINT, n_untimed BIGINT, newest TIMESTAMP"


def _aggregate_daily_counts(days: DataFrame) -> DataFrame:
    count_exprs = (F.sum(f"n_{status}").alias(f"n_{status}") for status in _STANDINGS)
    return days.groupBy("arrival_day").agg(
        F.max("cutoff").alias("cutoff"), *count_exprs, F.max("newest").alias("newest")
    )


def feed_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of accepted messages."""
    return MergeTable(spark, f"{output}/feed", INBOX.schema)


def days_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of each arrival day's cutoff, counts by status and latest valid send time (``newest``)."""
    return MergeTable(spark, f"{output}/days", _DAY_SCHEMA, _aggregate_daily_counts)


def with_lateness_status(
    messages_df: DataFrame, previous_days_df: DataFrame
) -> DataFrame:
    """Add ``cutoff`` and the lateness status ``standing``, which is ``untimed`` if ``sent_at`` is null or after arrival."""
    valid_sent_at = when(col("sent_at") <= col("arrived_at"), col("sent_at"))
    dated_df = messages_df.select("*", arrival_day(), valid_sent_at.alias("newest"))
    preceding_days_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_cutoffs_df = materialize(
        dated_df.unionByName(previous_days_df, allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(F.max("newest").alias("newest"))
        .select(
            "arrival_day",
            (F.max("newest").over(preceding_days_window) - lit(GRACE)).alias("cutoff"),
        )
    )
    status = (
        when(valid_sent_at.isNull(), "untimed")
        .when(valid_sent_at <= col("cutoff"), "late")
        .otherwise("accepted")
    )
    return dated_df.join(broadcast(daily_cutoffs_df), "arrival_day").withColumn(
        "standing", status
    )


def start(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Write on-time messages to the live feed; files must land in arrival-day order."""
    daily_counts = days_table(spark, output)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        classified_df = with_lateness_status(batch_df, daily_counts.read_uncombined())
        feed_table(spark, output).merge(
            classified_df.filter(col("standing") == "accepted"), load_id
        )
        indicator_cols = {
            f"n_{status}": (col("standing") == status).cast("int")
            for status in _STANDINGS
        }
        daily_counts.merge(
            _aggregate_daily_counts(classified_df.withColumns(indicator_cols)), load_id
        )

    deduplicated_df = first_deliveries(
        INBOX.stream(spark, inbox, whole_backlog=True), forget_after
    )
    return run_batches(deduplicated_df, process_batch, output, interval)
