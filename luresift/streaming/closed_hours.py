"""Publish final hourly verdict counts exactly once, using bounded state.

The job chains two stateful steps. The first deduplicates messages and evicts a day's IDs once a later day has
begun. The second maintains counts for the hourly windows that are still open. When an arrival day is finalized,
the windows behind that day's watermark are published, and only the remaining counts are carried forward.

The second step uses the live feed's watermark, which advances once per day. Spark's built-in watermark advances
with every micro-batch, which would make the published counts depend on micro-batch boundaries.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    lit,
    timestamp_seconds,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from luresift.analysis import MessageAnalyzer
from luresift.errors import JobError
from luresift.functions.common import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_bucket
from luresift.functions.text import has_content
from luresift.jobs.reporting import log_table
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX
from luresift.streaming.live_feed import GRACE, with_lateness_status
from luresift.streaming.redeliveries import stragglers_table
from luresift.streaming.replay import replay_by_day
from luresift.streaming.runner import run_batches, with_first_seen_flag

_COUNTED = "counted"
_LEFT_OUT = ("late", "untimed", "without_text")

_HOURS = "hour_start TIMESTAMP, verdict STRING, n_messages BIGINT, n_recipients BIGINT, closed_on DATE"
_TALLIES = "hour BIGINT, verdict STRING, recipient_id BIGINT, n_messages BIGINT"
_DAYS = "arrival_day DATE, n_counted BIGINT, n_late BIGINT, n_untimed BIGINT, n_without_text BIGINT, newest TIMESTAMP"

# Load IDs in the hours table start with the last day they finalize. The resulting state table uses the same ID.
_BEFORE_ANY_DAY = f"{-(2**31)}_start"


class OpenHours(NamedTuple):
    """Unpublished hourly counts (``tallies``) and the last finalized epoch day (``settled``)."""

    settled: int
    tallies: MergeTable


def _aggregate_daily_counts(days: DataFrame) -> DataFrame:
    count_exprs = (
        F.sum(f"n_{outcome}").alias(f"n_{outcome}")
        for outcome in (_COUNTED, *_LEFT_OUT)
    )
    return days.groupBy("arrival_day").agg(
        *count_exprs, F.max("newest").alias("newest")
    )


def _aggregate_hourly_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("hour", "verdict", "recipient_id").agg(
        F.sum("n_messages").alias("n_messages")
    )


def hours_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the append-only table with one row per closed hour and verdict."""
    return MergeTable(spark, f"{output}/hours", _HOURS)


def days_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of message totals per arrival day, split into counted and each exclusion reason."""
    return MergeTable(spark, f"{output}/days", _DAYS, _aggregate_daily_counts)


def load_open_hours(spark: SparkSession, output: str) -> OpenHours:
    """Load the state from the latest publish. Older ``open_...`` directories are never read again and may expire."""
    load_ids = hours_table(spark, output).loads() or [_BEFORE_ANY_DAY]
    finalized_day, load_id = max(
        (int(load_id.partition("_")[0]), load_id) for load_id in load_ids
    )
    return OpenHours(
        finalized_day,
        MergeTable(
            spark, f"{output}/open_{load_id}", _TALLIES, _aggregate_hourly_counts
        ),
    )


def start(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each hourly window once it closes; files must land in arrival-day order.

    A day is finalized when a message from a later day arrives, or when ``close_day`` is called. Messages for
    an already finalized day are routed to the stragglers table.
    """
    analyzer = MessageAnalyzer.load(spark, model, registry)
    daily_counts = days_table(spark, output)
    arrival_day = time_bucket(col("arrived_at"), SECONDS_PER_DAY)

    def update_counts(batch_df: DataFrame, first_day: int, load_id: str) -> None:
        finalized_day, open_counts = load_open_hours(spark, output)
        if first_day <= finalized_day:
            stragglers_table(spark, output).merge(
                batch_df.filter(arrival_day <= finalized_day), load_id
            )
        outcome = when(col("standing") != "accepted", col("standing")).when(
            has_content(col("text")), _COUNTED
        )
        messages_df = with_lateness_status(
            batch_df.filter(col("is_first") & (arrival_day > finalized_day)),
            daily_counts.read_uncombined(),
        )
        messages_df = messages_df.withColumn("fate", outcome.otherwise("without_text"))
        verdicts_df = analyzer.judge(
            messages_df.filter(col("fate") == _COUNTED)
        ).select("sent_at", "verdict", "recipient_id")
        increments_df = verdicts_df.withColumns(
            {
                "hour": time_bucket(col("sent_at"), SECONDS_PER_HOUR),
                "n_messages": lit(1),
            }
        )
        open_counts.merge(_aggregate_hourly_counts(increments_df), load_id)
        indicator_cols = {
            f"n_{name}": (col("fate") == name).cast("int")
            for name in (_COUNTED, *_LEFT_OUT)
        }
        daily_counts.merge(
            _aggregate_daily_counts(messages_df.withColumns(indicator_cols)), load_id
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        first_day, last_day = batch_df.select(
            F.min(arrival_day), F.max(arrival_day)
        ).first()
        # On a retry, the previous attempt may already have counted this batch and finalized its days.
        if not daily_counts.loads(load_id):
            update_counts(batch_df, first_day, load_id)
        _finalize_days(spark, output, last_day - 1)

    messages_df = INBOX.stream(spark, inbox, whole_backlog=True)
    marked_df = with_first_seen_flag(
        messages_df, timestamp_seconds(arrival_day * SECONDS_PER_DAY), "1 second"
    )
    return run_batches(marked_df, process_batch, output, interval, bounded_state=True)


def close_day(spark: SparkSession, output: str) -> DataFrame:
    """Finalize the latest arrival day and return message counts by outcome. The stream must be stopped."""
    daily_counts = days_table(spark, output)
    if not all(map(daily_counts.loads, load_open_hours(spark, output).tallies.loads())):
        raise JobError(
            "The stream stopped in the middle of a batch. Start it again before closing the day."
        )
    latest_day = (
        daily_counts.read_uncombined()
        .select(unix_date(F.max("arrival_day")))
        .first()[0]
    )
    if latest_day is not None:
        _finalize_days(spark, output, latest_day)
    return count_message_outcomes(spark, output)


def backfill(
    spark: SparkSession,
    archive: str,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
) -> DataFrame:
    """Replay an archive of complete days through the job, one day at a time, and return the published hours."""
    replay_by_day(
        INBOX.read(spark, archive),
        inbox,
        partial(start, spark, inbox, model, output, registry),
    )
    log_table("What became of the messages", close_day(spark, output))
    return hours_table(spark, output).read()


def count_message_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(fate, n_messages)``. Each message has one outcome, but a straggler may duplicate an on-time message."""
    daily_counts_df = days_table(spark, output).read_uncombined()
    counts_by_outcome = {
        "published": hours_table(spark, output).read().select("n_messages"),
        "in_open_hour": load_open_hours(spark, output)
        .tallies.read_uncombined()
        .select("n_messages"),
        **{outcome: daily_counts_df.select(f"n_{outcome}") for outcome in _LEFT_OUT},
        "straggler": stragglers_table(spark, output).read().select(lit(1)),
    }
    totals = (
        df.toDF("n").select(lit(outcome), zeroifnull(F.sum("n")))
        for outcome, df in counts_by_outcome.items()
    )
    return reduce(DataFrame.union, totals).toDF("fate", "n_messages")


def _finalize_days(spark: SparkSession, output: str, last_day: int) -> None:
    """Finalize all days through ``last_day``. Publishing the closed hours atomically switches to the new state."""
    finalized_day, open_counts = load_open_hours(spark, output)
    if last_day <= finalized_day:
        return
    arrival_day = unix_date("arrival_day")
    first_open_hour = time_bucket(col("newest") - lit(GRACE), SECONDS_PER_HOUR)
    closing_days_df = (
        days_table(spark, output)
        .read_uncombined()
        .filter(arrival_day.between(finalized_day + 1, last_day))
        .dropna()
    )
    watermarks = sorted(closing_days_df.select(arrival_day, first_open_hour).collect())
    closing_day = coalesce(
        *(when(col("hour") < hour, day) for day, hour in watermarks),
        lit(None).cast("int"),
    )
    counts_df = open_counts.read_uncombined().withColumn(
        "closed_on", date_from_unix_date(closing_day)
    )

    load_id = f"{last_day}_{uuid.uuid4().hex}"
    MergeTable(spark, f"{output}/open_{load_id}", _TALLIES).merge(
        counts_df.filter(col("closed_on").isNull())
    )
    closed_hours_df = (
        counts_df.dropna(subset="closed_on")
        .groupBy(
            timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            "verdict",
            "closed_on",
        )
        .agg(
            F.sum("n_messages").alias("n_messages"),
            count_distinct("recipient_id").alias("n_recipients"),
        )
    )
    hours_table(spark, output).merge(closed_hours_df, load_id)
