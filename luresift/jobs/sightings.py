"""Daily incremental load of message counts, first and last seen times, and verdicts per sender and text."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, timestamp_seconds

from luresift.analysis import MessageAnalyzer
from luresift.functions.common import SECONDS_PER_DAY
from luresift.functions.sender import sender_key
from luresift.operators.messages import drop_blank_messages
from luresift.operators.traffic import arrival_day, partition_by_day
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX

_log = logging.getLogger(__name__)

_SCHEMA = (
    "sender_key STRING, text STRING, n_messages BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, "
    "scam_prob DOUBLE, verdict STRING"
)


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    # The model may change between loads, so keep the score and verdict of the most recent sighting.
    return (
        sightings.groupBy("sender_key", "text")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "scam_prob", "verdict")).alias("latest"),
        )
        .select("sender_key", "text", "n_messages", "first_seen", "latest.*")
    )


def sightings_table(spark: SparkSession, location: str) -> MergeTable:
    """Return the sightings table. Load IDs are UTC dates, and a missing sender has an empty ``sender_key``."""
    return MergeTable(spark, location, _SCHEMA, _aggregate_sightings)


def _utc_midnight_literal(day: date) -> Column:
    """Return the start of a UTC day as a constant, allowing predicate pushdown into the Parquet scan."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def load_days(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    registry: str | None = None,
    day: date | None = None,
    before: date | None = None,
) -> MergeTable:
    """Merge one UTC arrival day into the table at ``output``, or backfill all missing days.

    Each day is a separate load, committed together with its rows and never reloaded. Only complete
    days are therefore eligible: those earlier than ``before``, which defaults to today. A backlog is
    partitioned by day in one pass to avoid rescanning it for every day.
    """
    table = sightings_table(spark, output)
    analyzer = MessageAnalyzer.load(spark, model, registry)
    arrived_at = col("arrived_at")
    in_date_range = arrived_at < _utc_midnight_literal(
        before or datetime.now(timezone.utc).date()
    )
    if day:
        in_date_range &= (arrived_at >= _utc_midnight_literal(day)) & (
            arrived_at < _utc_midnight_literal(day + timedelta(1))
        )
    is_loaded = arrival_day().isin(
        [date.fromisoformat(load_id) for load_id in table.loads()]
    )
    pending = (
        drop_blank_messages(INBOX.read(spark, inbox))
        .filter(in_date_range & ~is_loaded)
        .drop("recipient_id", "sent_at")
    )
    for arrival_date, partition_path in partition_by_day(pending).items():
        daily_sightings = (
            INBOX.read(spark, partition_path)
            .dropDuplicates(["sms_id"])
            .groupBy(sender_key(col("sender")).alias("sender"), "text")
            .agg(
                count("*").alias("n_messages"),
                F.min(arrived_at).alias("first_seen"),
                F.max(arrived_at).alias("last_seen"),
            )
        )
        table.merge(
            analyzer.judge(daily_sightings).fillna({"sender_key": ""}),
            arrival_date.isoformat(),
        )
        _log.info("Loaded %s.", arrival_date)
    return table
