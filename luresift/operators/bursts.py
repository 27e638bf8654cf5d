"""Detect bursts by sessionizing each sender's messages with a 30-minute inactivity gap.

Messages are pre-aggregated into 30-minute slots. A sender's messages in one slot always belong to the
same burst, so sessionization runs over slots, and even the busiest sender adds at most 48 rows per day
to its window partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    lit,
    sequence,
    unix_micros,
    when,
)

from luresift.functions.common import SECONDS_PER_DAY, time_bucket
from luresift.operators.joins import lookup_join
from luresift.runtime import materialize

GAP_SECONDS = 30 * 60
MIN_MESSAGES = 3

TALLY_SCHEMA = "sender_key STRING, slot BIGINT, recipient_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, n BIGINT"
BURST_SCHEMA = "sender_key STRING, burst_start TIMESTAMP, burst_end TIMESTAMP, n_messages BIGINT, n_recipients BIGINT"

# Reads the stored rows for the given days, expressed as days since the Unix epoch.
DayReader = Callable[[list[int]], DataFrame]


def _merge_counts(tallies: DataFrame, *by: str) -> DataFrame:
    return tallies.groupBy("sender_key", *by).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n").alias("n"),
    )


def count_messages_by_slot(messages: DataFrame) -> DataFrame:
    """Count messages with a non-null ``sent_at`` per sender, slot and recipient, in ``TALLY_SCHEMA``."""
    sent_at = col("sent_at")
    count_columns = {
        "slot": time_bucket(sent_at, GAP_SECONDS),
        "first_at": sent_at,
        "last_at": sent_at,
        "n": lit(1),
    }
    return _merge_counts(
        messages.filter(sent_at.isNotNull()).withColumns(count_columns),
        "slot",
        "recipient_id",
    )


def day_of_tally() -> Column:
    """Return the day partition for a slot count."""
    return time_bucket(col("first_at"), SECONDS_PER_DAY)


def days_of_burst() -> Column:
    """Explode a burst into the days it spans. It is stored in each of those day partitions."""
    return explode(
        sequence(
            time_bucket(col("burst_start"), SECONDS_PER_DAY),
            time_bucket(col("burst_end"), SECONDS_PER_DAY),
        )
    )


def load_adjacent_counts(
    new: DataFrame, tallies: DayReader, read_bursts: DayReader
) -> DataFrame:
    """Load slot counts that could share a burst with ``new``, reading only relevant days and filtering by sender.

    On each side of a new message, a burst can merge with at most one existing session: a known burst or a session
    too short to qualify. A burst truncated at the edge of the loaded days lies within a known one that supersedes it.
    """
    join_keys = ["sender_key", "day"]
    padding_seconds = (MIN_MESSAGES - 1) * GAP_SECONDS

    def collect_days(sender_days: DataFrame) -> list[int]:
        return [day for (day,) in sender_days.select("day").distinct().collect()]

    day_bounds = (
        floor((col("slot") * GAP_SECONDS + sign * padding_seconds) / SECONDS_PER_DAY)
        for sign in (-1, 1)
    )
    adjacent_days = materialize(
        new.select("sender_key", explode(sequence(*day_bounds)).alias("day")).distinct()
    )
    adjacent_bursts = (
        read_bursts(collect_days(adjacent_days))
        .withColumn("day", days_of_burst())
        .join(adjacent_days, join_keys, "left_semi")
    )
    affected_days = materialize(
        adjacent_bursts.select("sender_key", days_of_burst().alias("day"))
        .union(adjacent_days)
        .distinct()
    )
    candidates = tallies(collect_days(affected_days)).withColumn("day", day_of_tally())
    return lookup_join(
        candidates, affected_days, join_keys, "left_semi", ["slot", "recipient_id"]
    ).drop("day")


def find_bursts(tallies: DataFrame) -> DataFrame:
    """Return bursts with at least ``MIN_MESSAGES`` messages, in ``BURST_SCHEMA``."""
    sender_window = Window.partitionBy("sender_key").orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(sender_window)
    )
    session_start = when(
        gap_micros.isNull() | (gap_micros > GAP_SECONDS * 1_000_000), col("first_at")
    )
    slots = (
        _merge_counts(tallies, "slot")
        .withColumn("opening", session_start)
        .withColumn("burst_start", F.max("opening").over(sender_window))
        .withColumn(
            "size", F.sum("n").over(Window.partitionBy("sender_key", "burst_start"))
        )
        .filter(col("size") >= MIN_MESSAGES)
        .select("sender_key", "slot", "burst_start")
    )
    return (
        lookup_join(tallies, slots, ["sender_key", "slot"], row_id=["recipient_id"])
        .groupBy("sender_key", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("n").alias("n_messages"),
            count_distinct("recipient_id").alias("n_recipients"),
        )
    )


def drop_outgrown(bursts: DataFrame) -> DataFrame:
    """Deduplicate bursts, keeping only the latest version of each.

    New messages can extend or merge bursts but never split one, so a superseded row's time range
    always falls within that of a row with more messages.
    """
    preceding_window = (
        Window.partitionBy("sender_key")
        .orderBy("burst_start", desc("n_messages"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_superseded = coalesce(
        F.max("burst_end").over(preceding_window) >= col("burst_start"), lit(False)
    )
    return (
        bursts.withColumn("covered", is_superseded)
        .filter(~col("covered"))
        .drop("covered")
    )
