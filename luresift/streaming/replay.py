"""Replay an archived inbox through a job that depends on arrival order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from luresift.errors import JobError
from luresift.operators.traffic import partition_by_day
from luresift.sources import files
from luresift.sources.tables import INBOX
from luresift.streaming import live_feed, new_texts, redeliveries

# Maps each job name to its start function and the unused columns to drop.
ORDERED_JOBS = {
    "new-texts": (new_texts.start, ["recipient_id", "sent_at"]),
    "live-feed": (live_feed.start, []),
    "first-deliveries": (redeliveries.start, []),
}


def replay(
    spark: SparkSession, job: str, archive: str, inbox: str, output: str
) -> None:
    """Land archived messages in the ``inbox`` directory one UTC day at a time while ``job`` processes them.

    Archive files are unordered, so the rows are first partitioned by day in a single pass.
    A rerun resumes after the last day that landed, and the job can then continue with live files
    in the same directory, which must be on the same file system as the shared directory.
    """
    if job not in ORDERED_JOBS:
        raise JobError(
            f"Only {', '.join(ORDERED_JOBS)} need a replay; other jobs read an archive as it is."
        )
    start_query, unused_cols = ORDERED_JOBS[job]
    replay_by_day(
        INBOX.read(spark, archive).drop(*unused_cols),
        inbox,
        partial(start_query, spark, inbox, output),
    )


def replay_by_day(
    messages_df: DataFrame, inbox: str, start_query: Callable[..., StreamingQuery]
) -> None:
    """Run ``start_query(interval=...)``, which watches ``inbox``, until it has processed each day of ``messages_df``."""
    spark = messages_df.sparkSession
    day_partitions = partition_by_day(messages_df)
    files.make_dir(spark, inbox)
    query = start_query(interval="20 milliseconds")
    try:
        for day, partition_dir in day_partitions.items():
            if not files.exists(spark, target_dir := f"{inbox}/replay-{day}"):
                files.move(spark, partition_dir, target_dir)
            # Wait twice: the first call can return on a file listing that began before this day's files landed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
