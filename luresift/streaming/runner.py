"""Shared streaming helpers for deduplication and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from luresift.functions.common import SECONDS_PER_DAY
from luresift.runtime import is_local_mode

# These jobs retain IDs and digests indefinitely, so their state outgrows the default in-memory state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()

# Spark's initial watermark is the Unix epoch. This offset shifts every timestamp since year 1 ahead of it.
_TIME_OFFSET_MICROS = 2000 * 365 * SECONDS_PER_DAY * 1_000_000


@contextmanager
def _apply_state_settings(spark: SparkSession, bounded_state: bool) -> Iterator[None]:
    """Temporarily set any unset state store configs and the shuffle partition count; a query copies them at startup.

    Each partition commits a state store in every micro-batch, and Spark coalesces neither state partitions nor
    the shuffles within a batch. Bounded state needs at most one partition per core.
    """
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY)
    }
    overrides = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if original_conf[key] is None
    }
    num_cores = spark.sparkContext.defaultParallelism
    is_local_default = (
        is_local_mode(spark) and original_conf[_SHUFFLE_PARTITIONS_KEY] is None
    )
    if is_local_default or (
        bounded_state and int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) > num_cores
    ):
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(num_cores)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def _deduplicate_within_batches(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by ``sms_id`` within each Arrow batch (10,000 rows by default).

    Unlike batch queries, streams do no map-side deduplication, so a burst of duplicates would all shuffle to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch["sms_id"].dictionary_encode(null_encoding="encode").indices
            )
            yield batch.take(np.unique(encoded_ids.to_numpy(), return_index=True)[1])

    return messages_df.mapInArrow(deduplicate, messages_df.schema)


def first_deliveries(messages_df: DataFrame, state_ttl: str | None = None) -> DataFrame:
    """Deduplicate a message stream by ``sms_id``, however far apart the duplicates arrive.

    If redeliveries are known to stop after some time, set ``state_ttl`` to bound the state. The TTL uses
    processing time rather than event time, so no message is ever dropped as late.
    """
    messages_df = _deduplicate_within_batches(messages_df)
    if state_ttl is None:
        return messages_df.dropDuplicates(["sms_id"])
    watermarked_df = messages_df.withColumn(
        "seen_at", current_timestamp()
    ).withWatermark("seen_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(["sms_id"]).drop("seen_at")


def with_first_seen_flag(
    messages_df: DataFrame, event_time: Column, watermark_delay: str
) -> DataFrame:
    """Return every input row with ``is_first`` false, plus a copy of each message's first occurrence with it true.

    Duplicates must share the same ``event_time``. An ID is evicted once the stream is ``watermark_delay`` past it,
    and older rows are never flagged as first. Spark would silently drop them; here the caller can route them separately.
    """
    timestamped_df = _deduplicate_within_batches(messages_df).withColumn(
        "moment", timestamp_micros(unix_micros(event_time) + _TIME_OFFSET_MICROS)
    )
    first_seen_df = (
        timestamped_df.withWatermark("moment", watermark_delay)
        .dropDuplicates(["sms_id", "moment"])
        .drop("moment")
    )
    return first_seen_df.withColumn("is_first", lit(True)).unionByName(
        messages_df.withColumn("is_first", lit(False))
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
    bounded_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, load_id)`` for each non-empty micro-batch.

    After a failure Spark retries the last batch with the same ``load_id``, and a ``MergeTable``
    skips loads it has already committed. Together these give exactly-once writes per table.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Counting materializes the batch and updates the streaming state, however often it is read afterwards.
            if batch_df.persist().count():
                process_batch(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _apply_state_settings(
        stream_df.sparkSession, bounded_state
    ):
        return writer.start(checkpointLocation=f"{output}/checkpoint")
