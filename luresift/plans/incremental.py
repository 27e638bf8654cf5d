"""Queries that run a streaming or daily job over all stored input and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from luresift.jobs import sightings
from luresift.plans.corpus import CORPUS_COLUMNS
from luresift.runtime import new_work_dir
from luresift.sources.tables import (
    FEED_FILES,
    FEED_SOURCES,
    INBOX,
    LABELLED,
    MODEL_TERMS,
    REGISTRY,
    REGISTRY_CHANGES,
)
from luresift.streaming import (
    closed_hours,
    feed_ingest,
    hourly,
    live_feed,
    live_registry,
    new_texts,
    redeliveries,
    scam_bursts,
    verdicts,
)
from luresift.streaming.replay import replay


def _run_verdict_stream(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> str:
    inbox_path, model_path, registry_path = (
        table.under(data_dir) for table in (INBOX, MODEL_TERMS, REGISTRY)
    )
    output_dir = new_work_dir(spark, "stream")
    start(spark, inbox_path, model_path, output_dir, registry_path).awaitTermination()
    return output_dir


def _replay_in_order(spark: SparkSession, data_dir: str, job: str) -> str:
    output_dir = new_work_dir(spark, "stream")
    replay(spark, job, INBOX.under(data_dir), f"{output_dir}/landing", output_dir)
    return output_dir


def stream_analyze_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming analysis and return the appended verdicts, one per message."""
    return verdicts.verdicts_table(
        spark, _run_verdict_stream(spark, data_dir, verdicts.start)
    ).read()


def stream_live_registry_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and registry changes, and return each message's verdict using the registry as of arrival."""
    input_paths = (
        table.under(data_dir) for table in (INBOX, REGISTRY_CHANGES, MODEL_TERMS)
    )
    output_dir = new_work_dir(spark, "stream")
    live_registry.start(
        spark, *input_paths, output_dir, REGISTRY.under(data_dir)
    ).awaitTermination()
    return (
        live_registry.verdicts_table(spark, output_dir)
        .read()
        .select(live_registry.VERDICT_COLUMNS)
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox day by day and return the final verdict counts for each closed hourly window."""
    archive_path, model_path, registry_path = (
        table.under(data_dir) for table in (INBOX, MODEL_TERMS, REGISTRY)
    )
    output_dir = new_work_dir(spark, "stream")
    return closed_hours.backfill(
        spark,
        archive_path,
        f"{output_dir}/landing",
        model_path,
        output_dir,
        registry_path,
    )


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running verdict counts per ``sent_at`` hour, including late messages."""
    return hourly.hourly_table(
        spark, _run_verdict_stream(spark, data_dir, hourly.start)
    ).read()


def stream_scam_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize scams by sender with a maximum gap of 30 minutes and return bursts of three or more messages."""
    return scam_bursts.bursts_table(
        spark, _run_verdict_stream(spark, data_dir, scam_bursts.start)
    ).read()


def stream_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox in arrival order and deduplicate by text, keeping the first message."""
    return new_texts.sightings_table(
        spark, _replay_in_order(spark, data_dir, "new-texts")
    ).read()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's watermark and its accepted, late and untimed message counts per arrival day."""
    return (
        live_feed.days_table(spark, _replay_in_order(spark, data_dir, "live-feed"))
        .read()
        .drop("newest")
    )


def stream_recent_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream by ID, retaining state for only one hour of arrival time."""
    return redeliveries.deliveries_table(
        spark, _replay_in_order(spark, data_dir, "first-deliveries")
    ).read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloaded feed files into the stored corpus and return the result."""
    input_paths = (
        table.under(data_dir) for table in (LABELLED, FEED_FILES, FEED_SOURCES)
    )
    output_dir = new_work_dir(spark, "stream")
    feed_ingest.start(spark, *input_paths, output_dir).awaitTermination()
    return feed_ingest.corpus_table(spark, output_dir).read().select(CORPUS_COLUMNS)


def daily_verdict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily upsert for all days and return the sightings and verdict for each (sender, text) pair."""
    inbox_path, model_path, registry_path = (
        table.under(data_dir) for table in (INBOX, MODEL_TERMS, REGISTRY)
    )
    output_dir = new_work_dir(spark, "sightings")
    return sightings.load_days(
        spark, inbox_path, model_path, output_dir, registry_path, before=date.max
    ).read()
