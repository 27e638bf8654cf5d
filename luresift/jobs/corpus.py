"""Corpus job: merge hand-labelled messages and external CSV feeds into one labelled table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from luresift.jobs.reporting import log_table
from luresift.operators import feeds
from luresift.operators.corpus import PRECEDENCE, build_summary, merge_and_tally
from luresift.operators.ordering import with_row_number
from luresift.runtime import run_concurrently, materialize
from luresift.sources.corpus_csv import read_corpus, write_csv
from luresift.sources.downloads import read_feed_files
from luresift.sources.tables import FEED_SOURCES
from luresift.sources.versions import publish


def build(
    spark: SparkSession, labelled: str, feed_files: str, feed_sources: str, output: str
) -> DataFrame:
    """Merge hand-labelled messages and external CSV feeds into one corpus, deduplicated by text.

    Writes ``csv/current``, ``summary``, ``file_audit`` and ``corpus`` under ``output``. Returns ``corpus``,
    the training job's input, with ``msg_id`` assigned in order of precedence. It is written last, so its
    presence indicates that the job completed.
    """
    curated = read_corpus(spark, labelled)
    sources = FEED_SOURCES.read(spark, feed_sources)
    records = materialize(
        feeds.feed_records(read_feed_files(spark, feed_files), sources).drop("text_raw")
    )

    def merge_and_export() -> DataFrame:
        merged = with_row_number(
            merge_and_tally(curated, records), PRECEDENCE, "msg_id"
        )
        run_concurrently(
            spark, [partial(export_csv, merged), partial(publish_summary, merged)]
        )
        return merged.drop("n_curated", "in_feeds")

    def export_csv(merged: DataFrame) -> None:
        write_csv(merged.select("text", "label", "language"), f"{output}/csv")

    def publish_summary(merged: DataFrame) -> None:
        summary = publish(build_summary(merged, records), f"{output}/summary")
        log_table(
            "Corpus summary", summary.orderBy(desc("breakdown"), desc("n"), "item")
        )

    corpus, _ = run_concurrently(
        spark, [merge_and_export, partial(report_files, records, sources, output)]
    )
    return publish(corpus, f"{output}/corpus")


def report_files(records: DataFrame, sources: DataFrame, output: str) -> None:
    """Write each file's status to ``<output>/file_audit`` and log warnings for failed files and sources."""
    audit = publish(feeds.file_audit(records), f"{output}/file_audit")
    is_ok = col("status") == feeds.OK
    failure_counts = (
        audit.filter(~is_ok)
        .groupBy("source_name", "status")
        .agg(count("*").alias("n_files"))
    )
    log_table(
        f"Skipped files, all named in {output}/file_audit",
        failure_counts.orderBy(desc("n_files")),
        logging.WARNING,
    )
    readable_sources = audit.filter(is_ok).select("source_name").distinct()
    log_table(
        "Sources without a readable file",
        sources.select("source_name").subtract(readable_sources),
        logging.WARNING,
    )
