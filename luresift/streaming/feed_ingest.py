"""Incrementally merge downloaded CSV files into the corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from luresift.operators import corpus, feeds
from luresift.runtime import materialize
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import FEED_FILES, FEED_SOURCES
from luresift.streaming.runner import run_batches


def corpus_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the corpus table, which keeps the highest-precedence candidate per text regardless of arrival order."""
    return MergeTable(
        spark, f"{output}/corpus", corpus.CANDIDATE_SCHEMA, corpus.first_per_text
    )


def quarantine_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of rejected files, each with its ``status``."""
    schema = "file_id BIGINT, source_name STRING, status STRING, charset STRING"
    return MergeTable(spark, f"{output}/quarantine", schema)


def start(
    spark: SparkSession,
    labelled: str,
    feed_files: str,
    feed_sources: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Seed the corpus with the hand-labelled rows, then merge in each file as it lands."""
    sources_df = FEED_SOURCES.read(spark, feed_sources)
    target_table = corpus_table(spark, output)
    target_table.merge(
        corpus.curated_candidates(read_corpus(spark, labelled)), load="seed"
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        records_df = materialize(
            feeds.feed_records(batch_df, sources_df).drop("text_raw")
        )
        target_table.merge(corpus.feed_candidates(records_df), load_id)
        quarantine_table(spark, output).merge(
            records_df.filter(col("status") != feeds.OK), load_id
        )

    return run_batches(
        FEED_FILES.stream(spark, feed_files), process_batch, output, interval
    )
