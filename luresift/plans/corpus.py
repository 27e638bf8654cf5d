"""Queries that build, profile and split the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luresift.jobs import corpus as corpus_job
from luresift.jobs import families
from luresift.jobs import reviews as review_jobs
from luresift.operators import corpus, feeds, profile, splits
from luresift.runtime import materialize, new_work_dir
from luresift.sources.corpus_csv import read_csv, write_csv
from luresift.sources.tables import (
    FEED_FILES,
    FEED_SOURCES,
    INBOX,
    LABELLED,
    MODEL_TERMS,
    REVIEWS,
)

CORPUS_COLUMNS = ["text", "label", "language", "source", "origin_id", "record_no"]


def _load_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_records(
        FEED_FILES.load(spark, data_dir), FEED_SOURCES.load(spark, data_dir)
    )


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corpus job: merge curated and external rows and deduplicate by text, keeping the first occurrence."""
    input_paths = (
        table.under(data_dir) for table in (LABELLED, FEED_FILES, FEED_SOURCES)
    )
    return corpus_job.build(spark, *input_paths, new_work_dir(spark, "corpus")).select(
        CORPUS_COLUMNS
    )


def parse_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and label of every well-formed CSV record, and write an audit that lists failed files."""
    records_df = materialize(_load_feed_records(spark, data_dir).drop("text"))
    corpus_job.report_files(
        records_df, FEED_SOURCES.load(spark, data_dir), new_work_dir(spark, "feeds")
    )
    return feeds.well_formed(records_df).select(
        "file_id", "record_no", "source_name", "text_raw", "label_raw"
    )


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read status, charset and malformed record count of every downloaded file."""
    return feeds.file_audit(_load_feed_records(spark, data_dir))


def normalize_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable external records with trimmed text, a numeric label and a language tag."""
    usable_df = feeds.usable(_load_feed_records(spark, data_dir))
    return usable_df.select(
        "file_id", "record_no", "source_name", "text", "label", "language"
    )


def feed_source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped at each cleaning step and the records kept, per external source."""
    records_df = materialize(_load_feed_records(spark, data_dir).drop("text_raw"))
    return corpus.source_funnel(
        LABELLED.load(spark, data_dir), records_df, FEED_SOURCES.load(spark, data_dir)
    )


def corpus_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a corpus build's input row counts, and its output counts by class, by language and by both."""
    records_df = materialize(
        feeds.usable(_load_feed_records(spark, data_dir)).drop("text_raw")
    )
    return corpus.build_summary(
        corpus.merge_and_tally(LABELLED.load(spark, data_dir), records_df), records_df
    )


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled messages to CSV and read them back."""
    export_dir = new_work_dir(spark, "export")
    write_csv(LABELLED.load(spark, data_dir), export_dir)
    return read_csv(spark, export_dir, LABELLED.schema)


def merge_reviews_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review merge job: upsert reviewed texts into the corpus, correcting wrong labels."""
    input_paths = (table.under(data_dir) for table in (LABELLED, REVIEWS, INBOX))
    return review_jobs.merge(spark, *input_paths, new_work_dir(spark, "reviews")).drop(
        "msg_id"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labelled texts, keeping the first occurrence, then reindex them and flag label conflicts."""
    return corpus.keep_first_copies(LABELLED.load(spark, data_dir))


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled messages in total, by class, by language and by both."""
    return profile.build_class_language_cube(LABELLED.load(spark, data_dir))


def language_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate scam and legitimate counts by language."""
    return profile.build_language_class_crosstab(LABELLED.load(spark, data_dir))


def sample_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twelve labelled messages."""
    return profile.sample_rows(LABELLED.load(spark, data_dir))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled messages to a reproducible train/test split that holds out exactly 20% of each class."""
    return splits.with_holdout_split(LABELLED.load(spark, data_dir)).select(
        "msg_id", "label", "split"
    )


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled messages to an approximate 80/20 train/test split that stays stable as the corpus grows."""
    return splits.with_stable_split(LABELLED.load(spark, data_dir)).select(
        "msg_id", "label", "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled message to a stratified cross-validation fold, from 1 to 5."""
    return splits.with_fold(LABELLED.load(spark, data_dir)).select(
        "msg_id", "label", "fold"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled message so that both classes have the same total weight."""
    return splits.with_class_weight(LABELLED.load(spark, data_dir)).select(
        "msg_id", "label", "class_rows", "weight"
    )


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the family job: cluster labelled messages by similar wording and flag train/test leakage."""
    return families.group(
        spark, LABELLED.under(data_dir), new_work_dir(spark, "families")
    )


def inbox_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the template job: report the pattern, reach and corpus coverage of each inbox template."""
    input_paths = (table.under(data_dir) for table in (INBOX, LABELLED, MODEL_TERMS))
    return families.find_templates(
        spark, *input_paths, new_work_dir(spark, "templates")
    )
