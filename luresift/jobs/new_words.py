"""Jobs for out-of-vocabulary words: spelling variants of known words, and entirely new words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from luresift.jobs.reporting import log_table
from luresift.model.scoring import load_model
from luresift.model.word_vectors import fit_word_vectors, reworded, with_neighbours
from luresift.operators.evaluation import measure
from luresift.operators.messages import (
    deduplicate_messages,
    transform_distinct_messages,
    with_processed,
)
from luresift.operators.reviews import get_latest_decisions
from luresift.operators.spellings import compute_coverage_by_script, summarize_spellings
from luresift.operators.terms import WORD
from luresift.runtime import materialize, repartition_if_small
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import publish


def match_spellings(
    spark: SparkSession, inbox: str, corpus: str, output: str
) -> DataFrame:
    """Match native-script and romanised words by phonetic key to find those the corpus has only in another spelling.

    Writes under ``output``: ``spellings`` (returned) and ``coverage``, the fraction of inbox word
    occurrences per script that the corpus covers, with and without phonetic matching.
    """
    messages = deduplicate_messages(INBOX.read(spark, inbox))
    labelled = repartition_if_small(read_corpus(spark, corpus), "msg_id")
    spellings = publish(summarize_spellings(messages, labelled), f"{output}/spellings")
    log_table(
        "Inbox words that the corpus covers",
        publish(compute_coverage_by_script(spellings), f"{output}/coverage"),
    )
    return spellings


def learn_neighbours(
    spark: SparkSession, inbox: str, reviews: str, model: str, output: str
) -> DataFrame:
    """Fit word vectors on the inbox and find the nearest known neighbours of each out-of-vocabulary word.

    Writes under ``output``: ``word_vectors`` (returned) and ``effect``, the model's metrics on reviewed
    messages before and after replacing out-of-vocabulary words. Reviews do not affect the vectors.
    """
    scorer = load_model(spark, model)
    messages = materialize(
        transform_distinct_messages(INBOX.read(spark, inbox), with_processed).select(
            "sms_id", "processed"
        )
    )
    vocabulary = (
        scorer.table().filter(col("block") == WORD).select(col("term").alias("token"))
    )
    word_vectors = publish(
        with_neighbours(fit_word_vectors(messages), vocabulary),
        f"{output}/word_vectors",
    )

    with_reviews = messages.join(
        get_latest_decisions(REVIEWS.read(spark, reviews)), "sms_id"
    )
    reviewed = materialize(with_reviews.select("sms_id", "processed", "review.label"))
    text_variants = {
        "as_written": reviewed,
        "reworded": reworded(reviewed, word_vectors),
    }
    metrics = (
        measure(scorer.score(df)).select(lit(name).alias("texts"), "*")
        for name, df in text_variants.items()
    )
    log_table(
        "The model on reviewed messages",
        publish(DataFrame.union(*metrics), f"{output}/effect"),
    )
    return word_vectors
