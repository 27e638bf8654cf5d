"""Term frequency tables for word and character n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from luresift.functions.sender import FAKE_SENDER
from luresift.functions.text import extract_char_ngrams, tokens, extract_word_ngrams
from luresift.operators.joins import lookup_join
from luresift.operators.messages import with_processed
from luresift.runtime import materialize

WORD = "word"
CHAR = "char"
BLOCKS = (WORD, CHAR)


def _with_tokens(messages_df: DataFrame) -> DataFrame:
    return with_processed(messages_df).withColumn("tokens", tokens(col("processed")))


def _extract_terms(block: str) -> Column:
    return (
        extract_word_ngrams(col("tokens"))
        if block == WORD
        else extract_char_ngrams(col("processed"))
    )


def count_terms(messages_df: DataFrame, key: str, block: str) -> DataFrame:
    """Return ``(key, term, tf)`` for each message and distinct term in one feature block.

    A message has hundreds of terms, so they are counted within the row, as run lengths of a sorted array,
    to avoid exploding and shuffling every occurrence.
    """
    terms, ends = col("terms"), col("ends")
    positions = when(size(terms) > 0, sequence(lit(1), size(terms)))
    run_ends = F.filter(
        positions, lambda end: ~terms[end - 1].eqNullSafe(get(terms, end))
    )
    run_start = coalesce(get(ends, col("run") - 1), lit(0))
    return (
        _with_tokens(messages_df)
        .select(key, sort_array(_extract_terms(block)).alias("terms"))
        .withColumn("ends", run_ends)
        .select("*", posexplode_outer(ends).alias("run", "end"))
        .filter(col("end").isNotNull())
        .select(
            key,
            terms[col("end") - 1].alias("term"),
            (col("end") - run_start).alias("tf"),
        )
    )


def sum_term_occurrences(
    messages_df: DataFrame, block: str, weight_cols: list[str]
) -> DataFrame:
    """Sum each column in ``weight_cols`` over the occurrences of each ``term`` in one feature block."""

    def explode_and_sum(df: DataFrame, items: Column, output_col: str) -> DataFrame:
        sums = (F.sum(weight_col).alias(weight_col) for weight_col in weight_cols)
        return (
            df.select(explode(items).alias(output_col), *weight_cols)
            .groupBy(output_col)
            .agg(*sums)
        )

    if block == WORD:
        return explode_and_sum(_with_tokens(messages_df), _extract_terms(WORD), "term")
    # Character n-grams never span words, so they only need to be extracted once per distinct word.
    words_df = explode_and_sum(
        with_processed(messages_df), split("processed", " "), "processed"
    )
    return explode_and_sum(words_df, _extract_terms(CHAR), "term")


def find_frequent_terms(messages_df: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Return ``(term, est_count)`` for word terms with roughly ``1 / one_in`` or more of all N occurrences.

    Every term at or above that threshold is included, none below half of it is, and the count error is at
    most half of it. Each partition emits one fixed-size frequent-items sketch, so the long tail of
    rare terms is never shuffled. In units of N / one_in, the sketches overestimate a count by less than
    0.25 (their error is below 3.5 / capacity) and top-k truncation underestimates it by at most 0.25.
    """
    top_k, capacity = 8 * one_in, 32 * one_in
    sketches_df = materialize(
        _with_tokens(messages_df)
        .select(
            spark_partition_id().alias("task"),
            explode(_extract_terms(WORD)).alias("term"),
        )
        .groupBy("task")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k(term, {top_k}, {capacity})").alias("top"),
        )
    )
    total_count = sketches_df.select(F.sum("n")).first()[0] or 0
    return (
        sketches_df.select(inline("top"))
        .groupBy(col("item").alias("term"))
        .agg(F.sum("count").alias("est_count"))
        .filter(col("est_count") >= 0.75 * total_count / one_in)
    )


def find_out_of_vocabulary_terms(
    rated_df: DataFrame, model_terms_df: DataFrame, top_k: int = 100
) -> DataFrame:
    """Return the ``top_k`` out-of-vocabulary word terms, ranked by the number of fake senders that use them.

    Counting senders rather than messages prevents a single bulk campaign from dominating the ranking.
    """
    fake_sender = when(col("sender_verdict") == FAKE_SENDER, col("sender_key")).alias(
        "fake_sender"
    )
    message_terms_df = _with_tokens(
        rated_df.select("text", "arrived_at", fake_sender)
    ).select(
        "fake_sender",
        "arrived_at",
        explode(array_distinct(_extract_terms(WORD))).alias("term"),
    )
    vocabulary_df = model_terms_df.filter(col("block") == WORD).select("term")
    sort_cols = [desc("n_fake_senders"), "term"]
    return (
        lookup_join(
            message_terms_df, vocabulary_df, ["term"], "left_anti", ["arrived_at"]
        )
        .groupBy("term")
        .agg(
            count_distinct("fake_sender").alias("n_fake_senders"),
            count("fake_sender").alias("n_fake_messages"),
            count("*").alias("n_messages"),
            F.min("arrived_at").alias("first_seen"),
        )
        .filter(col("n_fake_messages") > 0)
        .orderBy(*sort_cols)
        .limit(top_k)
        .withColumn("term_rank", row_number().over(Window.orderBy(*sort_cols)))
        .select(
            "term",
            "term_rank",
            "n_fake_senders",
            "n_fake_messages",
            "n_messages",
            "first_seen",
        )
    )
