"""Cluster labelled messages into families of near-duplicates written from the same template.

Training on one member of a family effectively exposes the model to the rest. Test rows that share a family
with a training row are therefore data leakage, and inflate the metrics relative to performance on new scams.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    sort_array,
    split,
    when,
)

from luresift.functions.common import with_pushdown_barrier
from luresift.functions.metrics import safe_divide
from luresift.functions.patterns import DIGIT
from luresift.operators.joins import lookup_join
from luresift.operators.messages import with_processed
from luresift.operators.set_similarity import cluster_similar_sets
from luresift.operators.splits import TEST, TRAIN
from luresift.runtime import materialize

MIN_SIMILARITY = Fraction(7, 10)


def wording(processed: Column) -> Column:
    """Join a cleaned text's distinct words in code point order, excluding amounts and other words with digits."""
    words = F.filter(
        array_distinct(split(processed, " ")),
        lambda word: (word != "") & ~word.rlike(DIGIT),
    )
    return array_join(sort_array(words), " ")


def split_wording(wording_col: Column) -> Column:
    """Split a ``wording`` into an array of words."""
    return array_remove(split(wording_col, " "), "")


def cluster_wordings(df: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return ``(wording, family)`` for each distinct wording in ``df``. Family ids are arbitrary."""
    # Checkpoint to keep the generated ids stable.
    wordings = materialize(
        df.select("wording")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    word_sets = wordings.select(
        "node", with_pushdown_barrier(split_wording(col("wording"))).alias("items")
    )
    clustered = wordings.join(
        cluster_similar_sets(word_sets, min_similarity), "node", "left"
    )
    return clustered.select("wording", coalesce("component", "node").alias("family"))


def with_family_id(
    labelled: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Replace each row's text with its numeric ``family`` id; see ``with_family_leakage``."""
    with_wording = with_processed(labelled).withColumn(
        "wording", with_pushdown_barrier(wording(col("processed")))
    )
    # Fall back to msg_id for empty wordings. It cannot collide, because real wordings contain no digits.
    join_key = when(col("wording") != "", col("wording")).otherwise(
        col("msg_id").cast("string")
    )
    keyed = materialize(
        with_wording.withColumn("wording", join_key).drop("text", "processed")
    )
    return materialize(
        lookup_join(
            keyed,
            cluster_wordings(keyed, min_similarity),
            ["wording"],
            row_id=["msg_id"],
        ).drop("wording")
    )


def with_family_leakage(
    dataset: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Assign each ``(msg_id, text, label, split)`` row a family and flag train-test leakage in ``leaked``.

    Rows are linked if the Jaccard similarity of their wordings is at least ``min_similarity``. A family is
    a connected component of linked rows, identified by its lowest ``msg_id``. A row with an empty wording
    forms a singleton family.
    """
    members = with_family_id(
        dataset.select("msg_id", "text", "label", "split"), min_similarity
    )
    family_stats = members.groupBy("family").agg(
        F.min("msg_id").alias("family_id"),
        count("*").alias("family_size"),
        count_if(col("label") == 1).alias("family_scams"),
        bool_or(col("split") == TRAIN).alias("in_training"),
    )
    is_leaked = ((col("split") == TEST) & col("in_training")).alias("leaked")
    enriched = lookup_join(members, family_stats, ["family"], row_id=["msg_id"])
    return enriched.select(
        "msg_id",
        "label",
        "family_id",
        "family_size",
        "family_scams",
        "split",
        is_leaked,
    )


def leakage(families: DataFrame) -> DataFrame:
    """Return a one-row summary with counts of families, test rows and leaked test rows, and the leakage rate."""
    return families.agg(
        count_if(col("msg_id") == col("family_id")).alias("n_families"),
        count_if(col("split") == TEST).alias("n_test"),
        count_if("leaked").alias("n_leaked"),
    ).withColumn("leaked_share", safe_divide(col("n_leaked"), col("n_test")))
