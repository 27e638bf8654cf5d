"""Model inspection: top features, per-message term contributions and vocabulary coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from luresift.functions.language import detect_message_language
from luresift.functions.text import count_char_ngrams, count_word_ngrams
from luresift.model.scoring import Model
from luresift.operators.messages import transform_distinct_messages
from luresift.operators.terms import BLOCKS, CHAR, WORD
from luresift.operators.traffic import arrival_day

TOP_TERMS = 12


def get_top_features(model_terms: DataFrame, top_n: int = TOP_TERMS) -> DataFrame:
    """Return the ``top_n`` terms per side: highest coefficients for ``scam``, lowest for ``legitimate``."""
    terms = model_terms.filter(col("block").isin(*BLOCKS))

    def rank_terms(side: str, *sort_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.orderBy(*sort_cols)).alias("feature_rank")
        return (
            terms.orderBy(*sort_cols)
            .limit(top_n)
            .select(lit(side).alias("side"), rank, "block", "term", "coef")
        )

    top_features = rank_terms("scam", desc("coef"), "feature_id").union(
        rank_terms("legitimate", "coef", "feature_id")
    )
    return top_features.withColumn("strength", F.abs("coef"))


def contributions(
    messages: DataFrame, model: Model, top_n: int = TOP_TERMS
) -> DataFrame:
    """Return each message's ``top_n`` terms by absolute score contribution, with the direction of each."""
    return (
        model.with_contributions(messages, top_n)
        .select("sms_id", posexplode("contributions").alias("position", "entry"))
        .select("sms_id", (col("position") + 1).alias("term_rank"), "entry.*")
        .withColumn(
            "direction", when(col("contribution") > 0, "scam").otherwise("legitimate")
        )
    )


def coverage(inbox: DataFrame, model: Model) -> DataFrame:
    """Compute the fraction of term occurrences in the model's vocabulary, per day, language and block.

    ``n_blind`` counts messages with no in-vocabulary terms. Declining coverage means the model needs retraining.
    """
    processed = col("processed")
    derived_cols = {
        "language": detect_message_language(col("text")),
        "total": struct(
            count_word_ngrams(processed).alias(WORD),
            count_char_ngrams(processed).alias(CHAR),
        ),
    }
    block_metrics = (
        struct(
            lit(block).alias("block"),
            count("*").alias("n_messages"),
            F.sum(f"total.{block}").alias("n_terms"),
            F.sum(f"known.{block}").alias("n_known"),
            try_divide(F.sum(f"known.{block}"), F.sum(f"total.{block}")).alias(
                "coverage"
            ),
            count_if(col(f"known.{block}") == 0).alias("n_blind"),
        )
        for block in BLOCKS
    )
    return (
        transform_distinct_messages(
            inbox,
            lambda messages: model.with_known_counts(messages).withColumns(
                derived_cols
            ),
        )
        .groupBy(arrival_day(), "language")
        .agg(array(*block_metrics).alias("blocks"))
        .select("arrival_day", "language", inline("blocks"))
    )
