"""Measure how much of the inbox vocabulary the labelled messages cover, by exact or phonetic match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from luresift.functions.metrics import safe_divide
from luresift.functions.sounds import detect_script, tokenize_by_script, sound_key
from luresift.functions.text import clean
from luresift.operators.joins import lookup_join
from luresift.runtime import materialize

EXACT = "exact"
BY_SOUND = "by_sound"
UNKNOWN = "none"


def summarize_spellings(messages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row per ``word`` in either table, with its script, counts, ``sound_key`` and ``coverage``."""
    word = col("word")
    is_labelled = col("is_labelled")
    vocabulary = materialize(
        messages.select("text", lit(False).alias("is_labelled"))
        .union(labelled.select("text", lit(True)))
        .dropna(subset="text")
        .select(
            explode(tokenize_by_script(clean(col("text")))).alias("word"), is_labelled
        )
        .groupBy(word)
        .agg(
            count_if(~is_labelled).alias("n_inbox"),
            count_if(is_labelled).alias("n_labelled"),
        )
        .select(
            word,
            detect_script(word).alias("script"),
            "n_inbox",
            "n_labelled",
            sound_key(word).alias("sound_key"),
        )
    )
    is_known = col("n_labelled") > 0
    known_phonetic_keys = (
        vocabulary.filter(is_known)
        .select("sound_key", lit(True).alias("sounds_known"))
        .distinct()
    )
    coverage = (
        when(is_known, EXACT)
        .when(col("sounds_known"), BY_SOUND)
        .otherwise(UNKNOWN)
        .alias("coverage")
    )
    return lookup_join(
        vocabulary, known_phonetic_keys, ["sound_key"], "left", ["word"]
    ).select(*vocabulary.columns, coverage)


def compute_coverage_by_script(vocabulary: DataFrame) -> DataFrame:
    """Compute the per-script share of inbox tokens found in labelled messages, with and without phonetic matching."""

    def compute_share(*coverage_types: str) -> Column:
        return safe_divide(
            F.sum(when(col("coverage").isin(*coverage_types), col("n_inbox"))),
            F.sum("n_inbox"),
        )

    return vocabulary.groupBy("script").agg(
        F.sum("n_inbox").alias("n_occurrences"),
        compute_share(EXACT).alias("share_as_spelt"),
        compute_share(EXACT, BY_SOUND).alias("share_by_sound"),
    )
