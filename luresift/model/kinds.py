"""Classify scams by kind, bootstrapping from a few seed words (Yarowsky, 1995).

A scam whose seed words match exactly one pretext is a training example for it. Unigrams and bigrams that occur
almost exclusively in those examples become indicator terms for that pretext. These terms disambiguate scams with
conflicting seed words, and classify scams whose seed words are missing, misspelt or obfuscated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    regexp_extract_all,
    size,
    struct,
)

from luresift.functions.patterns import DIGIT
from luresift.functions.scam_kinds import OTHER, PRETEXTS, match_scam_kinds, wording
from luresift.functions.text import clean, extract_word_ngrams
from luresift.operators.joins import lookup_join
from luresift.runtime import materialize

# An indicator term must occur in _MIN_EXAMPLES examples of its pretext. These must make up _MIN_PURITY of the examples
# and _MIN_SHARE of all scams containing it, so that chance overlap does not classify a text with no seed words.
_MIN_EXAMPLES = 3
_MIN_PURITY, _MIN_SHARE = 0.9, 0.5

# Minimum number of indicator terms needed to classify a scam with no seed words.
_MIN_TERMS = 3


def with_scam_kinds(scams: DataFrame) -> DataFrame:
    """Add ``kind`` and ``mentions`` (that kind plus all kinds matched by seed words) to each distinct scam.

    A scam with no pretext falls back to ``otp`` if it asks for a code, and to ``other`` otherwise.
    """
    text = col("wording")
    pretexts = col("pretexts")
    words = regexp_extract_all(clean(text), lit(f"(?<![^ ])[^ {DIGIT}]++(?![^ ])"), 0)
    seeded_scams = materialize(
        scams.withColumn("wording", wording(col("text")))
        .withColumns({"seeded": match_scam_kinds(text), "words": words})
        .withColumn("pretexts", array_intersect("seeded", lit(PRETEXTS)))
        .drop("text", "wording")
    )
    terms = seeded_scams.select(
        "sms_id",
        pretexts,
        explode(array_distinct(extract_word_ngrams(col("words")))).alias("term"),
    )
    is_eligible = array_contains(pretexts, col("kind")) | (size(pretexts) == 0) & (
        col("n") >= _MIN_TERMS
    )
    inferred_kinds = (
        lookup_join(
            terms.filter(size(pretexts) != 1),
            compute_term_log_odds(terms),
            ["term"],
            row_id=["sms_id"],
        )
        .groupBy("sms_id", pretexts, "kind")
        .agg(F.sum("weight").alias("evidence"), count("*").alias("n"))
        .filter(is_eligible)
        .groupBy("sms_id")
        .agg(F.max(struct(F.round("evidence", 9), "kind"))["kind"].alias("kind"))
    )
    return (
        seeded_scams.join(inferred_kinds, "sms_id", "left")
        .withColumn("kind", coalesce("kind", get("seeded", 0), lit(OTHER)))
        .withColumn("mentions", array_union(array("kind"), "seeded"))
        .drop("seeded", "words", "pretexts")
    )


def compute_term_log_odds(terms: DataFrame) -> DataFrame:
    """Compute smoothed log-odds as ``(term, kind, weight)`` from each scam's distinct terms and ``pretexts``."""
    kind_counts = (
        struct(
            count_if(col("pretexts") == lit([kind])).alias("n"), lit(kind).alias("kind")
        )
        for kind in PRETEXTS
    )
    term_counts = terms.groupBy("term").agg(
        greatest(*kind_counts).alias("best"),
        count_if(size("pretexts") == 1).alias("n_examples"),
        count("*").alias("n_scams"),
    )
    n_best = col("best.n")
    n_examples = col("n_examples")
    min_support = greatest(
        lit(_MIN_EXAMPLES), _MIN_PURITY * n_examples, _MIN_SHARE * col("n_scams")
    )
    weight = log((n_best + 1) / (n_examples - n_best + 1)).alias("weight")
    return term_counts.filter(n_best >= min_support).select("term", "best.kind", weight)
