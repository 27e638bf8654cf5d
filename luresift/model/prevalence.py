"""Estimate scam prevalence in unlabelled traffic.

Calibrated probabilities assume the class prior of the corpus, while the prior in real traffic differs and changes
daily. Counting flagged messages or averaging probabilities is therefore biased towards the corpus prior. The
maximum likelihood estimate is not, provided each class has the same score distribution as in the corpus (Saerens,
Latinne and Decaestecker, "Adjusting the outputs of a classifier to new a priori probabilities", 2002).

Their EM algorithm would scan all messages on every iteration. Instead, this module builds a bounded-size histogram
per group in a single pass, then finds the unique maximum of the likelihood on it by bisection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    floor,
    lit,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
)

from luresift.model.calibration import CALIBRATED
from luresift.operators.joins import lookup_join

ADJUSTED_PROB_COLUMN = "adjusted_prob"

_N_BINS = 10_000
_BISECTION_STEPS = 40


def estimate(calibrated: DataFrame, corpus_prior: float, *group_cols: str) -> DataFrame:
    """Return ``n_messages``, ``mean_prob`` and the estimated ``scam_share`` with its ``std_error`` per group.

    ``corpus_prior``, between 0 and 1, is the fraction of scams in the rows used to fit ``calibrated_prob``.
    It counts as one pseudo-observation, so uninformative scores fall back to it and no estimate is exactly 0 or 1.
    The standard error covers only the sampling of the group's messages; the calibration is assumed to be exact.
    """
    bin_stats = struct(count("*").alias("n"), avg(CALIBRATED).alias("prob")).alias(
        "cell"
    )
    histograms = (
        calibrated.dropna(subset=CALIBRATED)
        .groupBy(*group_cols, floor(col(CALIBRATED) * _N_BINS))
        .agg(bin_stats)
        .groupBy(*group_cols)
        .agg(
            F.sum("cell.n").alias("n_messages"),
            (F.sum(col("cell.n") * col("cell.prob")) / F.sum("cell.n")).alias(
                "mean_prob"
            ),
            sort_array(collect_list("cell")).alias("cells"),
        )
    )

    def sum_gradients(prevalence: Column, power: int) -> Column:
        """Return the log-likelihood gradient for power 1, or the observed Fisher information for power 2."""

        def compute_gradient_term(prob: Column) -> Column:
            return (
                (_adjust_for_prevalence(prob, corpus_prior, prevalence) - prevalence)
                / (prevalence * (1 - prevalence))
            ) ** power

        prior_term = corpus_prior * compute_gradient_term(lit(1.0)) + (
            1 - corpus_prior
        ) * compute_gradient_term(lit(0.0))
        return aggregate(
            "cells",
            prior_term,
            lambda acc, hist_bin: acc
            + hist_bin["n"] * compute_gradient_term(hist_bin["prob"]),
        )

    def apply_bisection_step(prevalence: Column, step: Column) -> Column:
        return prevalence + signum(sum_gradients(prevalence, 1)) / F.pow(2, step)

    estimated_prevalence = aggregate(
        sequence(lit(2), lit(_BISECTION_STEPS)), lit(0.5), apply_bisection_step
    )
    std_error = 1 / sqrt(sum_gradients(col("scam_share"), 2))
    return (
        histograms.withColumn("scam_share", estimated_prevalence)
        .withColumn("std_error", std_error)
        .drop("cells")
    )


def with_adjusted_prob(
    calibrated: DataFrame, estimates: DataFrame, corpus_prior: float, *group_cols: str
) -> DataFrame:
    """Add ``adjusted_prob``, corrected for the group's prevalence from ``estimate``. The join is null-safe."""
    join_key = struct(*group_cols).alias("_group")
    prevalence = col("scam_share").alias("_share")
    joined = lookup_join(
        calibrated.select("*", join_key),
        estimates.select(join_key, prevalence),
        ["_group"],
    )
    adjusted = _adjust_for_prevalence(col(CALIBRATED), corpus_prior, col("_share"))
    return joined.withColumn(ADJUSTED_PROB_COLUMN, adjusted).drop("_group", "_share")


def _adjust_for_prevalence(
    prob: Column, corpus_prior: float, prevalence: Column
) -> Column:
    scam_weight = prevalence * prob / corpus_prior
    legitimate_weight = (1 - prevalence) * (1 - prob) / (1 - corpus_prior)
    return scam_weight / (scam_weight + legitimate_weight)
