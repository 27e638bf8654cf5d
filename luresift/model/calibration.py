"""Probability calibration for model scores.

Class weights and regularization both bias the logistic model's output, so a score of 0.7 does not mean that
70% of such messages are scams. Isotonic regression on held-out scores corrects this while preserving
their order (Zadrozny and Elkan, KDD 2002).
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, least, lit

RAW, CALIBRATED = "raw_prob", "calibrated_prob"

_RELIABILITY_BINS = 10


def fit_calibration(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression on ``label`` that maps ``raw_prob`` to ``calibrated_prob``.

    The model interpolates linearly between observed scores and is constant outside their range. Each task pools
    one score range, and only the remaining steps, far fewer than the input rows, are collected for the final pass.
    """
    # Equal scores land in the same range partition, so aggregate before the shuffle to avoid skew from mass mailings.
    score_stats = predictions.groupBy(RAW).agg(
        avg("label").alias("label"), count("*").alias("n_rows")
    )
    return IsotonicRegression(
        featuresCol=RAW, predictionCol=CALIBRATED, weightCol="n_rows"
    ).fit(score_stats)


def compute_brier_scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the Brier scores of the raw and calibrated probabilities over the labeled rows."""
    before, after = (avg((col(name) - col("label")) ** 2) for name in (RAW, CALIBRATED))
    return predictions.agg(
        count("label").alias("n_reviewed"),
        before.alias("brier_before"),
        after.alias("brier_after"),
    )


def reliability(predictions: DataFrame) -> DataFrame:
    """Return the mean prediction and observed scam rate per equal-width bin, for raw and calibrated probabilities."""
    bin_start = (
        least(floor(col("value") * _RELIABILITY_BINS), lit(_RELIABILITY_BINS - 1))
        / _RELIABILITY_BINS
    )
    return (
        predictions.dropna(subset="label")
        .unpivot("label", [RAW, CALIBRATED], "probability", "value")
        .groupBy("probability", bin_start.alias("from_prob"))
        .agg(
            count("*").alias("n_messages"),
            avg("value").alias("mean_prob"),
            avg("label").alias("scam_share"),
        )
    )
