"""Compute confidence intervals for two models' metrics and their difference.

A Poisson bootstrap gives each row a Poisson(1) weight (Chamandy et al., "Estimating uncertainty
for massive data streams", 2012). The metrics depend only on the row count for each label and pair of
predictions, and the sum of ``n`` such weights is Poisson(``n``). Rows are therefore aggregated once into an
eight-cell contingency table per group, making the resampling cost independent of the row count. Both models use
the same resamples, so the interval for their difference is much tighter than their individual intervals suggest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, count, count_if, inline

from luresift.operators.splits import SEED

GAP = "gap"
METRICS = ("accuracy", "scam_precision", "scam_recall", "f1")
RESAMPLES = 20_000

_INTERVALS_SCHEMA = "ARRAY<STRUCT<model_name: STRING, metric: STRING, estimate: DOUBLE, ci_low: DOUBLE, ci_high: DOUBLE>>"


def bootstrap_paired_intervals(
    predictions: DataFrame,
    group_col: str,
    first_col: str,
    second_col: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each metric's ``estimate``, ``ci_low`` and ``ci_high`` for two prediction columns and their ``gap``.

    The gap is the second model's metric minus the first's. Results are grouped by ``group_col``, which must not
    contain nulls because null marks the overall rollup. The intervals are deterministic given ``cells``, which
    holds a group's row counts indexed by ``4 * label + 2 * first_col + second_col``.
    """
    cell_index = 4 * col("label") + 2 * col(first_col) + col(second_col)
    cell_counts = array(*(count_if(cell_index == i) for i in range(8))).alias("cells")

    @arrow_udf(_INTERVALS_SCHEMA)
    def compute_group_intervals(group_counts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_intervals(counts, (first_col, second_col, GAP), confidence)
                for counts in group_counts.to_pylist()
            ]
        )

    groups = predictions.rollup(group_col).agg(count("*").alias("n_rows"), cell_counts)
    intervals = groups.withColumn("intervals", compute_group_intervals("cells")).select(
        "*", inline("intervals")
    )
    return intervals.select(
        group_col,
        "model_name",
        "metric",
        "n_rows",
        "cells",
        "estimate",
        "ci_low",
        "ci_high",
    )


def _compute_intervals(
    cell_counts: list[int], model_names: tuple[str, ...], confidence: float
) -> list[dict]:
    resampled = np.random.default_rng([SEED, *cell_counts]).poisson(
        cell_counts, (RESAMPLES, len(cell_counts))
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    low, high = np.quantile(
        _compute_metrics(resampled), quantiles, axis=-1, method="inverted_cdf"
    )
    stats = {
        "estimate": _compute_metrics(np.array([cell_counts]))[..., 0],
        "ci_low": low,
        "ci_high": high,
    }
    return [
        {"model_name": model_names[model_idx], "metric": METRICS[metric_idx]}
        | {name: values[model_idx, metric_idx] for name, values in stats.items()}
        for model_idx, metric_idx in np.ndindex(low.shape)
    ]


def _compute_metrics(cell_counts: np.ndarray) -> np.ndarray:
    """Compute a ``[model, metric, sample]`` array from ``[sample, cell]`` counts. A zero denominator yields 0."""

    def compute_model_metrics(confusion: np.ndarray) -> np.ndarray:
        tn, fp, fn, tp = confusion.reshape(-1, 4).T
        denominators = [tn + fp + fn + tp, tp + fp, tp + fn, 2 * tp + fp + fn]
        return np.array([tn + tp, tp, tp, 2 * tp]) / np.maximum(denominators, 1)

    contingency = cell_counts.reshape(-1, 2, 2, 2)
    first = compute_model_metrics(contingency.sum(axis=3))
    second = compute_model_metrics(contingency.sum(axis=2))
    return np.array([first, second, second - first])
