"""Tests for confidence intervals against a reference Poisson bootstrap with per-row weights."""

from __future__ import annotations

import numpy as np
import pytest

from luresift.operators.bootstrap import bootstrap_paired_intervals
from luresift.runtime import create_local_df


def compute_weighted_metric(
    weights: np.ndarray, label: np.ndarray, pred: np.ndarray, metric: str
) -> np.ndarray:
    numerator, denominator = {
        "accuracy": (label == pred, np.ones(len(label))),
        "scam_precision": (label * pred, pred),
        "scam_recall": (label * pred, label),
        "f1": (2 * label * pred, label + pred),
    }[metric]
    return weights @ numerator / np.maximum(weights @ denominator, 1)


def test_intervals_match_reference_bootstrap_regardless_of_partitioning(
    spark, uncoalesced
):
    rng = np.random.default_rng(0)
    group = np.array(["large"] * 400 + ["small"] * 25 + ["single"])
    label = rng.integers(2, size=len(group))
    old_pred = np.where(rng.random(len(group)) < 0.8, label, 1 - label)
    new_pred = np.where(rng.random(len(group)) < 0.2, label, old_pred)
    predictions = zip(group.tolist(), label, old_pred, new_pred, strict=True)
    df = create_local_df(spark, predictions, "kind STRING, label INT, old INT, new INT")
    intervals = {
        row[:3]: row
        for row in bootstrap_paired_intervals(
            df.repartition(7), "kind", "old", "new"
        ).collect()
    }
    assert intervals == {
        row[:3]: row
        for row in bootstrap_paired_intervals(
            df.coalesce(1), "kind", "old", "new"
        ).collect()
    }
    assert len(intervals) == 4 * 3 * 4

    weights = np.vstack([np.ones(len(group)), rng.poisson(1, (10_000, len(group)))])
    for (kind, model, metric), row in intervals.items():
        mask = (group == kind) | (kind is None)
        old_metric, new_metric = (
            compute_weighted_metric(weights[:, mask], label[mask], pred[mask], metric)
            for pred in (old_pred, new_pred)
        )
        estimate, *resampled = {
            "old": old_metric,
            "new": new_metric,
            "gap": new_metric - old_metric,
        }[model]
        assert (
            row.cells
            == np.bincount(
                (4 * label + 2 * old_pred + new_pred)[mask], minlength=8
            ).tolist()
        )
        assert (row.n_rows, row.estimate) == (mask.sum(), pytest.approx(estimate))
        bounds = np.quantile(
            resampled, [0.015, 0.035, 0.965, 0.985]
        ) + 1e-12 * np.array([-1, 1, -1, 1])
        assert bounds[0] <= row.ci_low <= bounds[1]
        assert bounds[2] <= row.ci_high <= bounds[3]

    # The per-model intervals overlap, but the paired difference shows that the new model is better.
    assert intervals[None, "old", "f1"].ci_high > intervals[None, "new", "f1"].ci_low
    assert intervals[None, "gap", "f1"].ci_low > 0
