"""Tests for review batch selection and reviewer consensus against NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from luresift.model.medoids import with_nearest_medoid
from luresift.operators import consensus, joins
from luresift.runtime import create_local_df
from luresift.sources.tables import INBOX, MODEL_TERMS, REVIEWS

QUEUE_SCHEMA = "sms_id BIGINT, queue_no BIGINT, vector STRUCT<feature_ids: ARRAY<BIGINT>, weights: ARRAY<DOUBLE>>"


def distances(vectors: np.ndarray, medoids) -> np.ndarray:
    return np.array(
        [np.linalg.norm(vectors - vectors[i], axis=1) for i in medoids]
    ).reshape(len(medoids), len(vectors))


def test_medoids_cover_queue_better_than_first_rows_or_random_sample(
    spark, uncoalesced
):
    rng = np.random.default_rng(0)
    templates = rng.random((40, 120)) * (rng.random((40, 120)) < 0.1)
    noise = 0.3 * rng.random((1500, 120)) * (rng.random((1500, 120)) < 0.03)
    vectors = templates[np.sort(rng.zipf(1.3, 1500) % 40)] + noise
    vectors = np.vstack([vectors, np.zeros((3, 120)), np.tile(vectors[-1], (700, 1))])
    rows = [
        (i, i + 1, (np.flatnonzero(row) * 2**33, row[row > 0]))
        for i, row in enumerate(vectors)
    ]
    queue_df = create_local_df(spark, rows, QUEUE_SCHEMA)
    actual = sorted(with_nearest_medoid(queue_df.repartition(5), 20).collect())

    def compute_cost(medoids) -> float:
        return np.mean(distances(vectors, medoids).min(axis=0) ** 2)

    medoids = [row.sms_id for row in actual if row.is_picked]
    assert len(np.unique(vectors[medoids], axis=0)) == len(medoids) == 20
    assert [row.distance for row in actual] == pytest.approx(
        distances(vectors, medoids).min(axis=0), abs=1e-7
    )
    nearest_medoids = [row.proxy_sms_id for row in actual]
    assert [row.distance for row in actual] == pytest.approx(
        np.linalg.norm(vectors - vectors[nearest_medoids], axis=1), abs=1e-7
    )
    assert actual[-1].distance == 0
    random_cost = np.mean(
        [compute_cost(rng.choice(1500, 20, replace=False)) for _ in range(10)]
    )
    assert compute_cost(medoids) < 0.6 * min(compute_cost(range(20)), random_cost)
    assert sorted(with_nearest_medoid(queue_df.coalesce(1), 20).collect()) == actual


@pytest.mark.parametrize(
    ("broadcast_bytes", "rounds"), [(joins.BROADCAST_BYTES, 8), (-1, 3)]
)
def test_consensus_weights_votes_by_reviewer_reliability(
    spark, uncoalesced, monkeypatch, broadcast_bytes, rounds
):
    """Skew both join keys: one reviewer labels every message, and one message is labelled by every reviewer."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    true_labels = rng.integers(2, size=600)
    accuracy = np.append([0.95, 0.95, 0.9, 0.5, 0.5, 0.5, 0.3], [0.8] * 400)
    pairs = {
        (message, reviewer)
        for message in range(600)
        for reviewer in [0, *rng.choice(7, 4).tolist()]
    }
    message, reviewer = np.array(
        sorted(pairs | {(0, reviewer) for reviewer in range(len(accuracy))})
    ).T
    label = np.where(
        rng.random(len(message)) < accuracy[reviewer],
        true_labels[message],
        1 - true_labels[message],
    )
    votes_df = create_local_df(
        spark,
        zip(message, reviewer, label, strict=True),
        "sms_id LONG, reviewer_id LONG, label INT",
    )
    message_rows, reviewer_rows = (
        sorted(df.collect()) for df in consensus.estimate_consensus(votes_df, rounds)
    )

    posterior = vote_share = np.bincount(message, label) / np.bincount(message)
    for _ in range(rounds):
        agreement = np.bincount(
            reviewer, np.where(label, posterior[message], 1 - posterior[message])
        )
        reliability = (1 + agreement) / (2 + np.bincount(reviewer))
        weight = np.log(reliability / (1 - reliability))
        posterior = 1 / (
            1 + np.exp(-np.bincount(message, (2 * label - 1) * weight[reviewer]))
        )
    assert [row.scam_belief for row in message_rows] == pytest.approx(posterior)
    assert [row.reliability for row in reviewer_rows] == pytest.approx(reliability)
    assert [row.n_votes for row in reviewer_rows] == np.bincount(reviewer).tolist()
    assert (
        np.mean((posterior > 0.5) == true_labels)
        > np.mean((vote_share > 0.5) == true_labels) + 0.05
    )
