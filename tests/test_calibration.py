"""Tests for calibration against a reference pool-adjacent-violators (PAVA) fit, and for its Spark ML stages."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from luresift.jobs import calibration
from luresift.model.calibration import fit_calibration
from luresift.model.stages import ScamClassifier, TextCleaner
from luresift.runtime import create_local_df
from luresift.sources.tables import INBOX, LABELLED, REVIEWS
from tests import brute_force, odd_rows
from tests.support import published


def isotonic_predict(scores, labels, eval_scores) -> np.ndarray:
    """Fit an isotonic regression of ``labels`` on ``scores`` and return its predictions for ``eval_scores``."""
    labels_by_score, blocks = defaultdict(list), []
    for score, label in zip(scores, labels, strict=True):
        labels_by_score[score].append(label)
    for score in sorted(labels_by_score):
        blocks.append(
            np.array([sum(labels_by_score[score]), len(labels_by_score[score]), 1])
        )
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks[-2:] = [blocks[-2] + blocks[-1]]
    n_scams, n_rows, n_scores = np.array(blocks).T
    return np.interp(
        eval_scores, sorted(labels_by_score), np.repeat(n_scams / n_rows, n_scores)
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_fit_is_exact_with_tied_scores_for_any_partition_count(spark, partitions):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores = np.append(rng.uniform(0.1, 0.9, 4000).round(3), [0.5] * 2000)
    labels = (rng.random(len(scores)) < scores**2).astype(int)
    model = fit_calibration(
        create_local_df(
            session, zip(scores, labels, strict=True), "raw_prob DOUBLE, label INT"
        )
    )
    eval_scores = np.append(np.linspace(0, 1, 777), scores[:200])
    actual = model.transform(
        create_local_df(session, zip(eval_scores), "raw_prob DOUBLE")
    ).toArrow()["calibrated_prob"]
    assert actual.to_numpy() == pytest.approx(
        isotonic_predict(scores, labels, eval_scores), abs=1e-12
    )


def test_jobs_share_saved_model_and_report_metrics_on_reviewed_messages(
    spark, odd_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    output_dir = str(tmp_path)
    labelled = calibration.calibrate(
        spark, LABELLED.under(odd_dir), model_path, output_dir
    ).collect()
    inbox = calibration.score(
        spark, INBOX.under(odd_dir), REVIEWS.under(odd_dir), model_path, output_dir
    ).collect()

    _, labels, scores, calibrated_probs, _ = zip(*labelled, strict=True)
    assert np.mean(calibrated_probs) == pytest.approx(np.mean(labels))
    for rows in (labelled, inbox):
        expected = isotonic_predict(scores, labels, [row.raw_prob for row in rows])
        assert [row.calibrated_prob for row in rows] == pytest.approx(expected)
        assert all(
            row.risk_band == ["Low", "Medium", "High"][(row[3] > 0.4) + (row[3] > 0.7)]
            for row in rows
        )

    reference_model = brute_force.fit(
        [(text, label) for _, text, label, _ in odd_rows.LABELLED if label in (0, 1)]
    )
    texts = {
        row[0]: row[3] for row in odd_rows.INBOX if row[3] not in odd_rows.BLANK_TEXTS
    }
    expected_probs = {
        sms_id: reference_model.probability(text) for sms_id, text in texts.items()
    }
    assert {row.sms_id: row.raw_prob for row in inbox} == pytest.approx(
        expected_probs, abs=0.005
    )

    sorted_reviews = sorted(odd_rows.REVIEWS, key=lambda review: (review[4], review[0]))
    latest_labels = {
        sms_id: label
        for _, sms_id, _, label, _ in sorted_reviews
        if label in (0, 1) and sms_id in texts
    }
    reviewed = [row for row in inbox if row.label is not None]
    assert {row.sms_id: row.label for row in reviewed} == latest_labels
    brier_scores = [
        np.mean([(row[name] - row.label) ** 2 for row in reviewed])
        for name in ("raw_prob", "calibrated_prob")
    ]
    assert list(*published(spark, tmp_path / "brier")) == pytest.approx(
        [len(latest_labels), *brier_scores]
    )
    assert sum(
        row.n_messages for row in published(spark, tmp_path / "reliability")
    ) == 2 * len(latest_labels)


def test_reloaded_unfitted_pipeline_preserves_params_and_unrelated_columns(
    spark, tmp_path
):
    examples = [
        *((text, 1) for text in odd_rows.SCAM_TEXTS),
        *((text, 0) for text in [*odd_rows.LEGIT_TEXTS, None]),
    ]
    rows = [
        (text, label, "mine", "mine")
        for text, label in [*examples, ("unlabelled", None)]
    ]
    df = create_local_df(
        spark, rows, "body STRING, y DOUBLE, processed STRING, pred STRING"
    )
    column_params = {"inputCol": "plain", "labelCol": "y", "probabilityCol": "p"}
    classifier = ScamClassifier(c=8, maxWordTerms=40, maxCharTerms=90, **column_params)
    Pipeline(stages=[TextCleaner(inputCol="body", outputCol="plain"), classifier]).save(
        str(tmp_path / "recipe")
    )
    scored = Pipeline.load(str(tmp_path / "recipe")).fit(df).transform(df).collect()
    reference_model = brute_force.fit(examples, c=8, limits={"word": 40, "char": 90})
    assert [row.p for row in scored] == pytest.approx(
        [reference_model.probability(row.body) for row in scored], abs=0.005
    )
    assert {(row.processed, row.pred) for row in scored} == {("mine", "mine")}
