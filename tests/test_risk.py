"""Tests for conformal triage and prevalence estimation on scores with known labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from luresift.errors import JobError
from luresift.jobs import risk
from luresift.model import prevalence
from luresift.model.triage import Triage, summarize_triage
from luresift.plans.training import daily_scam_prevalence
from luresift.runtime import create_local_df
from luresift.sources.tables import INBOX, LABELLED, MODEL_TERMS
from tests import odd_rows
from tests.support import published

CORPUS_PREVALENCE = 0.4
SCORED_SCHEMA = "language STRING, label INT, scam_prob DOUBLE"


def sample_scores(
    rng: np.random.Generator, n_rows: int, scam_share: float, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample labels and probabilities from two Gaussian classes ``gap`` apart, calibrated to the corpus prevalence."""
    labels = (rng.random(n_rows) < scam_share).astype(int)
    odds = (
        np.exp(gap * rng.normal(gap * (labels - 0.5)))
        * CORPUS_PREVALENCE
        / (1 - CORPUS_PREVALENCE)
    )
    return labels, odds / (1 + odds)


def estimate_prevalence_em(probs: np.ndarray, corpus_share: float) -> float:
    """Estimate scam prevalence by expectation maximisation over the individual scores."""
    share = corpus_share
    for _ in range(2000):
        scam_weights = share * probs / corpus_share
        legit_weights = (1 - share) * (1 - probs) / (1 - corpus_share)
        share = (
            np.sum(scam_weights / (scam_weights + legit_weights)) + corpus_share
        ) / (len(probs) + 1)
    return share


def test_triage_meets_target_error_rates_per_language_regardless_of_model_quality(
    spark,
):
    rng = np.random.default_rng(0)

    def create_scored_df():
        tables = []
        for language, gap, exponent in [
            ("fair", 2, 1),
            ("alarmed", 2, 0.2),
            ("blind", 0.3, 3),
        ]:
            labels, probs = sample_scores(rng, 30_000, CORPUS_PREVALENCE, gap)
            tables.append(
                pa.table(
                    {
                        "language": [language] * len(labels),
                        "label": labels,
                        "scam_prob": probs**exponent,
                    }
                )
            )
        return spark.createDataFrame(pa.concat_tables(tables))

    triage = Triage.fit(create_scored_df(), false_alarm_rate=0.02, miss_rate=0.1)
    summary = {
        row.language: row
        for row in summarize_triage(
            create_scored_df().withColumn("action", triage.action())
        ).collect()
    }
    assert [row.false_alarm_rate for row in summary.values()] == pytest.approx(
        [0.02] * 3, abs=0.005
    )
    assert [row.miss_rate for row in summary.values()] == pytest.approx(
        [0.1] * 3, abs=0.012
    )
    assert summary["blind"].n_review > 2 * summary["fair"].n_review


def test_triage_handles_tied_scores_and_insufficient_calibration_data(spark):
    rows = [
        *[("ample", 0, 0.2)] * 99,
        *[("ample", 1, 0.7)] * 19,
        *[("scarce", 0, 0.2)] * 98,
    ]
    rows += [
        *[("scarce", 1, 0.7)] * 18,
        ("scarce", None, 0.5),
        ("scarce", 2, 0.5),
        (None, 1, 0.5),
        ("ample", 0, None),
    ]
    triage = Triage.fit(create_local_df(spark, rows, SCORED_SCHEMA))
    assert triage.as_table(spark).collect() == [("ample", 0.2, 0.7)]
    expected = [
        ("ample", 0.2, "pass"),
        ("ample", 0.5, "review"),
        ("ample", 0.7, "block"),
        ("ample", None, "review"),
    ]
    expected += [
        ("scarce", 0.0, "review"),
        ("scarce", 1.0, "review"),
        ("other", 1.0, "review"),
        (None, 1.0, "review"),
    ]
    input_df = create_local_df(
        spark, (row[:2] for row in expected), "language STRING, scam_prob DOUBLE"
    )
    assert input_df.withColumn("action", triage.action()).collect() == expected
    with pytest.raises(JobError, match="between 0 and 1"):
        Triage.fit(create_local_df(spark, rows, SCORED_SCHEMA), miss_rate=1)


def test_prevalence_estimates_match_em_reference_and_true_prevalence(spark):
    rng = np.random.default_rng(1)
    true_shares = {"calm": 0.03, "usual": CORPUS_PREVALENCE, None: 0.85}
    daily_samples = {
        day: sample_scores(rng, 8000, share, gap=2)
        for day, share in true_shares.items()
    }
    daily_samples |= {
        "blind": ([0, 1], [CORPUS_PREVALENCE] * 2),
        "certain": ([0] * 9, [0.0] * 9),
    }
    rows = (
        (day, *sample)
        for day, columns in daily_samples.items()
        for sample in zip(*columns, strict=True)
    )
    calibrated_df = create_local_df(
        spark, rows, "day STRING, label INT, calibrated_prob DOUBLE"
    )
    prevalence_df = prevalence.estimate(calibrated_df, CORPUS_PREVALENCE, "day")
    actual = {row.day: row for row in prevalence_df.collect()}
    expected = {
        day: estimate_prevalence_em(np.array(probs), CORPUS_PREVALENCE)
        for day, (_, probs) in daily_samples.items()
    }
    assert {day: row.scam_share for day, row in actual.items()} == pytest.approx(
        expected, abs=1e-6
    )
    for day, share in true_shares.items():
        assert abs(actual[day].scam_share - share) < 3 * actual[day].std_error < 0.03
    assert actual["calm"].mean_prob > 5 * true_shares["calm"]

    adjusted_pdf = (
        prevalence.with_adjusted_prob(
            calibrated_df, prevalence_df, CORPUS_PREVALENCE, "day"
        )
        .toArrow()
        .to_pandas()
    )
    assert len(adjusted_pdf) == sum(len(labels) for labels, _ in daily_samples.values())
    calm_pdf = adjusted_pdf[adjusted_pdf.day == "calm"]
    assert (
        np.mean((calm_pdf.adjusted_prob - calm_pdf.label) ** 2)
        < np.mean((calm_pdf.calibrated_prob - calm_pdf.label) ** 2) / 3
    )


def test_prevalence_job_scores_each_non_blank_message_once(
    spark, odd_dir, empty_dir, tmp_path
):
    input_paths = (table.under(odd_dir) for table in (INBOX, LABELLED, MODEL_TERMS))
    estimates = risk.estimate_prevalence(spark, *input_paths, str(tmp_path)).collect()
    scores = published(spark, tmp_path / "scores")
    non_blank_ids = {
        row[0] for row in odd_rows.INBOX if row[3] not in odd_rows.BLANK_TEXTS
    }
    assert sorted(row.sms_id for row in scores) == sorted(non_blank_ids)
    corpus_share = np.mean(
        [label for _, _, label, _ in odd_rows.LABELLED if label in (0, 1)]
    )
    for estimate in estimates:
        probs = np.array(
            [
                row.calibrated_prob
                for row in scores
                if row.arrival_day == estimate.arrival_day
            ]
        )
        assert (estimate.n_messages, estimate.scam_share) == (
            len(probs),
            pytest.approx(estimate_prevalence_em(probs, corpus_share)),
        )
    assert daily_scam_prevalence(spark, empty_dir).isEmpty()
