"""Tests for models that share packed rows and data passes when fitted on large, overlapping training sets."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, when

from luresift.model import label_audit, solver, training
from luresift.model.vocabulary import prepare_documents, prune_rare_terms
from luresift.plans import training as queries
from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED, MODEL_TERMS
from tests import brute_force
from tests.support import write_rows


def generate_synthetic_rows() -> list[tuple]:
    """Generate messages with some label noise. Each block of 20 rows forms a fold with a fold-specific token."""
    rng = random.Random(0)
    words = [
        ["lunch", "home", "soon", "pay", "now"],
        ["prize", "otp", "इनाम", "pay", "now"],
    ]
    texts = [
        " ".join([*rng.choices(words[(i + (i % 17 == 0)) % 2], k=4), f"run{i // 20}"])
        for i in range(100)
    ]
    texts[3], texts[50] = None, "!"
    return [(i, text, i % 2, "English") for i, text in enumerate(texts)]


ROWS = generate_synthetic_rows()


def fit_excluding_folds(*folds: int) -> brute_force.LogisticModel:
    return brute_force.fit(
        [
            (text, label)
            for msg_id, text, label, _ in ROWS
            if msg_id // 20 + 1 not in folds
        ]
    )


def predict_out_of_fold() -> list[float]:
    fold_models = [fit_excluding_folds(fold) for fold in range(1, 6)]
    return [fold_models[msg_id // 20].probability(text) for msg_id, text, _, _ in ROWS]


@pytest.fixture(autouse=True)
def packings(monkeypatch) -> Mock:
    """Treat every training set as large and return a spy that records one call each time documents are packed."""
    solvers_spy = Mock(wraps=solver.solvers_for)
    monkeypatch.setattr(training, "_LARGE_SET_ROWS", 0)
    monkeypatch.setattr(training, "solvers_for", solvers_spy)
    monkeypatch.setattr(solver, "solvers_for", solvers_spy)
    return solvers_spy


@pytest.fixture
def tables(tmp_path) -> str:
    write_rows(LABELLED, ROWS, LABELLED.under(str(tmp_path)))
    return str(tmp_path)


def test_each_model_matches_reference_fit_on_its_training_subset(spark, monkeypatch):
    monkeypatch.setattr(training, "_MIN_ROWS_PER_TASK", 50)
    documents_df = prepare_documents(create_local_df(spark, ROWS, LABELLED.schema))
    msg_id = col("msg_id")
    models = training.fit_models(
        documents_df, [msg_id < 80, msg_id >= 40, when(msg_id >= 20, True)]
    )
    for model, reference in zip(
        models,
        [fit_excluding_folds(5), fit_excluding_folds(1, 2), fit_excluding_folds(1)],
        strict=True,
    ):
        fitted = brute_force.LogisticModel.from_rows(model.table().collect())
        assert fitted.idf == pytest.approx(reference.idf)
        assert (
            max(
                abs(fitted.probability(row[1]) - reference.probability(row[1]))
                for row in ROWS
            )
            < 1e-3
        )


def test_no_data_leakage_between_models_before_convergence(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_ITERATIONS", 2)

    def fit_coefficients(rows: list[tuple]) -> dict:
        documents_df = prepare_documents(create_local_df(spark, rows, LABELLED.schema))
        _, model = training.fit_models(documents_df, [lit(True), col("msg_id") < 80])
        return {(row.block, row.term): row.coef for row in model.table().collect()}

    modified_rows = [
        *ROWS[:80],
        *(
            (msg_id, f"prize lunch other{msg_id}", 1 - label, None)
            for msg_id, _, label, _ in ROWS[80:]
        ),
    ]
    assert fit_coefficients(modified_rows) == pytest.approx(
        fit_coefficients(ROWS), abs=1e-10
    )


@pytest.mark.parametrize("last_text", ["", "prize"])
def test_model_with_empty_vocabulary_has_zero_intercept(spark, last_text):
    rows = [
        (1, "", 0, None),
        (2, "!", 1, None),
        (3, "?", 1, None),
        (4, last_text, 1, None),
    ]
    documents_df = prepare_documents(create_local_df(spark, rows, LABELLED.schema))
    model, _ = training.fit_models(documents_df, [col("msg_id") < 4, lit(True)])
    assert (model.table().count(), model.intercept) == (1, pytest.approx(0, abs=1e-4))


def test_prunes_terms_too_rare_for_any_fold_vocabulary(spark):
    common = [
        ("word", "a", 9, 9),
        ("word", "b", 5, 7),
        ("word", "tie", 5, 0),
        ("word", "c", 0, 8),
        ("char", "d", 0, 1),
    ]
    rare = [("word", f"rare{i}", i % 5, 1) for i in range(200)]
    frequencies_df = create_local_df(
        spark, common + rare, "block STRING, term STRING, one BIGINT, other BIGINT"
    )
    assert sorted(
        prune_rare_terms(
            frequencies_df, ["one", "other"], {"word": 2, "char": 2}
        ).collect()
    ) == sorted(common)


def test_training_from_csv_packs_rows_once_for_all_six_models(spark, tables, packings):
    result = queries.train_from_corpus_csv(spark, tables).collect()
    assert packings.call_count == 1
    assert sorted(row[:4] for row in result) == ROWS
    reference = brute_force.fit(
        [(row.text, row.label) for row in result if row.split == "train"]
    )
    assert (
        max(abs(row.scam_prob - reference.probability(row.text)) for row in result)
        < 1e-3
    )


def test_label_audit_packs_rows_once(spark, packings):
    evidence = (
        label_audit.build_label_evidence(create_local_df(spark, ROWS, LABELLED.schema))
        .orderBy("msg_id")
        .collect()
    )
    assert packings.call_count == 1
    assert [row.scam_prob for row in evidence] == pytest.approx(
        predict_out_of_fold(), abs=1e-3
    )


def test_cross_validation_packs_rows_once(spark, tables, packings):
    fold_metrics = sorted(queries.cross_validate_f1(spark, tables).collect())
    assert packings.call_count == 1
    confusion_counts = Counter(
        (i // 20, 2 * ROWS[i][2] + (prob > 0.5))
        for i, prob in enumerate(predict_out_of_fold())
    )
    expected = [
        [confusion_counts[fold, cell] for cell in range(4)] for fold in range(5)
    ]
    assert [[row.tn, row.fp, row.fn, row.tp] for row in fold_metrics] == expected


def test_stacking_packs_rows_once_for_base_and_inner_models(spark, tables, packings):
    predictions = sorted(queries.stacked_boosted_model(spark, tables).collect())
    reference = fit_excluding_folds(5)
    assert packings.call_count == 1
    expected = [reference.probability(text) for _, text, _, _ in ROWS[80:]]
    assert [row.base_prob for row in predictions] == pytest.approx(expected, abs=1e-3)
