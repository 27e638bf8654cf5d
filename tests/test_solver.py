"""Tests for the large-training-set solver against Spark ML vectors and the exact optimum."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from luresift.model import packed, training
from luresift.model.solver import solver_for
from luresift.model.vocabulary import prepare_documents
from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED
from tests import brute_force, odd_rows

EXAMPLES = [(text, label) for _, text, label, _ in odd_rows.LABELLED if label in (0, 1)]


@pytest.fixture(autouse=True)
def every_set_is_large(monkeypatch):
    monkeypatch.setattr(training, "_LARGE_SET_ROWS", 0)
    monkeypatch.setattr(
        training.TrainingSet,
        "examples",
        lambda _: pytest.fail("Spark ML vectors were cached."),
    )


def build_training_set(spark, rows) -> training.TrainingSet:
    return training.build_training_sets(
        prepare_documents(create_local_df(spark, rows, LABELLED.schema)), [lit(True)]
    )[0]


def test_packed_rows_match_spark_ml_vectors_in_under_a_third_of_the_memory(spark):
    training_set = build_training_set(spark, odd_rows.LABELLED)
    rows = training_set.documents.select(
        "processed", "label", training_set.features.ml_vector()
    ).collect()
    blocks = list(
        packed.pack_blocks(
            training_set.features.index_loader()(), (row[:2] for row in rows)
        )
    )
    dense = np.array([[*row[2].toArray(), 1] for row in rows])
    idf = np.append(training_set.vocabulary["idf"], 1)
    weights = np.random.default_rng(0).normal(size=dense.shape[1])
    acc = np.zeros(len(weights))
    for matrix in map(packed.BlockMatrix, blocks):
        matrix.add_up(matrix.times(weights * idf), acc)
    assert acc * idf == pytest.approx(dense.T @ (dense @ weights), abs=1e-10)
    assert (
        sum(array.nbytes for block in blocks for array in block)
        < 12 * np.count_nonzero(dense) / 3
    )


def test_fit_matches_reference_for_each_regularisation_strength(spark, monkeypatch):
    monkeypatch.setattr(training, "_MIN_ROWS_PER_TASK", 80)
    c_values = (0.5, 8.0)
    for c, model in zip(
        c_values,
        build_training_set(spark, odd_rows.LABELLED).fit_each(c_values),
        strict=True,
    ):
        fitted, reference = brute_force.LogisticModel.from_rows(
            model.table().collect()
        ), brute_force.fit(EXAMPLES, c=c)
        assert (
            max(
                abs(fitted.probability(text) - reference.probability(text))
                for text, _ in EXAMPLES
            )
            < 1e-3
        )


def test_iteration_count_grows_slowly_with_row_count(spark):
    def count_iterations(n_rows: int) -> int:
        # Synthetic messages: one of 40 templates plus a random number, with some label noise.
        rng = random.Random(0)
        templates = [
            " ".join(f"w{rng.randrange(200)}" for _ in range(8)) for _ in range(40)
        ]
        labels = [(i + (rng.random() < 0.03)) % 2 for i in range(n_rows)]
        rows = [
            (i, f"{templates[i % 40]} {rng.randrange(999)}", label, None)
            for i, label in enumerate(labels)
        ]
        training_set = build_training_set(spark, rows)
        idf = training_set.vocabulary["idf"].to_numpy()
        with solver_for(
            training_set.documents,
            training_set.features,
            idf,
            training_set.class_sizes,
            tasks=2,
        ) as solver:
            solution = solver.minimise(training.DEFAULT_C, max_iterations=100)
        assert solution.converged
        return solution.iterations

    assert count_iterations(60_000) <= 1.5 * count_iterations(3000)


@pytest.mark.parametrize(
    ("scam_wordings", "wrong_share", "most"),
    [(100, 0.02, 12), (1, 0.0, 30), (100, 0.5, 30)],
)
def test_converges_quickly_on_balanced_imbalanced_and_random_labels(
    spark, scam_wordings, wrong_share, most
):
    # Synthetic messages: one of 200 templates plus a random number.
    rng = random.Random(0)
    templates = [
        " ".join(f"w{rng.randrange(500)}" for _ in range(8)) for _ in range(200)
    ]
    labels = [
        int((i % 200 < scam_wordings) != (rng.random() < wrong_share))
        for i in range(60_000)
    ]
    rows = [
        (i, f"{templates[i % 200]} {rng.randrange(999)}", label, None)
        for i, label in enumerate(labels)
    ]
    training_set = build_training_set(spark, rows)
    idf = training_set.vocabulary["idf"].to_numpy()
    with solver_for(
        training_set.documents,
        training_set.features,
        idf,
        training_set.class_sizes,
        tasks=2,
    ) as solver:
        solution = solver.minimise(training.DEFAULT_C, max_iterations=60)
    assert solution.converged
    assert solution.iterations <= most


def test_empty_vocabulary_gives_zero_intercept(spark):
    rows = [(1, "", 0, None), (2, "!", 1, None), (3, "?", 1, None)]
    assert build_training_set(spark, rows).fit().intercept == pytest.approx(0, abs=1e-6)


def test_warns_when_iteration_limit_is_reached(spark, caplog):
    build_training_set(spark, odd_rows.LABELLED).fit_each([2.0], max_iterations=2)
    assert "limit of 2 iterations" in caplog.text
