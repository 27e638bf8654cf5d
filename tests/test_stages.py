"""Tests for fitting the Spark ML estimator with multiple param maps."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from luresift.model import training
from luresift.model.stages import ScamClassifier, TextCleaner
from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED
from tests import brute_force, odd_rows


def test_fit_multiple_counts_terms_once_for_all_vocabulary_sizes(spark, monkeypatch):
    monkeypatch.setattr(
        training, "fit_vocabularies", Mock(wraps=training.fit_vocabularies)
    )
    cleaned_df = TextCleaner().transform(
        create_local_df(spark, odd_rows.LABELLED, LABELLED.schema)
    )
    classifier = ScamClassifier()
    vocab_limits = [{"word": 15, "char": 200}, {"word": 40, "char": 70}]
    param_maps = [
        {
            classifier.maxWordTerms: limits["word"],
            classifier.maxCharTerms: limits["char"],
        }
        for limits in vocab_limits
    ]
    models = dict(classifier.fitMultiple(cleaned_df, param_maps))
    assert training.fit_vocabularies.call_count == 1
    texts = [text for _, text, label, _ in odd_rows.LABELLED if label in (0, 1)]
    for i, limits in enumerate(vocab_limits):
        fitted = brute_force.LogisticModel.from_rows(models[i].model.table().collect())
        assert fitted.idf == pytest.approx(brute_force.fit_idf(texts, limits))
        assert models[i].getOrDefault("maxWordTerms") == limits["word"]
