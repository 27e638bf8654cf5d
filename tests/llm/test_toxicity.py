"""Tests for the toxicity model's held-out accuracy and agreement with a reference model. The insults are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from luresift.llm import queries, toxicity
from luresift.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    BOILERPLATE,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

INSULTS = ["grumk", "snarv", "blörp", "yekk"]


def insert_phrases(rng: random.Random, text: str, phrases: list[str]) -> str:
    words = text.split(" ")
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(phrases))
    return " ".join(words)


def example(rng: random.Random, label: int) -> tuple[str, int]:
    """Generate a (text, label) pair. Both classes use "get" and "lost", but only toxic texts use them in that order."""
    phrases = [["lost get"], rng.choice([INSULTS, ["get lost"]])][label]
    text = generate_text(rng, rng.randrange(10, 200))
    return (
        insert_phrases(rng, text, phrases) if label or rng.random() < 0.5 else text
    ), label


def fit(spark, examples, **options) -> toxicity.ToxicityModel:
    docs = documents(spark, ((i, text) for i, (text, _) in enumerate(examples)))
    labels = create_local_df(
        spark,
        ((i, label) for i, (_, label) in enumerate(examples)),
        "doc_id BIGINT, toxic INT",
    )
    return toxicity.fit(docs, labels, **options)


def scores(spark, model, texts) -> np.ndarray:
    return np.array(
        [row.score for row in model.score(documents(spark, enumerate(texts))).collect()]
    )


def n_known(model, words: list[str]) -> int:
    return np.isin(
        toxicity.hash_words(pa.array(words))[0], model.ratios.words.index
    ).sum()


DUPLICATE_TEXT = "zork quux frob " + generate_text(random.Random(1), 200)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a training set in which a third of the examples are near-duplicates of one toxic text."""
    rng = random.Random(0)
    examples = [example(rng, int(i % 4 == 0)) for i in range(800)]
    toxic_text = insert_phrases(rng, DUPLICATE_TEXT, INSULTS)
    return fit(spark, [*examples, *((f"{toxic_text} {i}", 1) for i in range(400))])


def test_classifies_unseen_texts_by_words_and_word_order(spark, model):
    rng = random.Random(5)
    texts, labels = zip(*(example(rng, i % 2) for i in range(600)), strict=True)
    assert np.mean((scores(spark, model, texts) >= 0.5) == labels) >= 0.99


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert scores(spark, model, [DUPLICATE_TEXT, "zork quux frob"]).max() < 0.5


def test_unseen_insult_inflection_backs_off_to_stem(spark, model):
    inflected, unrelated = scores(
        spark, model, ["bane grumkish koba", "bane wibblish koba"]
    )
    assert unrelated < 0.5 < inflected


def test_scores_are_robust_to_length_case_and_punctuation(spark, model):
    rng = random.Random(6)
    clean_text = generate_text(rng, 100_000)
    texts = [
        clean_text,
        insert_phrases(rng, clean_text, INSULTS),
        "bane BLÖRP,koba",
        "bane «blörp» koba",
    ]
    long_clean, long_toxic, uppercase, quoted = scores(spark, model, texts)
    assert long_clean < 0.5 < min(long_toxic, uppercase)
    assert uppercase == quoted


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "grumk"), (None, "grumk")]
    scored = model.score(with_conflicting_columns(documents(spark, rows), "score"))
    assert_conflicting_columns_preserved(scored)
    actual = [row.score for row in scored.collect()]
    assert actual[:4] == [0.0] * 4
    assert 0 <= min(actual) <= max(actual[:-2]) < 0.5 < actual[-1] == actual[-2] <= 1


def test_max_examples_limits_training_set_and_model_stays_accurate(spark):
    rng = random.Random(7)
    examples = [
        (
            insert_phrases(rng, generate_text(rng, 60), INSULTS if i % 2 else ["fine"]),
            i % 2,
        )
        for i in range(600)
    ]
    train_examples = [
        (f"{text} own{i}", label) for i, (text, label) in enumerate(examples[:400])
    ]
    small_model = fit(spark, train_examples, max_examples=100)
    assert n_known(small_model, [f"own{i}" for i in range(400)]) == 200
    texts, labels = zip(*examples[400:], strict=True)
    assert np.mean((scores(spark, small_model, texts) >= 0.5) == labels) >= 0.99


def test_trains_on_all_unrelated_texts_without_truncation(spark):
    rng = random.Random(8)
    texts = [
        f"{BOILERPLATE} {generate_text(rng, 30 if i else 200_000)} own{i}"
        for i in range(5000)
    ]
    model = fit(spark, [(text, i % 2) for i, text in enumerate(texts)])
    assert n_known(model, [f"own{i}" for i in range(5000)]) == 5000
    doc_frequencies = Counter(
        bigram
        for text in texts
        for bigram in set(pairwise([None, *text.lower().split()]))
    )
    assert len(model.ratios.pairs) == sum(
        n_texts > 1 for n_texts in doc_frequencies.values()
    )


def test_margins_match_normalized_kneser_ney_reference(spark):
    rng = random.Random(9)
    examples = [example(rng, int(i % 3 == 0)) for i in range(400)]
    ref_models = [
        brute_force.KneserNey(
            [(text.lower().split(), label) for text, label in examples], target
        )
        for target in (1, 0)
    ]
    for model, previous in product(ref_models, [None, "get", "baba", "unheard"]):
        outcomes = [*model.words, *(f"{stem:<4}?" for stem in model.stems), "????"]
        assert sum(
            model.probability(previous, word) for word in outcomes
        ) == pytest.approx(1)

    def compute_margin(words: list[str]) -> float:
        known_bigrams = [
            bigram
            for bigram in pairwise([None, *words])
            if bigram[1][:4] in ref_models[0].stems
        ]
        return sum(
            np.log(
                ref_models[0].probability(*bigram) / ref_models[1].probability(*bigram)
            )
            for bigram in known_bigrams
        ) / len(words)

    texts = [*(example(rng, i % 2)[0] for i in range(60)), "wibble grumkish get lost"]
    actual = fit(spark, examples).score(documents(spark, enumerate(texts))).collect()
    assert [row.margin for row in actual] == pytest.approx(
        [compute_margin(text.lower().split()) for text in texts], abs=1e-9
    )


@pytest.mark.parametrize(
    "examples",
    [[("grumk you", 1), (None, 0), ("fine", None), ("fine", 7)], [("all fine", 0)]],
)
def test_scores_are_zero_when_a_class_is_missing(spark, examples):
    assert scores(spark, fit(spark, examples), ["grumk you", "all fine"]).tolist() == [
        0.0,
        0.0,
    ]


def test_report_is_accurate_on_high_quality_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    # Exclude low-quality documents, which can be labelled toxic even when no insults remain in the text.
    accuracy = (
        labelled.filter("held_out AND quality = 1")
        .groupBy("toxic")
        .agg(expr("avg(int(predicted = toxic))"))
    )
    assert dict(accuracy.collect()) == pytest.approx({0: 1, 1: 1}, abs=0.02)


def test_report_ignores_held_out_labels(spark, sample_dir, tmp_path):
    report = queries.toxicity_scores(spark, sample_dir)
    labelled = report.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    labelled.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), report)
