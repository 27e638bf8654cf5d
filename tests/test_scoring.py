"""Tests for broadcast and join-based scoring against the reference implementation."""

from __future__ import annotations

import random

import pytest

from luresift.errors import JobError, MissingInputError
from luresift.model.scoring import (
    BroadcastModel,
    JoinedModel,
    load_model,
    model_from_table,
)
from luresift.model.vocabulary import fit_vocabulary
from luresift.runtime import create_local_df
from luresift.sources.tables import MODEL_TERMS
from tests import brute_force, odd_rows
from tests.support import assert_same_rows

MODEL_FACTORIES = {
    "broadcast": lambda terms_df: BroadcastModel(
        terms_df.sparkSession, terms_df.toArrow()
    ),
    "joined": JoinedModel,
}


def random_texts(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aabका𝐀_1  .", k=rng.randrange(40))) for _ in range(count)
    ]


def scores(spark, kind, terms, texts) -> list[float]:
    model = MODEL_FACTORIES[kind](create_local_df(spark, terms, MODEL_TERMS.schema))
    messages_df = create_local_df(
        spark, enumerate(texts), "id INT, text STRING"
    ).coalesce(1)
    return [row.scam_prob for row in model.score(messages_df).orderBy("id").collect()]


@pytest.mark.parametrize("kind", MODEL_FACTORIES)
def test_scores_match_reference_on_random_texts(spark, kind):
    rng = random.Random(0)
    idf = brute_force.fit_idf(random_texts(rng, 200), {"word": 150, "char": 700})
    terms = [
        (i, *key, value, rng.gauss(0, 1)) for i, (key, value) in enumerate(idf.items())
    ]
    terms.append((-1, "intercept", "", 1.0, -0.3))
    texts = [
        None,
        "",
        *random_texts(rng, 3000),
        " ".join(random_texts(rng, 8000)),
        "zzz",
        *random_texts(rng, 3000),
    ]
    reference = brute_force.LogisticModel.from_rows(terms)
    assert scores(spark, kind, terms, texts) == pytest.approx(
        list(map(reference.probability, texts)), abs=1e-12
    )


@pytest.mark.parametrize("kind", MODEL_FACTORIES)
@pytest.mark.parametrize("blocks", [[], ["word"], ["char"]])
def test_scoring_handles_missing_feature_blocks(spark, kind, blocks):
    terms = [row for row in odd_rows.MODEL_TERMS if row[1] in (*blocks, "intercept")]
    reference = brute_force.LogisticModel.from_rows(terms)
    for texts in (odd_rows.SCAM_TEXTS, [""], ["a"]):
        assert scores(spark, kind, terms, texts) == pytest.approx(
            list(map(reference.probability, texts))
        )


def test_score_is_independent_of_adjacent_rows_and_text_formatting(spark):
    texts = [
        "Share the OTP",
        *odd_rows.LEGIT_TEXTS,
        "share  THE otp!",
        "ok",
        "share, the: OTP",
    ]
    probs = scores(spark, "broadcast", odd_rows.MODEL_TERMS, texts)
    assert probs[0] == probs[-1] == probs[-3]


def test_training_and_both_models_handle_newer_unicode_letters_consistently(spark):
    text = "ab\N{TELUGU LETTER NAKAARA POLLU}cd xx"
    vocabulary = fit_vocabulary(
        create_local_df(spark, [[text]], "processed STRING")
    ).to_pylist()
    assert all(term["doc_freq"] == 1 for term in vocabulary)
    terms = [
        (i, term["block"], term["term"], 1.0, i / 50)
        for i, term in enumerate(vocabulary)
    ]
    broadcast_scores, joined_scores = (
        scores(spark, kind, [*terms, (-1, "intercept", "", 1.0, 0.0)], [text])
        for kind in MODEL_FACTORIES
    )
    assert broadcast_scores == pytest.approx(joined_scores, abs=1e-12)


def test_model_save_and_load_round_trip(spark, tmp_path):
    terms_df = create_local_df(spark, odd_rows.MODEL_TERMS, MODEL_TERMS.schema)
    model_from_table(terms_df).save(str(tmp_path))
    assert_same_rows(load_model(spark, str(tmp_path)).table(), terms_df)


def test_missing_or_invalid_model_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="luresift train"):
        load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(JobError, match="intercept"):
        model_from_table(
            create_local_df(spark, odd_rows.MODEL_TERMS[:5], MODEL_TERMS.schema)
        )
