"""Tests comparing sharded backoff automaton scores with a reference smoothed n-gram model."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from luresift.llm import queries
from luresift.llm.backoff_automaton import (
    END,
    START,
    BackoffAutomaton,
    CorpusTotals,
    extract_ngrams,
)
from luresift.llm.count_exchange import CountExchange
from luresift.llm.lm_scoring import _ngram_count_upper_bound, score_documents
from tests.llm.brute_force import NgramModel, words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 100), (2, 100), (3, 6), (5, 4)])
def test_scores_match_reference_across_multiple_blocks_hubs_and_hops(
    cluster_like, order, max_fan_out
):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "c", "é"], k=rng.randrange(700)))
        for _ in range(25)
    ]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 3000), "never seen a b"]
        ),
        (None, "no id a"),
        *[(1, "a b")] * 2,
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    model = NgramModel(train_texts, order)
    unigrams = NgramModel(train_texts, 1)

    docs = with_conflicting_columns(documents(cluster_like, rows), "held_out", "tokens")
    result = score_documents(
        docs, col("doc_id") % 3 == 0, order, 4000, max_fan_out
    ).collect()
    result_by_key = {(row.doc_id, row.n_tokens): row for row in result}
    assert len(result) == len(rows)
    for doc_id, text in rows:
        row = result_by_key[doc_id, len(words(text)) + 1]
        assert row.held_out == (doc_id is None or doc_id % 3 == 0)
        assert row.n_known == sum(
            unigrams.counts[event] > 0 for event in unigrams.events(text)
        )
        assert row.train_tokens == unigrams.contexts[()]
        assert (row.base_score, row.score) == pytest.approx(
            (unigrams.score(text), model.score(text)), rel=1e-11
        )


def test_hubs_per_sender_are_bounded_by_fan_out():
    exchange = CountExchange.with_hubs(20_000_000, max_fan_out=4096)
    keys = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    assert (exchange.hops, exchange.fan_out) == (3, 272)
    assert exchange.request(7, keys, np.ones(len(keys), int)).num_rows == 272


def test_ngram_count_upper_bound_covers_block_keys():
    tokens = np.array([START, *np.random.default_rng(0).integers(2, 20, 5000), END])
    ngrams_by_order = extract_ngrams(
        tokens, np.arange(20, dtype=np.uint64), np.ones(len(tokens), bool), order=3
    )
    n_unigrams, n_up_to_bigrams, n_up_to_trigrams = np.cumsum(
        [len(ngrams.key) for ngrams in ngrams_by_order]
    )
    assert [_ngram_count_upper_bound(tokens, 20, order) for order in (1, 2)] == [
        n_unigrams,
        n_up_to_bigrams,
    ]
    assert _ngram_count_upper_bound(tokens, 20, 3) >= n_up_to_trigrams


def test_probabilities_sum_to_one_in_every_state():
    rng, unknown_id = np.random.default_rng(0), 8
    tokens = np.concatenate(
        [[START, *rng.integers(2, unknown_id, size), END] for size in range(12)]
    )
    ngrams_by_order = extract_ngrams(
        tokens,
        np.arange(unknown_id + 1, dtype=np.uint64),
        np.ones(len(tokens), bool),
        order=4,
    )
    automaton = BackoffAutomaton(
        ngrams_by_order, CorpusTotals(np.count_nonzero(tokens != START), unknown_id - 1)
    )
    next_tokens = np.arange(END, unknown_id + 1)
    state = np.zeros(1, int)
    for token in [START, *tokens[tokens > END], unknown_id]:
        state, _ = automaton.step(state, np.array([token]))
        assert (
            10 ** automaton.step(state.repeat(len(next_tokens)), next_tokens)[1]
        ).sum() == pytest.approx(1)


def test_scores_long_text_without_truncation(spark):
    text = "to be or not " * 100_000
    (row,) = score_documents(documents(spark, [(1, text)]), lit(False)).collect()
    assert (row.n_tokens, row.score) == (
        400_001,
        pytest.approx(NgramModel([text], 2).score(text)),
    )


def test_scores_are_zero_without_training_data(spark):
    result = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(True))
    assert sorted(result.collect()) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_context_improves_held_out_likelihood(spark, larger_dir):
    held_out = (
        queries.language_model_scores(spark, larger_dir).filter("held_out").collect()
    )
    assert np.median([row.score - row.base_score for row in held_out]) > 0
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
