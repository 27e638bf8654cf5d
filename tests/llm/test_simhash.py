"""Tests comparing SimHash fingerprints and near-duplicate edges with a brute-force all-pairs reference."""

from __future__ import annotations

import random

import pytest

from luresift.llm import simhash
from luresift.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_brute_force(spark, shingle_words):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n_words) for n_words in [*range(1, 12), 70_000]),
        "a b c " * 9,
    ]
    actual = simhash.with_fingerprints(
        documents(spark, enumerate(texts)), shingle_words
    ).collect()
    assert all(
        row.fingerprint % 2**64 == brute_force.fingerprint(row.text, shingle_words)
        for row in actual
    )
    assert len(actual) == len(texts)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 5])
def test_edges_yield_same_connected_components_as_brute_force(
    cluster_like, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 16)
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(50)),
        *(rng.getrandbits(24) for _ in range(150)),
    ]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    signed_df = create_local_df(
        cluster_like,
        ([value - (value >> 63 << 64)] for value in fingerprints),
        "fingerprint BIGINT",
    )
    edges = {
        frozenset(vertex % 2**64 for vertex in row)
        for row in simhash.link_fingerprints(signed_df, max_distance).collect()
    }

    expected = brute_force.connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    assert (
        brute_force.connected_components(
            len(fingerprints), lambda a, b: {fingerprints[a], fingerprints[b]} in edges
        )
        == expected
    )


def test_groups_exact_and_near_duplicates_into_components(cluster_like):
    rng = random.Random(0)
    originals = [generate_text(rng, 400) for _ in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[originals[0]] * 80,
        *(f"{rng.choice(originals)} {generate_text(rng, 2)}" for _ in range(120)),
    ]
    rng.shuffle(texts)
    fingerprints = list(map(brute_force.fingerprint, texts))
    component_ids = brute_force.connected_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert len(set(component_ids)) < len(set(fingerprints)) - 20
    result = simhash.near_duplicates(documents(cluster_like, enumerate(texts)))
    assert sorted(result.select("doc_id", "component_id").collect()) == list(
        enumerate(component_ids)
    )


def test_keeps_exactly_one_row_per_component(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  b\nc"),
        (None, "a b c"),
        (5, "other"),
        (8, None),
        (9, " "),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "no id"), (None, "no id")]), "fingerprint"
    )
    components = (
        simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    )
    assert sort_rows(components) == [
        *[(5, 5)] * 3,
        (7, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        *[(None, None)] * 2,
    ]

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated, "fingerprint")
    assert sort_rows(row[:2] for row in deduplicated.collect()) == [
        (5, "a b c"),
        (5, "other"),
        (8, None),
        (None, "no id"),
    ]


def test_single_fingerprint_comparisons_bypass_python_udf(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("A tile reached Python.")

    monkeypatch.setattr(simhash, "_spanning_links", fail_if_called)
    rng = random.Random(3)
    bases = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    fingerprints = [
        [base ^ bit_mask] for base in bases for bit_mask in (0, 1 - 2**63, 0b1110)
    ]
    edges = simhash.link_fingerprints(
        create_local_df(spark, fingerprints, "fingerprint BIGINT"), max_distance=2
    ).collect()
    assert set(map(frozenset, edges)) == {
        frozenset([base, base ^ (1 - 2**63)]) for base in bases
    }
