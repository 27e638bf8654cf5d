"""Test the pivot index against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from luresift.llm import embedding_dedup
from luresift.llm.embedding_dedup import IndexSettings, find_near_duplicates
from luresift.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, with_conflicting_columns


def create_embeddings_df(spark, rows, element_type: str = "DOUBLE"):
    return create_local_df(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>, label INT"
    )


def matrix_to_df(spark, matrix: np.ndarray, labels):
    return create_embeddings_df(
        spark, zip(range(len(matrix)), matrix.tolist(), labels, strict=True)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(rng, matrix: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, return a random one with exactly the given cosine similarity to it."""
    noise = rng.normal(size=matrix.shape)
    return cosine * matrix + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * matrix).sum(1, keepdims=True) * matrix
    )


@pytest.mark.parametrize(
    ("width", "index", "least"),
    [
        (64, IndexSettings(), 0.99),
        (384, IndexSettings(), 0.99),
        (64, IndexSettings(n_posted=5, pivots_per_list=2), 0.97),
    ],
)
def test_recall_at_similarity_threshold(spark, width, index, least):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(1200, width)))
    matrix = np.vstack(
        [
            base,
            rotate_to_cosine(rng, base[:1000], 0.98001),
            rotate_to_cosine(rng, base[1000:], 0.97999),
        ]
    )
    rows = (
        find_near_duplicates(
            matrix_to_df(spark, matrix, [0] * len(matrix)), index=index
        )
        .orderBy("vec_id")
        .collect()
    )
    above_threshold = rows[1200:2200]
    below_threshold = rows[2200:]
    assert {
        (row.n_links, row.vec_id - row.component_id) for row in above_threshold
    } <= {(1, 1200), (0, 0)}
    assert np.mean([row.n_links for row in above_threshold]) >= least
    assert all(row.n_links == 0 and row.kept for row in below_threshold)


def test_cluster_duplicates_and_chain_match_brute_force_across_blocks(cluster_like):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(size=(300, 16)) * rng.uniform(
        0.02, 0.2, (300, 1)
    )
    angles = np.arange(25) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
    matrix = np.vstack(
        [
            rng.normal(size=(300, 16)),
            chain,
            cluster,
            cluster[[0] * 50],
            3 * cluster[:20],
        ]
    )
    labels = np.where(
        np.arange(len(matrix)) < 325, 0, rng.choice([0, 0, 0, 1], len(matrix))
    )
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = brute_force.connected_components(
        len(matrix), lambda i, j: adjacency[i, j]
    )

    result = find_near_duplicates(
        matrix_to_df(cluster_like, matrix, labels.tolist()),
        index=IndexSettings(block_size=40),
    )
    assert sorted(result.collect()) == [
        (i, adjacency[i].sum() - 1, root, i == root)
        for i, root in enumerate(component_ids)
    ]


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("A tile was compared.")

    monkeypatch.setattr(embedding_dedup, "_compare_tile", fail_if_called)
    cluster = 1 + np.random.default_rng(2).normal(size=(3000, 8)) * 0.01
    result = find_near_duplicates(matrix_to_df(spark, cluster, [0] * len(cluster)))
    assert result.select("n_links", "component_id").distinct().collect() == [(2999, 0)]


def test_handles_edge_case_vectors_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
    ]
    singletons += [
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [-1.0, -2.0], 1),
        (24, [1.0, 2.0], 2),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    other_dims = [(40, [1.0, 0.0, 5.0], 1), (41, [1.0, 0.1, 5.0], 1), (None, [7.0], 1)]
    result = find_near_duplicates(
        with_conflicting_columns(
            create_embeddings_df(spark, singletons + duplicates + other_dims),
            "n_links",
            "kept",
        )
    )
    assert sort_rows(result.collect()) == sort_rows(
        [
            *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
            *((vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates),
            *[(40, 1, 40, True), (41, 1, 40, False), (None, 0, None, True)],
        ]
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    slope = np.float32(math.tan(math.acos(0.98)))
    slopes = [float(np.nextafter(slope, np.float32(direction))) for direction in (0, 1)]
    rows = [(2 * i + j, [1.0, slopes[i] * j], i) for i in range(2) for j in range(2)]
    assert [
        row.n_links
        for row in sorted(
            find_near_duplicates(create_embeddings_df(spark, rows, "FLOAT")).collect()
        )
    ] == [1, 1, 0, 0]


def test_replication_factor_stays_flat_as_posting_lists_grow(spark):
    def measure_replication(n_vectors: int) -> float:
        nearest_pivots = (
            np.random.default_rng(0)
            .random((n_vectors, 256))
            .argsort(axis=1)[:, :12]
            .tolist()
        )
        rows = ((i, 0, None, 1, pivots, -1) for i, pivots in enumerate(nearest_pivots))
        schema = "node LONG, space INT, embedding ARRAY<FLOAT>, n_copies LONG, nearest ARRAY<INT>, core LONG"
        tiled_df = embedding_dedup._assign_tiles(
            create_local_df(spark, rows, schema), IndexSettings(block_size=32)
        )
        return tiled_df.count() / n_vectors

    # Unsplit posting lists would need about 40, 70 and 100 copies. At the last size, branches also exceed a block.
    assert [measure_replication(20_000), measure_replication(35_000)] == pytest.approx(
        [32, 32], abs=2
    )
    assert measure_replication(50_000) < 50


def test_splitting_long_posting_lists_preserves_results(spark, monkeypatch):
    with_branches = embedding_dedup._with_branches
    split_counts = []

    def spy_with_branches(*args):
        postings = with_branches(*args)
        split_counts.append(postings.filter("branch >= 0").count())
        return postings

    monkeypatch.setattr(embedding_dedup, "_with_branches", spy_with_branches)
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(600, 32)))
    embeddings_df = matrix_to_df(
        spark, np.vstack([base, rotate_to_cosine(rng, base, 0.99)]), [0] * 1200
    )
    settings = (
        IndexSettings(n_described=6, min_shared=3, n_posted=2, block_size=size)
        for size in (5, 1024)
    )
    split_rows, unsplit_rows = (
        sorted(find_near_duplicates(embeddings_df, index=index).collect())
        for index in settings
    )
    assert split_counts[0] > 1000 > split_counts[1] == 0
    assert split_rows == unsplit_rows
    assert sum(row.n_links for row in unsplit_rows) > 1100
