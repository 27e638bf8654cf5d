"""Tests for template families and the underlying set similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from luresift.jobs import families
from luresift.operators import joins, set_similarity
from luresift.operators.splits import with_holdout_split
from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED
from tests import brute_force
from tests.support import published, read_rows


def brute_force_groups(
    sets: dict[int, set], threshold: Fraction
) -> dict[int, frozenset]:
    """Map each node to its connected component, linking pairs with Jaccard similarity of at least ``threshold``."""
    groups = {node: frozenset([node]) for node in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        union = len(sets[left] | sets[right])
        if (
            overlap
            and overlap * threshold.denominator >= threshold.numerator * union
            and right not in groups[left]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def find_groups(spark, sets: dict[int, set], threshold: Fraction) -> set[frozenset]:
    df = create_local_df(
        spark,
        ((node, sorted(items)) for node, items in sets.items()),
        "node LONG, items ARRAY<LONG>",
    )
    members = defaultdict(set)
    for node, component in (
        set_similarity.cluster_similar_sets(df, threshold)
        .select("node", "component")
        .collect()
    ):
        members[component].add(node)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize(
    ("threshold", "block_sets"),
    [(Fraction(7, 10), 4), (Fraction(1, 2), 16), (Fraction(1), 512)],
)
def test_clusters_match_brute_force_for_any_block_size(
    spark, uncoalesced, monkeypatch, threshold, block_sets
):
    monkeypatch.setattr(set_similarity, "BLOCK_SETS", block_sets)
    if block_sets == 4:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(block_sets)
    templates = [rng.sample(range(60), rng.randrange(24)) for _ in range(25)]
    sets = {
        node: {item for item in rng.choice(templates) if rng.random() < 0.85}
        | set(rng.choices(range(150), k=node % 5))
        for node in range(-300, 300)
    }
    expected = {
        group
        for group in brute_force_groups(sets, threshold).values()
        if len(group) > 1
    }
    assert len(expected) > 10
    assert find_groups(spark, sets, threshold) == expected


def test_threshold_is_inclusive_and_large_sets_are_not_truncated(spark):
    large_set = set(range(1000, 21_000))
    sets = {
        1: set(range(7)),
        2: set(range(10)),
        3: set(range(100, 169)),
        4: set(range(100, 200)),
        5: set(),
        6: set(),
    }
    sets |= {7: large_set, 8: set(range(1000, 15_000)), 9: set(range(7001, 21_000))}
    assert find_groups(spark, sets, Fraction(7, 10)) == {
        frozenset([1, 2]),
        frozenset([7, 8]),
    }


def test_clustering_scales_linearly_on_near_duplicate_messages(spark, monkeypatch):
    original_links = set_similarity._links
    tiled_row_counts = []

    def spy_links(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(set_similarity, "BLOCK_SETS", 32)
    monkeypatch.setattr(set_similarity, "_links", spy_links)
    sets = {node: {*range(12), 100 + node} for node in range(3000)}
    assert find_groups(spark, sets, Fraction(7, 10)) == {frozenset(sets)}
    assert sum(tiled_row_counts) <= 3 * len(sets)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_families_and_leakage_match_brute_force(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    rows = {row[0]: row for row in read_rows(LABELLED, data_dir) if row[2] in (0, 1)}
    split = dict(
        with_holdout_split(LABELLED.load(spark, data_dir))
        .select("msg_id", "split")
        .collect()
    )
    token_sets = {
        msg_id: {
            word
            for word in brute_force.clean(row[1]).split()
            if not re.search(r"\d", word)
        }
        for msg_id, row in rows.items()
    }
    expected = []
    for msg_id, family in brute_force_groups(token_sets, Fraction(7, 10)).items():
        leaked = split[msg_id] == "test" and any(
            split[member] == "train" for member in family
        )
        n_scams = sum(rows[member][2] for member in family)
        expected.append(
            (
                msg_id,
                rows[msg_id][2],
                min(family),
                len(family),
                n_scams,
                split[msg_id],
                leaked,
            )
        )

    assert sorted(
        families.group(spark, LABELLED.under(data_dir), str(tmp_path)).collect()
    ) == sorted(expected)
    n_test = Counter(split.values())["test"]
    n_leaked = sum(row[-1] for row in expected)
    expected_report = (
        len({row[2] for row in expected}),
        n_test,
        n_leaked,
        n_leaked / max(n_test, 1),
    )
    assert published(spark, tmp_path / "leakage") == [expected_report]


def test_clustering_scales_linearly_on_overlapping_messages_below_threshold(
    spark, monkeypatch
):
    """The sets are too dissimilar to link, but a smaller set indexed under their rarest shared item prevents pruning."""
    original_links = set_similarity._links
    tiled_row_counts = []

    def spy_links(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(set_similarity, "BLOCK_SETS", 32)
    monkeypatch.setattr(set_similarity, "_links", spy_links)
    dissimilar_sets = {
        node: {*range(8), 1000 + node, 2000 + node} for node in range(600)
    }
    duplicate_sets = {node: {*range(1, 8), *range(50, 80)} for node in range(600, 1800)}
    sets = dissimilar_sets | duplicate_sets | {-1: {0, *range(50, 58)}}
    assert find_groups(spark, sets, Fraction(7, 10)) == {frozenset(duplicate_sets)}
    assert sum(tiled_row_counts) <= len(sets)


def test_sets_with_identical_shared_items_are_linked_only_through_a_similar_set(spark):
    linked_sets = {node: {*range(8), 1000 + node, 2000 + node} for node in range(5)}
    isolated_sets = {
        node: {*range(20, 28), 1000 + node, 2000 + node} for node in range(5, 10)
    }
    sets = linked_sets | isolated_sets | {-(2**63): set(range(8))}
    assert find_groups(spark, sets, Fraction(7, 10)) == {
        frozenset([*linked_sets, -(2**63)])
    }


def find_tile_groups(sets: dict[int, set], threshold: Fraction) -> set[frozenset]:
    rows = [
        {"node": node, "size": len(items), "shared": sorted(items)}
        for node, items in sets.items()
    ]
    members = defaultdict(set)
    for edge in set_similarity._spanning_links(
        pa.Table.from_pylist(rows), threshold
    ).to_pylist():
        members[edge["other"]] |= set(edge.values())
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
@pytest.mark.parametrize("at_once", [2, 16])
def test_clusters_within_large_tile_match_brute_force(monkeypatch, threshold, at_once):
    monkeypatch.setattr(set_similarity, "_SETS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    templates = [rng.sample(range(60), rng.randrange(1, 16)) for _ in range(25)]
    sets = {
        node: {item for item in rng.choice(templates) if rng.random() < 0.85}
        | set(rng.choices(range(150), k=node % 4))
        for node in range(500)
    }
    expected = {
        group
        for group in brute_force_groups(sets, threshold).values()
        if len(group) > 1
    }
    assert len(expected) > 10
    assert find_tile_groups(sets, threshold) == expected


def test_single_shared_item_does_not_trigger_all_pairs_comparison(monkeypatch):
    original_similar = set_similarity._similar
    pair_counts = []

    def spy_similar(sets, size, n_first, threshold):
        pair_counts.append(n_first * len(sets))
        return original_similar(sets, size, n_first, threshold)

    monkeypatch.setattr(set_similarity, "_similar", spy_similar)
    sets = {
        node: {-1, *range(node // 2 * 9, node // 2 * 9 + 9)} for node in range(10_000)
    }
    assert find_tile_groups(sets, Fraction(7, 10)) == {
        frozenset([node, node + 1]) for node in range(0, 10_000, 2)
    }
    assert sum(pair_counts) < 200 * len(sets)
