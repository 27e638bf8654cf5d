"""Tests comparing the filter audit with brute-force evaluation of every filter order."""

from __future__ import annotations

import random
from itertools import permutations

import pytest
from pyspark.sql.functions import col, expr, lit

from luresift.llm.filter_audit import DUPLICATE_FILTER, audit_filters, lehmer_rank
from luresift.runtime import create_local_df
from tests.llm.corpora import with_conflicting_columns

DOCS = "doc_id BIGINT, text STRING, source STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"


def test_lehmer_rank_matches_lexicographic_order():
    assert [lehmer_rank(order, 5) for order in permutations(range(5))] == list(
        range(120)
    )
    assert lehmer_rank([2, 0], 5) == 48


@pytest.mark.parametrize("names", ["p", "zyx", "pqrstu"])
def test_audit_matches_sequential_filtering_for_every_order(cluster_like, names):
    rng = random.Random(0)
    texts = ["".join(name for name in names if rng.random() < 0.3) for _ in range(200)]
    rows = [(i, text, "hot" if i % 3 else "rare") for i, text in enumerate(texts)]
    labels = create_local_df(
        cluster_like, [(i, i % 2, int(i % 7 == 0)) for i in range(150)], LABELS
    )
    filters = {name: col("text").contains(name) for name in names}
    actual = audit_filters(
        create_local_df(cluster_like, rows, DOCS), labels, filters
    ).collect()

    expected, shapley = {}, {}
    for part in ("hot", "rare"):
        docs = [(i, text) for i, text, source in rows if source == part]
        for order in map("".join, permutations(names)):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed, remaining = [i for i, text in remaining if name in text], [
                    doc for doc in remaining if name not in doc[1]
                ]
                n_failing = sum(name in text for _, text in docs)
                n_exclusive = sum(name == text for _, text in docs)
                removed_by_label = sum(i < 150 and i % 2 for i in removed), sum(
                    i < 150 and i % 7 == 0 for i in removed
                )
                expected[part, order, step] = (
                    len(remaining),
                    len(removed),
                    n_failing - len(removed),
                    n_exclusive,
                    *removed_by_label,
                )
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    assert len(actual) == len(expected)
    assert {row[:3]: row[3:-1] for row in actual} == expected
    assert all(
        row.shapley == shapley[row.part, row.filter_order[row.step - 1]]
        for row in actual
    )


def test_handles_duplicate_texts_nulls_and_duplicate_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, "x", ""),
        (3, "x", ""),
        (None, "x", ""),
        *[(4, "x", "")] * 100,
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCS.replace("source", "site")),
        "part",
        "mask",
        "rank",
    )
    labels = create_local_df(
        spark, [(2, 1, None), (2, 0, 1), (2, 0, 1), (None, 1, 1)], LABELS
    )
    report = audit_filters(
        docs,
        labels,
        {"c": DUPLICATE_FILTER, "n": lit(None).cast("boolean")},
        part="site",
    )
    assert sorted(
        report.filter("filter_order = 'nc' AND step = 2")
        .drop("filter_order", "step")
        .collect()
    ) == [
        ("", 3, 101, 0, 101, 1, 1, 202),
        ("a", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_default_filters_at_threshold_boundaries(spark):
    def make_text(n_words: int, n_distinct: int) -> str:
        return "\n".join(f"é{i % n_distinct:02}" for i in range(n_words))

    texts_by_filter = {
        "": [
            make_text(50, 50),
            make_text(100, 65),
            make_text(95, 95) + " " + "X" * 20,
            " ".join(map(str, range(400_000))),
        ],
        "A": [make_text(49, 49)],
        "B": [make_text(100, 64)],
        "C": [make_text(95, 95) + " " + "X" * 21],
        "D": [make_text(60, 60) + "|"],
    }
    rows = [
        (i, text, failed_filter)
        for failed_filter, texts in texts_by_filter.items()
        for i, text in enumerate(texts)
    ]
    report = audit_filters(
        create_local_df(spark, rows, DOCS), create_local_df(spark, [], LABELS)
    )
    removals = (
        report.filter("removed > 0")
        .select("part", expr("substr(filter_order, step, 1)"))
        .distinct()
    )
    assert sorted(removals.collect()) == [(name, name) for name in "ABCD"]
    assert report.count() == len(texts_by_filter) * 120 * 5


@pytest.mark.parametrize("names", [[], ["long"], list("abcdefgh")])
def test_rejects_invalid_filters(spark, names):
    with pytest.raises(ValueError, match="one to 7 filters"):
        audit_filters(
            create_local_df(spark, [], DOCS),
            create_local_df(spark, [], LABELS),
            dict.fromkeys(names, DUPLICATE_FILTER),
        )
