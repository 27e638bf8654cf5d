"""Tests comparing substring deduplication with a brute-force count of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from luresift.llm import substring_dedup
from luresift.llm.substring_dedup import drop_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts, window, **options) -> int:
    actual = sorted(
        drop_repeated_passages(
            documents(spark, enumerate(texts)), window, **options
        ).collect()
    )
    for row, text, repeat_mask in zip(
        actual, texts, brute_force.flag_repeated_words(texts, window), strict=True
    ):
        expected_words = [
            word
            for word, is_repeated in zip(
                brute_force.words(text), repeat_mask, strict=True
            )
            if not is_repeated
        ]
        assert (brute_force.words(row.text), row.n_words, row.n_removed) == (
            expected_words,
            len(repeat_mask),
            sum(repeat_mask),
        )
        removed_indices = [i for start, end in row.removed for i in range(start, end)]
        assert removed_indices == [
            i for i, is_repeated in enumerate(repeat_mask) if is_repeated
        ]
        assert any(repeat_mask) or row.text == text
    return sum(row.n_removed for row in actual)


@pytest.mark.parametrize("window", [1, 2, 3, 8, 13])
def test_small_vocabulary_texts_match_brute_force(cluster_like, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(max(2, round(4000 ** (1 / window))))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(120)]
    assert (
        assert_matches_brute_force(
            cluster_like,
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[5:8]],
            window,
            block_bytes=2000,
        )
        > 0
    )


def test_passages_near_window_size_match_brute_force(cluster_like):
    rng = random.Random(0)
    shared_words = generate_text(rng, 200).split()
    texts = [generate_text(rng, 80) for _ in range(20)]
    for length in [34, 35, 36, 69, 70, 71]:
        passage = generate_text(rng, length).split()
        texts += [
            f"{marker} {separator.join(passage)} {marker}"
            for marker, separator in [("left", " "), ("right", "\t\r\n ")]
        ]
    texts += [
        f"{generate_text(rng, 9)} {' '.join(shared_words[i : i + 60])} {generate_text(rng, 9)}"
        for i in range(0, 140, 20)
    ]
    texts += [f"{texts[0]} x"] * 2 + [
        "la " * 35,
        "di " * 36,
        "buy now " * 50,
        texts[1].upper(),
    ]
    assert_matches_brute_force(cluster_like, texts, 35, block_bytes=3000)


def test_matches_respect_word_and_document_boundaries(spark):
    texts = ["a b c", "a b c", "xa b c", "a b cx", *["a b", "c"] * 30]
    assert assert_matches_brute_force(spark, texts, 3) == 6


def test_deduplicates_long_text_with_multiple_automata_and_hops(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_BYTES", 100_000)
    monkeypatch.setattr(substring_dedup, "_MAX_FAN_OUT", 3)
    rng = random.Random(1)
    repeated_passage = generate_text(rng, 60_000)
    texts = [
        f"{repeated_passage} {generate_text(rng, 20_000)} {repeated_passage}",
        repeated_passage[-2000:],
        "short",
    ]
    assert_matches_brute_force(cluster_like, texts, 35, block_bytes=150_000)


def test_handles_whitespace_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, " One\ttwo x y\n z  three\n"),
        (2, "x y z"),
        (None, "p q r"),
        (None, "p q r"),
        (3, None),
        (3, ""),
    ]
    deduplicated = drop_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "phrase", "n_words"), window=3
    )
    assert_conflicting_columns_preserved(deduplicated, "phrase")
    expected = [
        (1, " One\ttwo three\n", 6),
        (2, "", 3),
        (None, "", 3),
        (None, "", 3),
        (3, None, 0),
        (3, "", 0),
    ]
    assert sort_rows(
        deduplicated.select("doc_id", "text", "n_words").collect()
    ) == sort_rows(expected)
    assert drop_repeated_passages(documents(spark, [])).isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions(cluster_like):
    docs = documents(
        cluster_like, [(0, "one of a kind"), *[(1, "again and again")] * 2000]
    )
    partition_id = spark_partition_id()
    deduplicated = (
        drop_repeated_passages(docs, window=3, block_bytes=8000)
        .withColumn("task", partition_id)
        .collect()
    )
    assert Counter(row.n_removed for row in deduplicated) == {0: 1, 3: 2000}
    assert max(Counter(row.task for row in deduplicated).values()) < 600


def test_executed_plan_scans_input_once(spark, sample_dir):
    deduplicated = drop_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert any(row.n_removed for row in deduplicated.collect())
    final_plan, _, _ = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")
    )
    assert final_plan.count("FileScan") == 1
