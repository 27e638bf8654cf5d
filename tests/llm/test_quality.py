"""Tests for text measures, quality rules and rule ordering. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

from luresift.llm import quality, queries, text_measures
from luresift.llm.quality import Profile, Rule
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(random.Random(0), 120)
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(CLEAN_TEXT.split()[:19]),
    "repeated_passages": f"{CLEAN_TEXT} and {CLEAN_TEXT[:400].replace('\n', ' ')}",
    "repeated_lines": "".join(f"Home\nAbout\n{word}\n" for word in CLEAN_TEXT.split()),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "shouting": CLEAN_TEXT.upper(),
    "word_length": " ".join(CLEAN_TEXT.replace(" ", "")[:60]),
}


@pytest.mark.parametrize("name", brute_force.measures(""))
def test_measure_matches_brute_force(name):
    rng = random.Random(0)
    alphabets = [
        ["a ", "b ", "a\n"],
        [*"aB#é😀 \n\t\r\xa0"],
        ["x y\n", "x y\r\n", " \n", "z\n"],
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60)))
        for _ in range(1500)
    ]
    for batch in [texts + EDGE_CASE_TEXTS[1:], [""], ["one"], [" ", ""]]:
        actual = getattr(text_measures, name)(pa.array(["sliced off", *batch])[1:])
        assert actual.tolist() == [brute_force.measures(text)[name] for text in batch]


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark):
    docs = documents(spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]))
    for result in [
        quality.judge(docs),
        quality.apply_rules_in_order(docs, quality.RULES[::-1]),
    ]:
        assert result.select("kept", "rejected_by").collect() == [
            (True, None),
            *((False, name) for name in LOW_QUALITY_TEXTS),
        ]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    cheap = text_measures.n_words
    expensive = text_measures.n_repeat_words
    rejected = {
        Rule("dear", (expensive,), np.isnan): [1, 1, 1, 1, 1, 0],
        Rule("overlapping", (cheap,), np.isnan): [1, 0, 0, 0, 0, 0],
        Rule("cheap", (cheap,), np.isnan): [1, 1, 0, 0, 0, 0],
        Rule("sharing", (expensive,), np.isnan): [0, 0, 0, 0, 0, 1],
    }
    profile = Profile(
        {rule: np.array(mask, bool) for rule, mask in rejected.items()},
        {cheap: 1.0, expensive: 10.0},
    )
    assert [rule.name for rule in profile.best_order()] == [
        "cheap",
        "dear",
        "sharing",
        "overlapping",
    ]
    assert [rule.name for rule in profile.best_order(known=[expensive])][:2] == [
        "dear",
        "sharing",
    ]


def test_costs_and_rejections_are_measured_on_a_bounded_sample(spark):
    def slow_length(texts):
        deadline = time.thread_time() + 0.05
        while time.thread_time() < deadline:
            pass
        return pc.utf8_length(texts).to_numpy()

    slow_rule = Rule("slow", (slow_length,), lambda n: n > 0)
    quick_rule = Rule("quick", (text_measures.n_words,), lambda n: n < 2)
    docs = documents(spark, enumerate(["one", "two words"] * 500))
    profile = quality.profile_rules(docs, [slow_rule, quick_rule], sample_size=200)
    assert (profile.rejected[slow_rule].sum(), profile.rejected[quick_rule].sum()) == (
        200,
        pytest.approx(100, abs=25),
    )
    assert profile.best_order() == [quick_rule, slow_rule]


def test_sample_is_balanced_across_partitions_when_all_rows_are_duplicates(spark):
    def get_partition_ids(texts):
        return np.full(len(texts), TaskContext.get().partitionId())

    in_first_task = Rule(
        "in_first_task", (get_partition_ids,), lambda partition_id: partition_id == 0
    )
    profile = quality.profile_rules(
        documents(spark, [(1, "a copy")] * 5000), [in_first_task], sample_size=1000
    )
    assert len(profile.rejected[in_first_task]) == 1000
    assert profile.rejected[in_first_task].sum() == pytest.approx(250, abs=30)


def test_rejected_text_skips_later_rules(spark):
    def fail_on_short_text(texts):
        lengths = pc.utf8_length(texts).to_numpy()
        if lengths.min() < 100:
            raise ValueError("A short text got through.")
        return lengths

    rules = [quality.RULES[0], Rule("fragile", (fail_on_short_text,), lambda n: n < 0)]
    result = quality.apply_rules_in_order(
        documents(spark, enumerate([CLEAN_TEXT, "short"] * 8 + ["short"] * 8)), rules
    )
    assert result.filter("kept").count() == 8


def test_evaluates_edge_case_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200_000)]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (None, CLEAN_TEXT)]
    result = quality.judge(
        with_conflicting_columns(documents(spark, rows), "Kept"),
        report=[text_measures.n_words],
    )
    assert_conflicting_columns_preserved(result)
    word_counts = [len(brute_force.words(text)) for _, text in rows]
    assert result.select("n_words", "kept").collect() == [
        (n_words, n_words >= 20) for n_words in word_counts
    ]


def test_rules_agree_with_quality_labels(spark, larger_dir):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    labelled = queries.quality_verdicts(spark, larger_dir).join(labels, "doc_id")
    assert (
        np.mean(
            [
                row.kept == row.quality
                for row in labelled.filter("n_words >= 20").collect()
            ]
        )
        >= 0.99
    )
