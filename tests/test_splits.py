"""Tests for train/test splits, fold assignment and sampling."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit, ntile

from luresift.errors import JobError
from luresift.operators import splits
from luresift.operators.profile import sample_rows
from luresift.plans import corpus
from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED
from tests import odd_rows
from tests.support import assert_same_rows


def labelled(spark, n_legitimate: int, n_scam: int):
    labels = [*[0] * n_legitimate, *[1] * n_scam, None, 2]
    return create_local_df(
        spark,
        ((3 * i, "same", label, None) for i, label in enumerate(labels)),
        LABELLED.schema,
    )


def collect_split_assignments(split_df) -> dict[int, str]:
    return dict(split_df.select("msg_id", "split").collect())


@pytest.mark.parametrize("sizes", [(0, 0), (2, 3), (1, 0), (7, 8), (9_001, 4_998)])
def test_holdout_is_exactly_20_percent_of_each_class(spark, sizes):
    rows = splits.with_holdout_split(labelled(spark, *sizes)).collect()
    holdout_counts = Counter(row.label for row in rows if row.split == "test")
    assert len(rows) == sum(sizes)
    assert [holdout_counts[0], holdout_counts[1]] == [
        math.floor(size / 5 + 0.5) for size in sizes
    ]


def test_holdout_depends_on_ids_and_seed_but_not_partitioning_or_text(spark):
    df = labelled(spark, 600, 400)
    assignments = collect_split_assignments(splits.with_holdout_split(df))
    assert assignments == collect_split_assignments(
        splits.with_holdout_split(df.repartition(7).withColumn("text", lit("other")))
    )
    assert assignments != collect_split_assignments(
        splits.with_holdout_split(df, seed=1)
    )
    assert 40 <= sum(assignments[msg_id] == "test" for msg_id in range(0, 900, 3)) <= 80


@pytest.mark.parametrize("sizes", [(0, 1), (4, 6), (5_003, 9_999)])
def test_folds_match_ntile_within_each_class(spark, sizes):
    df = labelled(spark, *sizes)
    expected_fold = ntile(5).over(Window.partitionBy("label").orderBy("msg_id"))
    assert_same_rows(
        splits.with_fold(df),
        splits.filter_valid_labels(df).withColumn("fold", expected_fold),
    )


@pytest.mark.parametrize("divide", [splits.with_holdout_split, splits.with_fold])
def test_rejects_duplicate_ids(spark, divide):
    with pytest.raises(JobError, match="the id 0 is not unique"):
        divide(labelled(spark, 50, 50).union(labelled(spark, 1, 0)))


def test_stable_split_holds_out_about_20_percent_and_preserves_assignments(spark):
    before = collect_split_assignments(
        splits.with_stable_split(labelled(spark, 3_000, 2_000))
    )
    after = collect_split_assignments(
        splits.with_stable_split(labelled(spark, 1_000, 9_000))
    )
    assert before.items() <= after.items()
    assert abs(Counter(after.values())["test"] - 2_000) <= 160


def test_sample_is_deterministic_and_includes_both_classes(spark):
    df = labelled(spark, 500, 500)
    sample = sample_rows(df).collect()
    assert sorted(sample) == sorted(sample_rows(df.repartition(5)).collect())
    assert sorted(row.sample_no for row in sample) == list(range(12))
    assert {row.is_scam for row in sample} == {0, 1}
    assert sample_rows(labelled(spark, 2, 1)).count() == 5


def test_split_and_sample_queries_handle_edge_case_rows(spark, odd_dir):
    rows_by_id = {
        msg_id: (language, label, text)
        for msg_id, text, label, language in odd_rows.LABELLED
    }
    expected_labels = sorted(
        (msg_id, label)
        for msg_id, (_, label, _) in rows_by_id.items()
        if label in (0, 1)
    )
    for query in (corpus.stratified_holdout_split, corpus.approx_stable_split):
        rows = query(spark, odd_dir).collect()
        assert sorted(row[:2] for row in rows) == expected_labels
        assert {row.split for row in rows} == {"train", "test"}
    sample = corpus.sample_labelled_rows(spark, odd_dir).collect()
    assert len({row.msg_id for row in sample}) == 12
    assert all(row[2:] == rows_by_id[row.msg_id] for row in sample)
