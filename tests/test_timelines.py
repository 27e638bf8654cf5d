"""Test per-key window scans against a plain Python loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from luresift.operators import timelines
from luresift.operators.timelines import (
    first_after,
    last_before,
    get_max_rows_per_key,
    sum_before,
    with_window_scans,
)
from luresift.runtime import create_local_df


def run_scans(spark, rows: list[tuple]):
    df = create_local_df(spark, rows, "name STRING, place BIGINT, value BIGINT")
    value = col("value")
    scans = {
        "total": sum_before(value),
        "before": last_before(value),
        "after": first_after(value),
    }
    return with_window_scans(
        df, ["name"], ["place"], get_max_rows_per_key(df, ["name"]), **scans
    )


@pytest.mark.parametrize("rows_per_window", [0, 10_000])
def test_scans_match_reference_with_and_without_key_splitting(
    spark, uncoalesced, monkeypatch, rows_per_window
):
    monkeypatch.setattr(timelines, "ROWS_PER_WINDOW", rows_per_window)
    rng = random.Random(0)
    # The sparse key's two values must propagate across range partitions that contain only nulls.
    values = {"sparse": [5, *[None] * 900, -5], "single": [1], "void": [None] * 3}
    values |= {
        key: rng.choices([None, -2, 0, 7], k=size)
        for key, size in [(None, 400), ("a", 9), ("z", 40)]
    }
    expected = []
    for key, timeline in values.items():
        for i, value in enumerate(timeline):
            preceding, following = (
                [v for v in frame if v is not None]
                for frame in (timeline[:i], timeline[i + 1 :])
            )
            before = next(reversed(preceding), None)
            after = next(iter(following), None)
            expected.append((key, i or None, value, sum(preceding), before, after))

    actual = run_scans(
        spark, [row[:3] for row in rng.sample(expected, len(expected))]
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_hot_key_is_split_across_partitions(spark, uncoalesced, monkeypatch):
    monkeypatch.setattr(timelines, "ROWS_PER_WINDOW", 100)
    scanned_df = run_scans(spark, [("hot", i, 1) for i in range(4000)]).withColumn(
        "task", spark_partition_id()
    )
    stats = (
        scanned_df.groupBy("task")
        .agg(count("*").alias("n_rows"), F.max("total").alias("total"))
        .collect()
    )
    assert max(row.total for row in stats) == 3999
    assert len(stats) > 1
