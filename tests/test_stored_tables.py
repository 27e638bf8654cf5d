"""Tests that published outputs and merge tables remain consistent after partial writes."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from luresift.errors import MissingInputError
from luresift.runtime import create_local_df
from luresift.sources import files, versions
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import Table
from tests.support import simulate_incomplete_write

COUNTS = Table("counts", "key STRING, n BIGINT", "Count first.")


def counts(spark, **values):
    return create_local_df(spark, values.items(), COUNTS.schema)


def create_failing_df(spark):
    failing_col = when(col("id") == 7, raise_error("lost")).otherwise(1).cast("long")
    return spark.range(8, numPartitions=8).select(
        lit("a").alias("key"), failing_col.alias("n")
    )


def create_sum_table(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(spark, str(path), COUNTS.schema, sum_by_key, **options)


def test_read_returns_latest_complete_version(spark, tmp_path):
    location = str(tmp_path)
    simulate_incomplete_write(counts(spark, partial=1), tmp_path / "v00000001")
    with pytest.raises(MissingInputError, match="Count first"):
        COUNTS.read(spark, location)

    versions.publish(counts(spark, a=1), location)
    with pytest.raises(Exception, match="lost"):
        versions.publish(create_failing_df(spark), location)
    assert dict(COUNTS.read(spark, location).collect()) == {"a": 1}

    versions.publish(counts(spark, b=2), location)
    assert dict(COUNTS.read(spark, location).collect()) == {"b": 2}


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    versions.publish(counts(spark, a=1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_merge_upserts_and_is_idempotent_per_load(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.merge(counts(spark, a=1, b=1), "load-1")
    table.merge(counts(spark, b=2, c=2), "load-10")
    table.merge(counts(spark, a=1, b=1), "load-1")
    assert dict(table.read().collect()) == {"a": 1, "b": 3, "c": 2}
    assert table.loads() == {"load-1", "load-10"}


def test_incomplete_load_is_ignored_and_can_be_retried(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    table.merge(counts(spark, a=1), "first")
    simulate_incomplete_write(counts(spark, a=5), tmp_path / "v00000002")
    with pytest.raises(Exception, match="lost"):
        table.merge(create_failing_df(spark), "second")
    assert (dict(table.read().collect()), table.loads()) == ({"a": 1}, {"first"})

    table.merge(counts(spark, a=5), "second")
    assert dict(table.read().collect()) == {"a": 6}


def test_compaction_limits_versions_read_and_preserves_load_history(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, compact_every=2)
    for i in [*range(6), 0]:
        table.merge(counts(spark, a=1), f"load-{i}")
        assert (
            len({file.split("/v0")[1][:7] for file in table.read().inputFiles()}) <= 2
        )
    assert dict(table.read().collect()) == {"a": 6}


def test_file_listing_per_merge_stays_bounded_over_50_loads(
    spark, tmp_path, monkeypatch
):
    original_matching = files.matching
    listing_counts = []

    def matching_spy(*args):
        matches = original_matching(*args)
        listing_counts[-1] += len(matches)
        return matches

    monkeypatch.setattr(files, "matching", matching_spy)
    table = MergeTable(spark, str(tmp_path), COUNTS.schema, compact_every=4)
    for i in range(50):
        listing_counts.append(0)
        table.merge(counts(spark, a=i), f"batch-{i}")
    assert max(listing_counts) < 16
    assert len({file.split("/v0")[1][:7] for file in table.read().inputFiles()}) < 10
    assert sorted(row.n for row in table.read().collect()) == list(range(50))


def test_read_uncombined_prunes_partitions(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        COUNTS.schema,
        partition=lambda: col("n") % 3,
        compact_every=2,
    )
    for start in (0, 3, 6):
        table.merge(counts(spark, a=start, b=start + 1, c=start + 2))
    assert sorted(row.n for row in table.read_uncombined([0, 2]).collect()) == [
        0,
        2,
        3,
        5,
        6,
        8,
    ]
    assert not table.read_uncombined([]).inputFiles()


def test_missing_version_dir_never_causes_silent_data_loss(spark, tmp_path):
    def copy_table_without(version_dir: str) -> MergeTable:
        shutil.copytree(
            tmp_path / "table",
            tmp_path / version_dir,
            ignore=shutil.ignore_patterns(version_dir),
        )
        return create_sum_table(spark, tmp_path / version_dir, compact_every=2)

    for i in range(3):
        create_sum_table(spark, tmp_path / "table", compact_every=2).merge(
            counts(spark, a=1), f"load-{i}"
        )
    compacted_table = copy_table_without("v00000001")
    compacted_table.merge(counts(spark, a=1), "load-3")
    assert dict(compacted_table.read().collect()) == {"a": 4}
    with pytest.raises(MissingInputError, match="v00000001"):
        compacted_table.merge(counts(spark, a=1), "load-0")
    with pytest.raises(MissingInputError, match="v00000004"):
        copy_table_without("v00000004").read()
