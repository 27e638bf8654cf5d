"""Tests that streaming verdicts match the batch result for any arrival order of messages and registry changes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from luresift.plans.incremental_sql import STREAM_LIVE_REGISTRY_VERDICTS
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import INBOX, MODEL_TERMS, REGISTRY, REGISTRY_CHANGES
from luresift.streaming import live_registry, verdicts
from tests import odd_rows
from tests.support import assert_same_rows, moment, run_sql, write_rows


class Run:
    """Test harness for the streaming job and its two landing directories."""

    def __init__(self, spark, data_dir: str, base_dir) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output = str(base_dir / "output")
        self.landings = {
            table: base_dir / table.name for table in (INBOX, REGISTRY_CHANGES)
        }
        for landing_dir in self.landings.values():
            landing_dir.mkdir()

    def land(self, table, rows) -> None:
        staging_path = self.landings[table] / ".incoming"
        write_rows(table, rows, staging_path)
        staging_path.rename(
            staging_path.with_name(
                f"{len(list(staging_path.parent.iterdir()))}.parquet"
            )
        )

    def start(self, **options):
        model_path = MODEL_TERMS.under(self.data_dir)
        registry_path = REGISTRY.under(self.data_dir)
        inbox_dir, changes_dir = map(str, self.landings.values())
        return live_registry.start(
            self.spark,
            inbox_dir,
            changes_dir,
            model_path,
            self.output,
            registry_path,
            **options,
        )

    def verdicts(self):
        return live_registry.verdicts_table(self.spark, self.output).read()


def test_handles_out_of_order_and_duplicate_changes_across_restarts_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    run = Run(spark, odd_dir, tmp_path)
    original_write = MergeTable.write
    changes = odd_rows.REGISTRY_CHANGES
    steps = [
        (odd_rows.INBOX[:300], changes[3:4], None),
        (odd_rows.INBOX[300:450], changes[::2], "registry_history"),
        (odd_rows.INBOX[400:], changes[1:], "verdicts"),
    ]
    for message_batch, change_batch, crash_after in steps:

        def write_then_crash(table: MergeTable, *args, table_name=crash_after) -> None:
            original_write(table, *args)
            if table.location.endswith(table_name):
                raise OSError("simulated crash")

        run.land(INBOX, message_batch)
        run.land(REGISTRY_CHANGES, change_batch)
        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated crash"
            ):
                patch.setattr(MergeTable, "write", write_then_crash)
                run.start().awaitTermination()
        run.start().awaitTermination()

    expected = run_sql(STREAM_LIVE_REGISTRY_VERDICTS, odd_dir)
    assert_same_rows(run.verdicts().select(live_registry.VERDICT_COLUMNS), expected)
    assert not run.verdicts().filter("revision > 0").isEmpty()
    quarantined = live_registry.quarantine_table(spark, run.output).read().collect()
    assert sorted(row.change_id for row in quarantined) == [10, 11, 12, 13, 14]
    n_rejected = verdicts.rejects_table(spark, run.output).read().count()
    assert expected.num_rows + n_rejected == len({row[0] for row in odd_rows.INBOX})


def test_running_stream_revises_only_affected_verdicts(
    spark, odd_dir, tmp_path, monkeypatch
):
    run = Run(spark, odd_dir, tmp_path)
    original_read = MergeTable.read_uncombined
    partitions_read = []

    def read_and_record(table: MergeTable, partitions=None):
        partitions_read.extend(partitions or [])
        return original_read(table, partitions)

    def ingest_and_get_ratings(table, rows) -> list[tuple[str, int]]:
        run.land(table, rows)
        query.processAllAvailable()
        query.processAllAvailable()
        return [
            (row.sender_verdict, row.revision)
            for row in sorted(run.verdicts().collect())
        ]

    monkeypatch.setattr(MergeTable, "read_uncombined", read_and_record)
    query = run.start(interval="50 milliseconds")
    try:
        arrivals = [("MYNEWCO", 0), ("MYNEWCO", 1), ("MYNEWCO", 2), ("NOBODY", 2)]
        messages = [
            (sms_id, 1, sender, "hello", None, moment(day))
            for sms_id, (sender, day) in enumerate(arrivals)
        ]
        fake, legitimate = "Likely Fake", "Legitimate"
        assert ingest_and_get_ratings(INBOX, messages) == [(fake, 0)] * 4
        after_upsert = ingest_and_get_ratings(
            REGISTRY_CHANGES, [(1, "NEWCO", "upsert", None, None, moment(1))]
        )
        assert after_upsert == [(fake, 0), (legitimate, 1), (legitimate, 1), (fake, 0)]
        after_delete = ingest_and_get_ratings(
            REGISTRY_CHANGES, [(2, "NEWCO", "delete", None, None, moment(2))]
        )
        assert after_delete == [(fake, 0), (legitimate, 1), (fake, 2), (fake, 0)]
    finally:
        query.stop()
    assert len(partitions_read) == 2 + 1
