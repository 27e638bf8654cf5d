"""Tests that closed hourly windows are published exactly once, with bounded state and every message accounted for."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from luresift.errors import JobError
from luresift.plans.incremental_sql import STREAM_CLOSED_HOURS, STREAM_LATE_ROWS
from luresift.sources.merge_table import MergeTable
from luresift.streaming import closed_hours
from tests import odd_rows
from tests.support import moment, run_sql
from tests.test_streaming import VERDICT_INPUTS, StreamingCase, Run, split_into_batches

INBOX_BY_DAY = sorted(
    random.Random(0).sample(odd_rows.INBOX, len(odd_rows.INBOX)),
    key=lambda row: row[5].date(),
)
CASE = StreamingCase(
    closed_hours,
    INBOX_BY_DAY,
    VERDICT_INPUTS,
    {closed_hours.hours_table: STREAM_CLOSED_HOURS},
)


def test_output_is_unaffected_by_batch_boundaries_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch
):
    run = Run(spark, CASE, odd_dir, tmp_path)
    original_write = MergeTable.write
    published_rows = set()
    for rows, crash_after in zip(
        split_into_batches(INBOX_BY_DAY, 3), ["/open_", "/days", "/hours"], strict=True
    ):

        def write_then_crash(
            table: MergeTable, *args, path_fragment=crash_after
        ) -> None:
            original_write(table, *args)
            if path_fragment in table.location:
                raise OSError("simulated crash")

        run.land(rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(MergeTable, "write", write_then_crash)
            run.start().awaitTermination()
        if crash_after == "/open_":
            with pytest.raises(JobError, match="middle of a batch"):
                closed_hours.close_day(spark, run.output)
        run.start().awaitTermination()
        previous_rows = published_rows
        published_rows = set(
            closed_hours.hours_table(spark, run.output).read().collect()
        )
        assert previous_rows < published_rows

    status_counts = dict(closed_hours.close_day(spark, run.output).collect())
    run.assert_batch_result()
    assert sum(status_counts.values()) == len({row[0] for row in INBOX_BY_DAY})
    assert [
        status for status, n_messages in status_counts.items() if not n_messages
    ] == ["straggler"]
    daily_counts = run_sql(STREAM_LATE_ROWS, odd_dir).to_pydict()
    assert (status_counts["late"], status_counts["untimed"]) == (
        sum(daily_counts["n_late"]),
        sum(daily_counts["n_untimed"]),
    )


def test_state_stays_bounded_and_row_for_closed_day_is_counted_as_straggler(
    spark, odd_dir, tmp_path
):
    """Use dates around the Unix epoch, which is Spark's initial watermark."""
    run = Run(spark, CASE, odd_dir, tmp_path)
    epoch_day = -int(moment().timestamp()) // 86_400
    state_row_counts, aggregate_row_counts = [], []

    def process_batch(rows) -> None:
        run.land(rows)
        query.processAllAvailable()
        query.processAllAvailable()

    query = run.start(interval="50 milliseconds")
    try:
        for day in range(epoch_day - 1, epoch_day + 3):
            timestamps = [moment(day, hours=hour, minutes=30) for hour in range(24)]
            process_batch(
                [
                    (24 * day + hour, None, "567676", "hello", ts, ts)
                    for hour, ts in enumerate(timestamps)
                ]
                * 2
            )
            state_row_counts.append(
                next(
                    p.stateOperators[0].numRowsTotal
                    for p in query.recentProgress[::-1]
                    if p.stateOperators
                )
            )
            aggregate_row_counts.append(
                closed_hours.load_open_hours(spark, run.output)
                .tallies.read_uncombined()
                .count()
            )
        process_batch(
            [(7, None, "567676", "hello", moment(epoch_day), moment(epoch_day))]
        )
    finally:
        query.stop()
    assert (state_row_counts, aggregate_row_counts) == ([24] * 4, [24, 25, 25, 25])
    status_counts = {
        status: n_messages
        for status, n_messages in closed_hours.close_day(spark, run.output).collect()
        if n_messages
    }
    assert status_counts == {"published": 4 * 24 - 1, "in_open_hour": 1, "straggler": 1}


def test_stream_uses_one_state_store_per_core_when_session_has_many_shuffle_partitions(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    run = Run(session, CASE, odd_dir, tmp_path)
    run.land(INBOX_BY_DAY[:5])
    (query := run.start()).awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "40"
