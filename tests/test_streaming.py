"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts or crashes."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise
from types import ModuleType

import pytest
from pyspark.errors import StreamingQueryException

from luresift.operators import bursts
from luresift.plans import corpus_sql, incremental_sql, verdicts_sql
from luresift.sources.merge_table import MergeTable
from luresift.sources.tables import (
    FEED_FILES,
    FEED_SOURCES,
    INBOX,
    LABELLED,
    MODEL_TERMS,
    REGISTRY,
    Table,
)
from luresift.streaming import (
    feed_ingest,
    hourly,
    live_feed,
    new_texts,
    redeliveries,
    runner,
    scam_bursts,
    verdicts,
)
from luresift.streaming.replay import replay
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    moment,
    run_sql,
    get_selected_cases,
    write_rows,
)

IN_ARRIVAL_ORDER = sorted(odd_rows.INBOX, key=lambda row: (row[5], row[0]))

ACCEPTED_MESSAGES = f"""
SELECT DISTINCT sms_id, text FROM inbox_sms
JOIN ({incremental_sql.STREAM_LATE_ROWS}) ON arrival_day = make_timestamp(epoch_us(arrived_at))::DATE
WHERE sent_at <= arrived_at AND (cutoff IS NULL OR epoch_us(sent_at) > epoch_us(cutoff))
"""
FAILED_FILES = (
    f"SELECT file_id, status FROM ({corpus_sql.FEED_FILE_AUDIT}) WHERE status <> 'ok'"
)


@dataclass
class StreamingCase:
    """A streaming job with its source rows, static inputs and the reference SQL for each output table."""

    job: ModuleType
    rows: list[tuple]
    inputs: dict[str, Table]
    expected: dict[Callable, str]
    source: tuple[str, Table] = ("inbox", INBOX)


VERDICT_INPUTS = {"model": MODEL_TERMS, "registry": REGISTRY}
CASES = {
    "verdicts": StreamingCase(
        verdicts,
        odd_rows.INBOX,
        VERDICT_INPUTS,
        {
            verdicts.verdicts_table: incremental_sql.STREAM_ANALYZE_INBOX,
            verdicts.rejects_table: verdicts_sql.REJECTED_MESSAGES,
        },
    ),
    "hourly": StreamingCase(
        hourly,
        odd_rows.INBOX,
        VERDICT_INPUTS,
        {hourly.hourly_table: incremental_sql.STREAM_HOURLY_VERDICTS},
    ),
    "bursts": StreamingCase(
        scam_bursts,
        odd_rows.INBOX,
        VERDICT_INPUTS,
        {scam_bursts.bursts_table: incremental_sql.STREAM_SCAM_BURSTS},
    ),
    "new_texts": StreamingCase(
        new_texts,
        IN_ARRIVAL_ORDER,
        {},
        {new_texts.sightings_table: incremental_sql.STREAM_DEDUP_TEXTS},
    ),
    "live_feed": StreamingCase(
        live_feed,
        [*IN_ARRIVAL_ORDER, *IN_ARRIVAL_ORDER[:20]],
        {},
        {
            live_feed.days_table: incremental_sql.STREAM_LATE_ROWS,
            live_feed.feed_table: ACCEPTED_MESSAGES,
        },
    ),
    "first_deliveries": StreamingCase(
        redeliveries,
        IN_ARRIVAL_ORDER,
        {},
        {redeliveries.deliveries_table: incremental_sql.STREAM_RECENT_REDELIVERIES},
    ),
    "feed_ingest": StreamingCase(
        feed_ingest,
        random.Random(0).sample(odd_rows.FEED_FILES, len(odd_rows.FEED_FILES)),
        {"labelled": LABELLED, "feed_sources": FEED_SOURCES},
        {
            feed_ingest.corpus_table: incremental_sql.STREAM_FEED_INGEST,
            feed_ingest.quarantine_table: FAILED_FILES,
        },
        source=("feed_files", FEED_FILES),
    ),
}


class Run:
    """Test harness for one streaming job and its landing and output directories."""

    def __init__(self, spark, case: StreamingCase, data_dir: str, work_dir) -> None:
        self.spark = spark
        self.case = case
        self.data_dir = data_dir
        self.landing = work_dir / "landing"
        self.output = str(work_dir / "output")
        self.landing.mkdir()

    def land(self, rows, days_old: int = 0) -> None:
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        staging_path = self.landing / ".incoming"
        write_rows(self.case.source[1], rows, staging_path)
        os.utime(staging_path, (0, time.time() - days_old * 86_400))
        staging_path.rename(
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )

    def start(self, **options):
        input_paths = {
            name: table.under(self.data_dir) for name, table in self.case.inputs.items()
        }
        input_paths[self.case.source[0]] = str(self.landing)
        return self.case.job.start(
            self.spark, output=self.output, **input_paths, **options
        )

    def assert_batch_result(self) -> None:
        for get_table, sql in self.case.expected.items():
            expected = run_sql(sql, self.data_dir)
            assert_same_rows(
                get_table(self.spark, self.output).read().select(expected.column_names),
                expected,
            )


def split_into_batches(rows: list, n_batches: int) -> list[list]:
    return [
        rows[start:stop]
        for start, stop in pairwise(
            len(rows) * i // n_batches for i in range(n_batches + 1)
        )
    ]


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, odd_dir, tmp_path_factory):
    """Run each job on four batches, restarting for each and injecting crashes just after and just before a write.

    The last batch's file is backdated by 30 days.
    """
    original_write = MergeTable.write
    crash_points = {}

    def write_with_injected_crash(table: MergeTable, *args) -> None:
        crash_point = crash_points.get(table.location.rpartition("/")[0])
        if crash_point != "before":
            original_write(table, *args)
        if crash_point:
            raise OSError("simulated crash")

    def run_with_crashes(run: Run) -> Run:
        steps = zip(
            split_into_batches(run.case.rows, 4),
            [None, "after", "before", None],
            [0, 0, 0, 30],
            strict=True,
        )
        for rows, crash_point, days_old in steps:
            run.land(rows, days_old)
            if crash_point:
                crash_points[run.output] = crash_point
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    run.start().awaitTermination()
                del crash_points[run.output]
            run.start().awaitTermination()
        run.start().awaitTermination()
        return run

    jobs = [case["job"] for case in get_selected_cases(request, "job")]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(jobs)) as pool:
        patch.setattr(MergeTable, "write", write_with_injected_crash)
        return {
            job: pool.submit(
                run_with_crashes,
                Run(spark, CASES[job], odd_dir, tmp_path_factory.mktemp(job)),
            )
            for job in jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_output_matches_batch_result_after_restarts_and_crashes(interrupted_runs, job):
    interrupted_runs[job].result().assert_batch_result()


def test_job_keeps_running_with_trigger_interval(spark, odd_dir, tmp_path):
    run = Run(spark, CASES["hourly"], odd_dir, tmp_path)
    query = run.start(interval="100 milliseconds")
    try:
        for rows in split_into_batches(run.case.rows, 3):
            run.land(rows)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    run.assert_batch_result()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", ["new_texts", "live_feed", "first_deliveries"])
def test_replays_unordered_multi_file_archive_in_daily_batches(
    spark, odd_dir, tmp_path, name
):
    run = Run(spark, CASES[name], odd_dir, tmp_path)
    for i, rows in enumerate(split_into_batches(odd_rows.INBOX, 3)):
        write_rows(INBOX, rows, tmp_path / "archive" / f"{i}.parquet")
    replay(
        spark,
        name.replace("_", "-"),
        str(tmp_path / "archive"),
        str(run.landing),
        run.output,
    )
    run.assert_batch_result()
    if name == "live_feed":
        assert len(live_feed.days_table(spark, run.output).loads()) == len(
            {row[5].date() for row in odd_rows.INBOX}
        )


def test_expired_ids_are_evicted_and_late_rows_stored_separately(
    spark, odd_dir, tmp_path
):
    run = Run(spark, CASES["first_deliveries"], odd_dir, tmp_path)
    for arrivals in ([0, 1, 2, 3, 100], [95, 100, 200], [2, 50, 195]):
        run.land(
            [
                (minute, None, None, None, None, moment(minutes=minute))
                for minute in arrivals
            ]
        )
        (query := run.start(window_minutes=10)).awaitTermination()

    def read_ids(get_table) -> list[int]:
        return sorted(
            row.sms_id for row in get_table(spark, run.output).read().collect()
        )

    assert read_ids(redeliveries.deliveries_table) == [0, 1, 2, 3, 95, 100, 195, 200]
    assert read_ids(redeliveries.stragglers_table) == [2, 50]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_micro_batch_rereads_only_affected_days_and_senders(
    spark, odd_dir, tmp_path, monkeypatch
):
    run = Run(spark, CASES["bursts"], odd_dir, tmp_path)
    original_find_bursts = bursts.find_bursts
    row_counts = []
    monkeypatch.setattr(
        bursts,
        "find_bursts",
        lambda df: row_counts.append(df.count()) or original_find_bursts(df),
    )

    def make_scam_rows(sender: int, *minutes: int) -> list[tuple]:
        return [
            (
                sender + minute,
                1,
                str(sender),
                odd_rows.SCAM_TEXTS[0],
                moment(minutes=minute),
                moment(),
            )
            for minute in minutes
        ]

    noon_minutes = [day * 1440 + 720 for day in range(50)]
    burst_minutes = range(0, 3 * 1440, 30)
    history = [
        *make_scam_rows(9 * 10**9, *noon_minutes),
        *make_scam_rows(8 * 10**9, *noon_minutes),
        *make_scam_rows(7 * 10**9, *burst_minutes),
    ]
    for rows in (
        history,
        [
            *make_scam_rows(9 * 10**9, 1),
            *make_scam_rows(8 * 10**9, noon_minutes[-1] + 1),
        ],
        make_scam_rows(7 * 10**9, 3 * 1440),
    ):
        run.land(rows)
        run.start().awaitTermination()
    assert row_counts[1] == 4
    assert [
        row.n_messages
        for row in scam_bursts.bursts_table(spark, run.output).read().collect()
    ] == [145]


def test_deduplication_state_expires_after_ttl(spark, odd_dir, tmp_path):
    def count_verdicts(ttl: str) -> int:
        (tmp_path / ttl).mkdir()
        run = Run(spark, CASES["verdicts"], odd_dir, tmp_path / ttl)
        for sms_id in (1, 2, 1):
            run.land([(sms_id, None, None, "hello", None, moment(-1000 * sms_id))])
            run.start(forget_after=ttl).awaitTermination()
        return verdicts.verdicts_table(spark, run.output).read().count()

    assert (count_verdicts("1 hour"), count_verdicts("1 millisecond")) == (2, 3)


def test_late_messages_extend_and_merge_stored_bursts(spark, odd_dir, tmp_path):
    run = Run(spark, CASES["bursts"], odd_dir, tmp_path)

    def ingest_and_read_bursts(*minutes: int) -> list[tuple]:
        run.land(
            [
                (
                    minute,
                    1,
                    "9876543210",
                    odd_rows.SCAM_TEXTS[0],
                    moment(minutes=minute),
                    moment(1),
                )
                for minute in minutes
            ]
        )
        run.start().awaitTermination()
        rows = scam_bursts.bursts_table(spark, run.output).read().toArrow().to_pylist()
        return sorted(
            ((row["burst_start"] - moment()).seconds // 60, row["n_messages"])
            for row in rows
        )

    assert ingest_and_read_bursts(30, 60, 90, 120, 150, 210, 220, 230, 599, 629) == [
        (30, 5),
        (210, 3),
    ]
    assert ingest_and_read_bursts(659) == [(30, 5), (210, 3), (599, 3)]
    assert ingest_and_read_bursts(180) == [(30, 9), (599, 3)]
    assert ingest_and_read_bursts(0, 261) == [(0, 10), (599, 3)]


def test_arrivals_at_or_before_unix_epoch_are_not_dropped(spark, odd_dir, tmp_path):
    run = Run(spark, CASES["first_deliveries"], odd_dir, tmp_path)
    arrivals = [moment().replace(year, 1, 1) for year in (1970, 1950, 2023)]
    run.land(
        [
            (sms_id, 1, None, "hello", None, arrived_at)
            for sms_id, arrived_at in enumerate(arrivals)
        ]
        * 2
    )
    run.start().awaitTermination()
    assert sorted(
        row.sms_id
        for row in redeliveries.deliveries_table(spark, run.output).read().collect()
    ) == [0, 1, 2]


def test_hot_key_duplicates_are_reduced_before_shuffle(spark, tmp_path):
    rows = [*odd_rows.INBOX, *[odd_rows.INBOX[0]] * 25_000]
    stream_df = INBOX.stream(
        spark, write_rows(INBOX, rows, tmp_path / "inbox" / "storm.parquet")
    )
    seen_ids = []

    def collect_ids(batch_df, load_id):
        seen_ids.extend(sms_id for (sms_id,) in batch_df.select("sms_id").collect())

    runner.run_batches(
        runner._deduplicate_within_batches(stream_df), collect_ids, str(tmp_path), None
    ).awaitTermination()
    assert set(seen_ids) == {row[0] for row in rows}
    assert len(seen_ids) <= len(set(seen_ids)) + 2
