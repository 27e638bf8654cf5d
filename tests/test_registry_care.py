"""Tests for registry history and listing proposals. All brands, messages and hosts are synthetic."""

from __future__ import annotations

from datetime import timezone

import pytest
from pyspark.sql.functions import col

from luresift.errors import JobError
from luresift.functions.metrics import wilson_interval
from luresift.jobs import registry
from luresift.operators.proposals import ListingPolicy
from luresift.plans.senders_sql import REGISTRY_PROPOSALS
from luresift.runtime import create_local_df
from luresift.sources.tables import (
    HOST_CHECKS,
    INBOX,
    MODEL_TERMS,
    REGISTRY,
    REGISTRY_CHANGES,
    REVIEWS,
)
from tests.support import assert_same_rows, moment, published, run_sql, write_rows

PLAIN = "your parcel is here"
SCAM = "claim your prize"
BAIT = "see http://m.bait.example"

# Maps each sender to its message texts and the expected decision for its brand code.
SENDERS = {
    "VM-HONEST": ([PLAIN] * 59 + [SCAM], "list"),
    "VM-CLEARED": ([SCAM] * 10 + [PLAIN] * 30, "list"),
    "VM-FRESH": ([PLAIN] * 6, "too_new"),
    "VM-SLY": ([PLAIN] * 100, "reported"),
    "VM-LOUD": ([SCAM] * 30, "sends_scams"),
    "VM-LINKER": ([BAIT] * 30, "sends_scams"),
    "VM-MIXED": ([SCAM] * 4 + [PLAIN] * 26, "undecided"),
    "PAYO": ([PLAIN] * 40, "shelters_scams"),
    "XX-PAYOKYC": ([SCAM] * 10, "too_new"),
    "VM-ACMEBK": ([PLAIN] * 40, None),
    "9000000001": ([PLAIN] * 40, None),
}


def test_history_adds_version_only_when_listing_changes(spark, tmp_path):
    changes = [
        (1, "ACME", "upsert", "Acme", None, moment(hours=1)),
        (2, "ACME", "upsert", "Acme", "bank", moment(hours=2)),
        (4, "acme ", "delete", None, None, moment(hours=3)),
        (3, "ACME", "upsert", "Outranked", "bank", moment(hours=3)),
        (5, "ACME", "delete", "Gone already", None, moment(hours=4)),
        (6, "ACME", "upsert", None, None, moment(hours=5)),
        (7, "NEW", "delete", None, None, moment(hours=1)),
        (8, "NEW", "upsert", "New", "shop", moment(hours=2)),
        (9, "NEW", "rename", "Invalid", "shop", moment(hours=3)),
    ]
    changes_path = write_rows(REGISTRY_CHANGES, changes[::-1] * 2, tmp_path / "changes")
    seed_path = write_rows(REGISTRY, [("ACME", "Acme", None)], tmp_path / "seed")
    history = (
        registry.trace(spark, changes_path, str(tmp_path), seed_path)
        .orderBy("code", "version")
        .collect()
    )
    assert [
        (
            *row[:4],
            *(ts and ts.astimezone(timezone.utc).hour for ts in row[4:6]),
            *row[6:],
        )
        for row in history
    ] == [
        ("ACME", 1, "Acme", None, None, 2, "original", "updated"),
        ("ACME", 2, "Acme", "bank", 2, 3, "updated", "withdrawn"),
        ("ACME", 3, None, None, 5, None, "relisted", None),
        ("NEW", 1, "New", "shop", 2, None, "added", None),
    ]


def test_proposes_only_established_clean_brands_that_match_no_scam_senders(
    spark, tmp_path
):
    messages = [
        (sender, i, text)
        for sender, (texts, _) in SENDERS.items()
        for i, text in enumerate(texts)
    ]
    inbox = [
        (sms_id, i, sender, text, None, moment(i % 10))
        for sms_id, (sender, i, text) in enumerate(messages)
    ]
    labels = {("VM-SLY", i): 1 for i in range(3)} | {
        ("VM-CLEARED", i): 0 for i in range(10)
    }
    rows_by_table = {
        INBOX: inbox * 2,
        REVIEWS: [
            (sms_id, sms_id, 1, labels.get(message[:2]), moment(11))
            for sms_id, message in enumerate(messages)
        ],
        HOST_CHECKS: [(1, "bait.example", "malicious", moment())],
        MODEL_TERMS: [(0, "word", "prize", 1.0, 6.0), (1, "intercept", "", 1.0, -3.0)],
        REGISTRY: [("ACME", "Acme", "bank")],
    }
    *input_paths, registry_path = (
        write_rows(table, rows, table.under(str(tmp_path)))
        for table, rows in rows_by_table.items()
    )

    proposals_df = registry.propose(spark, *input_paths, str(tmp_path), registry_path)
    expected = {
        sender.rpartition("-")[2]: decision
        for sender, (_, decision) in SENDERS.items()
        if decision
    }
    assert dict(proposals_df.select("code", "decision").collect()) == expected
    assert_same_rows(proposals_df, run_sql(REGISTRY_PROPOSALS, str(tmp_path)))
    assert sorted(
        row.code for row in published(spark, tmp_path / "proposed_registry")
    ) == ["ACME", "CLEARED", "HONEST"]
    assert ("list", 2, 100, 1, 10, 0) in published(spark, tmp_path / "decisions")


def test_wilson_interval_matches_published_values(spark):
    # Worked examples from Newcombe, "Two-sided confidence intervals for the single proportion", 1998.
    intervals = {
        (81, 263): (0.2553, 0.3662),
        (0, 20): (0, 0.1611),
        (1, 29): (0.0061, 0.1718),
        (0, 0): (0, 1),
    }
    counts_df = create_local_df(spark, intervals, "hits BIGINT, trials BIGINT")
    actual = counts_df.select(*wilson_interval(col("hits"), col("trials"))).collect()
    assert list(map(tuple, actual)) == [
        pytest.approx(bounds, abs=1e-4) for bounds in intervals.values()
    ]


def test_listing_policy_rejects_out_of_range_scam_share():
    with pytest.raises(JobError, match="between 0 and 1"):
        ListingPolicy(max_scam_share=15)
