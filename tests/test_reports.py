"""Tests for reports on a small dataset with hand-computed expected results. All messages are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from luresift.plans.catalogue import run_query
from luresift.sources import tables
from tests.support import moment, write_rows

MOBILE = "9000000001"

# This model classifies a message as a scam if and only if it contains the word "pay".
MODEL = [(0, "word", "pay", 1.0, 6.0), (1, "intercept", "", 1.0, -3.0)]
INBOX = [
    (1, 7, MOBILE, "hello friend", moment(minutes=0), moment(0)),
    (2, 7, MOBILE, "still there?", moment(minutes=5), moment(0)),
    (
        3,
        7,
        MOBILE,
        "Your PAR\N{ZERO WIDTH SPACE}CEL is held, pay and share the OTP",
        moment(minutes=9),
        moment(0),
    ),
    (
        3,
        7,
        MOBILE,
        "Your PAR\N{ZERO WIDTH SPACE}CEL is held, pay and share the OTP",
        moment(minutes=9),
        moment(0),
    ),
    (4, 8, MOBILE, "pay at http://kyc.example", moment(minutes=1), moment(1)),
    (5, 8, "VM-ACME", "pay the customs duty", None, moment(1)),
    (6, 9, " xx-acme", "your statement", None, moment(1)),
    (7, 9, "ACMEX", "आपका इनाम तैयार है pay", None, moment(1)),
    (8, 9, "vm-acme", "your statement", None, moment(1)),
    (9, 9, None, "pay for your loan", None, moment(1)),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("by-hand"))
    feed_csv = b"text,label\nnew,spam\nnew,ham\nknown,ham\na,b,c\n,ham\nodd,maybe\n"
    rows_by_table = {
        tables.INBOX: INBOX,
        tables.MODEL_TERMS: MODEL,
        tables.REGISTRY: [("ACME", "Acme Bank", "bank"), ("IDLE", "Idle Mart", "shop")],
        tables.LABELLED: [(1, "known", 0, None)],
        tables.FEED_SOURCES: [("feed", 1, "text", "label", "ham", "spam", False)],
        tables.FEED_FILES: [
            (1, "feed", "a.csv", moment(), feed_csv),
            (2, "feed", "b.csv", moment(), None),
        ],
    }
    for table, rows in rows_by_table.items():
        write_rows(table, rows, table.under(data_dir))

    def collect_report(name: str, *excluded_columns: str) -> set[tuple]:
        return set(
            map(
                tuple,
                run_query(spark, name, data_dir).drop(*excluded_columns).collect(),
            )
        )

    return collect_report


def test_funnel_accounts_for_every_record(report):
    assert report("feed_source_funnel") == {("feed", 2, 1, 6, 1, 1, 1, 0, 2, 1)}


def test_spoofing_report_counts_scams_per_registered_brand(report):
    assert report("brand_spoofing_report") == {
        ("ACME", "Acme Bank", 3, 2, 1, 2, 2 / 3),
        ("IDLE", "Idle Mart", 0, 0, 0, 0, None),
    }


def test_trust_building_requires_benign_messages_before_scam(report):
    assert report("trust_building_sequences", "strike_at") == {(MOBILE, 7, 3, 2, 540)}


def test_sender_findings_include_checked_value(report):
    assert report("sender_findings", "detail") == {
        (MOBILE, "format", MOBILE, -4, "Likely Fake", 4),
        ("VM-ACME", "prefix", "VM", 2, "Legitimate", 2),
        ("VM-ACME", "code", "ACME", 3, "Legitimate", 2),
        ("XX-ACME", "prefix", "XX", -1, "Suspicious", 1),
        ("XX-ACME", "code", "ACME", 3, "Suspicious", 1),
        ("ACMEX", "code", "ACMEX", 3, "Legitimate", 1),
    }
    assert all(
        f'"{subject}"' in detail
        for _, _, subject, _, detail, *_ in report("sender_findings")
    )
