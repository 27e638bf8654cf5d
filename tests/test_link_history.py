"""Tests for point-in-time link ratings and retroactive warnings. All messages and hosts are synthetic."""

from __future__ import annotations

from datetime import timezone

import pytest

from luresift.jobs.hosts import recall_links
from luresift.sources.tables import HOST_CHECKS, INBOX
from tests.support import moment, published, write_rows

# (host, rating, hour). The last two checks have the same timestamp, so the higher ID breaks the tie.
CHECKS = [
    ("bait.example", "clean", 1),
    ("bait.example", None, 3),
    (" BAIT.example", "malicious", 6),
    ("bait.example", "malicious", 9),
    ("pages.example", "malicious", 0),
    ("shop.pages.example", "malicious", 5),
    ("shop.pages.example", "clean", 5),
]
# (recipient, text, hour)
MESSAGES = [
    (7, "http://bait.example/a and www.m.bait.example", 0),
    (7, "http://bait.example/b", 4),
    (8, "http://bait.example/c", 6),
    (None, "http://bait.example/d", 5),
    (9, "http://shop.pages.example", 4),
    (9, "http://shop.pages.example http://new.example http://?", 5),
]


def hour_of(instant) -> int | None:
    return instant and instant.astimezone(timezone.utc).hour


def test_rates_links_as_of_arrival_and_warns_recipients_once(spark, tmp_path):
    checks = [
        (check_id, host, rating, moment(hours=hour))
        for check_id, (host, rating, hour) in enumerate(CHECKS)
    ]
    inbox = [
        (i, recipient, None, text, None, moment(hours=hour))
        for i, (recipient, text, hour) in enumerate(MESSAGES)
    ]
    input_paths = write_rows(INBOX, inbox * 2, tmp_path / "inbox"), write_rows(
        HOST_CHECKS, checks * 2, tmp_path / "checks"
    )

    rated_links = (
        recall_links(spark, *input_paths, str(tmp_path))
        .orderBy("sms_id", "link_no")
        .collect()
    )
    assert [
        (link.rating_then, link.rating_now, hour_of(link.exposed_at))
        for link in rated_links
    ] == [
        *[("unknown", "malicious", 6)] * 2,
        ("clean", "malicious", 6),
        ("malicious", "malicious", None),
        ("clean", "malicious", 6),
        ("malicious", "clean", None),
        ("clean", "clean", None),
        *[("unknown", "unknown", None)] * 2,
    ]
    (warning,) = published(spark, tmp_path / "warnings")
    assert (*warning[:3], *map(hour_of, warning[3:])) == (7, "bait.example", 2, 0, 6)
    assert published(spark, tmp_path / "blind_spots") == [
        (moment().date(), 9, 5, 4, 1, 15 / 4, pytest.approx(0.8))
    ]
