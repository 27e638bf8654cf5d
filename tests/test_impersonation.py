"""Tests for detecting hosts that impersonate a clean site. All hosts are synthetic."""

from __future__ import annotations

from luresift.jobs import hosts
from luresift.operators import impersonation, joins
from luresift.runtime import create_local_df
from luresift.sources.tables import HOST_CHECKS, INBOX
from tests.support import moment, published, write_rows

RATINGS = {
    "acmebank.example": "clean",
    "pay.acmebank.example": "clean",
    "zip-wallet.co.in": "clean",
    "pay.example": "clean",
    "m.cornerstore.co.in": "clean",
    "invalid": None,
    "prizes.example": "malicious",
    "acmebank-kyc.example": "malicious",
}
IMPERSONATION_CASES = [
    ("acmebank.test", "acmebank.example", "acmebank", False, "own_name"),
    ("acmebank.co.in", "acmebank.example", "acmebank", False, "own_name"),
    ("4crn3b4nk.test", "acmebank.example", "4crn3b4nk", True, "own_name"),
    ("acme-bank.test", "acmebank.example", "acme-bank", True, "own_name"),
    (
        "m.my-acmebank-kyc7.invalid",
        "acmebank.example",
        "acmebank",
        False,
        "added_words",
    ),
    ("acmebank.example.login.test", "acmebank.example", "acmebank", False, "subdomain"),
    (
        "acmebank.acmebank-z1pvvallet.test",
        "acmebank.example",
        "acmebank",
        False,
        "added_words",
    ),
    (
        "acmebank.acmebank-z1pvvallet.test",
        "zip-wallet.co.in",
        "z1pvvallet",
        True,
        "added_words",
    ),
]
UNFLAGGED_HOSTS = [
    *(
        "help.acmebank.example",
        "acmebank-kyc.example",
        "pay-now.test",
        "prizes.test",
        "acmebanker.test",
    ),
    *(
        "cornerstore.co.in",
        "pay.cornerstore.co.in",
        "shop.acmebank",
        "acmebank",
        "--..-.test",
        "x" * 20_000 + ".test",
    ),
]


def checks(ratings: dict) -> list[tuple]:
    return [
        (check_id, host, rating, moment())
        for check_id, (host, rating) in enumerate(ratings.items())
    ]


def test_watch_classifies_impersonations_and_ignores_other_hosts(spark, tmp_path):
    linked_hosts = dict.fromkeys(
        [*(row[0] for row in IMPERSONATION_CASES), *UNFLAGGED_HOSTS]
    )
    messages = [
        (i, 1, None, f"see https://{host}/a", None, moment())
        for i, host in enumerate(linked_hosts)
    ]
    inbox_path = write_rows(INBOX, messages * 2, tmp_path / "inbox.parquet")
    result_df = hosts.watch(
        spark,
        inbox_path,
        write_rows(HOST_CHECKS, checks(RATINGS), tmp_path / "checks"),
        str(tmp_path),
    )
    assert sorted(
        result_df.select("host", "site", "worn_as", "is_respelled", "trick").collect()
    ) == sorted(IMPERSONATION_CASES)
    site_counts = {
        row.site: (row.n_hosts, row.n_mentions)
        for row in published(spark, tmp_path / "imitated_sites")
    }
    assert site_counts == {"acmebank.example": (7, 7), "zip-wallet.co.in": (1, 1)}


def test_join_key_skewed_on_both_sides_yields_one_row_per_host(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    linked_hosts = ((f"acmebank-{i}.test", 1, moment()) for i in range(2000))
    linked_hosts = create_local_df(
        spark, linked_hosts, "host STRING, n_messages LONG, first_seen TIMESTAMP"
    )
    checks_df = create_local_df(
        spark,
        checks({f"s{i}.acmebank.example": "clean" for i in range(2000)}),
        HOST_CHECKS.schema,
    )
    counts_df = (
        impersonation.find_impersonations(linked_hosts, checks_df)
        .groupBy("site", "n_sites")
        .count()
    )
    assert counts_df.collect() == [("s0.acmebank.example", 2000, 2000)]
