"""Tests that every exact query returns the same rows as its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from luresift import runtime
from luresift.model import features
from luresift.operators import joins, messages, senders, timelines
from luresift.plans import flags_sql, senders_sql
from luresift.plans.catalogue import discover_queries
from tests.support import assert_same_rows, run_sql, get_selected_cases

QUERIES = discover_queries()

# Reference statements that exclude free-text columns.
STATEMENTS_WITH_EXCLUDED_COLUMNS = {
    "red_flag_checklist": (flags_sql.RAISED_FLAGS, ["detail"]),
    "sender_check": (senders_sql.SENDER_RATINGS, ["reasons", "warnings"]),
    "sender_findings": (senders_sql.POINTS_PER_FINDING, ["detail"]),
}


def _find_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


STATEMENTS = {
    name: (_find_statement(name), []) for name in QUERIES if _find_statement(name)
} | STATEMENTS_WITH_EXCLUDED_COLUMNS


def check(spark, name: str, data_dir: str) -> int:
    statement, excluded_columns = STATEMENTS[name]
    expected = run_sql(statement, data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir).drop(*excluded_columns), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, uncoalesced):
    cases = [
        (case["name"], case["tables"]) for case in get_selected_cases(request, "tables")
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            case: pool.submit(check, spark, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    n_rows = comparisons[name, tables].result()
    assert n_rows > 0 or tables != "odd_dir"


@pytest.mark.parametrize(
    "name",
    [
        "brand_spoofing_report",
        "link_reputation",
        "merge_reviews_into_corpus",
        "registry_sync_impact",
        "scam_sender_rings",
        "sender_check",
        "sender_check_as_of",
        "stream_scam_bursts",
        "trust_building_sequences",
    ],
)
def test_matches_sql_with_tables_too_large_to_broadcast(
    spark, odd_dir, uncoalesced, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(senders, "INLINE_CODES", 0)
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["link_reputation_as_of", "registry_history", "sender_check_as_of"]
)
def test_matches_sql_with_timelines_too_long_for_one_task(
    spark, odd_dir, uncoalesced, monkeypatch, name
):
    monkeypatch.setattr(timelines, "ROWS_PER_WINDOW", 0)
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["stream_analyze_inbox"],
)
def test_matches_sql_with_model_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(features, "BROADCAST_TERMS", 10)
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "embedded_links",
        "scam_contact_report",
        "trust_building_sequences",
    ],
)
def test_matches_sql_with_inbox_large_enough_to_skip_repartitioning(
    spark, odd_dir, monkeypatch, name
):
    for module in (runtime, messages):
        monkeypatch.setattr(module, "fills_cluster", lambda *_: True)
    check(spark, name, odd_dir)
