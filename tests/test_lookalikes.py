"""Tests for the edit-distance join against a brute-force Levenshtein reference. All hosts are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from luresift.operators import edit_distance, joins, links
from luresift.runtime import create_local_df
from luresift.sources.tables import HOST_CHECKS, INBOX
from tests.support import moment


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def joined(spark, left_names, right_names):
    return edit_distance.find_pairs_within_two_edits(
        *(
            create_local_df(spark, zip(side), "name STRING")
            for side in (left_names, right_names)
        )
    )


def assert_all_pairs_found(spark, left_names, right_names) -> None:
    candidates = (
        (left, right)
        for left, right in product(left_names, right_names)
        if abs(len(left) - len(right)) <= 2
    )
    expected = [
        (left, right, distance)
        for left, right in candidates
        if (distance := levenshtein(left, right)) <= 2
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert sorted(joined(spark, left_names, right_names).collect()) == sorted(expected)


def apply_random_edits(rng: random.Random, name: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(name))
        name = name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]
    return name


def test_finds_all_pairs_of_short_strings(spark):
    strings = [
        "".join(chars) for length in range(8) for chars in product("a😀", repeat=length)
    ]
    assert_all_pairs_found(spark, strings, strings[::3])


@pytest.mark.parametrize("crowd", [2, 256])
def test_finds_edits_at_any_position_including_in_split_buckets(
    spark, uncoalesced, monkeypatch, crowd
):
    monkeypatch.setattr(edit_distance, "CROWD", crowd)
    if crowd > 2:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    suffixes = ["", ".test", ".pages.example"]
    names = {
        "".join(rng.choices("abcé", k=rng.randrange(1, 12))) + rng.choice(suffixes)
        for _ in range(50)
    }
    assert_all_pairs_found(
        spark,
        {apply_random_edits(rng, name, "abé.") for name in sorted(names) * 5},
        names,
    )


def test_long_shared_domain_avoids_all_pairs_comparison(spark, monkeypatch, capsys):
    original_candidates = edit_distance._candidates
    candidate_counts = []

    def count_candidates(*sides):
        for candidates_df in original_candidates(*sides):
            candidate_counts.append(candidates_df.distinct().count())
            yield candidates_df

    monkeypatch.setattr(edit_distance, "_candidates", count_candidates)
    rng = random.Random(1)
    hosts = [f"{rng.getrandbits(40):010x}.pages.host.example" for _ in range(1000)]
    pairs_df = joined(spark, [*hosts[:200], f"x{hosts[-1]}"], hosts[200:])
    assert pairs_df.collect() == [(f"x{hosts[-1]}", hosts[-1], 1)]
    assert sum(candidate_counts) < 200 * 800 / 10
    pairs_df.explain()
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        capsys.readouterr().out.split()
    )


def test_only_unrated_hosts_are_matched_and_ranked(spark):
    texts = [
        "http://bnak.example/a www.BNAK.example",
        "https://bnak.example",
        "www.a.bank.example www.bank.example",
    ]
    inbox = [
        (sms_id, 1, None, text, None, moment(3 - sms_id))
        for sms_id, text in enumerate(texts)
    ] * 2
    ratings = {
        " Bank.Example": "clean",
        "bnäk.example": "malicious",
        "bnak.exampl": None,
        "b.bank.example": "clean",
    }
    rows = [
        (check_id, *check, moment()) for check_id, check in enumerate(ratings.items())
    ]
    checks_df = create_local_df(spark, rows, HOST_CHECKS.schema)
    actual = links.find_lookalike_hosts(
        links.summarize_linked_hosts(create_local_df(spark, inbox, INBOX.schema)),
        checks_df,
    ).toArrow()
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == [
        ("bnak.example", "bank.example", 2, "clean", 2, 2, moment(2)),
        ("bnak.example", "bnäk.example", 1, "malicious", 1, 2, moment(2)),
    ]
