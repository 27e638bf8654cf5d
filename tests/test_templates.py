"""Test inbox templates against a brute-force pairwise comparison. All messages are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import pytest

from luresift.jobs import families
from luresift.operators import joins, templates
from luresift.runtime import create_local_df
from luresift.sources.tables import INBOX, LABELLED, MODEL_TERMS, REVIEWS
from tests import brute_force
from tests.support import moment, published, read_rows
from tests.test_families import brute_force_groups


def wording(text: str | None) -> frozenset:
    return frozenset(
        word for word in brute_force.clean(text).split() if not re.search(r"\d", word)
    )


def pattern(texts: list[str]) -> str:
    doc_freq = Counter(word for text in texts for word in wording(text))
    runs = groupby(
        brute_force.clean(texts[0]).split(" "),
        lambda word: 2 * doc_freq[word] > len(texts),
    )
    return " ".join(" ".join(words) if is_fixed else "*" for is_fixed, words in runs)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_templates_match_brute_force(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    messages = sorted(
        {row for row in read_rows(INBOX, data_dir) if (row[3] or "").strip()}
    )
    labelled = [
        (wording(text), label)
        for _, text, label, _ in read_rows(LABELLED, data_dir)
        if label in (0, 1)
    ]
    word_sets = {wording(row[3]) for row in messages} | {words for words, _ in labelled}
    family_by_words = brute_force_groups(
        {words: words for words in word_sets}, Fraction(7, 10)
    )
    members = defaultdict(list)
    labels = defaultdict(list)
    for row in messages:
        members[family_by_words[wording(row[3])]].append(row)
    for words, label in labelled:
        labels[family_by_words[words]].append(label)
    expected = [
        (
            rows[0][0],
            len(rows),
            len(labels[family]),
            sum(labels[family]),
            pattern([row[3] for row in rows]),
        )
        for family, rows in members.items()
    ]

    input_paths = (table.under(data_dir) for table in (INBOX, LABELLED, MODEL_TERMS))
    templates_df = families.find_templates(spark, *input_paths, str(tmp_path))
    actual_df = templates_df.select(
        "template_id", "n_messages", "n_labelled", "n_labelled_scams", "pattern"
    )
    assert sorted(actual_df.collect()) == sorted(expected)
    assignments = sorted(
        (row.sms_id, row.template_id)
        for row in published(spark, tmp_path / "assignments")
    )
    assert assignments == sorted(
        (row[0], rows[0][0]) for rows in members.values() for row in rows
    )
    daily_novelty = published(spark, tmp_path / "novelty")
    unseen = Counter(
        row[5].date()
        for family, rows in members.items()
        if not labels[family]
        for row in rows
    )
    assert {
        day.arrival_day: day.n_unseen for day in daily_novelty if day.n_unseen
    } == unseen
    assert sum(day.n_new_templates for day in daily_novelty) == len(members)


def test_new_campaign_is_marked_unseen_with_wildcard_pattern(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    toll = "Dear {}, your toll pass has run out, so pay Rs {} at the booth before the end of this week"
    names = ["Asha Rao", "Bala", "Chitra", "Dev"]
    rows = [
        (i, f" sender{i % 3}", moment(i % 2), 1, toll.format(names[i % 4], i))
        for i in range(200)
    ]
    other_texts = [
        "Seat 4 is booked",
        "You won a prize",
        "See you soon",
        "!!!",
        "12345",
    ]
    rows += [(500 + i, None, moment(), 0, text) for i, text in enumerate(other_texts)]
    scored_df = create_local_df(
        spark,
        rows,
        "sms_id LONG, sender STRING, arrived_at TIMESTAMP, pred INT, text STRING",
    )
    known = [
        ("seat 9 is booked", 0),
        ("you WON a prize", 1),
        ("see you soon", 0),
        ("see you soon", 1),
        (toll, None),
    ]
    labelled_df = create_local_df(
        spark, ((i, *row, None) for i, row in enumerate(known)), LABELLED.schema
    )

    actual_df = templates.describe_templates(
        templates.union_with_families(scored_df, labelled_df)
    )
    assert sorted(
        actual_df.select(
            "template_id", "n_senders", "n_flagged", "known_as", "pattern"
        ).collect()
    ) == [
        (
            0,
            3,
            200,
            "unseen",
            "dear * your toll pass has run out so pay rs * at the booth before the end of this week",
        ),
        (500, 0, 0, "legitimate", "seat * is booked"),
        (501, 0, 0, "scam", "you won a prize"),
        (502, 0, 0, "disputed", "see you soon"),
        (503, 0, 0, "unseen", "*"),
    ]


def test_overriding_prediction_requires_clear_leave_one_out_majority(spark):
    votes = {
        0: [1] * 4,
        100: [1] * 3,
        200: [1] * 8 + [0],
        300: [1] * 6 + [0] * 4,
        400: [0] * 5,
        500: [],
    }
    rows = [
        (base + i, base, int(base >= 400))
        for base, labels in votes.items()
        for i in range(len(labels) + 1)
    ]
    assigned_df = create_local_df(
        spark, rows, "sms_id LONG, template_id LONG, pred INT"
    )
    review_labels = [
        (base + i, label)
        for base, labels in votes.items()
        for i, label in enumerate(labels, start=1)
    ]
    reviews = [
        (sms_id, sms_id, 1, label, moment(1)) for sms_id, label in review_labels
    ] * 2
    reviews += [
        (-1, 1, 2, 0, moment(0)),
        (-2, 2, 2, None, moment(2)),
        (-3, 999, 2, 1, moment(2)),
    ]
    actual = templates.propagate_review_labels(
        assigned_df, create_local_df(spark, reviews, REVIEWS.schema)
    ).collect()
    assert len(actual) == len(rows)
    assert {row.sms_id for row in actual if row.template_pred != row.pred} == {
        0,
        *range(200, 210),
        *range(400, 406),
    }
    vote_counts = {row.sms_id: (row.n_votes, row.n_scam_votes) for row in actual}
    assert [vote_counts[sms_id] for sms_id in (200, 201, 209, 500)] == [
        (9, 8),
        (8, 7),
        (8, 8),
        (0, 0),
    ]


def test_propagating_reviews_by_template_improves_f1(spark, larger_dir, tmp_path):
    input_paths = (
        table.under(larger_dir) for table in (INBOX, LABELLED, REVIEWS, MODEL_TERMS)
    )
    predictions = families.judge_by_template(
        spark, *input_paths, str(tmp_path)
    ).collect()
    non_blank_ids = {
        row[0] for row in read_rows(INBOX, larger_dir) if (row[3] or "").strip()
    }
    assert sorted(row.sms_id for row in predictions) == sorted(non_blank_ids)
    f1 = {row.judge: row.f1 for row in published(spark, tmp_path / "gain")}
    assert f1["with_reviews"] > f1["model"]


def test_wording_column_is_stored_as_string(spark):
    schema = "sms_id BIGINT, sender STRING, arrived_at TIMESTAMP, pred INT, text STRING"
    scored_df = create_local_df(
        spark, [(1, None, None, 0, "Pay 500 now, pay!")], schema
    )
    families_df = templates.union_with_families(
        scored_df, create_local_df(spark, [], LABELLED.schema)
    )
    assert families_df.first().wording == "now pay"
    assert not any(dtype.startswith("array") for _, dtype in families_df.dtypes)
