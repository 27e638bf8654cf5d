"""Tests for the label audit, using handcrafted evidence and deliberately flipped labels."""

from __future__ import annotations

import random

from luresift.jobs import families
from luresift.model.label_audit import judge_labels
from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED
from tests.support import published, read_rows, write_rows

EVIDENCE_SCHEMA = "msg_id BIGINT, family STRING, label INT, scam_prob DOUBLE"

# Each case is (label, model score, labels of the other family members, expected action).
CASES = {
    "both against": (0, 0.6, [1] * 4, "relabel"),
    "both against a scam label": (1, 0.1, [0] * 9 + [1], "relabel"),
    "only the family against": (0, 0.5, [1] * 4, "review"),
    "too few relatives, model sure": (0, 0.99, [1] * 3, "review"),
    "too few relatives, model unsure": (0, 0.6, [1] * 3, "keep"),
    "divided family, model sure": (1, 0.01, [0, 0, 0, 1, 1], "review"),
    "alone, model sure": (1, 0.01, [], "review"),
    "backed against a sure model": (0, 0.99, [0] * 4, "keep"),
    "nothing against": (1, 0.9, [], "keep"),
}


def test_relabels_only_when_model_and_family_both_contradict_label(spark):
    rows = [(name, label, score) for name, (label, score, _, _) in CASES.items()]
    rows += [
        (name, label, 0.1 + 0.8 * label)
        for name, (_, _, peer_labels, _) in CASES.items()
        for label in peer_labels
    ]
    audit_df = judge_labels(
        create_local_df(
            spark, ((msg_id, *row) for msg_id, row in enumerate(rows)), EVIDENCE_SCHEMA
        )
    )
    actual = (
        audit_df.orderBy("msg_id")
        .select("family_id", "n_for", "n_against", "action")
        .collect()
    )
    assert len(actual) == len(rows)
    assert actual[: len(CASES)] == [
        (family_id, peer_labels.count(label), peer_labels.count(1 - label), action)
        for family_id, (label, _, peer_labels, action) in enumerate(CASES.values())
    ]


def test_empty_evidence_returns_no_rows(spark):
    assert judge_labels(create_local_df(spark, [], EVIDENCE_SCHEMA)).isEmpty()


def test_detects_flipped_labels_and_preserves_other_rows(spark, data_root, tmp_path):
    # At smaller scale factors, most rows have too few family members for a decisive vote.
    source_rows = read_rows(LABELLED, str(data_root / "sf0.1"))
    labelled_ids = sorted(row[0] for row in source_rows if row[2] in (0, 1))
    flipped_ids = set(random.Random(0).sample(labelled_ids, len(labelled_ids) // 25))
    rows = [
        (msg_id, text, 1 - label if msg_id in flipped_ids else label, tag)
        for msg_id, text, label, tag in source_rows
    ]
    rows += [
        (-1, None, 0, None),
        (-2, "", 1, None),
        (-3, "no label", None, None),
        (-4, "odd label", 2, "Hindi"),
    ]

    audit_df = families.audit_labels(
        spark, write_rows(LABELLED, rows, tmp_path / "noisy.parquet"), str(tmp_path)
    )
    action_by_id = dict(audit_df.select("msg_id", "action").collect())
    assert set(action_by_id) == {*labelled_ids, -1, -2}
    assert sum(action_by_id[msg_id] != "keep" for msg_id in flipped_ids) >= 0.75 * len(
        flipped_ids
    )
    relabelled_ids = {
        msg_id for msg_id, action in action_by_id.items() if action == "relabel"
    }
    assert len(relabelled_ids & flipped_ids) >= 0.5 * len(flipped_ids)
    # The source data already contains some incorrect labels.
    assert len(relabelled_ids - flipped_ids) <= 0.03 * len(labelled_ids)

    expected = [
        (msg_id, text, 1 - label if msg_id in relabelled_ids else label, tag)
        for msg_id, text, label, tag in rows
    ]
    assert sorted(published(spark, tmp_path / "corrected_corpus")) == sorted(expected)
    assert sum(
        group.n_relabel for group in published(spark, tmp_path / "noise")
    ) == len(relabelled_ids)
