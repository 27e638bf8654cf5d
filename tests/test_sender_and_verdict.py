"""Tests for sender ratings, the decision matrix and advice. All senders are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_size, col, lit, struct

from luresift.analysis import with_advice
from luresift.functions import verdict
from luresift.functions.advice import as_percent
from luresift.operators import senders
from luresift.runtime import create_local_df
from luresift.sources.literals import read_registry
from tests.support import evaluate

# Sender -> (format, score, rating, reason count, warning count).
RATINGS = {
    "9876543210": ("mobile", -4, "Likely Fake", 0, 1),
    "9८७६५४३२१०": ("mobile", -4, "Likely Fake", 0, 1),
    "5876543210": ("alphanumeric", -1, "Likely Fake", 0, 1),
    "567676": ("short_code", 1, "Suspicious", 1, 0),
    "vm-hdfcbk": ("dlt_header", 5, "Legitimate", 2, 0),
    "VM-ACMEXX": ("dlt_header", 1, "Suspicious", 1, 1),
    "XX-HDFCBK": ("dlt_header", 2, "Suspicious", 1, 1),
    "XX-ACMEXX": ("dlt_header", -2, "Likely Fake", 0, 2),
    "\xa0VK-COLA\n": ("dlt_header", 2, "Suspicious", 1, 1),
    "COLA": ("alphanumeric", 3, "Legitimate", 1, 0),
    "VM-HDFC-BK": ("other", -2, "Likely Fake", 0, 1),
    "HDFCBK\nOLA": ("other", -2, "Likely Fake", 0, 1),
    "+919876543210": ("other", -2, "Likely Fake", 0, 1),
    "   ": (None, None, "Unknown", None, None),
    None: (None, None, "Unknown", None, None),
}

# Verdict and advice case for each predicted class and sender rating.
VERDICT_MATRIX = {
    (1, "Likely Fake"): ("SCAM", "fake_sender_scam"),
    (1, "Suspicious"): ("SCAM", "unverified_sender_scam"),
    (1, "Legitimate"): ("SCAM", "possible_spoofing"),
    (1, "Unknown"): ("LEGITIMATE", "no_sender"),
    (0, "Likely Fake"): ("SUSPICIOUS", "fake_sender"),
    (0, "Suspicious"): ("SUSPICIOUS", "unverified_sender"),
    (0, "Legitimate"): ("LEGITIMATE", "genuine"),
    (0, "Unknown"): ("LEGITIMATE", "no_sender"),
}


def rate(spark, registry_df, sender_ids):
    return senders.SenderRater(registry_df).rate(
        create_local_df(spark, ([sender] for sender in sender_ids), "sender STRING")
    )


@pytest.mark.parametrize("inline_codes", [senders.INLINE_CODES, 0])
def test_sender_ratings_with_built_in_registry(spark, monkeypatch, inline_codes):
    monkeypatch.setattr(senders, "INLINE_CODES", inline_codes)
    count_cols = map(array_size, ("sender_reasons", "sender_warnings"))
    rated_df = rate(spark, read_registry(spark, None), RATINGS)
    rows = rated_df.select(
        "sender", "sender_format", "score", "sender_verdict", *count_cols
    ).collect()
    assert {row[0]: row[1:] for row in rows} == RATINGS


def test_built_in_registry_has_100_unique_codes(spark):
    codes = [row.code for row in read_registry(spark, None).collect()]
    assert len(codes) == len(set(codes)) == 100


@pytest.mark.parametrize("codes", [[], [".*", "", None]])
def test_registry_without_valid_codes_matches_no_sender(spark, codes):
    registry_df = create_local_df(spark, ([code] for code in codes), "code STRING")
    assert rate(spark, registry_df, ["HDFCBK"]).first().sender_verdict == "Likely Fake"


@pytest.mark.parametrize("strict", [False, True])
def test_every_decision_matrix_entry_has_verdict_and_advice(spark, strict):
    input_df = create_local_df(
        spark, VERDICT_MATRIX, "pred INT, sender_verdict STRING"
    ).withColumn("scam_prob", lit(0.5))
    verdicts_df = input_df.withColumn(
        "verdict", verdict.final_verdict(col("pred"), col("sender_verdict"), strict)
    )
    rows = with_advice(verdicts_df).collect()
    expected = VERDICT_MATRIX | (
        {(1, "Unknown"): ("SCAM", "no_sender_scam")} if strict else {}
    )
    assert {
        (row.pred, row.sender_verdict): (row.verdict, row.advice_case) for row in rows
    } == expected
    for row in rows:
        assert row.headline
        assert len(row.reasons) in (2, 3)
        assert (
            len(row.tips)
            == len(row.tip_topics)
            == (0 if row.verdict == "LEGITIMATE" else 5)
        )


def test_probability_derived_columns_at_boundary_values(spark):
    expected = {
        "0": (0, "Low", False, "0.0%"),
        "0.07": (0, "Low", False, "7.0%"),
        "0.4": (0, "Low", True, "40.0%"),
        "0.5": (0, "Medium", True, "50.0%"),
        "0.6": (1, "Medium", True, "60.0%"),
        "0.7": (1, "Medium", False, "70.0%"),
        "0.99996": (1, "High", False, "100.0%"),
    }
    column_funcs = (
        verdict.prediction,
        verdict.risk_band,
        verdict.is_doubtful,
        as_percent,
    )
    struct_col = struct(*(func(col("text").cast("double")) for func in column_funcs))
    assert evaluate(spark, struct_col, list(expected)) == list(expected.values())
