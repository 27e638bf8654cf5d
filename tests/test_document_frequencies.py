"""Tests for per-term document frequency counts."""

from __future__ import annotations

import pyarrow as pa

from luresift.model import term_index
from luresift.model.features import FeatureExpressions
from luresift.model.vocabulary import count_frequencies_per_partition
from luresift.runtime import create_local_df


def test_partition_emits_one_row_per_term_regardless_of_document_count(
    spark, monkeypatch
):
    monkeypatch.setattr(term_index, "_PIECE_BYTES", 100)
    # Synthetic preprocessed texts.
    rows = [
        ("pay now pay", 1, 0),
        (None, 1, 1),
        ("pay", 1, 1),
        ("", 1, 1),
        ("now", None, 1),
    ] * 70
    documents_df = create_local_df(
        spark, rows, "processed STRING, one INT, other INT"
    ).coalesce(1)
    terms = pa.table(
        {"block": ["word", "word", "word", "char"], "term": ["now", "otp", "pay", "y "]}
    )
    frequencies_df = count_frequencies_per_partition(
        documents_df, ["one", "other"], FeatureExpressions(spark, terms)
    )
    assert frequencies_df.collect() == [(0, 70, 70), (2, 140, 70), (3, 140, 70)]
